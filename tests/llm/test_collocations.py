"""Test phrase counts and collocations against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import collocations, suffix_subtrees
from blotter.llm.corpus import scan
from blotter.llm.sql import COLLOCATIONS_SQL
from tests.helpers import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_matches_sql,
    assert_rows,
    configured,
    make_df,
    rows,
)
from tests.llm.texts import SingleTableSet, labelled_documents, random_text


def count_ngrams(texts: list[tuple[bytes, bytes]], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in texts:
        for words in (
            re.findall(rb"[^ \t]+", segment)
            for segment in re.split(rb"[.,;:!?\x0A-\x0D]", text.lower())
        ):
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, n, b" ".join(words[i : i + n]))
                    for i in range(len(words) - n + 1)
                )
    return counts


def make_skewed_texts(seed: int) -> list[tuple[bytes, bytes]]:
    """Generate texts where one word makes up about a third of all tokens, plus one text of only that word."""
    rng = random.Random(seed)
    words = [
        "The",
        "of",
        "a\0b",
        "É",
        "é",
        ".",
        "x\ty",
        "\r\n",
        *random_text(seed, 40).split(),
    ]
    weights = [36, 12, 2, 2, 2, 8, 2, 2, *[1] * 40]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(150))) for _ in range(80)
    ] + ["the " * 900]
    return [(rng.choice([b"en", b"en", b""]), text.encode()) for text in texts]


@pytest.mark.parametrize(
    ("budget", "max_listed", "max_words"),
    [(10**6, 100, 4), (150, 10**4, 4), (40, 3, 6)],
)
def test_phrase_counts_are_exact_for_any_memory_budget(
    spark, budget, max_listed, max_words
):
    texts = make_skewed_texts(budget)
    df = make_df(spark, "lang binary, text binary", texts).repartition(3)
    expected = count_ngrams(texts, max_words)
    counts_df = suffix_subtrees.phrase_counts(
        df, max_words, 2, budget * suffix_subtrees.LEAF_BYTES, max_listed
    )
    assert_rows(
        counts_df.filter("n_words > 0"),
        [(*phrase, n) for phrase, n in expected.items() if n >= 2],
    )
    totals = Counter(lang for (lang, n_words, _) in expected.elements() if n_words == 1)
    assert_rows(
        counts_df.filter("n_words = 0").groupBy("lang").sum("count"), totals.items()
    )


def test_hot_prefix_is_extended_until_all_groups_fit_budget(spark):
    texts, budget = make_skewed_texts(0), 200
    partition = suffix_subtrees.partition_prefixes(
        make_df(spark, "lang binary, text binary", texts), 4, budget
    )
    batch = pa.record_batch(list(zip(*texts)), ["lang", "text"])
    bundles = suffix_subtrees._route_batch(
        suffix_subtrees._Suffixes(batch, 4), partition, 4
    )
    n_leaves = np.bincount(bundles["group"], bundles["n_leaves"])
    assert (
        len(partition.extended)
        == sum(n > budget for n in count_ngrams(texts, 4).values())
        > 4
    )
    assert n_leaves.max() <= budget and 10 < partition.n_groups < 60


def test_shared_leaf_prefixes_are_serialized_once():
    batch = pa.record_batch(
        [[b"en", b"fr"], [b"a b c. a b d", b"a b"]], ["lang", "text"]
    )
    empty = np.zeros(0, int)
    single_group = suffix_subtrees.Partition(empty, empty, empty, 1, 1)
    bundles = suffix_subtrees._route_batch(
        suffix_subtrees._Suffixes(batch, 4), single_group, 4
    )
    assert bundles["words"].to_pylist() == [b"a b c d b c d c d ", b"a b b "]


def test_bin_packing_respects_budget():
    sizes = np.random.default_rng(0).integers(1, 101, 500)
    loads = np.bincount(suffix_subtrees.bin_pack(sizes, 100), sizes)
    assert loads.max() <= 100 and loads.mean() > 90


def test_edge_case_rows(spark):
    long_text = f"{random_text(1, 200_000)} last words"
    docs = [
        *[
            ("en", None, None),
            ("en", None, ""),
            (None, None, "...\t"),
            ("fr", None, "seul"),
        ],
        *[(None, "a", "New York"), ("und", "b", "new\tyork!")] * 15,
        *[("en", None, "ÉA b. Éa b, éa b")] * 30,
        *[("en", None, "one two three")] * 32,
        *[("en", None, "one two")] * 8,
        *[("en", None, "two three")] * 9,
        ("en", None, "ha " * 200),
        ("long", None, long_text.replace("e ", "e, ")),
        *[("long", None, "last words")] * 29,
    ]
    docs_df = labelled_documents(spark, docs)
    result_df = collocations.mine_collocations(docs_df)
    assert_matches_sql(
        result_df, SingleTableSet("documents", docs_df), COLLOCATIONS_SQL
    )
    counts = {
        (lang, phrase): count
        for lang, phrase, count in rows(result_df.select("lang", "phrase", "a"))
    }
    assert counts == {
        **{
            ("und", "new york"): 30,
            ("en", "Éa b"): 60,
            ("en", "éa b"): 30,
            ("long", "last words"): 30,
        },
        **{
            ("en", "one two three"): 32,
            ("en", "two three"): 41,
            ("en", "ha ha ha ha"): 197,
        },
    }


def test_ranking_applies_limit_and_breaks_ties_by_byte_order_under_skew(spark):
    docs = [
        ("en", None, f"the {word}")
        for word in ["\U0001f6b2", "Ａ", *map(str, range(1000, 3000))]
    ]
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        result_df = collocations.mine_collocations(
            labelled_documents(spark, docs), min_count=1, per_language=2001
        )
        ranked = [
            phrase for _, phrase in sorted(rows(result_df.select("rank", "phrase")))
        ]
    assert ranked == sorted((text for *_, text in docs), key=str.encode)[:2001]


def test_scoring_avoids_int64_overflow(spark):
    n_phrase = 10**18 + 1
    n_left = 3 * 10**18
    n_right = 7 * 10**18 + 11
    phrases = [
        (b"en", 1, b"x", n_left),
        (b"en", 1, b"y", n_right),
        (b"en", 2, b"x y", n_phrase),
    ]
    scored_df = collocations.score_phrases(
        make_df(spark, "lang binary, n_words int, phrase binary, count long", phrases)
    )
    assert rows(scored_df.select("score", "l", "r")) == [
        (2_000_000 * n_phrase // (n_left + n_right), n_left, n_right)
    ]


@pytest.mark.parametrize("docs", [[], [(None, None, None)]])
def test_empty_or_null_input(spark, docs):
    assert rows(collocations.mine_collocations(labelled_documents(spark, docs))) == []


def test_collocations_match_sql_on_corpus(spark, table_set):
    data_dir = table_set("sf0.01").folder
    result_df = collocations.run_collocations(spark, data_dir)
    assert_matches_sql(
        result_df,
        SingleTableSet("documents", scan(spark, data_dir, "documents")),
        COLLOCATIONS_SQL,
    )
    assert result_df.count() > 100
