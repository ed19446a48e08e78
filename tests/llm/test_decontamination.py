"""Test positional index matches against a brute-force search."""

import hashlib
import random
import re

import pytest

from blotter.llm import decontamination
from tests.helpers import assert_rows, make_df, rows
from tests.llm.texts import CONFLICTING_COLUMNS, documents, random_text

ITEMS_SCHEMA = "item_id long, text string"


def split_into_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def extract_item_ngrams(items: list[tuple], n: int) -> list[tuple]:
    tokenized = [
        (item_id, split_into_words(text))
        for item_id, text in items
        if split_into_words(text)
    ]
    return [
        (item_id, words[i : i + n])
        for item_id, words in tokenized
        for i in range(max(len(words) - n + 1, 1))
    ]


def matches(words: list[bytes], ngrams: list[tuple], slop: int = 0) -> list[tuple]:
    spans, vocabulary = [], set(words)
    for item_id, ngram in (
        entry for entry in ngrams if vocabulary.issuperset(entry[1])
    ):
        for start in (i for i, word in enumerate(words) if word == ngram[0]):
            remaining = list(ngram)
            for end, word in enumerate(
                words[start : start + len(ngram) + slop], start + 1
            ):
                remaining = remaining[word == remaining[0] :]
                if not remaining:
                    spans.append((item_id, start, end))
                    break
    return spans


def report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    expected = []
    ngrams = extract_item_ngrams(items, 13)
    for doc_id, text in docs:
        words = split_into_words(text)
        spans = matches(words, ngrams)
        n_matched = len(
            {position for _, start, end in spans for position in range(start, end)}
        )
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in spans if item_id is not None}
        )
        expected.append(
            (
                doc_id,
                len(words),
                n_matched,
                item_ids,
                n_matched > 0 and 20 * n_matched >= len(words),
            )
        )
    return expected


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_across_segments_and_blocks(spark, slop):
    rng = random.Random(slop)
    docs = [
        (doc_id, " ".join(rng.choices("abcd", (8, 4, 2, 1), k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcde", k=item_id % 7)))
        for item_id in range(14)
    ]
    index = decontamination.build_index(documents(spark, docs), segment_bytes=100)
    matches_df = decontamination.find_matches(
        index, make_df(spark, ITEMS_SCHEMA, items), 4, slop, block_bytes=30
    )
    ngrams = extract_item_ngrams([(str(item_id), text) for item_id, text in items], 4)
    expected = {
        (doc_id, *match)
        for doc_id, text in docs
        for match in matches(split_into_words(text), ngrams, slop)
    }
    assert_rows(matches_df.select("doc_id", "item_id", "start", "end"), expected)
    hits_df = decontamination.find_hits(
        index, make_df(spark, ITEMS_SCHEMA, items), 4, slop, block_bytes=30
    )
    assert_rows(
        decontamination.measure_contamination(index, hits_df),
        rows(decontamination.measure_contamination(index, matches_df)),
    )


def test_periodic_item_in_periodic_text_yields_no_duplicate_matches(spark):
    index = decontamination.build_index(documents(spark, [(1, "0 " * 10_000)]))
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(7, "0 " * 500)])
    hits_df = decontamination.find_hits(index, benchmark_df)
    assert (
        decontamination.find_matches(index, benchmark_df).count() == 9988
        and hits_df.count() == 2
    )
    assert rows(
        decontamination.measure_contamination(index, hits_df).drop("text_key")
    ) == [(1, 10_000, 10_000, ["7"], True)]
    assert len(decontamination._Windows.of([("7", b"0 " * 500)], 13).start) == 1


def test_prefix_shared_by_many_items_is_deduplicated_to_one_window(spark):
    prefix = random_text(0, 13)
    items = [(i, f"{prefix} own{i}") for i in range(1000)]
    docs = [(1, f"{prefix} x " * 50), (2, prefix)]
    assert (
        len(
            decontamination._Windows.of(
                [(str(item_id), text.encode()) for item_id, text in items], 13
            ).start
        )
        == 1001
    )
    index = decontamination.build_index(documents(spark, docs))
    hits_df = decontamination.find_hits(index, make_df(spark, ITEMS_SCHEMA, items))
    assert hits_df.count() == 51 + 2 * 1000
    assert_rows(
        decontamination.measure_contamination(index, hits_df).drop("text_key"),
        report(docs, items),
    )


def test_edge_case_rows(spark):
    question = random_text(0, 20)
    items = [
        (10, question),
        (9, question),
        (9, "Two words"),
        (None, "unnamed"),
        (3, None),
        (4, "?!"),
        (5, "É"),
    ]
    docs = [
        *enumerate(
            [
                None,
                "",
                "...",
                "two",
                "words",
                "TWO,\nwords",
                "é",
                "unnamed",
                question.replace(" ", "_"),
            ]
        ),
        *[
            (10, f"two words {random_text(1, 38)}"),
            (11, f"two words {random_text(1, 39)}"),
            (12, f"{random_text(2, 90_000)} {question}"),
        ],
        *[
            (None, question),
            (20, "É"),
            (20, "É"),
            (20, "clean"),
            (21, " ".join(question.split()[:12])),
        ],
    ]
    expected = report(docs, items)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    index = decontamination.build_index(documents(spark, docs))
    for search in (decontamination.find_matches, decontamination.find_hits):
        assert_rows(
            decontamination.measure_contamination(
                index, search(index, benchmark_df)
            ).drop("text_key"),
            expected,
        )
    clean_rows = [
        (*doc, *CONFLICTING_COLUMNS) for doc, row in zip(docs, expected) if not row[-1]
    ]
    assert_rows(
        decontamination.drop_contaminated(documents(spark, docs), benchmark_df),
        clean_rows,
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "word")]), ([(1, "word"), (2, None)], [])]
)
def test_empty_tables(spark, docs, items):
    index = decontamination.build_index(documents(spark, docs))
    result_df = decontamination.measure_contamination(
        index, decontamination.find_matches(index, make_df(spark, ITEMS_SCHEMA, items))
    )
    assert_rows(result_df.drop("text_key"), report(docs, items))


def test_report_matches_reference_on_corpus(spark, table_set):
    corpus = table_set("sf0.01")
    reference = report(
        [(doc.doc_id, doc.text) for doc in corpus.rows("documents")],
        corpus.tuples("benchmark"),
    )
    expected = [
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(",".join(row[3]).encode()).hexdigest(),
            row[4],
        )
        for row in reference
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        decontamination.run_contamination_report(spark, corpus.folder), expected
    )
