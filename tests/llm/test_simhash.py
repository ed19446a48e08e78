"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from blotter.llm import simhash
from tests.helpers import assert_rows, make_df, rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    documents,
    random_text,
    min_non_null,
)

LONG_TEXT = random_text(1, 70_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "One",
            "oNE\x0b",
            "É a",
            "é a",
            "a\xa0b",
            "a b c d",
            LONG_TEXT,
            f"{LONG_TEXT} more",
        ]
    ),
    *[
        (None, "one"),
        (None, "alone"),
        (20, random_text(2, 30)),
        (20, random_text(2, 30)),
        (20, random_text(3, 30)),
    ],
]


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints: list[int]) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return find_connected_components(
        len(fingerprints),
        (
            pair
            for pair in pairs
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
        ),
    )


def expected_cluster_rows(docs: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in docs]
    cluster_ids = [
        min_non_null(docs[i][0] for i in cluster)
        for cluster in cluster_fingerprints(fingerprints)
    ]
    return [
        (doc_id, f"{bits:016x}", cluster_id)
        for (doc_id, _), bits, cluster_id in zip(docs, fingerprints, cluster_ids)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([0, 10**5, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=4)
)
def test_fingerprints_within_hamming_threshold_share_a_blocking_key(
    n_fingerprints, flipped_bits
):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in simhash.block_masks(n_fingerprints, 4)
    )


@pytest.mark.parametrize("chunk_size", [16, 512])
def test_components_match_brute_force_for_many_similar_fingerprints(spark, chunk_size):
    rng = random.Random(0)
    fingerprints = sorted(
        {
            2**64 - 1 - sum(1 << bit for bit in rng.sample(range(40), 6))
            for _ in range(400)
        }
    )
    signed_fingerprints = [bits - (bits >> 63 << 64) for bits in fingerprints]
    nodes_df = make_df(
        spark, "first_id long, node long", list(enumerate(signed_fingerprints))
    )
    expected = [
        (i, min(cluster))
        for i, cluster in enumerate(cluster_fingerprints(fingerprints))
    ]
    assert 50 < len({component_id for _, component_id in expected}) < 350
    assert_rows(
        simhash.fingerprint_components(nodes_df, 4, chunk_size).select(
            "first_id", "component_id"
        ),
        expected,
    )


def test_clusters_edge_case_rows(spark):
    assert_rows(
        simhash.near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)),
        expected_cluster_rows(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [
        (*EDGE_CASE_ROWS[i], *CONFLICTING_COLUMNS)
        for i in (0, 3, 5, 6, 7, 8, 9, 12, 13, 15)
    ]
    assert_rows(
        simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)), expected
    )


def test_empty_input(spark):
    assert rows(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_corpus_clusters_match_reference(spark, table_set):
    corpus = table_set("sf0.001")
    expected = expected_cluster_rows(
        [(doc.doc_id, doc.text) for doc in corpus.rows("documents")]
    )
    assert_rows(simhash.run_near_duplicate_groups(spark, corpus.folder), expected)
