"""Test quadtree sums against dense matrices, and the source audit against SQL that materializes every zero cell."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from blotter.llm import quadtree, source_divergence
from blotter.llm.corpus import scan
from blotter.llm.source_divergence import SourceAudit, divergence
from blotter.llm.sql import SOURCE_DIVERGENCE_SQL
from tests.helpers import NO_BROADCAST_NO_AQE_CONF, assert_matches_sql, configured, rows
from tests.llm.texts import SingleTableSet, labelled_documents, random_text


def make_quadtree(
    matrix: np.ndarray, floors: np.ndarray, height: int
) -> quadtree.Quadtree:
    nonzero_indices = np.nonzero(matrix)
    return quadtree.Quadtree(
        *quadtree.encode(*nonzero_indices, matrix[nonzero_indices], height),
        floors,
        height,
    )


@settings(deadline=None)
@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(0, 70),
    st.sampled_from([0, 0.02, 0.3, 1]),
    st.integers(0, 99),
)
def test_pairwise_row_sums_match_dense_matrices(
    n_left_rows, n_right_rows, n_columns, density, seed
):
    rng = np.random.default_rng(seed)
    height = quadtree.tree_height(9, n_columns)
    trees = []
    dense = []
    for n_rows in (n_left_rows, n_right_rows):
        floors = rng.integers(1, 50, n_rows)
        matrix = rng.choice([60, 70, 10**8], (n_rows, n_columns)) * (
            rng.random((n_rows, n_columns)) < density
        )
        trees.append(make_quadtree(matrix, floors, height))
        dense.append(np.where(matrix, matrix, floors[:, None]))
    expected = divergence(dense[0][:, None], dense[1]).sum(axis=2)
    assert np.array_equal(
        quadtree.pairwise_row_sums(*trees, n_columns, divergence), expected
    )


def test_zero_quadrants_are_neither_stored_nor_visited():
    n_columns = 1 << 30
    floors = np.array([3, 7])
    evaluation_counts = []
    bits, values = quadtree.encode(
        np.array([0, 1, 1]), np.array([5, 5, n_columns - 1]), np.array([40, 20, 90]), 30
    )

    def divergence_spy(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        evaluation_counts.append(np.broadcast(p, q).size)
        return divergence(p, q)

    tree = quadtree.Quadtree(bits, values, floors, 30)
    sums = quadtree.pairwise_row_sums(tree, tree, n_columns, divergence_spy)
    assert sums[0, 1] == divergence(40, 20) + divergence(3, 90) + (
        n_columns - 2
    ) * divergence(3, 7)
    assert len(bits) <= 30 and sum(evaluation_counts) < 50


def test_report_matches_sql_with_many_tiles_skewed_source_and_no_broadcast(spark):
    rng = random.Random(0)
    words = random_text(0, 2500).split()
    sources = [*map(str, range(10)), *["hot"] * 5]
    docs = [
        ("en", rng.choice(sources), " ".join(rng.choices(words[: 20 * n], k=90)))
        for n in range(1, 125)
    ]
    docs_df = labelled_documents(
        spark, [*docs, ("en", "silent", None), ("en", "mute", "")]
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        audit = SourceAudit(docs_df, band_rows=3, strip_cells=500)
        assert_matches_sql(
            audit.report(), SingleTableSet("documents", docs_df), SOURCE_DIVERGENCE_SQL
        )
    assert audit.tiles().count() > 30


def test_report_handles_edge_case_rows(spark):
    docs = [
        *[
            (None, None, "Word wörd WÖRD x1y"),
            ("", "", "word_wörd[wÖrd]x"),
            (None, "a", "WORD wörd wÖrd, x@y"),
        ],
        *[("tie", "a", "one two \U0001f6b2 Ａ")] * 3,
        *[("tie", "b", "three")] * 3,
        *[("tie", "c", None), ("tie", "d", "")],
        *[
            ("wordless", "a", "rare rare rare"),
            ("wordless", "b", "123"),
            ("alone", "a", "x"),
        ],
        *[
            ("long", "a", f"{random_text(0, 200_000)} end"),
            ("long", "b", "end of it"),
            *[("long", "b", "the end")] * 3,
        ],
    ]
    docs_df = labelled_documents(spark, docs)
    report_df = SourceAudit(docs_df).report()
    assert_matches_sql(
        report_df, SingleTableSet("documents", docs_df), SOURCE_DIVERGENCE_SQL
    )
    expected = [
        ("wordless", source, "pair", other_source, 0, 1)
        for source, other_source in ("ab", "ba")
    ]
    assert sorted(rows(report_df.filter("lang IN ('wordless', 'alone')"))) == expected


def test_probabilities_are_exact_beyond_64_bits(spark):
    count = 10**15 - 2
    total = 3 * 10**15
    n_terms = 10**9
    result_df = spark.range(1).select(
        source_divergence.probability(*map(lit, (count, total, n_terms)))
    )
    assert rows(result_df) == [(1 + 10**9 * (count + 1) // (total + n_terms),)]


@pytest.mark.parametrize("docs", [[], [(None, None, None)]])
def test_report_is_empty_for_empty_or_all_null_input(spark, docs):
    assert rows(SourceAudit(labelled_documents(spark, docs)).report()) == []


def test_corpus_report_matches_sql(spark, table_set):
    data_dir = table_set("sf0.01").folder
    result_df = source_divergence.run_source_divergence(spark, data_dir)
    assert_matches_sql(
        result_df,
        SingleTableSet("documents", scan(spark, data_dir, "documents")),
        SOURCE_DIVERGENCE_SQL,
    )
