"""Synthetic data and helpers for the corpus tests."""

import random
from collections.abc import Iterable
from dataclasses import dataclass

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "start",
    "text_key",
    "document_key",
    "node",
    "size",
    "place",
    "count",
    "score",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no long substrings in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions in operators."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(rows))
    )


def labelled_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (lang, source, text) DataFrame with a null doc_id and the conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark, "lang string, source string, text string, doc_id long", list(rows)
        )
    )


@dataclass(frozen=True)
class SingleTableSet:
    """Expose a single DataFrame as a named table for DuckDB queries."""

    name: str
    rows: DataFrame

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            conn.register(self.name, self.rows.toArrow())
            return conn.sql(query).to_arrow_table()


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component containing each node, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
