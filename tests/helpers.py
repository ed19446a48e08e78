"""Test helpers for comparing results, reading tables and XML exports without Spark, and injecting job failures."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.numbers import as_weight
from blotter.schemas import CRIME, Table
from blotter.sources.store import Store
from tests.samples import INPUT_TABLES

# Disable automatic broadcast joins and AQE so that Spark cannot mitigate skew on its own.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


class TableSet:
    """A directory of Parquet input tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.rows = cache(self._rows)

    def _rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    def tuples(self, table: str) -> list[tuple]:
        return [tuple(vars(row).values()) for row in self.rows(table)]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for table in INPUT_TABLES:
                conn.register(
                    table.name, pq.read_table(f"{self.folder}/{table.name}.parquet")
                )
            return conn.sql(query).to_arrow_table()


def make_df(spark: SparkSession, schema: Table | str, data: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids using a Python worker on every scan."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def as_weighted_incidents(counts: DataFrame) -> DataFrame:
    """Convert column `n` to a weight so that each row represents `n` incidents."""
    return counts.select(*counts.drop("n").columns, as_weight(counts.n))


def make_day_counts(
    spark: SparkSession, counts_by_borough: dict[str | None, int]
) -> DataFrame:
    """Create weighted incidents for a single offence on 6 May 2012, with the given count per borough."""
    counts = [
        ("5/6/2012", borough, 0, 0, 1, 1, n) for borough, n in counts_by_borough.items()
    ]
    return as_weighted_incidents(make_df(spark, f"{CRIME.ddl}, n BIGINT", counts))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual_df: DataFrame, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(rows(actual_df), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        close = (
            a == b or (isinstance(a, float) and math.isclose(a, b, abs_tol=1e-9))
            for a, b in zip(row, expected_row)
        )
        assert len(row) == len(expected_row) and all(
            close
        ), f"found {row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, tables: TableSet, query: str) -> None:
    expected = tables.sql(query)
    assert actual_df.columns == expected.column_names
    assert to_arrow_schema(actual_df.schema).types == expected.schema.types
    assert_rows(actual_df, rows(expected))


def document_files(export_dir: Path | str, file_name: str) -> list[Path]:
    return sorted(Path(export_dir, f"file_name={file_name}").glob("part-*"))


def read_exported_document(
    export_dir: Path | str, file_name: str
) -> ElementTree.Element:
    [file] = document_files(export_dir, file_name)
    return ElementTree.parse(file).getroot()


def extract_records(document: ElementTree.Element) -> list[tuple]:
    return [
        tuple(field.text or "" for field in record)
        for record in document.findall("crime")
    ]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping(after_commits: int = 0, once_published: bool = False) -> Iterator[None]:
    """Fail a commit after its data is written: before the manifest is published, or after if `once_published`."""
    original_publish = Store._publish
    commit_counter = count()

    def publish_or_fail(store: Store, manifest: dict) -> None:
        should_fail = next(commit_counter) >= after_commits
        if once_published or not should_fail:
            original_publish(store, manifest)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Store, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
