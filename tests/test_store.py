"""Tests for store commits and the load, compaction and aggregation jobs."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, raise_error, sequence, when

from blotter.audits import repairs
from blotter.ingest.compaction import compact_incident_store, compact_table
from blotter.ingest.daily_counts import (
    DAILY_COUNTS,
    merge_daily_counts,
    init_daily_counts,
)
from blotter.schemas import CRIME, FACT_COLUMNS, STORED_CRIME, Table
from blotter.sources import layout
from blotter.sources.store import (
    INCIDENTS_TABLE,
    Batch,
    Store,
    TableWrite,
    append_fact,
    upsert_rows,
)
from blotter.sources.tables import FolderSource, scan_incidents
from tests.helpers import assert_rows, make_df, rows, stopping

JANUARY = (date(2012, 1, 15), "BRONX", 1, 2, 3, 4)
MARCH = (date(2012, 3, 1), None, None, None, None, None)


def read_facts(store: Store):
    return store.read(INCIDENTS_TABLE).select(*FACT_COLUMNS)


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit(TableWrite("one", spark.range(2)))
    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException):
        store.commit(
            store.replacement("one", spark.range(5)),
            TableWrite("other", failing_df),
            batch=Batch("both"),
        )
    assert (
        store.read("one").count() == 2
        and not store.has("other")
        and not store.has_applied(Batch("both"))
    )


def test_batch_commit_is_idempotent(spark, store):
    for batch_id in (0, 0, 1, 0):
        Store(spark, store.root).commit(
            TableWrite("numbers", spark.range(1)), batch=Batch("feed", batch_id)
        )
    assert store.read("numbers").count() == 2


def test_reader_keeps_snapshot_and_stale_overwrite_is_rejected(spark, store):
    store.commit(TableWrite("numbers", spark.range(2)))
    snapshot_df = store.read("numbers")
    stale_write = store.replacement("numbers", spark.range(9))
    store.commit(store.replacement("numbers", spark.range(3)))
    with pytest.raises(RuntimeError, match="another job"):
        store.commit(stale_write)
    assert (snapshot_df.count(), store.read("numbers").count()) == (2, 3)


def test_upsert_matches_null_keys(spark, store):
    store.commit(
        TableWrite("counts", make_df(spark, "key STRING, n INT", [(None, 1), ("a", 1)]))
    )
    updates_df = make_df(spark, "key STRING, n INT", [(None, 2), ("b", 2)])
    assert_rows(
        upsert_rows(store, "counts", updates_df, ["key"]),
        [(None, 2), ("a", 1), ("b", 2)],
    )


def test_reads_csv_source(spark, small_city, tmp_path):
    incidents = scan_incidents(spark, small_city)
    incidents.write.csv(str(tmp_path / "crime.csv"), header=True)
    assert_rows(
        scan_incidents(spark, FolderSource(str(tmp_path), "csv", {"header": "true"})),
        rows(incidents),
    )


def test_large_month_partition_is_split_into_balanced_files_sorted_by_date(
    spark, store
):
    # A third of the incidents are duplicates on 10 January; the rest are spread over that month.
    day = when(col("id") % 3 == 0, 9).otherwise(col("id") % 31).cast("int")
    nulls = {name: lit(None) for name in FACT_COLUMNS}
    incidents = spark.range(900_000, numPartitions=64).withColumns(
        nulls | {"date": lit(date(2012, 1, 1)) + day}
    )
    with patch.object(layout, "MAX_ROWS_PER_FILE", 100_000):
        append_fact(incidents, store)
    files = (
        store.read(INCIDENTS_TABLE)
        .groupBy("_metadata.file_name")
        .agg(count("*"), F.min("date"), F.max("date"))
    )
    _, row_counts, min_dates, max_dates = zip(*sorted(rows(files)))
    assert (
        sum(row_counts) == 900_000
        and len(row_counts) == 9
        and max(row_counts) < 110_000
    )
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_dates, min_dates[1:])
    )


def test_append_rejects_incidents_without_valid_date(spark, store):
    with pytest.raises(ValueError, match="1 incidents have no valid date"):
        append_fact(make_df(spark, CRIME, [("1/15/2012",), ("soon",)]), store)
    assert not store.exists()


@pytest.fixture
def fragmented(spark, store):
    """Return a store with five identical incidents in three files for January, and one file for March."""
    for incidents in ([JANUARY, JANUARY, MARCH], [JANUARY], [JANUARY, JANUARY]):
        append_fact(make_df(spark, STORED_CRIME, incidents), store)
    return store


def test_compaction_rewrites_only_fragmented_months_and_recovers_from_interruption(
    fragmented,
):
    original_segments = fragmented.segments(INCIDENTS_TABLE)
    with stopping():
        compact_incident_store(fragmented)
    assert fragmented.segments(INCIDENTS_TABLE) == original_segments
    assert_rows(
        compact_incident_store(fragmented),
        [(date(2012, 1, 1), 3, 1), (date(2012, 3, 1), 1, 1)],
    )
    assert_rows(read_facts(fragmented), [JANUARY] * 5 + [MARCH])
    [unchanged_segment] = set(original_segments) & set(
        fragmented.segments(INCIDENTS_TABLE)
    )
    assert unchanged_segment.endswith("2012-03-01")
    unused_paths = [
        path.split(f"/{INCIDENTS_TABLE}/")[-1] for path in fragmented.unused_paths()
    ]
    assert [Path(path).stem for path in unused_paths[:3]] == [
        "0000000001",
        "0000000002",
        "0000000003",
    ]
    assert len(unused_paths[3:]) == 4 and set(unused_paths) > set(original_segments) - {
        unchanged_segment
    }
    assert not set(unused_paths) & set(fragmented.segments(INCIDENTS_TABLE))


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    stage = Store._stage
    monkeypatch.setattr(
        Store,
        "_stage",
        lambda store, write: stage(store, TableWrite(write.table, write.rows.limit(4))),
    )
    with pytest.raises(RuntimeError, match="number of incidents"):
        compact_incident_store(fragmented)
    assert_rows(read_facts(fragmented), [JANUARY] * 5 + [MARCH])


def test_compaction_skips_large_file_in_month_partition(spark, store):
    copies = make_df(spark, STORED_CRIME, [JANUARY]).withColumn(
        "copy", explode(sequence(lit(1), lit(100_000)))
    )
    append_fact(copies, store)
    large = store.segments(INCIDENTS_TABLE)
    for _ in range(2):
        append_fact(make_df(spark, STORED_CRIME, [JANUARY]), store)
    assert rows(compact_incident_store(store)) == [(date(2012, 1, 1), 3, 2)]
    compacted = store.segments(INCIDENTS_TABLE)
    compact_incident_store(store)
    assert (
        set(large) < set(compacted) == set(store.segments(INCIDENTS_TABLE))
        and read_facts(store).count() == 100_002
    )


def test_compact_table_rewrites_entire_table(spark, store):
    for _ in range(3):
        store.commit(TableWrite("numbers", spark.range(4)))
    compact_table(store, "numbers")
    assert len(store.read("numbers").inputFiles()) == 1
    assert_rows(store.read("numbers"), [(number,) for number in range(4)] * 3)


def test_merge_daily_counts_is_idempotent_per_batch(spark, store):
    init_daily_counts(make_df(spark, STORED_CRIME, [MARCH]), store)
    for batch in ("monday", "tuesday", "monday"):
        merge_daily_counts(make_df(spark, STORED_CRIME, [MARCH, JANUARY]), store, batch)
    assert_rows(store.read(DAILY_COUNTS), [(*MARCH[:2], 1, 3), (*JANUARY[:2], 0, 2)])


def test_repair_preserves_all_rows(spark, store):
    raw_values = [
        ("2012-1-5", " staten  iland"),
        ("1/5/2012", "UNKNOWN"),
        ("soon", "BROX"),
        (None, None),
    ] * 2
    repairs.repair_dates_and_boroughs(
        make_df(spark, CRIME, [(*pair, 1, 2, 3, 4) for pair in raw_values]), store
    )
    repaired = [
        ("01/05/2012", "STATEN ISLAND"),
        ("1/5/2012", "UNKNOWN"),
        ("soon", "BRONX"),
        (None, None),
    ] * 2
    assert_rows(
        store.read(repairs.REPAIRED_INCIDENTS),
        [(*pair, 1, 2, 3, 4) for pair in repaired],
    )


def test_repairs_boroughs_when_dates_are_already_typed(spark, store):
    incidents = make_df(
        spark, STORED_CRIME, [(JANUARY[0], "Bronx", *JANUARY[2:]), MARCH]
    )
    assert rows(repairs.repair_dates_and_boroughs(incidents, store)) == [
        ("borough", "Bronx", "BRONX", 1)
    ]
    assert_rows(
        store.read(repairs.REPAIRED_INCIDENTS).select(*FACT_COLUMNS), [JANUARY, MARCH]
    )
