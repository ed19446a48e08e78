"""Compact the small files created by repeated appends to a store."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from blotter.arguments import validate_days
from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import midnight
from blotter.ingest.entries import accepted_entries
from blotter.operators.aggregates import count_by, count_by_partitioned
from blotter.operators.filters import filter_dated
from blotter.runtime import materialize, run_concurrently, get_in_memory_partition_count
from blotter.schemas import FACT_COLUMNS
from blotter.sources.layout import deal_by_date, get_target_file_count, is_small_file
from blotter.sources.store import INCIDENTS_TABLE, Batch, Store, TableWrite, append_fact
from blotter.sources.tables import Source, scan_entries, scan_incidents


def _count_rows_and_files(incidents: DataFrame, *keys: str) -> DataFrame:
    """Count stored incidents (`n`) and `files` by `keys`, without reading any data columns."""
    is_first_row_in_file = col("_metadata.row_index") == 0
    return incidents.groupBy(*keys).agg(
        count("*").alias("n"), count_if(is_first_row_in_file).alias("files")
    )


def _find_compaction_candidates(
    spark: SparkSession, segments: list[Row], total_rows: int
) -> dict[date, list[Row]]:
    """Return the small-file segments of each month where compacting them would reduce the file count."""
    small_by_month = defaultdict(list)
    for segment in segments:
        if is_small_file(spark, segment.n / segment.files, total_rows):
            small_by_month[segment.month_start].append(segment)
    return {
        month: stats
        for month, stats in small_by_month.items()
        if sum(row.files for row in stats)
        > get_target_file_count(spark, sum(row.n for row in stats), total_rows)
    }


def compact_incident_store(store: Store) -> DataFrame:
    """Compact the small files of each fragmented month. Larger files are untouched and duplicates are preserved.

    The new files replace the old ones in one commit, after their row counts have been verified.
    Returns one row per month: `month_start, files_before, files_after`.
    """
    before = materialize(
        _count_rows_and_files(
            store.read_segmented(INCIDENTS_TABLE), "month_start", "segment"
        )
    )
    segments = before.collect()
    total_rows = sum(segment.n for segment in segments)
    candidates = _find_compaction_candidates(store.spark, segments, total_rows)

    def verify_row_counts(rewritten: DataFrame) -> None:
        expected = {
            month: sum(row.n for row in stats) for month, stats in candidates.items()
        }
        if dict(count_by(rewritten, "month_start").collect()) != expected:
            raise RuntimeError(
                "compaction changed the number of incidents; the store is left as it was"
            )

    if old_segments := [row.segment for stats in candidates.values() for row in stats]:
        compacted = deal_by_date(store.read(INCIDENTS_TABLE, old_segments), total_rows)
        store.commit(
            TableWrite(INCIDENTS_TABLE, compacted, replaces=old_segments),
            verify=verify_row_counts,
        )
    after = _count_rows_and_files(store.read(INCIDENTS_TABLE), "month_start").select(
        "month_start", col("files").alias("files_after")
    )
    return (
        before.groupBy("month_start")
        .agg(F.sum("files").alias("files_before"))
        .join(after, "month_start")
    )


def compact_table(store: Store, table: str) -> None:
    """Compact a table that is not partitioned by month, such as a quarantine table that a stream appends to."""
    segments = store.segments(table)
    if len(segments) > 1:
        store.commit(
            TableWrite(
                table, store.read(table, segments).hint("rebalance"), replaces=segments
            )
        )


def run_compact_incident_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff_dates: Sequence[date] = (
        date(DEFAULT_YEAR, 1, 1),
        date(DEFAULT_YEAR + 1, 1, 1),
    ),
) -> DataFrame:
    """Load the source's incidents, append its entries in one batch per period, and compact the result.

    A period ends at each of `cutoff_dates`. Returns `month_start, n, n_distinct, files_before, files_after`.
    """
    store = Store(spark, output)
    entries = accepted_entries(scan_entries(spark, source))
    entered_at = col("entered_at")
    cutoffs = [midnight(day) for day in validate_days(cutoff_dates)]
    inner_ranges = [
        (entered_at >= start) & (entered_at < end)
        for start, end in zip(cutoffs, cutoffs[1:])
    ]
    entry_batches = [
        entries.filter(in_period)
        for in_period in (
            entered_at < cutoffs[0],
            *inner_ranges,
            entered_at >= cutoffs[-1],
        )
    ]
    batches = enumerate([filter_dated(scan_incidents(spark, source)), *entry_batches])
    run_concurrently(
        spark,
        [
            partial(append_fact, df, store, Batch(f"period-{index}"))
            for index, df in batches
        ],
    )

    file_counts = compact_incident_store(store)
    stored = store.read(INCIDENTS_TABLE)
    row_counts = (
        count_by_partitioned(
            stored,
            get_in_memory_partition_count(stored),
            ["month_start", *FACT_COLUMNS],
        )
        .groupBy("month_start")
        .agg(F.sum("n").alias("n"), count("*").alias("n_distinct"))
    )
    return row_counts.join(file_counts, "month_start")
