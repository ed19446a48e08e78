"""Streaming reports that are updated as incidents arrive.

The streaming state holds running counts, so its size scales with the number of dates and catalog entries rather
than the number of incidents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, month
from pyspark.sql.streaming import StreamingQuery

from blotter.domain import DEFAULT_YEAR
from blotter.ingest.entries import accepted_entries
from blotter.ingest.xml_import import accepted_records, validate_deliveries
from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_id_below, filter_year
from blotter.operators.joins import join_descriptions, resolve_description_id
from blotter.operators.projections import with_parsed_date
from blotter.reports.standard import borough_shares, hotspot_report_from_counts
from blotter.schemas import CRIME, DELIVERIES, ENTRIES
from blotter.sources.store import Batch, Store, TableWrite, upsert_rows
from blotter.sources.tables import FolderSource, scan_descriptions
from blotter.streaming.sink import write_counts_to_store

LIVE_CATEGORY_COUNTS = "live_daily_category_counts"
LIVE_BOROUGH_SHARE = "live_monthly_borough_share"
LIVE_HOTSPOT = "live_hotspot_report"


def stream_daily_category_counts(
    deliveries: DataFrame,
    entries: DataFrame,
    descriptions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate both feeds into `live_daily_category_counts`, upserting the counts that each micro-batch changes.

    The table has `date, borough, description, n_imported, n_typed, n`.
    """
    keys = ["date", "borough", "description"]
    columns = ["date", "borough", "crime_description_id"]
    imported = resolve_description_id(
        accepted_records(validate_deliveries(deliveries, year)), descriptions
    )
    incidents = imported.select(*columns, lit(False).alias("typed"))
    incidents = incidents.union(accepted_entries(entries).select(*columns, lit(True)))
    is_manual = col("typed")
    counts = (
        join_descriptions(incidents, descriptions)
        .groupBy(*keys)
        .agg(
            count_if(~is_manual).alias("n_imported"),
            count_if(is_manual).alias("n_typed"),
            count("*").alias("n"),
        )
    )

    def build_writes(updated_counts: DataFrame, _: Batch) -> list[TableWrite]:
        return [
            store.replacement(
                LIVE_CATEGORY_COUNTS,
                upsert_rows(store, LIVE_CATEGORY_COUNTS, updated_counts, keys),
            )
        ]

    return write_counts_to_store(
        counts, store, LIVE_CATEGORY_COUNTS, build_writes, "update", interval
    )


def stream_monthly_borough_share(
    incidents: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep `live_monthly_borough_share` in sync with the batch report. A late incident restates its whole month."""
    larcenies = with_parsed_date(filter_year(filter_id_below(incidents), year))
    counts = count_by(larcenies, month("date").alias("month"), "borough")

    def build_writes(all_counts: DataFrame, _: Batch) -> list[TableWrite]:
        return [store.replacement(LIVE_BOROUGH_SHARE, borough_shares(all_counts))]

    return write_counts_to_store(
        counts, store, LIVE_BOROUGH_SHARE, build_writes, "complete", interval
    )


def stream_hotspot_report(
    incidents: DataFrame,
    descriptions: DataFrame,
    store: Store,
    k: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep `live_hotspot_report` in sync with the batch report. All boroughs are counted, as the top one can change."""

    def build_writes(all_counts: DataFrame, _: Batch) -> list[TableWrite]:
        return [
            store.replacement(
                LIVE_HOTSPOT, hotspot_report_from_counts(all_counts, descriptions, k)
            )
        ]

    counts = count_by(incidents, "borough", "crime_description_id")
    return write_counts_to_store(
        counts, store, LIVE_HOTSPOT, build_writes, "complete", interval
    )


def run_stream_daily_category_counts(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily category counts with new data from both feeds."""
    store = Store(spark, output)
    feeds = [
        FolderSource(input_dir).stream(spark, table) for table in (DELIVERIES, ENTRIES)
    ]
    stream_daily_category_counts(
        *feeds, scan_descriptions(spark, input_dir), store
    ).awaitTermination()
    return store.read(LIVE_CATEGORY_COUNTS)


def run_stream_monthly_borough_share(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly borough shares with new incidents."""
    store = Store(spark, output)
    stream_monthly_borough_share(
        FolderSource(input_dir).stream(spark, CRIME), store
    ).awaitTermination()
    return store.read(LIVE_BOROUGH_SHARE)


def run_stream_hotspot_report(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Update the hotspot report with new incidents."""
    store = Store(spark, output)
    incidents = FolderSource(input_dir).stream(spark, CRIME)
    stream_hotspot_report(
        incidents, scan_descriptions(spark, input_dir), store
    ).awaitTermination()
    return store.read(LIVE_HOTSPOT)
