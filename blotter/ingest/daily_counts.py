"""Incrementally maintain an aggregate table of incident counts per day and borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.ingest.entries import accepted_entries
from blotter.ingest.xml_import import accepted_records, validate_deliveries
from blotter.operators.aggregates import count_by_day
from blotter.sources.store import Batch, Store, TableWrite
from blotter.sources.tables import Source, scan_deliveries, scan_entries, scan_incidents

DAILY_COUNTS = "daily_counts"


def init_daily_counts(incidents: DataFrame, store: Store) -> None:
    """Create the `daily_counts` table (`date, borough, n_before, n`) if it does not exist.

    `n_before` preserves the initial count as a baseline for measuring growth.
    """
    counts = count_by_day(incidents, "borough").select(
        "date", "borough", col("n").alias("n_before"), "n"
    )
    store.commit(TableWrite(DAILY_COUNTS, counts), batch=Batch(DAILY_COUNTS))


def merge_daily_counts(new_incidents: DataFrame, store: Store, batch: str) -> None:
    """Add a batch of incidents to the stored counts. Merging the same `batch` again is a no-op."""
    new_counts = count_by_day(new_incidents, "borough").withColumn("n_before", lit(0))
    merged = (
        store.read(DAILY_COUNTS)
        .unionByName(new_counts)
        .groupBy("date", "borough")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n").alias("n"))
    )
    store.commit(
        store.replacement(DAILY_COUNTS, merged), batch=Batch(f"{DAILY_COUNTS}/{batch}")
    )


def run_merge_daily_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Initialize the counts from the source's incidents, merge its deliveries and entries, and return the table."""
    store = Store(spark, output)
    init_daily_counts(scan_incidents(spark, source), store)
    merge_daily_counts(
        accepted_records(validate_deliveries(scan_deliveries(spark, source))),
        store,
        "deliveries",
    )
    merge_daily_counts(accepted_entries(scan_entries(spark, source)), store, "entries")
    return store.read(DAILY_COUNTS)
