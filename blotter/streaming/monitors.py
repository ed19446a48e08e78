"""Streaming monitors for incident volume spikes and entry rejection rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from blotter.arguments import validate_positive
from blotter.domain import DEFAULT_YEAR
from blotter.ingest.entries import validate_entries
from blotter.operators.aggregates import count_by, count_by_day, daily_variance
from blotter.operators.filters import filter_five_boroughs, filter_year
from blotter.operators.projections import with_parsed_date, with_stddev
from blotter.schemas import CRIME, ENTRIES
from blotter.sources.store import Batch, Store, TableWrite, upsert_rows
from blotter.sources.tables import FolderSource, scan_incidents
from blotter.streaming.sink import write_counts_to_store

VOLUME_THRESHOLDS = "volume_thresholds"
VOLUME_ALERTS = "volume_alerts"
DAYS_OVER_THRESHOLD = "days_over_threshold"
ENTRY_REJECT_RATES = "entry_reject_rates"


def volume_thresholds(history: DataFrame, year: int) -> DataFrame:
    """Compute each borough's `threshold`: its integer mean daily count in `year` plus two standard deviations."""
    daily_counts = count_by_day(
        filter_five_boroughs(filter_year(history, year)), "borough"
    )
    statistics = with_stddev(daily_variance(daily_counts, "borough"))
    return statistics.select(
        "borough", (col("mean") + 2 * col("stddev")).alias("threshold")
    )


def stream_volume_alerts(
    incidents: DataFrame,
    history: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """From `year` onward, alert when a borough's daily count exceeds the threshold computed for `year - 1`.

    Thresholds are computed from `history` on the first run and then stay fixed. One row is appended to
    `volume_alerts` in the micro-batch where a day first exceeds its threshold; `days_over_threshold` tracks those
    days' latest counts. Both have `date, borough, threshold, n`, and alerts also have `batch`.
    """
    keys = ["date", "borough"]
    store.commit(
        TableWrite(VOLUME_THRESHOLDS, volume_thresholds(history, year - 1)),
        batch=Batch(VOLUME_THRESHOLDS),
    )
    monitored_incidents = with_parsed_date(filter_five_boroughs(incidents)).filter(
        col("date") >= date(year, 1, 1)
    )

    def build_writes(updated_counts: DataFrame, batch: Batch) -> list[TableWrite]:
        with_thresholds = updated_counts.join(store.read(VOLUME_THRESHOLDS), "borough")
        over_threshold = with_thresholds.filter(col("n") > col("threshold")).select(
            *keys, "threshold", "n"
        )
        new_alerts = over_threshold.join(
            store.read_or_empty(VOLUME_ALERTS, over_threshold), keys, "left_anti"
        )
        return [
            TableWrite(
                VOLUME_ALERTS,
                new_alerts.withColumn("batch", lit(batch.number).cast("bigint")).hint(
                    "rebalance"
                ),
            ),
            store.replacement(
                DAYS_OVER_THRESHOLD,
                upsert_rows(store, DAYS_OVER_THRESHOLD, over_threshold, keys),
            ),
        ]

    return write_counts_to_store(
        count_by(monitored_incidents, *keys),
        store,
        VOLUME_ALERTS,
        build_writes,
        "update",
        interval,
    )


def stream_entry_reject_rates(
    entries: DataFrame, store: Store, days: int = 7, interval: str | None = None
) -> StreamingQuery:
    """Track the entry rejection rate over sliding windows of `days` days, starting at each midnight.

    Maintains `entry_reject_rates`: `window_start, n, n_date, n_borough, n_id, reject_rate`.
    """
    window = F.window("entered_at", f"{validate_positive('days', days)} days", "1 day")
    rates = (
        validate_entries(entries)
        .groupBy(window)
        .agg(
            count("*").alias("n"),
            *(
                count_if(col("reason") == reason).alias(f"n_{reason}")
                for reason in ("date", "borough", "id")
            ),
            (count("reason") / count("*")).alias("reject_rate"),
        )
        .withColumn("window", col("window.start").cast("date"))
        .withColumnRenamed("window", "window_start")
    )

    def build_writes(updated_rates: DataFrame, _: Batch) -> list[TableWrite]:
        return [
            store.replacement(
                ENTRY_REJECT_RATES,
                upsert_rows(store, ENTRY_REJECT_RATES, updated_rates, ["window_start"]),
            )
        ]

    return write_counts_to_store(
        rates, store, ENTRY_REJECT_RATES, build_writes, "update", interval
    )


def run_stream_volume_alerts(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Raise volume alerts for new incidents, and return all days over their threshold."""
    store = Store(spark, output)
    stream_volume_alerts(
        FolderSource(input_dir).stream(spark, CRIME),
        scan_incidents(spark, input_dir),
        store,
    ).awaitTermination()
    return store.read(DAYS_OVER_THRESHOLD)


def run_stream_entry_reject_rates(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Update the weekly rejection rates with new entries."""
    store = Store(spark, output)
    stream_entry_reject_rates(
        FolderSource(input_dir).stream(spark, ENTRIES), store
    ).awaitTermination()
    return store.read(ENTRY_REJECT_RATES)
