"""Audits of late-arriving incidents and the reports they make stale."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import month_start
from blotter.functions.numbers import as_weight, sum_if
from blotter.ingest.entries import accepted_entries
from blotter.ingest.xml_import import accepted_records, validate_deliveries
from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_year
from blotter.operators.requests import check_requests
from blotter.runtime import materialize
from blotter.sources.tables import Source, scan_deliveries, scan_entries, scan_requests


def incident_arrivals(
    deliveries: DataFrame, entries: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Union the accepted incidents of both feeds as `feed` ('file' or 'entry'), `date, arrived_at`."""
    file_arrivals = accepted_records(validate_deliveries(deliveries, year)).select(
        lit("file"), "date", "received_at"
    )
    entry_arrivals = accepted_entries(entries).select(
        lit("entry"), "date", "entered_at"
    )
    return file_arrivals.union(entry_arrivals).toDF("feed", "date", "arrived_at")


def reporting_delay(arrivals: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarise arrival delays in days by feed and month, to show when a month can be considered complete.

    The percentiles are exact and are computed from a histogram of whole days.
    Returns `feed, month_start, n, n_early, n_late, median_days, p90_days, max_days`.
    """
    delay = datediff(col("arrived_at").cast("date"), "date")
    histogram = count_by(
        arrivals, "feed", month_start("date").alias("month_start"), delay.alias("days")
    )
    window = Window.partitionBy("feed", "month_start")
    days = col("days")

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("at_most") >= percent * col("total"), days))

    return (
        histogram.withColumns(
            {
                "at_most": F.sum("n").over(window.orderBy(days)),
                "total": F.sum("n").over(window),
            }
        )
        .groupBy("feed", "month_start")
        .agg(
            F.sum("n").alias("n"),
            sum_if(days < 0).alias("n_early"),
            sum_if(days > late_after_days).alias("n_late"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(days).alias("max_days"),
        )
    )


def outdated_day_reports(
    requests: DataFrame, arrivals: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """For each daily report request, count that day's incidents that arrived by the request time and after it.

    Requests and arrivals are combined into one timeline per day. It is aggregated within each hour and then
    across hours to mitigate skew, so a day with most of the traffic is still spread over many tasks.
    Returns `request_id, date, n_known, n_later, outdated_at`.
    """
    day_requests = check_requests(requests, year).filter(col("date").isNotNull())
    day_requests = day_requests.select(
        "request_id", "date", col("requested_at").alias("at")
    )
    events = filter_year(arrivals, year).select(
        "date", col("arrived_at").alias("at"), as_weight(lit(1))
    )
    hour = unix_date(col("at").cast("date")) * 24 + F.hour("at")
    timeline = materialize(
        count_by(
            events.union(day_requests.select("date", "at", lit(0))), "date", "at"
        ).withColumns({"hour": hour, "arrival": when(col("n") > 0, col("at"))})
    )
    # Order by time descending so that all later rows form an expanding window frame.
    later_hours = (
        Window.partitionBy("date")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_in_hour = (
        Window.partitionBy("date", "hour")
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_stats = (
        timeline.groupBy("date", "hour")
        .agg(F.sum("n").alias("n"), F.min("arrival").alias("arrival"))
        .select(
            "date",
            "hour",
            F.sum("n").over(Window.partitionBy("date")).alias("total"),
            F.sum("n").over(later_hours).alias("n_after_hour"),
            F.min("arrival").over(later_hours).alias("first_after_hour"),
        )
    )
    timestamp_stats = timeline.join(hourly_stats, ["date", "hour"]).withColumns(
        {
            "n_in_hour": F.sum("n").over(later_in_hour),
            "first_in_hour": F.min("arrival").over(later_in_hour),
        }
    )
    n_later = zeroifnull("n_in_hour") + zeroifnull("n_after_hour")
    return day_requests.join(timestamp_stats, ["date", "at"]).select(
        "request_id",
        "date",
        (col("total") - n_later).alias("n_known"),
        n_later.alias("n_later"),
        coalesce("first_in_hour", "first_after_hour").alias("outdated_at"),
    )


def run_reporting_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each feed's reporting delay, to show when a month is complete."""
    return reporting_delay(
        incident_arrivals(scan_deliveries(spark, source), scan_entries(spark, source))
    )


def run_outdated_day_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the requested daily reports made stale by late-arriving incidents."""
    arrivals = incident_arrivals(
        scan_deliveries(spark, source), scan_entries(spark, source)
    )
    return outdated_day_reports(scan_requests(spark, source), arrivals)
