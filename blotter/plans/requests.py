"""Batch processing of the report request log."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    when,
    zeroifnull,
)

from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import format_file_name
from blotter.operators.requests import Choice, check_requests
from blotter.plans.batch import DOCUMENTS, EXPORT, Scope, publish
from blotter.sources.store import Store
from blotter.sources.tables import Source, scan_catalogs, scan_history, scan_requests

OUTCOMES = "request_outcomes"

# Maps each report choice to the job that produces it and the column that the request's argument filters on.
_ANSWERS = {
    Choice.EXPORT_DAY: (EXPORT, "date"),
    Choice.DAY_COUNTS: ("daily_category_counts", "date"),
    Choice.MONTH_BREAKDOWN: ("monthly_category_breakdown", "month"),
    Choice.MONTHLY_SHARES: ("monthly_borough_share", None),
    Choice.HOTSPOT: ("hotspot_report", None),
    Choice.DAILY_SUMMARY: ("daily_count_summary", None),
}


def _get_requested_jobs(valid_requests: DataFrame, year: int) -> dict[str, Scope]:
    """Return the jobs to run, each scoped to the requested days or months."""
    requested = (
        valid_requests.groupBy("job")
        .agg(collect_set("date"), collect_set("month"))
        .collect()
    )
    return {
        _ANSWERS[choice][0]: Scope(year, days, months)
        for choice, days, months in requested
    }


def _answer_sizes(choice: Choice, result: DataFrame) -> DataFrame:
    """Return the result size per argument as `job, selects, n_rows`; `selects` is empty if the job takes none."""
    job, column = _ANSWERS[choice]
    size = F.sum("n_incidents") if job == EXPORT else count("*")
    filter_key = col(column).cast("string") if column else lit("")
    return (
        result.groupBy(filter_key.alias("selects"))
        .agg(size.alias("n_rows"))
        .withColumn("job", lit(choice.value))
    )


def _answer_location() -> Column:
    document_path = concat(lit(f"{DOCUMENTS}/file_name="), format_file_name("date"))
    locations = {
        choice: document_path if job == EXPORT else lit(job)
        for choice, (job, _) in _ANSWERS.items()
    }
    return coalesce(
        *(
            when(col("job") == choice.value, location)
            for choice, location in locations.items()
        )
    )


def answer_report_requests(
    requests: DataFrame,
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Generate each requested report once and write the `request_outcomes` table.

    `answer` is the location of a request's result: either a daily document's directory within the store, or
    the name of a table to filter by `date` or `month`. Invalid requests get a status but no result.
    Returns the outcomes: `request_id, job, status, n_rows, answer, date, month`.
    """
    filter_key = coalesce(
        col("date").cast("string"), col("month").cast("string"), lit("")
    )
    parsed = check_requests(requests, year).withColumn("selects", filter_key)
    is_valid = col("status") == "done"
    results = publish(
        _get_requested_jobs(parsed.filter(is_valid), year),
        incidents,
        descriptions,
        jurisdictions,
        store,
    )
    result_sizes = reduce(
        DataFrame.unionByName,
        (
            _answer_sizes(choice, results[job])
            for choice, (job, _) in _ANSWERS.items()
            if job in results
        ),
        parsed.select("job", "selects", lit(0).cast("bigint").alias("n_rows")).limit(0),
    )
    # Safe to broadcast: a year has at most 747 distinct results, regardless of the number of requests.
    outcomes = parsed.join(broadcast(result_sizes), ["job", "selects"], "left").select(
        "request_id",
        "job",
        "status",
        when(is_valid, zeroifnull("n_rows")).alias("n_rows"),
        when(is_valid, _answer_location()).alias("answer"),
        "date",
        "month",
    )
    store.commit(store.replacement(OUTCOMES, outcomes))
    return store.read(OUTCOMES)


def run_answer_report_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process the full report request log and return the outcome of each request."""
    requests = scan_requests(spark, source)
    incidents = scan_history(spark, source)
    outcomes = answer_report_requests(
        requests, incidents, *scan_catalogs(spark, source), Store(spark, output)
    )
    return outcomes.select("request_id", "job", "status", "n_rows")
