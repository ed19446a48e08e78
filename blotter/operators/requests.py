"""Parsing and validation of users' report requests."""

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from blotter.arguments import validate_year
from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import parse_month_day
from blotter.operators.projections import with_month_key


class Choice(IntEnum):
    """Request types and their numeric codes."""

    IMPORT = 1
    EXPORT_DAY = 2
    ENTER = 3
    DAY_COUNTS = 4
    MONTH_BREAKDOWN = 5
    MONTHLY_SHARES = 6
    HOTSPOT = 7
    DAILY_SUMMARY = 8
    QUIT = 9


def check_requests(requests: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add each request's `job`, the `date` or `month` parsed from its argument, and its `status`.

    Only the first character of `choice` is parsed. The status is 'bad_choice', 'skipped' for non-report
    jobs, 'bad_argument', or 'done' for valid report requests.
    """
    job, month_key = col("job"), col("month_key")
    needs_date = job.isin(Choice.EXPORT_DAY.value, Choice.DAY_COUNTS.value)
    needs_month = job == Choice.MONTH_BREAKDOWN.value
    status = (
        when(job.isNull(), "bad_choice")
        .when(
            job.isin(Choice.IMPORT.value, Choice.ENTER.value, Choice.QUIT.value),
            "skipped",
        )
        .when(
            (needs_date & col("date").isNull()) | (needs_month & col("month").isNull()),
            "bad_argument",
        )
        .otherwise("done")
    )
    choice_code = F.ascii("choice") - ord("0")
    return (
        with_month_key(requests, "argument")
        .withColumn(
            "job",
            when(
                choice_code.between(min(Choice).value, max(Choice).value), choice_code
            ),
        )
        .withColumn(
            "date",
            when(needs_date, parse_month_day(col("argument"), validate_year(year))),
        )
        .withColumn(
            "month",
            when(
                needs_month & month_key.rlike(r"\A(0[1-9]|1[0-2])\z"),
                month_key.try_cast("int"),
            ),
        )
        .withColumn("status", status)
        .drop("month_key")
    )
