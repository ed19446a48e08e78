"""The five standard reports. They include archived incidents when the store has an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, month

from blotter.arguments import ALL_MONTHS, Days, Months, validate_positive, list_days
from blotter.domain import DEFAULT_YEAR, GRAND_LARCENY, GRAND_LARCENY_ID_LIMIT
from blotter.operators.aggregates import (
    count_by,
    count_by_borough_category,
    count_by_borough_offence,
    count_by_day,
    count_by_month_borough,
    count_by_specificity,
    partial_count_by_date,
    floor_mean,
    floor_variance,
    with_month_total,
)
from blotter.operators.filters import (
    filter_borough,
    filter_category,
    filter_day,
    filter_id_below,
    filter_month,
    filter_year,
)
from blotter.operators.joins import join_descriptions
from blotter.operators.ordering import (
    busiest_borough,
    extreme_days,
    sort_by_borough,
    sort_by_borough_offence,
    top_offences,
)
from blotter.operators.projections import with_percentage, with_stddev
from blotter.runtime import materialize
from blotter.sources.tables import Source, scan_descriptions, scan_history


def daily_category_counts(
    incidents: DataFrame, descriptions: DataFrame, days: Days
) -> DataFrame:
    """Incidents per borough and category on each of `days`, in borough order.

    Incidents whose offence is not in the catalog are left out.
    Returns `date, borough, description, n`.
    """
    joined = join_descriptions(filter_day(incidents, days), descriptions)
    counts = count_by_borough_category(
        partial_count_by_date(joined, "borough", "description"), "date"
    )
    return sort_by_borough(counts, "date")


def monthly_category_breakdown(
    incidents: DataFrame,
    descriptions: DataFrame,
    months: Months = ALL_MONTHS,
    year: int = DEFAULT_YEAR,
    category: str = GRAND_LARCENY,
) -> DataFrame:
    """Count a category's incidents per borough and offence for each of `months`, sorted by borough and offence id.

    Returns `month, borough, crime_description_id, desc_specificity, n`.
    """
    joined = join_descriptions(
        filter_month(incidents, year, months), filter_category(descriptions, category)
    )
    partial_counts = partial_count_by_date(
        joined, "borough", "crime_description_id", "desc_specificity"
    )
    return sort_by_borough_offence(
        count_by_borough_offence(partial_counts, month("date").alias("month")), "month"
    )


def borough_shares(counts: DataFrame) -> DataFrame:
    """Compute percentage shares from counts per month and borough. Returns `month, borough, n, pct`."""
    return with_percentage(with_month_total(counts)).select(
        "month", "borough", "n", "pct"
    )


def monthly_borough_share(
    incidents: DataFrame,
    year: int = DEFAULT_YEAR,
    id_below: int | None = GRAND_LARCENY_ID_LIMIT,
) -> DataFrame:
    """Compute each borough's integer percentage of a month's incidents with an offence id less than `id_below`.

    The default selects grand larcenies; None selects all incidents. Percentages are rounded
    down, so a month may sum to less than 100. Returns `month, borough, n, pct`.
    """
    filtered = incidents if id_below is None else filter_id_below(incidents, id_below)
    return borough_shares(count_by_month_borough(filtered, year))


def hotspot_report_from_counts(
    counts: DataFrame, descriptions: DataFrame, k: int = 3, by_pair: bool = False
) -> DataFrame:
    """Build the hotspot report from counts per borough and offence id. Reads `counts` more than once."""
    hotspot = busiest_borough(counts)
    offence_counts = join_descriptions(filter_borough(counts, hotspot), descriptions)
    top_k = top_offences(
        count_by_specificity(offence_counts, "borough", by_pair=by_pair), k, "borough"
    )
    return hotspot.withColumnRenamed("n", "borough_total").join(top_k, "borough")


def hotspot_report(
    incidents: DataFrame, descriptions: DataFrame, k: int = 3, by_pair: bool = False
) -> DataFrame:
    """Find the borough with the most incidents, its total and its `k` most frequent offence types.

    The total includes incidents with unknown offences and invalid dates. See `count_by_specificity`
    for `by_pair`. Returns `borough, borough_total, rank, description, desc_specificity, n`.
    """
    validate_positive("k", k)
    counts = materialize(count_by(incidents, "borough", "crime_description_id"))
    return hotspot_report_from_counts(counts, descriptions, k, by_pair)


def daily_count_summary(incidents: DataFrame, year: int | None = None) -> DataFrame:
    """Find the busiest and quietest days and compute integer summary statistics of the daily counts.

    Uses only days with incidents, optionally filtered to `year`. Returns one row, or none if no days match:
    `busiest_day, busiest_n, quietest_day, quietest_n, n_days, mean, variance, stddev`.
    """
    daily = count_by_day(incidents if year is None else filter_year(incidents, year))
    agg_exprs = (
        count("n").alias("n_days"),
        floor_mean().alias("mean"),
        floor_variance().alias("variance"),
    )
    return with_stddev(extreme_days(daily, *agg_exprs))


def run_daily_category_counts(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count incidents by borough and category for each day of a year."""
    return daily_category_counts(
        scan_history(spark, source), scan_descriptions(spark, source), list_days(year)
    )


def run_monthly_category_breakdown(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count each month's grand larcenies by borough and offence."""
    return monthly_category_breakdown(
        scan_history(spark, source), scan_descriptions(spark, source), year=year
    )


def run_monthly_borough_share(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report each borough's share of grand larcenies for each month of a year."""
    return monthly_borough_share(scan_history(spark, source), year)


def run_hotspot_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the borough with the most incidents and its three most frequent offence types."""
    return hotspot_report(scan_history(spark, source), scan_descriptions(spark, source))


def run_daily_count_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report summary statistics of the daily counts, including the busiest and quietest days."""
    return daily_count_summary(scan_history(spark, source))
