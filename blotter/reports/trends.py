"""Month-over-month and year-over-year trend reports.

The window functions run over aggregated counts, so their input size depends on the calendar and the
catalog rather than on the number of incidents.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    rank,
    stack,
    try_divide,
    when,
    year,
)

from blotter.domain import BOROUGHS
from blotter.functions.numbers import sum_if, widen_count
from blotter.operators.aggregates import (
    count_by,
    count_by_day,
    count_by_month,
    count_with_zero_fill,
)
from blotter.operators.filters import filter_five_boroughs
from blotter.operators.joins import join_categories, join_descriptions
from blotter.operators.ordering import top_rows
from blotter.runtime import materialize
from blotter.sources.tables import Source, scan_descriptions, scan_incidents


def monthly_borough_ranking(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Rank the five boroughs by incident count within each category and month. Ties share a rank.

    `rank_change` is positive for a borough that moved towards rank 1, and null if the category had no
    incidents in the previous month. Returns `description, month_start, borough, n, rank, rank_change`.
    """
    monthly = count_by_month(
        join_categories(filter_five_boroughs(incidents), descriptions),
        "description",
        "borough",
    )
    ranked = count_with_zero_fill(
        monthly, "borough", BOROUGHS, "description", "month_start"
    ).withColumn(
        "rank",
        rank().over(
            Window.partitionBy("description", "month_start").orderBy(desc("n"))
        ),
    )
    window = Window.partitionBy("description", "borough").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return ranked.withColumn(
        "rank_change", when(is_consecutive, lag("rank").over(window) - col("rank"))
    )


def year_over_year_change(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compare monthly and year-to-date counts with the prior year for each borough and category.

    Months with no incidents are excluded.
    Returns `month_start, borough, description, n, n_prior, ytd, ytd_prior, ytd_change_pct`.
    """
    monthly = count_by_month(
        join_descriptions(incidents, descriptions), "borough", "description"
    )
    # Explode each count into two rows: one for its own month, and one as the prior-year count 12 months later.
    with_prior_year = (
        monthly.withColumn("months_on", explode(lit([0, 12])))
        .groupBy(
            add_months("month_start", col("months_on")).alias("month_start"),
            "borough",
            "description",
        )
        .agg(
            sum_if(col("months_on") == 0).alias("n"),
            sum_if(col("months_on") == 12).alias("n_prior"),
        )
    )
    ytd_window = Window.partitionBy(
        year("month_start"), "borough", "description"
    ).orderBy("month_start")
    return (
        with_prior_year.withColumns(
            {
                "ytd": F.sum("n").over(ytd_window),
                "ytd_prior": F.sum("n_prior").over(ytd_window),
                "month_total": F.sum("n").over(Window.partitionBy("month_start")),
            }
        )
        .filter(col("month_total") > 0)
        .drop("month_total")
        .withColumn(
            "ytd_change_pct",
            try_divide(100.0 * (col("ytd") - col("ytd_prior")), col("ytd_prior")),
        )
    )


def category_level_shift(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Detect the change point in each category's share of all incidents.

    The change point is the day on which the category's cumulative count deviates most from the count
    expected under a constant share (CUSUM). The difference is monotonic between days on which the
    category has incidents, so only the splits just before and just after those days are evaluated.
    Returns `description, shift_day, share_before, share_after`.
    """
    daily = materialize(
        count_by_day(join_categories(incidents, descriptions), "description")
    )
    date_window = Window.orderBy("date")
    city_counts = count_by(daily, "date").select(
        "date",
        lead("date").over(date_window).alias("next_day"),
        col("n").alias("city_n"),
        F.sum("n").over(date_window).alias("city_through"),
        F.sum("n").over(Window.partitionBy()).alias("city_total"),
    )
    window = Window.partitionBy("description")
    counts = daily.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("date")),
            "total": F.sum("n").over(window),
        }
    )
    split_points = counts.join(city_counts, "date").select(
        "description",
        "total",
        "city_total",
        stack(
            lit(2),
            *(
                col("date"),
                col("through") - col("n"),
                col("city_through") - col("city_n"),
            ),
            *(col("next_day"), col("through"), col("city_through")),
        ).alias("shift_day", "before", "city_before"),
    )
    candidates = split_points.filter(
        col("shift_day").isNotNull() & (col("city_before") > 0)
    )
    deviation = F.abs(
        widen_count("before") * col("city_total")
        - widen_count("city_before") * col("total")
    )
    return top_rows(
        candidates, 1, [deviation.desc(), "shift_day"], "description"
    ).select(
        "description",
        "shift_day",
        (col("before") / col("city_before")).alias("share_before"),
        (
            (col("total") - col("before")) / (col("city_total") - col("city_before"))
        ).alias("share_after"),
    )


def run_monthly_borough_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Report month-over-month changes in borough rank for each category."""
    return monthly_borough_ranking(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_year_over_year_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly and year-to-date counts with the same period in the prior year."""
    return year_over_year_change(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_category_level_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Find the date of each category's largest level shift, which may reflect a change in recording or policing."""
    return category_level_shift(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )
