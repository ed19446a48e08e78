"""Time series reports on daily incident counts.

A recorded day has at least one incident citywide. On a recorded day, a borough or category without
incidents counts as zero; all other days are treated as missing data and excluded. Window functions
run over one row per day, so their size does not depend on incident volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    get,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from blotter.functions.dates import iso_weekday
from blotter.functions.numbers import quotient, widen_count
from blotter.operators.aggregates import (
    count_by_day,
    count_by_day_and_borough,
    count_with_zero_fill,
    most_frequent,
)
from blotter.operators.filters import filter_five_boroughs
from blotter.operators.joins import mark_known_offence
from blotter.runtime import materialize
from blotter.sources.tables import Source, scan_descriptions, scan_incidents


def _count_daily_categories(
    incidents: DataFrame, descriptions: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return known offence counts by day, `keys` and category, plus the recorded days, from a single scan."""
    flagged = mark_known_offence(incidents, descriptions)
    counts = materialize(count_by_day(flagged, "known_offence", *keys, "description"))
    return (
        counts.filter("known_offence").drop("known_offence"),
        counts.select("date").distinct(),
    )


def _borough_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Build a per-borough range window between two calendar-day offsets from the current row, inclusive."""
    return (
        Window.partitionBy("borough")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )


def _scaled_variance(n_days: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the population variance multiplied by `n_days` squared, which is always an integer."""
    return sum_of_squares * n_days - widen_count(total) * total


def borough_daily_statistics(
    incidents: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Compute daily count statistics per year, borough and category, over all of the year's recorded days.

    Each group collects at most 366 counts; zero-count days are counted but not stored in the array.
    Returns `year, borough, description, mean, stddev, median, p95, n_zero_days, busiest_day, busiest_n`.
    """
    daily, recorded_days = _count_daily_categories(incidents, descriptions, "borough")
    year = F.year("date").alias("year")
    yearly_stats = daily.groupBy(year, "borough", "description").agg(
        F.sum("n").alias("total"),
        F.sum(widen_count("n") * col("n")).alias("squares"),
        sort_array(collect_list("n")).alias("counts"),
        most_frequent("date").alias("busiest_day"),
        F.max("n").alias("busiest_n"),
    )
    n_days = col("n_days")
    n_zero_days = n_days - size("counts")

    def percentile(percent: int) -> Column:
        nearest_rank = quotient(n_days * percent + 99, 100)
        return coalesce(
            get("counts", (nearest_rank - n_zero_days - 1).cast("int")), lit(0)
        )

    return yearly_stats.join(
        recorded_days.groupBy(year).agg(count("date").alias("n_days")), "year"
    ).select(
        "year",
        "borough",
        "description",
        (col("total") / n_days).alias("mean"),
        (sqrt(_scaled_variance(n_days, col("total"), col("squares"))) / n_days).alias(
            "stddev"
        ),
        percentile(50).alias("median"),
        percentile(95).alias("p95"),
        n_zero_days.alias("n_zero_days"),
        "busiest_day",
        "busiest_n",
    )


def rolling_borough_counts(incidents: DataFrame) -> DataFrame:
    """Compute each borough's trailing 7-day, trailing 28-day, prior 28-day and year-to-date counts.

    Returns `date, borough, n, n_7, n_28, n_prior_28, ytd` for every recorded day.
    """
    daily = count_by_day_and_borough(incidents).withColumn(
        "day_number", unix_date("date")
    )
    return daily.select(
        "date",
        "borough",
        "n",
        F.sum("n").over(_borough_day_window(-6, 0)).alias("n_7"),
        F.sum("n").over(_borough_day_window(-27, 0)).alias("n_28"),
        coalesce(F.sum("n").over(_borough_day_window(-55, -28)), lit(0)).alias(
            "n_prior_28"
        ),
        F.sum("n")
        .over(Window.partitionBy("borough", F.year("date")).orderBy("date"))
        .alias("ytd"),
    )


def weekday_profile(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compute each category's mean count per ISO weekday (Monday = 1) and the ratio to its overall daily mean.

    Returns `description, weekday, n, per_day, ratio`.
    """
    daily, recorded_days = _count_daily_categories(incidents, descriptions)
    weekday = iso_weekday("date").alias("weekday")
    counts = count_with_zero_fill(
        daily.select("description", weekday, "n"), "weekday", range(1, 8), "description"
    )
    category_window = Window.partitionBy("description")
    weekday_mean = col("n") / col("n_days")
    overall_mean = F.sum("n").over(category_window) / F.sum("n_days").over(
        category_window
    )
    return counts.join(
        recorded_days.groupBy(weekday).agg(count("date").alias("n_days")), "weekday"
    ).select(
        "description",
        "weekday",
        "n",
        weekday_mean.alias("per_day"),
        (weekday_mean / overall_mean).alias("ratio"),
    )


def daily_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    min_days: int = 21,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days when a borough's count is more than `z_threshold` standard deviations from its trailing mean.

    A day is evaluated only if at least `min_days` of the preceding `baseline_days` were recorded. The
    comparison uses integer arithmetic. Returns `date, borough, n, mean, stddev, direction`.
    """
    baseline_window = _borough_day_window(-baseline_days, -1)
    daily = count_by_day_and_borough(incidents).withColumn(
        "day_number", unix_date("date")
    )
    with_baseline = daily.withColumns(
        {
            "days": count("n").over(baseline_window),
            "total": F.sum("n").over(baseline_window),
            "squares": F.sum(widen_count("n") * col("n")).over(baseline_window),
        }
    ).filter(col("days") >= min_days)
    n_days, total = col("days"), col("total")
    scaled_deviation = widen_count("n") * n_days - total
    scaled_variance = _scaled_variance(n_days, total, col("squares"))
    return with_baseline.filter(
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    ).select(
        "date",
        "borough",
        "n",
        (total / n_days).alias("mean"),
        (sqrt(scaled_variance) / n_days).alias("stddev"),
        when(scaled_deviation > 0, "high").otherwise("low").alias("direction"),
    )


def busy_day_streaks(
    incidents: DataFrame, descriptions: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days when a category exceeded its daily mean in a borough.

    Returns `borough, description, first_day, last_day, n_days, n`.
    """
    daily, recorded_days = _count_daily_categories(incidents, descriptions, "borough")
    series_window = Window.partitionBy("borough", "description")
    above_mean = (
        filter_five_boroughs(daily)
        .filter(col("description").isNotNull())
        .withColumn("total", F.sum("n").over(series_window))
        .filter(
            widen_count("n") * recorded_days.agg(count("date")).scalar() > col("total")
        )
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the grouping key.
    streaks = above_mean.withColumn(
        "run", date_sub("date", row_number().over(series_window.orderBy("date")))
    )
    return (
        streaks.groupBy("borough", "description", "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("date").cast("int").alias("n_days"),
            F.sum("n").alias("n"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )


def run_borough_daily_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily count statistics per year, borough and category."""
    return borough_daily_statistics(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_rolling_borough_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Report each borough's rolling 7-day, rolling 28-day and year-to-date counts."""
    return rolling_borough_counts(scan_incidents(spark, source))


def run_weekday_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each category's distribution of incidents by day of the week."""
    return weekday_profile(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_daily_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Report days when a borough's count is an outlier relative to the preceding weeks."""
    return daily_spikes(scan_incidents(spark, source))


def run_busy_day_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Report streaks of consecutive above-average days per borough and category."""
    return busy_day_streaks(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )
