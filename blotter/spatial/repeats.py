"""Detect repeat locations, near repeats and incident series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    inline,
    lag,
    lit,
    size,
    struct,
    when,
)

from blotter.functions.numbers import sum_if
from blotter.operators.aggregates import count_by_partitioned, most_frequent
from blotter.operators.chains import find_chains
from blotter.operators.filters import filter_dated, filter_located
from blotter.operators.joins import join_categories, join_descriptions
from blotter.operators.proximity import Neighbourhood
from blotter.runtime import materialize, get_in_memory_partition_count
from blotter.sources.tables import Source, scan_descriptions, scan_incidents

_ADDRESS_COLUMNS = ["coord_x", "coord_y"]
_OFFENCE_COLUMN = "crime_description_id"


def repeat_locations(
    incidents: DataFrame, min_days: int = 3, quick_return_days: int = 30
) -> DataFrame:
    """Find addresses with incidents on at least `min_days` distinct days.

    A quick return is an incident day within `quick_return_days` of the previous one at the same address.
    Returns `coord_x, coord_y, n, n_days, first_day, last_day, n_quick_returns, top_offence_id`.
    """
    # Pre-aggregate each address to one row per day and one per offence, regardless of its incident count.
    by_day = struct("date", lit(None).alias(_OFFENCE_COLUMN))
    by_offence = struct(lit(None).alias("date"), _OFFENCE_COLUMN)
    valid_incidents = filter_dated(filter_located(incidents))
    counts = count_by_partitioned(
        valid_incidents,
        get_in_memory_partition_count(incidents),
        _ADDRESS_COLUMNS,
        inline(array(by_day, by_offence)),
    )
    previous_day = lag("date").over(
        Window.partitionBy(*_ADDRESS_COLUMNS).orderBy("date")
    )
    return (
        counts.withColumn("gap", datediff("date", previous_day))
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(
            sum_if(col("date").isNotNull()).alias("n"),
            count("date").alias("n_days"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count_if(col("gap") <= quick_return_days).alias("n_quick_returns"),
            most_frequent(_OFFENCE_COLUMN).alias("top_offence_id"),
        )
        .filter(col("n_days") >= min_days)
    )


def near_repeat_rates(
    incidents: DataFrame,
    descriptions: DataFrame,
    radius: int = 200,
    max_gap_days: int = 7,
) -> DataFrame:
    """Compute each category's share of incidents that follow another within `radius` feet and 1 to `max_gap_days` days.

    Returns `description, n, n_near, rate`.
    """
    neighbourhood = Neighbourhood("description", radius, max_gap_days)
    patches = materialize(
        neighbourhood.patches(
            filter_dated(join_categories(filter_located(incidents), descriptions))
        )
    )
    same_cell_counts = patches.select(
        "description", "n", when(col("follows"), col("n")).otherwise(0).alias("n_near")
    )
    # Only patches with no match in their own cell need a cross-cell search, so denser data leaves fewer to check.
    cross_cell_matches = neighbourhood.points_with_neighbours(
        patches.filter(~col("follows")), patches, min_gap=1
    )
    return (
        same_cell_counts.union(cross_cell_matches.select("description", lit(0), "n"))
        .groupBy("description")
        .agg(F.sum("n").alias("n"), F.sum("n_near").alias("n_near"))
        .withColumn("rate", col("n_near") / col("n"))
    )


def incident_series(
    incidents: DataFrame,
    descriptions: DataFrame,
    radius: int = 200,
    max_gap_days: int = 7,
    min_days: int = 3,
) -> DataFrame:
    """Find series: chains of same-offence incidents where each link is within `radius` feet and `max_gap_days` days.

    Series with fewer than `min_days` distinct days are excluded.
    Returns `crime_description_id, first_day, first_x, first_y, last_day, n_days, n`.
    """
    neighbourhood = Neighbourhood(_OFFENCE_COLUMN, radius, max_gap_days)
    valid_incidents = filter_dated(
        join_descriptions(filter_located(incidents), descriptions, "left_semi")
    )
    return find_chains(
        valid_incidents,
        neighbourhood,
        get_in_memory_partition_count(incidents),
        min_days,
    ).select(
        _OFFENCE_COLUMN,
        date_from_unix_date("first.day").alias("first_day"),
        col("first.x").alias("first_x"),
        col("first.y").alias("first_y"),
        date_from_unix_date(array_max("days")).alias("last_day"),
        size("days").cast("bigint").alias("n_days"),
        "n",
    )


def run_repeat_locations(spark: SparkSession, source: Source) -> DataFrame:
    """List addresses with repeat incidents."""
    return repeat_locations(scan_incidents(spark, source))


def run_near_repeat_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often each category recurs nearby within a week."""
    return near_repeat_rates(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_incident_series(spark: SparkSession, source: Source) -> DataFrame:
    """Link same-offence incidents that are close in space and time, as leads for investigators."""
    return incident_series(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )
