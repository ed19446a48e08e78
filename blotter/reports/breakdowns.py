"""Reports that break down incidents by borough, category and jurisdiction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, upper

from blotter.domain import BOROUGHS
from blotter.functions.dates import month_start
from blotter.functions.numbers import sum_if
from blotter.functions.places import is_borough
from blotter.operators.aggregates import (
    count_by,
    count_by_day,
    count_by_month,
    count_by_specificity,
    count_with_zero_fill,
    most_frequent,
    partial_count_by_date,
    with_month_total,
)
from blotter.operators.filters import filter_five_boroughs
from blotter.operators.joins import join_categories, join_descriptions
from blotter.operators.ordering import top_offences
from blotter.operators.projections import with_percentage
from blotter.sources.tables import (
    Source,
    scan_catalogs,
    scan_descriptions,
    scan_incidents,
)


def borough_top_offences(
    incidents: DataFrame, descriptions: DataFrame, k: int = 3
) -> DataFrame:
    """Find the `k` most frequent (category, specificity) pairs in each borough.

    Returns `borough, rank, description, desc_specificity, n`.
    """
    offence_counts = join_descriptions(
        count_by(incidents, "borough", "crime_description_id"), descriptions
    )
    return top_offences(
        count_by_specificity(offence_counts, "borough", by_pair=True), k, "borough"
    )


def monthly_category_share(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compute each borough's share of incidents per category and month as an integer percentage.

    Categories are grouped by name, case-insensitively. Returns `category, month_start, borough, n, pct`.
    """
    categories = descriptions.select("id", upper("description").alias("category"))
    counts = count_by_month(
        join_descriptions(incidents, categories), "category", "borough"
    )
    shares = with_percentage(with_month_total(counts, ["category", "month_start"]))
    return shares.select("category", "month_start", "borough", "n", "pct")


def incident_rollup(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Count incidents by month, borough and category, with all subtotals and the grand total.

    Invalid dates and unknown offences are grouped under null. The `all_` flags distinguish these nulls from
    subtotals. Returns `month_start, borough, description, all_months, all_boroughs, all_descriptions, n`.
    """
    grouping_flags = {
        "month_start": "all_months",
        "borough": "all_boroughs",
        "description": "all_descriptions",
    }
    partial_counts = partial_count_by_date(
        join_descriptions(incidents, descriptions, "left"), "borough", "description"
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_counts = count_by(
        partial_counts,
        month_start("date").alias("month_start"),
        "borough",
        "description",
    )
    return base_counts.cube(*grouping_flags).agg(
        *(
            (grouping(column) == 1).alias(flag)
            for column, flag in grouping_flags.items()
        ),
        F.sum("n").alias("n"),
    )


def category_borough_crosstab(
    incidents: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Pivot incident counts to one row per month and category and one column per borough.

    `other` counts incidents with a missing or misspelt borough.
    Returns `month_start, description, brooklyn, manhattan, bronx, queens, staten_island, other, total`.
    """
    borough = col("borough")
    counts = count_by_month(
        join_descriptions(incidents, descriptions), "description", "borough"
    )
    return counts.groupBy("month_start", "description").agg(
        *(
            sum_if(borough == name).alias(name.lower().replace(" ", "_"))
            for name in BOROUGHS
        ),
        sum_if(~is_borough(borough)).alias("other"),
        F.sum("n").alias("total"),
    )


def borough_category_concentration(
    incidents: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Compute each category's location quotient: its share in a borough relative to its citywide share.

    `expected` is the count if borough and category were independent; a `quotient` above 1 means the
    category is overrepresented. Returns `borough, description, n, expected, quotient`.
    """
    offence_counts = count_by(
        filter_five_boroughs(incidents), "borough", "crime_description_id"
    )
    counts = count_with_zero_fill(
        join_categories(offence_counts, descriptions),
        "borough",
        BOROUGHS,
        "description",
    )
    counts = counts.withColumn(
        "category_total", F.sum("n").over(Window.partitionBy("description"))
    )
    # Every borough has a row for every category, so its category totals sum to the citywide total.
    borough_window = Window.partitionBy("borough")
    expected = (
        F.sum("n").over(borough_window)
        / F.sum("category_total").over(borough_window)
        * col("category_total")
    )
    return (
        counts.select("borough", "description", "n", expected.alias("expected"))
        .filter(col("expected") > 0)
        .withColumn("quotient", col("n") / col("expected"))
    )


def jurisdiction_workload(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Compute each jurisdiction's incident count, peak day, and most frequent borough and category.

    Returns `jurisdiction_id, name, n, n_days, peak_day, peak_n, top_borough, top_description`.
    """
    # Scan twice with different columns: a single aggregation over all of them would shuffle far more groups.
    daily_stats = (
        count_by_day(incidents, "jurisdiction_id")
        .groupBy("jurisdiction_id")
        .agg(
            count("date").alias("n_days"),
            most_frequent("date").alias("peak_day"),
            F.max("n").alias("peak_n"),
        )
    )
    offence_counts = count_by(
        incidents, "jurisdiction_id", "borough", "crime_description_id"
    )
    offence_stats = (
        join_descriptions(offence_counts, descriptions, "left")
        .groupingSets(
            [["jurisdiction_id", "borough"], ["jurisdiction_id", "description"]],
            "jurisdiction_id",
            "borough",
            "description",
        )
        .agg(F.sum("n").alias("n"), (grouping("borough") == 0).alias("by_borough"))
        .groupBy("jurisdiction_id")
        .agg(
            sum_if(col("by_borough")).alias("n"),
            most_frequent("borough").alias("top_borough"),
            most_frequent("description").alias("top_description"),
        )
    )
    return (
        jurisdictions.withColumnRenamed("id", "jurisdiction_id")
        .join(offence_stats, "jurisdiction_id", "left")
        .join(daily_stats, "jurisdiction_id", "left")
        .fillna(0, ["n", "n_days", "peak_n"])
        .select(
            "jurisdiction_id",
            "name",
            "n",
            "n_days",
            "peak_day",
            "peak_n",
            "top_borough",
            "top_description",
        )
    )


def run_borough_top_offences(spark: SparkSession, source: Source) -> DataFrame:
    """Report the three most frequent offences in each borough."""
    return borough_top_offences(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_monthly_category_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report each borough's share of incidents per category and month."""
    return monthly_category_share(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_incident_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by month, borough and category with all subtotals, for use in dashboards."""
    return incident_rollup(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_category_borough_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot monthly category counts to one column per borough."""
    return category_borough_crosstab(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_borough_category_concentration(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Report how over- or underrepresented each category is in each borough."""
    return borough_category_concentration(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_jurisdiction_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Report each jurisdiction's incident count, top borough, top category and peak day."""
    return jurisdiction_workload(
        scan_incidents(spark, source), *scan_catalogs(spark, source)
    )
