"""Sorting, top-k and min/max operators for counts, with deterministic tie-breaking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, row_number, struct

from blotter.arguments import validate_positive
from blotter.operators.aggregates import count_by_borough


def sort_by_borough(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys`, then borough, then all remaining columns."""
    leading_columns = [*keys, "borough"]
    return df.orderBy(
        *leading_columns,
        *(column for column in df.columns if column not in leading_columns),
    )


def sort_by_borough_offence(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys`, then borough, then offence id."""
    return df.orderBy(*keys, "borough", "crime_description_id")


def top_rows(
    df: DataFrame, k: int, order_by: list[Column | str], *keys: str
) -> DataFrame:
    """Return the first `k` rows by `order_by` in each group of `keys`, with a 1-based `rank`.

    Each task keeps only its local top `k` rows per group before the shuffle.
    """
    validate_positive("k", k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)


def top_offences(counts: DataFrame, k: int = 3, *keys: str) -> DataFrame:
    """Return the `k` most frequent offence types in each group of `keys`."""
    top = top_rows(counts, k, [desc("n"), "desc_specificity", "description"], *keys)
    return top.select(*keys, "rank", "description", "desc_specificity", "n")


def busiest_borough(incidents: DataFrame) -> DataFrame:
    """Return the non-null `borough` with the most incidents and its count `n`, breaking ties alphabetically."""
    return (
        count_by_borough(incidents)
        .filter(col("borough").isNotNull())
        .orderBy(desc("n"), "borough")
        .limit(1)
    )


def extreme_days(daily_counts: DataFrame, *extra_aggregations: Column) -> DataFrame:
    """Return the busiest day (earliest on ties) and the quietest (latest on ties); empty input yields no row.

    `extra_aggregations` are computed in the same pass.
    """
    sort_key = struct(-col("n"), "date")
    return daily_counts.agg(
        min_by("date", sort_key).alias("busiest_day"),
        F.max("n").alias("busiest_n"),
        max_by("date", sort_key).alias("quietest_day"),
        F.min("n").alias("quietest_n"),
        *extra_aggregations,
    ).filter(col("busiest_n").isNotNull())
