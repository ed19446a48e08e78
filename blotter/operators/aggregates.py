"""Operators that count incidents and summarise the counts.

Counts are partially aggregated before the shuffle, so a hot key produces only one row per task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    month,
    spark_partition_id,
    struct,
    when,
)

from blotter.domain import BOROUGHS, DEFAULT_YEAR
from blotter.functions.dates import month_start
from blotter.functions.numbers import (
    as_weight,
    is_weighted,
    quotient,
    sum_if,
    widen_count,
)
from blotter.operators.filters import filter_dated, filter_year
from blotter.operators.projections import has_text_date, with_parsed_date


def incident_count(df: DataFrame) -> Column:
    """Aggregate: the number of incidents that `rows` stand for."""
    return F.sum("n") if is_weighted(df) else count(lit(1))


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count incidents by `keys` as `n`. Null is grouped like any other key value."""
    return df.groupBy(*keys).agg(as_weight(incident_count(df)))


def count_by_partitioned(
    df: DataFrame,
    num_partitions: int,
    partition_keys: Sequence[str],
    *keys: Column | str,
) -> DataFrame:
    """Like `count_by`, for high-cardinality keys. The result is partitioned by `partition_keys`.

    Map-side aggregation would hold a task's entire input uncompressed, so rows are repartitioned first, salted with the
    input partition id to also spread hot keys. The extra `keys` are evaluated after that shuffle and may be generators.
    """
    salted = df.withColumn("reader", spark_partition_id()).repartition(
        num_partitions, *partition_keys, "reader"
    )
    keyed = salted.select(
        "reader", *partition_keys, *keys, *(["n"] if is_weighted(df) else [])
    )
    group_keys = keyed.drop("reader", "n").columns
    return count_by(
        count_by(keyed, "reader", *group_keys).repartition(
            num_partitions, *partition_keys
        ),
        *group_keys,
    )


def require_same_counts(
    before: list[DataFrame], after: list[DataFrame], *keys: str
) -> None:
    """Raise if the incident counts in `before` and `after` differ for any combination of `keys`."""
    signed_counts = (
        df.select(
            *keys,
            (lit(sign) * (col("n") if is_weighted(df) else 1))
            .cast("bigint")
            .alias("gained"),
        )
        for sign, tables in ((-1, before), (1, after))
        for df in tables
    )
    deltas = (
        reduce(DataFrame.union, signed_counts)
        .groupBy(*keys)
        .agg(F.sum("gained").alias("gained"))
    )
    if mismatch := deltas.filter(col("gained") != 0).first():
        raise RuntimeError(
            f"the written rows do not add up, so nothing has been changed: {mismatch}"
        )


def partial_count_by_date(df: DataFrame, *keys: str) -> DataFrame:
    """Return partial counts `n` by `keys` and parsed `date` (null if invalid) for the caller to sum.

    String dates are aggregated before parsing. This is about three times as fast as parsing
    every incident, but leaves one row for each string variant of a date.
    """
    if has_text_date(df):
        return with_parsed_date(count_by(df, "date", *keys))
    return df if is_weighted(df) else df.drop("n").select("*", as_weight(lit(1)))


def count_by_day(df: DataFrame, *keys: str) -> DataFrame:
    """Count incidents by valid `date` and `keys`. Days without incidents are omitted."""
    return count_by(filter_dated(partial_count_by_date(df, *keys)), "date", *keys)


def count_by_month(df: DataFrame, *keys: str) -> DataFrame:
    """Count incidents with a valid date by `month_start` and `keys`."""
    return count_by(
        filter_dated(partial_count_by_date(df, *keys)),
        month_start("date").alias("month_start"),
        *keys,
    )


def count_by_borough(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, "borough")


def count_by_borough_category(joined: DataFrame, *keys: Column | str) -> DataFrame:
    """Count incidents by `keys`, borough and category."""
    return count_by(joined, *keys, "borough", "description")


def count_by_borough_offence(joined: DataFrame, *keys: Column | str) -> DataFrame:
    """Count incidents by `keys`, borough and offence id. Ids that share a label are counted separately."""
    return count_by(
        joined, *keys, "borough", "crime_description_id", "desc_specificity"
    )


def count_by_month_borough(incidents: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count the incidents in `year` by `month` number and borough."""
    return count_by(
        partial_count_by_date(filter_year(incidents, year), "borough"),
        month("date").alias("month"),
        "borough",
    )


def count_by_specificity(
    joined: DataFrame, *keys: str, by_pair: bool = False
) -> DataFrame:
    """Count incidents by `keys` and offence type.

    Each `desc_specificity` is one type, labelled with the minimum of its categories. With
    `by_pair`, each (specificity, category) pair is counted separately.
    """
    if by_pair:
        return count_by(joined, *keys, "desc_specificity", "description")
    return joined.groupBy(*keys, "desc_specificity").agg(
        F.min("description").alias("description"), as_weight(incident_count(joined))
    )


def count_with_zero_fill(
    counts: DataFrame, column: str, values: Sequence, *keys: str
) -> DataFrame:
    """Return a count for each of `values` per observed combination of `keys`, filling gaps with zero."""
    value_counts = (
        struct(lit(value).alias(column), sum_if(col(column) == value).alias("n"))
        for value in values
    )
    filled = (
        counts.groupBy(*keys)
        .agg(array(*value_counts).alias("cells"))
        .select(*keys, inline("cells"))
    )
    return filled.select(*keys, column, as_weight(col("n")))


def count_by_day_and_borough(incidents: DataFrame) -> DataFrame:
    """Count incidents in each of the five boroughs, including zeros, for every day with any incident."""
    return count_with_zero_fill(
        filter_dated(partial_count_by_date(incidents, "borough")),
        "borough",
        BOROUGHS,
        "date",
    )


def max_borough_count(counts: DataFrame) -> DataFrame:
    """Return the highest borough count."""
    return counts.agg(F.max("n").alias("n"))


def with_month_total(
    counts: DataFrame, month_keys: Sequence[str] = ("month",)
) -> DataFrame:
    """Add `total`, the sum of `n` over a window partitioned by `month_keys`."""
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy(*month_keys)))


def floor_mean() -> Column:
    """Return an aggregate expression for the mean of `n`, rounded down."""
    return quotient(F.sum("n"), count("n"))


def floor_variance() -> Column:
    """Return a single-pass aggregate for the population variance of `n` about its floored mean, rounded down."""
    mean = widen_count(floor_mean())
    num_days = count("n")
    squared_deviations = (
        F.sum(widen_count("n") * col("n"))
        - 2 * mean * F.sum("n")
        + mean * mean * num_days
    )
    return quotient(squared_deviations, widen_count(num_days))


def daily_mean(daily_counts: DataFrame, *keys: str) -> DataFrame:
    """Compute the integer `mean` of daily counts by `keys`."""
    return daily_counts.groupBy(*keys).agg(floor_mean().alias("mean"))


def daily_variance(daily_counts: DataFrame, *keys: str) -> DataFrame:
    """Compute the integer `mean` and `variance` of daily counts by `keys`."""
    return daily_counts.groupBy(*keys).agg(
        floor_mean().alias("mean"), floor_variance().alias("variance")
    )


def most_frequent(column: str) -> Column:
    """Aggregate one count per value to the mode: the non-null value with the highest `n`, the smallest on a tie."""
    value = col(column)
    return min_by(value, when(value.isNotNull(), struct(-col("n"), value)))
