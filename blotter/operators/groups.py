"""Alternatives to window functions for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from blotter.runtime import materialize

SLICES_PER_GROUP = 1024


def with_group_minimum(
    df: DataFrame, keys: list[str], value: Column, output_column: str, row_id: str
) -> DataFrame:
    """Add the minimum of `value` per group of non-null `keys` as `output_column`.

    Groups are salted with a hash of `row_id`. Only the per-salt minima are shuffled to a single task,
    and the result is joined back on the keys and salt. `df` is read twice.
    """
    salted = df.withColumn("slice", pmod(xxhash64(row_id), lit(SLICES_PER_GROUP)))
    minima = (
        salted.groupBy(*keys, "slice")
        .agg(F.min(value).alias(output_column))
        .withColumn(output_column, F.min(output_column).over(Window.partitionBy(*keys)))
    )
    return salted.join(minima, [*keys, "slice"]).drop("slice")


def with_running_total(
    df: DataFrame, order_by: list[Column | str], **totals: Column
) -> DataFrame:
    """Add running totals over the whole table, sorted by `order_by`, which must have no ties.

    Rows are range-partitioned. Running totals are computed within each partition, then offset by the
    totals of the preceding partitions. The offsets take only one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "range",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(value).over(running_window) + zeroifnull(col("carried")[name])
        for name, value in totals.items()
    }
    return (
        partitioned.join(broadcast(offsets), "range")
        .withColumns(running_totals)
        .drop("range", "carried")
    )
