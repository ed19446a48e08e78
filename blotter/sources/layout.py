"""Write partitioning and file sizing for incidents.

Each task writes a bounded number of rows. Small months share a task and produce one file each. Large months are
range-partitioned by date into as many files as needed, so that single-day reports can skip unrelated files.
"""

import math
from datetime import date
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, pmod, spark_partition_id

from blotter.functions.numbers import quotient
from blotter.runtime import ROWS_PER_TASK

# Months below the minimum are never split; months above the maximum are always split.
MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 10_000_000

# Multiples of the golden ratio modulo 1 form a low-discrepancy sequence that covers the unit interval evenly.
GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def _rows_per_task(spark: SparkSession, total: int) -> int:
    return min(
        MAX_ROWS_PER_FILE, math.ceil(total / spark.sparkContext.defaultParallelism)
    )


def get_target_file_count(spark: SparkSession, n: int, total: int) -> int:
    """Return the target file count for a month of `n` incidents in a table of `total` rows."""
    return math.ceil(n / max(MIN_ROWS_PER_FILE, _rows_per_task(spark, total)))


def is_small_file(spark: SparkSession, n: float, total: int) -> bool:
    """Return whether a file of `n` incidents in a table of `total` rows would benefit from compaction."""
    return n < max(MIN_ROWS_PER_FILE, _rows_per_task(spark, total) / 2)


def _plan_write_partitions(
    spark: SparkSession, sizes: dict[date, int], total: int
) -> tuple[DataFrame, int]:
    """Return the write plan and task count. The plan has each day's row offset in its month and that month's tasks."""
    plan_rows, n_tasks, remaining_capacity = [], 0, 0
    # Each task sorts its entire output, so only pack months together up to a size that fits easily in memory.
    task_capacity = min(ROWS_PER_TASK, _rows_per_task(spark, sum(sizes.values())))
    for _, month in groupby(sorted(sizes), lambda day: (day.year, day.month)):
        days = list(month)
        *offsets, month_size = accumulate((sizes[day] for day in days), initial=0)
        n_files = get_target_file_count(spark, month_size, total)
        if month_size > remaining_capacity:
            n_tasks = n_tasks + n_files
            remaining_capacity = task_capacity
        remaining_capacity -= month_size
        for day, offset in zip(days, offsets):
            plan_rows.append(
                (
                    day,
                    sizes[day],
                    offset,
                    math.ceil(month_size / n_files),
                    n_tasks - n_files,
                )
            )
    columns = ["date", "day_size", "day_start", "file_size", "first_task"]
    return spark.createDataFrame(pa.table(list(zip(*plan_rows)), columns)), n_tasks


def deal_by_month(incidents: DataFrame) -> DataFrame:
    """Partition dated incidents by month without counting them first. Adaptive query execution splits large months.

    A split month's files have overlapping date ranges, but each is sorted, so single-day reports still skip most pages.
    """
    return incidents.hint("rebalance", "month_start").sortWithinPartitions(
        "month_start", "date"
    )


def deal_by_date(incidents: DataFrame, total: int | None = None) -> DataFrame:
    """Range-partition incidents by date using daily row counts.

    If the incidents are a subset of a larger table, `total` is that table's row count.
    """
    daily_counts = dict(incidents.groupBy("date").count().collect())
    if None in daily_counts:
        raise ValueError(f"{daily_counts[None]} incidents have no valid date")
    if not daily_counts:
        return incidents
    plan, n_tasks = _plan_write_partitions(
        incidents.sparkSession, daily_counts, total or sum(daily_counts.values())
    )
    # Duplicate rows share a hash, so salt it with the input partition ID. Unlike a random salt, this is retry-safe.
    salted_hash = pmod(
        F.hash(*incidents.columns) / 2**32 + spark_partition_id() * GOLDEN_RATIO, lit(1)
    )
    offset_in_month = col("day_start") + floor(salted_hash * col("day_size"))
    # Broadcast the plan, which has one row per day. The left join keeps dates added to the source since the count.
    return (
        incidents.join(broadcast(plan), "date", "left")
        .withColumn(
            "task",
            (col("first_task") + quotient(offset_in_month, col("file_size"))).cast(
                "int"
            ),
        )
        .repartitionById(n_tasks, "task")
        .select(incidents.columns)
    )
