"""Approximate aggregations using mergeable sketches. Each task emits a fixed-size summary instead of incident rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    timestamp_diff,
    when,
)

from blotter.domain import BOROUGHS
from blotter.functions.dates import month_start
from blotter.functions.places import packed, unpack_coordinates
from blotter.ingest.entries import accepted_entries
from blotter.operators.filters import filter_dated, filter_five_boroughs, filter_located
from blotter.sources.tables import Source, scan_entries, scan_incidents

# 2**15 registers give a standard error of 0.6%.
DISTINCT_PRECISION_BITS = 15

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def _address_key() -> Column:
    return packed(col("coord_x"), col("coord_y"))


def approx_distinct_locations(incidents: DataFrame) -> DataFrame:
    """Estimate the number of distinct incident addresses per month and borough. A null key marks a total over that key.

    Totals are unions of the monthly HyperLogLog sketches, so the incidents are scanned only once.
    Returns `month_start, borough, n, n_locations`; `n` is exact.
    """

    def aggregate_borough(borough: str) -> Column:
        in_borough = col("borough") == borough
        sketch = hll_sketch_agg(
            when(in_borough, _address_key()), DISTINCT_PRECISION_BITS
        )
        return struct(
            lit(borough).alias("borough"),
            count_if(in_borough).alias("n"),
            sketch.alias("sketch"),
        )

    # Aggregate boroughs as columns first: above 128 groups, Spark falls back to sort-based aggregation for sketches.
    return (
        filter_dated(filter_five_boroughs(filter_located(incidents)))
        .groupBy(month_start("date").alias("month_start"))
        .agg(array(*map(aggregate_borough, BOROUGHS)).alias("boroughs"))
        .select("month_start", inline("boroughs"))
        .filter(col("n") > 0)
        .cube("month_start", "borough")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_locations"),
        )
    )


def approx_delay_quantiles(
    entries: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate data entry delay percentiles per borough, in hours from the start of the incident date.

    Returns `borough, percentile, n, hours`; `n` is exact.
    """
    delay_micros = timestamp_diff(
        "MICROSECOND", col("date").cast("timestamp_ntz"), "entered_at"
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        delay_micros / 3.6e9, quantiles, math.ceil(1 / rank_error)
    )
    return (
        accepted_entries(entries)
        .groupBy("borough")
        .agg(count("*").alias("n"), estimates.alias("hours"))
        .select(
            "borough",
            "n",
            inline(arrays_zip(lit(list(percentiles)).alias("percentile"), "hours")),
        )
        .select("borough", "percentile", "n", "hours")
    )


def approx_frequent_locations(
    incidents: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find the addresses that account for at least `min_share` of the incidents with a known location.

    There are no false negatives. Counts are never underestimated, and overestimated by at most `max_error` of the total.
    Returns `coord_x, coord_y, n_estimate, total`.
    """
    # A frequent-items sketch has a maximum error of 3.5 / map size of the total, and a load factor of 0.75.
    max_tracked = math.ceil(0.75 * 3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    merged = (
        filter_located(incidents)
        .select(
            _address_key().alias("address"),
            (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(address, {max_tracked})").alias("sketch"),
        )
        # Group by a constant: without a key, a task with no sketches would fail to emit its empty partial result.
        .groupBy(lit("city"))
        .agg(
            F.sum("n").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    return (
        merged.select("total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") / col("total") >= min_share)
        .select(*unpack_coordinates(col("item")), "count", "total")
        .toDF("coord_x", "coord_y", "n_estimate", "total")
    )


def run_approx_distinct_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct incident addresses per borough and month."""
    return approx_distinct_locations(scan_incidents(spark, source))


def run_approx_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail data entry delays for each borough."""
    return approx_delay_quantiles(scan_entries(spark, source))


def run_approx_frequent_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent incident addresses citywide without counting every address."""
    return approx_frequent_locations(scan_incidents(spark, source))
