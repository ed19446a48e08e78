"""Deterministic incident sampling and a report preview computed from the sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from blotter.domain import DEFAULT_YEAR
from blotter.operators.aggregates import count_by_month_borough, with_month_total
from blotter.operators.filters import filter_id_below
from blotter.sources.store import Store
from blotter.sources.tables import Source, scan_incidents

SAMPLE_TABLE = "incident_sample"


def sample_incidents(
    incidents: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample each row of a Parquet scan with probability `fraction`. Duplicate rows are sampled independently.

    Rows are selected by a hash of their file and row index. Unlike `DataFrame.sample`, the result therefore
    does not depend on how the files are partitioned.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"not a fraction: {fraction!r}")
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return incidents.filter(shiftrightunsigned(row_hash, 32) < round(fraction * 2**32))


def sampled_borough_share(sample: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The monthly borough shares of grand larceny in a sample: `month, borough, n_sampled, pct_estimate`."""
    return with_month_total(
        count_by_month_borough(filter_id_below(sample), year)
    ).select(
        "month",
        "borough",
        col("n").alias("n_sampled"),
        (100 * col("n") / col("total")).alias("pct_estimate"),
    )


def run_sampled_borough_share(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a 10% sample of the incidents to the `incident_sample` table and estimate borough shares from it."""
    store = Store(spark, output)
    store.commit(
        store.replacement(SAMPLE_TABLE, sample_incidents(scan_incidents(spark, source)))
    )
    return sampled_borough_share(store.read(SAMPLE_TABLE))
