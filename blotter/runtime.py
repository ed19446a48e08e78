"""Spark runtime helpers for shared scratch storage, checkpointing, caching and size-aware broadcasts."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_LIMIT_BYTES = 10 << 20
SPREAD_LIMIT_BYTES = 32 << 20
ROWS_PER_TASK = 500_000
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it is given a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="blotter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory, used for staged tables and default outputs."""
    return f"{get_shared_dir(spark)}/blotter-{spark.sparkContext.applicationId}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the run directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_run_dir(spark)}/{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, for accurate size statistics and column pruning."""
    staging_dir = resolve_output_dir(rows.sparkSession)
    rows.write.options(**options).parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly persist `rows` and unpersist them on exit. Lost partitions are recomputed."""
    rows.persist(level)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, which is very large when the size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast one side of a join if it is known to be small.

    Otherwise the join shuffles, and adaptive query execution (AQE) splits skewed partitions or switches
    to a broadcast join based on runtime statistics.
    """
    return (
        broadcast(rows) if estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES else rows
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are never shuffled."""
    if rows.isStreaming or estimate_size_bytes(rows) > SPREAD_LIMIT_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `ARROW_BATCH_BYTES`. A row that exceeds the cap is still sent intact.

    By default, Spark sends up to 10,000 rows or 64 MiB per batch, and a worker holds memory for several batches.
    The limit is read at execution time, so it stays set on the session. An existing `ARROW_BATCH_LIMIT` is preserved.
    """
    if spark.conf.get(ARROW_BATCH_LIMIT, None) is None:
        spark.conf.set(ARROW_BATCH_LIMIT, ARROW_BATCH_BYTES)


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy relative to their input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_in_memory_partition_count(rows: DataFrame) -> int:
    """Return the partition count for stages that hold each partition of `rows` in memory. Triggers a count."""
    return max(
        math.ceil(rows.count() / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, actions: list[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
