"""DataFrame helpers shared by the corpus operators. None of them sends all rows of a hot key to a single task."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blotter import runtime
from blotter.operators.components import connected_components
from blotter.operators.ordering import top_rows
from blotter.operators.skew import lookup

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STAGING_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
BINS_PER_DOUBLING = 8


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each query in this context ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to the shared staging directory and read it back.

    The staged table survives executor loss and allows column pruning downstream. Spark knows its actual size, so
    a join broadcasts it only if it is below the session's broadcast threshold.
    """
    with _eager_shuffle_cleanup(df.sparkSession):
        return runtime.stage_as_parquet(df, **STAGING_OPTIONS)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Materialize `df` with a sort-merge join hint, for tables that grow with the corpus and must not be broadcast."""
    return materialize(df).hint("merge")


def first_n_per_key(
    df: DataFrame, key: str, n: int = 1, order: Column | None = None
) -> DataFrame:
    """Return the first `n` rows per key. Each task applies the limit locally before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(key if order is None else order)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def top_k_rows(
    df: DataFrame, k: int, score_cols: list[str], id_col: str, *keys: str
) -> DataFrame:
    """Return the top `k` rows per `keys` with their `rank`, by descending `score_cols` and then the unique `id_col`.

    A coarse histogram of the first score, which must be non-negative, gives each group a threshold that its top `k`
    rows meet. Any number of rows may tie at the threshold, so the candidates are salted and only the top `k` per
    salt enter the final ranking. `df` is read twice.
    """
    binned = df.withColumn(
        "grade", floor(BINS_PER_DOUBLING * log2(col(score_cols[0]) + 1.0))
    )
    n_better = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc("grade"))
    ) - col("count")
    top_bins = (
        binned.groupBy(*keys, "grade")
        .count()
        .withColumn("n_better", n_better)
        .filter(col("n_better") < k)
    )
    thresholds = materialize(top_bins.groupBy(*keys).agg(F.min("grade").alias("bar")))
    salt = pmod(xxhash64(id_col), runtime.get_compute_partition_count(df.sparkSession))
    candidates = (
        lookup(binned, thresholds, list(keys), id_col)
        .filter("grade >= bar")
        .withColumn("heat", salt)
    )
    order = [*map(desc, score_cols), id_col]
    return top_rows(
        top_rows(candidates, k, order, *keys, "heat"), k, order, *keys
    ).select(*df.columns, "rank")


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) spans into one sorted `spans` array per document (`keys`)."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_length(spans: Column | str) -> Column:
    """Return the total length of an array of spans, or 0 if it is null."""
    zero = lit(0).cast("long")
    return coalesce(
        aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"]),
        zero,
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each (`node`, `first_id`) with its connected component's minimum node (`root`) and ID (`component_id`).

    `edges` has two columns, one for each endpoint.
    """
    struct_edges = edges.select(
        *(struct(col(name).alias("id")).alias(name) for name in edges.columns)
    )
    roots = connected_components(struct_edges).select(
        col("node.id").alias("node"), col("root.id").alias("root")
    )
    with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("count")
    )
    non_singletons = materialize(components.filter("count > 1"))
    labeled = lookup(
        with_roots,
        non_singletons.drop("count"),
        ["root"],
        "node",
        "left",
        counts=non_singletons,
    )
    return labeled.withColumn("component_id", coalesce("component_id", "first_id"))
