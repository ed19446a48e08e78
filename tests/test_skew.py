"""Tests that salted joins match unsalted joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from blotter.operators.components import connected_components
from blotter.operators.skew import lookup, salted_join
from blotter.runtime import stage_as_parquet
from tests.helpers import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_rows,
    configured,
    make_df,
    rows,
)

N_ROWS = 18_000


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key 0, a third have a null key, and the rest are spread over many keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(N_ROWS).withColumn("key", key)


@pytest.fixture
def names(spark):
    return make_df(
        spark,
        "key long, name string",
        [(0, "hot"), (0, "again"), (None, "none"), (7, "rare"), (-1, "idle")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, names, how):
    salted_df = salted_join(skewed, names, ["key"], "id", how)
    unsalted_df = skewed.join(names, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, rows(unsalted_df))


def test_salted_join_matches_int_and_long_keys(skewed, names):
    int_key_df = names.withColumn("key", col("key").cast("int"))
    assert_rows(
        salted_join(skewed, int_key_df, ["key"], "id"),
        rows(skewed.join(int_key_df, "key")),
    )


def test_inaccurate_key_counts_do_not_change_join_result(spark, skewed, names):
    counts = make_df(spark, "key long, count long", [(7, 10**12), (-1, 10**11)])
    assert_rows(
        salted_join(skewed, names, ["key"], "id", "left", counts),
        rows(skewed.join(names, "key", "left")),
    )


def test_hot_and_null_keys_are_split_without_adaptive_execution(spark, skewed, names):
    with configured(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = lookup(
            skewed,
            stage_as_parquet(names.filter("name != 'again'")),
            ["key"],
            "id",
            "left",
        )
        partition_sizes = [
            n for _, n in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 6


def test_small_lookup_table_is_broadcast_without_shuffle(skewed, names):
    plan = (
        lookup(skewed, stage_as_parquet(names), ["key"], "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_join_handles_empty_inputs(skewed, names):
    assert salted_join(skewed.limit(0), names, ["key"], "id").isEmpty()
    assert salted_join(skewed, names.limit(0), ["key"], "id", "left").count() == N_ROWS


def test_salted_join_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, names, ["key"], "id", "full")


def test_star_graph_across_partitions_is_one_component(spark):
    hub = struct(lit(0).cast("long").alias("id"))
    leaf = struct("id")
    labels = connected_components(
        spark.range(1, 3001).select(hub.alias("a"), leaf.alias("b")),
        edges_per_task=1000,
    )
    assert_rows(labels.groupBy("root.id").count(), [(0, 3001)])
