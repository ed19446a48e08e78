"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from blotter.operators.skew import salted_join
from blotter.runtime import materialize

EDGES_PER_TASK = 200_000


def find_component_roots(
    size: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each of nodes 0 to `size` - 1, given edges `first[i]`-`second[i]`."""
    parent = np.arange(size)
    while (unmerged := parent[first] != parent[second]).any():
        first = parent[first[unmerged]]
        second = parent[second[unmerged]]
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _label_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(index) for index in (0, 1) for batch in batches]
    )
    fields = pa.Table.from_struct_array(endpoints).to_pandas()
    node_ids = fields.groupby(list(fields.columns), sort=True).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    roots = nodes.take(find_component_roots(len(nodes), *np.split(node_ids, 2)))
    yield pa.record_batch([nodes, roots], ["node", "root"])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in `edges` with the smallest node of its component as `root`.

    `edges` must have two non-null struct columns of the same type. Each iteration range-partitions the edges,
    about `edges_per_task` per partition, and finds components within each partition. A node with different
    roots in different partitions links those roots, and these links are the next iteration's edges. When nodes
    sort by location, this only happens at partition boundaries, so the graph shrinks by orders of magnitude
    regardless of its diameter.
    """
    root_mappings = []
    while True:
        endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
            "root"
        )
        edges = materialize(edges.select(*endpoints).distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        labels = edges.repartitionByRange(num_partitions, "node", "root").mapInArrow(
            _label_share, edges.schema.toNullable()
        )
        if num_partitions == 1:
            break
        labels = materialize(labels)
        min_roots = labels.groupBy("node").agg(F.min("root").alias("lowest"))
        root_mappings.append(min_roots)
        edges = (
            labels.join(min_roots, "node")
            .where(col("root") != col("lowest"))
            .select("root", "lowest")
        )
    for min_roots in reversed(root_mappings):
        resolved = salted_join(
            min_roots,
            labels.withColumnRenamed("node", "lowest"),
            ["lowest"],
            "node",
            "left",
        )
        labels = resolved.select("node", coalesce("root", "lowest").alias("root"))
    return labels
