"""Near-duplicate vector detection with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, so two small codebooks define a large grid of cells. Every vector is
assigned to its nearest cell and probes enough further cells, in multi-sequence order, to meet the target recall.
`cell_blocks` then compares it exactly with the members of those cells, one block of neighbouring cells at a time.
Members of a tight cluster, or *core*, are known to link, so they are compared only with vectors outside that core.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    lpad,
    mode,
    monotonically_increasing_id,
    pmod,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.cell_blocks import (
    COSINES_PER_STEP,
    ROWS_PER_STEP,
    BlockLayout,
    block_links,
    find_similar_pairs,
    plan_blocks,
    normalize_vectors,
)
from blotter.llm.corpus import scan
from blotter.llm.crowds import (
    NO_CORE,
    Cores,
    build_cores,
    find_dense_clusters,
    downsample_clusters,
)
from blotter.llm.frames import first_n_per_key, materialize, with_components
from blotter.operators.skew import lookup
from blotter.runtime import repartition_if_small, get_compute_partition_count

THRESHOLD = 0.95
TARGET_RECALL = 0.99
CELL_SIZE = 128
CHUNK_SIZE = 1024
# Maximum codebook size. Cells exceed `CELL_SIZE` only above two billion distinct vectors.
MAX_CODES = 4096
# Limits on the training sample, in vectors and in total elements. The latter also sizes the recall query blocks.
SAMPLE_SIZE = 50_000
SAMPLE_NUMBERS = 1 << 22
CALIBRATION_PAIRS = 4000
# The probe count is tuned on the ground-truth links of about this many vectors, regardless of table size.
RECALL_DRAWS = 4000
# The optional recall audit uses the ids divisible by this number as queries.
RECALL_EVERY = 50
KMEANS_STEPS = 15


def _vector_key() -> Column:
    """Return a 128-bit hash of the vector, or null if it is empty, all zero, or has null or non-finite values."""
    vector = col("embedding")
    # Spark orders NaN above all other numbers, and `array_contains` returns null for an array with a null and no match.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~array_contains(vector, math.nan)
    hashes = (lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in range(2))
    return when(is_valid, unhex(concat(*hashes))).alias("vector_key")


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by greedy nearest neighbour, so that cells with close ids are also close in space."""
    order = [0]
    visited = np.zeros(len(centroids), bool)
    while len(order) < len(centroids):
        visited[order[-1]] = True
        order.append(
            np.where(
                visited, np.inf, _distances(centroids[order[-1]], centroids)
            ).argmin()
        )
    return centroids[order]


def _fit_codebook(points: np.ndarray, n_codes: int) -> np.ndarray:
    """Run k-means seeded with the first points. It need not converge, as the probe count is tuned to the result."""
    centroids = points[:n_codes].copy()
    for _ in range(KMEANS_STEPS):
        chunks = np.array_split(points, math.ceil(len(points) / ROWS_PER_STEP))
        labels = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return _order_by_proximity(centroids)


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks for the two vector halves, and the number of cells each vector probes, including its own."""

    first: np.ndarray
    second: np.ndarray
    n_probes: int = 1

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, points: np.ndarray) -> np.ndarray:
        """Return each point's `n_probes` nearest cells in order of distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell of some grid row.
        """
        halves = np.split(points, [self.first.shape[1]], axis=1)
        distances = [
            _distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        rows, columns = (
            np.argsort(distance, axis=1, kind="stable")[:, : self.n_probes]
            for distance in distances
        )
        row_cost = np.take_along_axis(distances[0], rows, axis=1)
        column_cost = np.column_stack(
            [
                np.take_along_axis(distances[1], columns, axis=1),
                np.full(len(points), np.inf),
            ]
        )
        frontier = row_cost + column_cost[:, :1]
        visited = np.zeros_like(rows)
        point_idx = np.arange(len(points))
        cells = np.empty((len(points), self.n_probes), np.int32)
        for probe in range(self.n_probes):
            row = frontier.argmin(axis=1)
            cells[:, probe] = (
                rows[point_idx, row] * len(self.second)
                + columns[point_idx, visited[point_idx, row]]
            )
            visited[point_idx, row] += 1
            frontier[point_idx, row] = (
                row_cost[point_idx, row]
                + column_cost[point_idx, visited[point_idx, row]]
            )
        return cells


def _probes_needed(
    index: MultiIndex, points: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """For each column of indices in `pairs`, return the fewest probes for either point to reach the other's cell."""
    min_probes = np.zeros(pairs.shape[1], np.int64)
    n_tried = 0
    while len(pending := np.flatnonzero(min_probes == 0)):
        is_active = np.bincount(pairs[:, pending].ravel(), minlength=len(points)) > 0
        left, right = (np.cumsum(is_active) - 1)[pairs[:, pending]]
        trial_index = replace(index, n_probes=min(max(2 * n_tried, 1), index.n_cells))
        chunks = np.array_split(
            points[is_active], math.ceil(is_active.sum() / ROWS_PER_STEP)
        )
        cells = np.concatenate([trial_index.nearest_cells(chunk) for chunk in chunks])
        left_cell = cells[left, 0]
        right_cell = cells[right, 0]
        for probe in reversed(range(trial_index.n_probes)):
            min_probes[
                pending[
                    (cells[left, probe] == right_cell)
                    | (cells[right, probe] == left_cell)
                ]
            ] = (probe + 1)
        n_tried = trial_index.n_probes
    return min_probes


def _tune_probes(
    index: MultiIndex, histogram: np.ndarray, target_recall: float
) -> MultiIndex:
    """Return the index with enough probes for `target_recall`, given that `histogram[n]` pairs need `n` probes."""
    cumulative = np.cumsum(histogram)
    required_probes = int(np.searchsorted(cumulative, target_recall * cumulative[-1]))
    return replace(
        index, n_probes=min(max(required_probes, index.n_probes), index.n_cells)
    )


def fit_index(
    points: np.ndarray,
    n_codes: int,
    threshold: float,
    target_recall: float,
    seed: int = 0,
) -> MultiIndex:
    """Fit codebooks to unit-norm `points`, and tune the probe count to reach `target_recall` on worst-case pairs.

    Each pair is a point and a copy of it rotated by the full threshold angle towards another point. When dimensions
    are correlated, a rotation in a random direction would rarely leave the cell.
    """
    index = MultiIndex(
        *(_fit_codebook(half, n_codes) for half in np.array_split(points, 2, axis=1))
    )
    rng = np.random.default_rng(seed)
    anchors, targets = points[rng.integers(len(points), size=(2, CALIBRATION_PAIRS))]
    # Add noise so that the direction is defined even when a point is sampled as its own target.
    ortho = targets + 1e-6 * rng.standard_normal(anchors.shape)
    ortho -= anchors * (ortho * anchors).sum(axis=1, keepdims=True)
    rotated = threshold * anchors + math.sqrt(
        1 - threshold**2
    ) * ortho / np.linalg.norm(ortho, axis=1, keepdims=True)
    min_probes = _probes_needed(
        index,
        np.vstack([anchors, rotated]),
        np.arange(2 * CALIBRATION_PAIRS).reshape(2, -1),
    )
    return _tune_probes(index, np.bincount(min_probes), target_recall)


def _assign_cells(vectors: DataFrame, index: MultiIndex, cores: Cores) -> DataFrame:
    """Add each vector's `core` and the `cells` it probes, starting with its own cell."""

    @arrow_udf("cells array<int>, core int")
    def assign_batch(batch: pa.Array) -> pa.Array:
        cells, core = [], []
        for start in range(0, len(batch), ROWS_PER_STEP):
            points = normalize_vectors(batch.slice(start, ROWS_PER_STEP), index.width)
            cells.append(index.nearest_cells(points).ravel())
            core.append(cores.of(points))
        cell_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * index.n_probes, np.concatenate(cells)
        )
        return pa.record_batch(
            {"cells": cell_lists, "core": np.concatenate(core)}
        ).to_struct_array()

    core = (
        when(size("embedding") == index.width, col("place.core"))
        .otherwise(NO_CORE)
        .alias("core")
    )
    return vectors.withColumn("place", assign_batch("embedding")).select(
        *vectors.columns, "place.cells", core
    )


def _core_links(indexed: DataFrame) -> DataFrame:
    """Return the links within each core, in the same schema as the tile output. Every member links to all others."""
    members = indexed.filter(col("core") != NO_CORE)
    totals = members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("n_copies").alias("n_members")
    )
    n_links = (col("n_members") - col("n_copies")).alias("n_links")
    # Safe to broadcast: there are at most `crowds.N_SEEDS` cores.
    return members.join(broadcast(totals), "core").select("node", "root", n_links)


def _count_found(
    index: MultiIndex,
    queries: pa.Table,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the brute-force links between `queries` and the input rows, and how many of them the index finds."""

    def to_arrays(
        rows: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = (
            pc.list_flatten(rows["cells"]).to_numpy().reshape(len(rows), index.n_probes)
        )
        return (
            rows["node"].to_numpy(),
            normalize_vectors(rows["embedding"], index.width),
            cells,
        )

    (query_nodes, query_points, query_cells), n_links, n_found = (
        to_arrays(queries),
        0,
        0,
    )
    chunk_size = max(COSINES_PER_STEP // max(len(queries), 1), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        nodes, points, cells = to_arrays(chunk)
        query, row = np.nonzero(
            (query_points @ points.T >= threshold) & (query_nodes[:, None] != nodes)
        )
        core = chunk["core"].to_numpy()[row]
        is_found = (core != NO_CORE) & (core == queries["core"].to_numpy()[query])
        for probe in range(index.n_probes):
            is_found |= (query_cells[query, probe] == cells[row, 0]) | (
                cells[row, probe] == query_cells[query, 0]
            )
        n_links = n_links + len(row)
        n_found = n_found + int(is_found.sum())
    yield pa.record_batch({"n_links": [n_links], "n_found": [n_found]})


def _count_needed(
    index: MultiIndex,
    cores: Cores,
    queries: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each query's brute-force links by required probe count. Links within a core need none and are skipped."""
    query_nodes = queries["node"].to_numpy()
    query_points = normalize_vectors(queries["embedding"], index.width)
    query_core = cores.of(query_points)
    chunk_size = max(COSINES_PER_STEP // max(len(queries), 1), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        nodes = chunk["node"].to_numpy()
        points = normalize_vectors(chunk["embedding"], index.width)
        query, row = find_similar_pairs(query_points, points, cores.threshold)
        core = cores.of(points)[row]
        needs_probe = (query_nodes[query] != nodes[row]) & (
            (core == NO_CORE) | (core != query_core[query])
        )
        linked_queries, query = np.unique(query[needs_probe], return_inverse=True)
        pairs = np.stack([query, len(linked_queries) + row[needs_probe]])
        min_probes = _probes_needed(
            index, np.vstack([query_points[linked_queries], points]), pairs
        )
        keys, n_links = np.unique(
            linked_queries[query] << 32 | min_probes, return_counts=True
        )
        yield pa.record_batch(
            {
                "node": query_nodes[keys >> 32],
                "needed": keys & 0xFFFFFFFF,
                "n_links": n_links,
            }
        )


def _query_blocks(queries: DataFrame, dim: int) -> Iterator[pa.Table]:
    """Collect `queries` to the driver as Arrow tables of about `SAMPLE_NUMBERS` vector elements each."""
    queries = materialize(queries)
    n_blocks = math.ceil(queries.count() * dim / SAMPLE_NUMBERS)
    for block_id in range(n_blocks):
        yield queries.filter(
            pmod(xxhash64("node"), lit(n_blocks)) == block_id
        ).toArrow()


def _calibrate_index(
    index: MultiIndex,
    cores: Cores,
    vectors: DataFrame,
    queries: DataFrame,
    target_recall: float,
) -> MultiIndex:
    """Tune the probe count to reach `target_recall` on the brute-force links between `queries` and `vectors`.

    Mean per-query recall must also meet the target, so a dense cluster's many easy links cannot mask misses elsewhere.
    """
    totals = [(0, 0, 0.0)]
    share = col("n_links") / F.sum("n_links").over(Window.partitionBy("node"))
    for block in _query_blocks(queries, index.width):
        counts = vectors.mapInArrow(
            partial(_count_needed, index, cores, block),
            "node long, needed long, n_links long",
        )
        counts = (
            counts.groupBy("node", "needed")
            .agg(F.sum("n_links").alias("n_links"))
            .withColumn("share", share)
        )
        totals += counts.groupBy("needed").sum("n_links", "share").collect()
    min_probes, *weightings = zip(*totals)
    for weights in weightings:
        index = _tune_probes(index, np.bincount(min_probes, weights), target_recall)
    return index


class VectorIndex:
    """A multi-index over `vectors` (`vec_id`, `embedding`) that links pairs with cosine similarity >= `threshold`.

    Identical vectors are deduplicated before indexing. Codebooks are fitted on a hash-based sample of at most
    `sample_size` vectors and sized for about `cell_size` vectors per cell. Codebook size is capped by `max_codes` and
    the sample size; past that cap, cells get larger and slower but lose no links. The probe count is then raised to
    reach `target_recall` on the brute-force links from about `n_queries` vectors to all rows, which takes the same
    number of scans at any table size. A `target_recall` above 1 probes every cell.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links, and vectors of
    different lengths never link. Rows with null or duplicate ids are each matched on their own vector, and duplicate
    rows link to each other. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        vectors: DataFrame,
        threshold: float = THRESHOLD,
        target_recall: float = TARGET_RECALL,
        cell_size: int = CELL_SIZE,
        sample_size: int = SAMPLE_SIZE,
        max_codes: int = MAX_CODES,
        n_queries: int = RECALL_DRAWS,
    ):
        if not -1 <= threshold <= 1:
            raise ValueError("threshold must be a cosine")
        if not 1 <= max_codes <= math.isqrt(np.iinfo(np.int32).max):
            raise ValueError(
                "max_codes must be positive, and its square must fit 32 bits"
            )
        self._threshold = threshold
        self._rows = materialize(
            repartition_if_small(vectors.select("vec_id", "embedding")).select(
                "*", _vector_key()
            )
        )
        valid_rows = self._rows.filter("vector_key IS NOT NULL")
        counts = valid_rows.groupBy("vector_key").agg(
            count("*").alias("n_copies"), F.min("vec_id").alias("first_id")
        )
        deduped = counts.join(
            first_n_per_key(valid_rows.drop("vec_id"), "vector_key"), "vector_key"
        )
        deduped = materialize(deduped.withColumn("node", monotonically_increasing_id()))
        n_vectors, dim = deduped.agg(count("*"), mode(size("embedding"), True)).first()
        dim = max(dim or 0, 2)
        sample = deduped.orderBy("vector_key").limit(
            max(min(sample_size, SAMPLE_NUMBERS // dim), 1)
        )
        points = (
            normalize_vectors(sample.select("embedding").toArrow()[0], dim)
            if n_vectors
            else np.eye(1, dim)
        )
        n_codes = min(math.isqrt(n_vectors // cell_size) + 1, max_codes)
        clusters = find_dense_clusters(
            points, threshold, max(cell_size * len(points) / max(n_vectors, 1), 2)
        )
        points_per_code = math.ceil(len(points) / n_codes)
        self.index = fit_index(
            downsample_clusters(points, clusters, points_per_code),
            n_codes,
            threshold,
            target_recall,
        )
        cores = build_cores(points, clusters, threshold)
        repartitioned = repartition_if_small(deduped)
        candidates = repartitioned.filter(size("embedding") == dim).select(
            "vector_key", "node", "embedding"
        )
        queries = candidates.filter(
            pmod(xxhash64("vector_key"), lit(max(n_vectors, 1))) < n_queries
        )
        if self.index.n_probes < self.index.n_cells:
            self.index = _calibrate_index(
                self.index, cores, candidates, queries, target_recall
            )
        self._indexed = materialize(_assign_cells(repartitioned, self.index, cores))
        self._cell_size = n_vectors // self.index.n_cells + 1

    def _with_ids_divisible(self, vectors: DataFrame, id_modulus: int) -> DataFrame:
        sampled_keys = (
            self._rows.filter(col("vec_id") % id_modulus == 0)
            .select("vector_key")
            .distinct()
        )
        return vectors.join(sampled_keys, "vector_key", "left_semi")

    def _cell_blocks(self, chunk_size: int) -> BlockLayout:
        return plan_blocks(
            self._indexed,
            len(self.index.second),
            self.index.width,
            self._cell_size,
            chunk_size,
        )

    def duplicates(self, chunk_size: int = CHUNK_SIZE) -> DataFrame:
        """Return each row's `vec_id`, `n_links`, `component_id` (the smallest connected id) and `kept` flag."""
        compared_links = block_links(
            self._indexed, self._cell_blocks(chunk_size), self._threshold
        )
        links = materialize(compared_links.unionByName(_core_links(self._indexed)))
        nodes = self._indexed.select("vector_key", "node", "n_copies", "first_id")
        nodes = nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        component_id = coalesce("component_id", "vec_id")
        components = materialize(with_components(nodes, links.drop("n_links")))
        return lookup(self._rows, components, ["vector_key"], "vec_id", "left").select(
            "vec_id",
            (zeroifnull("n_links") + zeroifnull(col("n_copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )

    def recall(self, id_modulus: int = RECALL_EVERY) -> float:
        """Measure recall against a brute-force search of all rows, using ids divisible by `id_modulus` as queries.

        Excludes identical vectors, which always link, and vectors of a different dimension. Returns 1 if there are
        no links. This is an optional audit: for a fixed `id_modulus`, its cost is quadratic in the table size.
        """
        indexed = self._indexed.filter(size("embedding") == self.index.width)
        n_links = n_found = 0
        for block in _query_blocks(
            self._with_ids_divisible(indexed, id_modulus), self.index.width
        ):
            counts = indexed.mapInArrow(
                partial(_count_found, self.index, block, self._threshold),
                "n_links long, n_found long",
            )
            links_in_block, found_in_block = counts.groupBy().sum().first()
            n_links = n_links + links_in_block
            n_found = n_found + found_in_block
        return n_found / n_links if n_links else 1.0


def run_vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count at cosine similarity >= 0.95, its component, and whether it is kept."""
    return VectorIndex(scan(spark, data_dir, "embeddings")).duplicates()
