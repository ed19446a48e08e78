"""Weighted k-means that fits a few groups of points at once, sharing each pass over the data.

MLlib would fit one model per group, each from a single initialization. Here all groups are initialized together with
k-means|| (Bahmani et al., 2012), and the best of many restarts is refined, usually converging in two or three passes.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from blotter.arguments import validate_positive

SEEDING_ROUNDS = 2
OVERSAMPLING = 8
STARTS = 12
MAX_PASSES = 200

Centres = dict[str, np.ndarray]


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.square(vectors - centre).sum(axis=1) for centre in centres], axis=1
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _mean_vector(dimensions: int) -> Column:
    return array(
        *(
            expr(f"sum(weight * vector[{axis}]) / sum(weight)")
            for axis in range(dimensions)
        )
    )


def _one_start(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from one k-means++ initialization and return the cost and centres."""
    centres = vectors[rng.choice(len(vectors), 1, p=weights / weights.sum())]
    while len(centres) < k:
        costs = weights * _squared_distances(vectors, centres).min(axis=1)
        centres = np.vstack(
            [centres, vectors[rng.choice(len(vectors), p=costs / costs.sum())]]
        )
    previous_labels = None
    for _ in range(MAX_PASSES):
        distances = _squared_distances(vectors, centres)
        labels = distances.argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        for label in np.unique(labels):
            centres[label] = np.average(
                vectors[labels == label], axis=0, weights=weights[labels == label]
            )
        previous_labels = labels
    return float(weights @ distances.min(axis=1)), centres


def _init_centres(points: DataFrame, k: int, seed: int) -> Centres:
    """Sample candidates with k-means||, cluster them locally and return the best of several restarts.

    Each round samples points with probability proportional to their share of the group's cost, yielding about
    `OVERSAMPLING * k` candidates. Each candidate is then weighted by the total weight of the points assigned to it.
    """
    row_hash = xxhash64(lit(seed), *points.columns)
    initial = points.groupBy("group").agg(F.min(struct(row_hash, "vector"))["vector"])
    candidates, cost = {
        group: np.array([vector]) for group, vector in initial.collect()
    }, expr("weight * distance")
    for round_index in range(SEEDING_ROUNDS if candidates else 0):
        assigned = assign(points, candidates)
        group_costs = create_map(
            *map(lit, chain(*assigned.groupBy("group").agg(F.sum(cost)).collect()))
        )
        random_value = (
            shiftrightunsigned(xxhash64(row_hash, lit(round_index)), 11) / 2**53
        )
        sampled = assigned.filter(
            random_value * group_costs[col("group")] < OVERSAMPLING * k * cost
        )
        for group, vector in sampled.select("group", "vector").collect():
            candidates[group] = np.vstack([candidates[group], vector])
        candidates = {
            group: np.unique(vectors, axis=0) for group, vectors in candidates.items()
        }
    weight_rows = sorted(
        assign(points, candidates)
        .groupBy("group", "centre")
        .agg(F.sum("weight"))
        .collect()
    )

    def cluster_candidates(group: str, vectors: np.ndarray) -> np.ndarray:
        if len(vectors) <= k:
            return vectors
        weights = np.array([r[2] for r in weight_rows if r.group == group], float)
        rng = np.random.default_rng(seed)
        _, centres = min(
            (_one_start(vectors, weights, k, rng) for _ in range(STARTS)),
            key=lambda fit: fit[0],
        )
        return np.unique(centres, axis=0)

    return {
        group: cluster_candidates(group, vectors)
        for group, vectors in candidates.items()
    }


def assign(points: DataFrame, centres: Centres) -> DataFrame:
    """Add each point's nearest `centre` (1-based; lowest index on ties), its `position` and the squared `distance`."""

    @arrow_udf("centre INT, position ARRAY<DOUBLE>, distance DOUBLE")
    def nearest_centre(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors)
        encoded = groups.dictionary_encode()
        labels = np.empty(len(matrix), np.int32)
        positions = np.empty_like(matrix)
        for code, group in enumerate(encoded.dictionary.to_pylist()):
            group_mask = encoded.indices.to_numpy() == code
            labels[group_mask] = _squared_distances(
                matrix[group_mask], centres[group]
            ).argmin(axis=1)
            positions[group_mask] = centres[group][labels[group_mask]]
        coords = pa.FixedSizeListArray.from_arrays(
            positions.ravel(), matrix.shape[1]
        ).cast(pa.list_(pa.float64()))
        distances = np.square(matrix - positions).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels + 1, coords, distances], ["centre", "position", "distance"]
        )

    return points.select(
        "*", nearest_centre("group", "vector").alias("nearest")
    ).select(*points.columns, "nearest.*")


def _update_centres(
    centres: np.ndarray, clusters: list[Row], k: int, tolerance: float
) -> np.ndarray | None:
    """Return one group's updated centres, or None if the group has converged."""
    active = centres[[cluster.centre - 1 for cluster in clusters]]
    updated = np.array(
        [
            cluster.mean if cluster.cost else centre
            for cluster, centre in zip(clusters, active)
        ]
    )
    gain = np.dot(
        [cluster.weight for cluster in clusters],
        np.square(updated - active).sum(axis=1),
    )
    clusters_by_cost = sorted(
        (cluster for cluster in clusters if cluster.cost),
        key=lambda cluster: -cluster.cost,
    )
    added = [cluster.farthest for cluster in clusters_by_cost[: k - len(clusters)]]
    if (
        not added
        and len(active) == len(centres)
        and gain <= tolerance * sum(cluster.cost for cluster in clusters)
    ):
        return None
    return np.unique(np.vstack([updated, *added]), axis=0)


def fit_centres(
    points: DataFrame, dimensions: int, k: int, tolerance: float = 0.005, seed: int = 0
) -> Centres:
    """Fit up to `k` centres, sorted ascending, for each `group` of points with a `vector` and a `weight`.

    At convergence no cluster is empty, and moving all centres to their cluster means would reduce a group's
    cost by a fraction of at most `tolerance`. `points` is scanned several times; each iteration collects
    only `k` rows per group.
    """
    centres = _init_centres(points, validate_positive("k", k), seed)
    unconverged = list(centres)
    aggregations = [
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("distance")).alias("cost"),
        _mean_vector(dimensions).alias("mean"),
        array(
            *(expr(f"max_by(vector[{axis}], distance)") for axis in range(dimensions))
        ).alias("farthest"),
    ]
    for _ in range(MAX_PASSES):
        if not unconverged:
            return centres
        assigned = assign(points.filter(col("group").isin(unconverged)), centres)
        clusters = sorted(
            assigned.groupBy("group", "centre").agg(*aggregations).collect()
        )
        updates = {
            group: _update_centres(
                centres[group],
                [row for row in clusters if row.group == group],
                k,
                tolerance,
            )
            for group in unconverged
        }
        unconverged = [
            group for group, updated in updates.items() if updated is not None
        ]
        centres = centres | {group: updates[group] for group in unconverged}
    raise RuntimeError(f"k-means did not settle in {MAX_PASSES} passes")
