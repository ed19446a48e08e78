"""Dense clusters of near-duplicate vectors, whose links can be counted without pairwise comparisons.

Two unit vectors within half the threshold angle of a centre are within the full angle of each other. Such a ball is
a *core*: every pair of vectors in it is linked. Centres are estimated from a sample, but every vector is tested
against them, so a cluster missed by the sample costs extra comparisons but loses no links.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CORE = -1
# Number of sample points used as cluster seeds, which also bounds the number of cores.
N_SEEDS = 1024
# Prevents floating-point error from admitting a pair just below the similarity threshold.
MARGIN = 1e-9


@dataclass(frozen=True)
class Cores:
    """Balls around unit-length `centres`. Any two vectors in the same ball have cosine similarity >= `threshold`."""

    centres: np.ndarray
    threshold: float

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each unit vector, or `NO_CORE`."""
        if not len(self.centres):
            return np.full(len(points), NO_CORE, np.int32)
        in_core = (
            points @ self.centres.T >= math.sqrt((1 + self.threshold) / 2) + MARGIN
        )
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1), NO_CORE).astype(
            np.int32
        )


def find_dense_clusters(
    points: np.ndarray, threshold: float, min_points: float
) -> list[np.ndarray]:
    """Return the row indices of disjoint clusters in `points`, which must be unit vectors in random order.

    Each cluster has at least `min_points` points with cosine similarity >= `threshold` to its seed.
    """
    seeds = points[:N_SEEDS]
    unassigned = np.ones(len(points), bool)
    clusters = []
    batches = np.array_split(points, math.ceil(len(points) / N_SEEDS))
    n_neighbours = sum((seeds @ batch.T >= threshold).sum(axis=1) for batch in batches)
    for seed in np.argsort(-n_neighbours, kind="stable"):
        if unassigned[seed] and n_neighbours[seed] >= min_points:
            cluster = np.flatnonzero(unassigned & (points @ points[seed] >= threshold))
            unassigned[cluster] = False
            clusters.append(cluster)
    return [cluster for cluster in clusters if len(cluster) >= min_points]


def build_cores(
    points: np.ndarray, clusters: list[np.ndarray], threshold: float
) -> Cores:
    """Build a core around the normalized centroid of each cluster."""
    sums = np.array([points[cluster].sum(axis=0) for cluster in clusters]).reshape(
        -1, points.shape[1]
    )
    sums = sums[sums.any(axis=1)]
    return Cores(sums / np.linalg.norm(sums, axis=1, keepdims=True), threshold)


def downsample_clusters(
    points: np.ndarray, clusters: list[np.ndarray], max_points: int
) -> np.ndarray:
    """Cap each cluster at `max_points`, so that no cluster dominates the codebook fitted to the sample."""
    return np.delete(
        points, [row for cluster in clusters for row in cluster[max_points:]], axis=0
    )
