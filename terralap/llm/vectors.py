"""Vector utilities shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column | str) -> Column:
    """Return whether a vector is non-null, non-zero and contains only finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (all_finite & F.exists(vector, lambda x: x != 0)).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors into a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm, avoiding overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    chunks = np.array_split(points, 1 + len(points) * len(centroids) // 2**20)
    return np.concatenate(
        [distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def k_means(points: np.ndarray, n_clusters: int, n_iterations: int = 10) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids to a bounded set of points using Lloyd's algorithm."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_clusters]]
    for _ in range(n_iterations):
        assignments = nearest_centres(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.divide(
            sums, sizes, out=centroids, where=sizes > 0, casting="unsafe"
        )
    return centroids
