"""K-means in integer arithmetic, so assignments are deterministic across partitionings and retries.

Vectors are scaled, floored and materialized once, along with apexes derived from their distances to
a set of pivots (see ``simplex``). Each Lloyd iteration prunes, per vector, the centroids whose lower
bound exceeds the smallest upper bound, and computes exact distances only for the rest. Each task
emits one set of partial totals per cluster; only the centroids must fit in a single process.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.llm.arrays import pack_rows, unpack
from terralap.llm.frames import materialize
from terralap.llm.simplex import (
    Simplex,
    distance_bounds,
    integers,
    may_overflow,
    squared_distances,
)
from terralap.llm.vectors import as_matrix
from terralap.session import create_local_dataframe

_PROJECTED_SCHEMA = "vec_id bigint, point binary, apex binary"
_MEMBERS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
# Column indices into the cluster totals: three scalars, followed by the per-component sums.
_SIZE, _INERTIA, _COMPARISONS, _SUMS = range(4)
# Totals are split into digits of this many bits so that Spark can sum them without overflow.
_DIGIT_BITS = 32
_CELLS_PER_BLOCK = 1 << 18

log = logging.getLogger(__name__)


class Cluster(NamedTuple):
    """A final centroid, with its vector count and sum of squared distances."""

    centroid: list[int]
    size: int
    inertia: int


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means fit.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``.
    ``compared`` is the fraction of (vector, final centroid) pairs that were not pruned.
    """

    members: DataFrame
    clusters: list[Cluster]
    compared: float

    @property
    def centroids(self) -> list[list[int]]:
        """The cluster centroids, which are sufficient to assign new vectors or resume the fit."""
        return [cluster.centroid for cluster in self.clusters]


class _AssignmentBlock(NamedTuple):
    ids: pa.Array
    points: np.ndarray
    nearest: np.ndarray
    distances: np.ndarray
    comparisons: np.ndarray


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int = 8,
    steps: int = 10,
    scale: int = 1024,
    seed: int = 3,
    pivots: int = 16,
    pivot_sample: int = 256,
    start: Sequence[Sequence[int]] | None = None,
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding``, quantizing each x to floor(scale * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. Each step updates a centroid to the floored mean of its vectors; empty clusters keep
    their centroid. Pivots are chosen from the first ``pivot_sample`` vectors in the same order and
    only affect performance. To warm-start from an earlier run, even on different rows, pass its
    centroids as ``start``; ``clusters`` then has no effect.

    Vectors are dropped if they are null, their length is not ``dimensions``, or a component is null
    or not finite after scaling. Zero vectors and duplicate rows are treated like any other.
    A null id hashes as an empty string, and hash ties are broken by vector. Distance ties go to the
    lower cluster index. With fewer vectors than ``clusters``, the cluster count equals the vector
    count, and empty input yields no rows. Distances exceeding 63 bits are reported as null, but the
    assignment is still exact. Other columns are ignored.
    """
    if min(dimensions, clusters, pivots) < 1:
        raise ValueError(
            "There must be at least one dimension, one cluster and one pivot"
        )
    warm_start = None if start is None else _as_centroids(start, dimensions)
    vectors = _filter_eligible(embeddings, dimensions, scale)
    sample_hash = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "vec_id"), 256).alias(
        "draw"
    )
    ordered = vectors.select(sample_hash, "embedding").orderBy("draw", "embedding")
    raw_sample = ordered.limit(max(clusters, pivot_sample)).toArrow()["embedding"]
    if not len(raw_sample):
        return Clustering(
            create_local_dataframe(embeddings.sparkSession, [], _MEMBERS_SCHEMA),
            [],
            0.0,
        )
    sample = np.floor(scale * as_matrix(raw_sample))
    simplex = Simplex.fit(sample, pivots)
    projected = materialize(
        vectors.mapInArrow(partial(_project, simplex, scale), _PROJECTED_SCHEMA)
    )

    centroids = (
        integers(sample[:clusters]).astype(object) if warm_start is None else warm_start
    )
    totals = _compute_cluster_totals(projected, simplex, centroids)
    for _ in range(steps):
        sizes = totals[:, [_SIZE]]
        updated = np.where(
            sizes > 0, totals[:, _SUMS:] // np.maximum(sizes, 1), centroids
        )
        if (updated == centroids).all():
            break
        centroids = updated
        totals = _compute_cluster_totals(projected, simplex, updated)

    compared_fraction = totals[:, _COMPARISONS].sum() / (
        totals[:, _SIZE].sum() * len(centroids)
    )
    log.info(
        "The bounds left %.1f%% of the centroids to be compared exactly",
        100 * compared_fraction,
    )
    fitted_clusters = map(
        Cluster, centroids.tolist(), totals[:, _SIZE], totals[:, _INERTIA]
    )
    members = projected.mapInArrow(
        partial(_assign_members, simplex, centroids), _MEMBERS_SCHEMA
    )
    return Clustering(members, list(fitted_clusters), compared_fraction)


def assign_vectors(
    embeddings: DataFrame,
    centroids: Sequence[Sequence[int]],
    scale: int = 1024,
    pivots: int = 16,
) -> DataFrame:
    """Assign new vectors to their nearest centroid, with ``cluster`` and ``distance`` as in a fit.

    Nothing is materialized or shuffled, so streaming input is supported. Pivots are chosen from the
    centroids: the closer the centroids lie to the pivots' span, the tighter the bounds. ``scale``
    must match the fit. Invalid rows and ties are handled as in ``cluster_vectors``. Raises
    ``ValueError`` if ``centroids`` is empty.
    """
    centres = _as_centroids(centroids, max(map(len, centroids), default=0))
    simplex = Simplex.fit(centres.astype(float), pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign_members(simplex, centres, _project(simplex, scale, batches))

    return _filter_eligible(embeddings, centres.shape[1], scale).mapInArrow(
        assign_batches, _MEMBERS_SCHEMA
    )


def as_long(value: int) -> int | None:
    """Return a distance or sum of distances if it fits in a bigint, otherwise None."""
    return value if value < 2**63 else None


def _as_centroids(rows: Sequence[Sequence[int]], dimensions: int) -> np.ndarray:
    if not dimensions or set(map(len, rows)) != {dimensions}:
        raise ValueError("There must be centroids, all of the vectors' length")
    return np.array([list(map(operator.index, row)) for row in rows], object)


def _filter_eligible(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x * scale) < float("inf"))
    valid_df = embeddings.where((F.size("embedding") == dimensions) & is_finite)
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _project(
    simplex: Simplex, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = np.floor(scale * as_matrix(batch["embedding"]))
        columns = [
            batch["vec_id"],
            pack_rows(points),
            pack_rows(simplex.apexes(points)),
        ]
        yield pa.record_batch(columns, ["vec_id", "point", "apex"])


def _compute_cluster_totals(
    projected: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    """Assign all vectors and return exact totals for each cluster."""
    shape = len(centroids), _SUMS + centroids.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = np.zeros(shape, object)
        for block in _assign_blocks(batches, simplex, centroids):
            for cluster in np.unique(block.nearest):
                in_cluster = block.nearest == cluster
                partial_totals[cluster, _SIZE] += int(in_cluster.sum())
                partial_totals[cluster, _INERTIA] += sum(
                    block.distances[in_cluster].tolist()
                )
                partial_totals[cluster, _COMPARISONS] += int(
                    block.comparisons[in_cluster].sum()
                )
                partial_totals[cluster, _SUMS:] += (
                    block.points[in_cluster].sum(axis=0).astype(object)
                )
        yield from _split_into_digits(partial_totals.ravel())

    digits = projected.mapInArrow(
        aggregate_partition, "cell bigint, shift bigint, digit bigint"
    )
    totals = np.zeros(shape, object)
    for cell, shift, digit in digits.groupBy("cell", "shift").sum("digit").collect():
        totals.flat[cell] += digit << shift
    return totals


def _split_into_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    signs = np.where(values < 0, -1, 1)
    remaining = np.abs(values)
    shift = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = signs[cells] * (remaining[cells] % 2**_DIGIT_BITS).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
        )
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS


def _assign_members(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distances, _ in _assign_blocks(batches, simplex, centroids):
        bigint_distances = (
            list(map(as_long, distances)) if distances.dtype == object else distances
        )
        columns = [
            ids,
            pa.array(nearest, pa.int32()),
            pa.array(bigint_distances, pa.int64()),
        ]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _assign_blocks(
    batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray
) -> Iterator[_AssignmentBlock]:
    """Assign vectors in blocks, separating those that may overflow so the rest stay fast."""
    centres = list(map(integers, centroids))
    centre_apexes = simplex.apexes(centroids)
    block_rows = max(_CELLS_PER_BLOCK // max(centroids.shape), 1)
    blocks = (
        b[i : i + block_rows] for b in batches for i in range(0, len(b), block_rows)
    )
    for block in blocks:
        vectors, apexes = (
            unpack(block[name], np.float64)[0].reshape(len(block), -1)
            for name in ("point", "apex")
        )
        overflow_mask = may_overflow(vectors)
        for mask in filter(np.any, (~overflow_mask, overflow_mask)):
            lower, upper = distance_bounds(apexes[mask], centre_apexes)
            points = integers(vectors[mask])
            is_candidate = lower <= upper.min(axis=1, keepdims=True)
            nearest, distances = _find_nearest_centres(points, centres, is_candidate)
            yield _AssignmentBlock(
                block["vec_id"].filter(mask),
                points,
                nearest,
                distances,
                is_candidate.sum(1),
            )


def _find_nearest_centres(
    points: np.ndarray, centres: list[np.ndarray], is_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest candidate centre and squared distance. Ties go to the first."""
    nearest = np.full(len(points), -1, np.int32)
    min_distances = np.zeros(
        len(points), np.result_type(*{array.dtype for array in (points, *centres)})
    )
    for cluster, centre in enumerate(centres):
        rows = np.flatnonzero(is_candidate[:, cluster])
        distances = squared_distances(points[rows], centre)
        is_closer = (nearest[rows] < 0) | (distances < min_distances[rows])
        nearest[rows[is_closer]], min_distances[rows[is_closer]] = (
            cluster,
            distances[is_closer],
        )
    return nearest, min_distances
