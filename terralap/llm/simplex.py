"""The n-simplex projection: a low-dimensional embedding that bounds integer vector distances.

A set of pivots spans a base simplex. A vector's distances to them determine the apex of a simplex
over that base. The distance between two apexes is a lower bound on their vectors' distance if they
are on the same side of the base, and an upper bound if they are on opposite sides (Connor, Vadicamo
and Rabitti, 2017).

Vectors hold integers stored as doubles. Vectors that could overflow a 64-bit sum get no apex, and
their distances are computed with arbitrary-precision integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Minimum altitude over the base, relative to the simplex's size, for a new pivot to be useful.
_MIN_ALTITUDE = 0.05
# Bounds are widened by this fraction of the apexes' squared norms, well above any rounding error.
_TOLERANCE = 1e-4


def may_overflow(vectors: np.ndarray) -> np.ndarray:
    """Flag vectors whose squared distance may exceed 62 bits, even to an in-range vector."""
    return (np.abs(vectors) > math.isqrt(2**60 // vectors.shape[-1])).any(axis=-1)


def integers(vectors: np.ndarray) -> np.ndarray:
    """Convert to int64, or to arbitrary-precision integers if any vector may overflow."""
    if may_overflow(vectors).any():
        return np.frompyfunc(int, 1, 1)(vectors)
    return vectors.astype(np.int64)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return each point's exact squared distance to ``centre``. Both must come from ``integers``."""
    diffs = points - centre
    return (diffs * diffs).sum(axis=1)


@dataclass(frozen=True)
class Simplex:
    """A base simplex: its ``pivots`` and their ``vertices``, omitting the first (the origin)."""

    pivots: np.ndarray
    vertices: np.ndarray

    @classmethod
    def fit(cls, candidates: np.ndarray, max_pivots: int) -> Simplex:
        """Start from the candidates' mean and greedily add the candidate with the highest altitude.

        Candidates in a low-dimensional subspace yield fewer than ``max_pivots`` pivots.
        """
        points = candidates[~may_overflow(candidates)].astype(np.int64)
        simplex = cls(
            points.sum(axis=0, keepdims=True) // max(len(points), 1), np.empty((0, 0))
        )
        while len(points) and len(simplex.pivots) < max_pivots:
            apexes = simplex.apexes(points)
            best_idx = apexes[:, -1].argmax()
            if apexes[best_idx, -1] <= _MIN_ALTITUDE * simplex.vertices.max(initial=0):
                break
            vertices = np.vstack(
                [np.pad(simplex.vertices, [(0, 0), (0, 1)]), apexes[best_idx]]
            )
            simplex = cls(np.vstack([simplex.pivots, points[best_idx]]), vertices)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's apex from its pivot distances. The last coordinate is the altitude."""
        in_range = ~may_overflow(vectors)
        points = vectors[in_range].astype(np.int64)
        sq_dists = np.stack([squared_distances(points, pivot) for pivot in self.pivots])
        sq_edges = squared_distances(self.pivots[1:], self.pivots[0])
        base_coords = np.linalg.solve(
            self.vertices, (sq_dists[0] - sq_dists[1:] + sq_edges[:, None]) / 2
        )
        altitudes = np.sqrt(np.maximum(sq_dists[0] - (base_coords**2).sum(axis=0), 0))
        apexes = np.full((len(vectors), len(self.pivots)), np.nan)
        apexes[in_range] = np.vstack([base_coords, altitudes]).T
        return apexes


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances of the original vectors."""
    sq_norms = (apexes**2).sum(axis=1)[:, None] + (other_apexes**2).sum(axis=1)
    midpoint = sq_norms - 2 * apexes[:, :-1] @ other_apexes[:, :-1].T
    margin = 2 * np.outer(apexes[:, -1], other_apexes[:, -1]) + _TOLERANCE * sq_norms
    return np.fmax(midpoint - margin, 0), np.fmin(midpoint + margin, np.inf)
