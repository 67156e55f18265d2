"""Builds and searches the proximity graph of one shard (Subramanya et al., DiskANN, 2019).

Points are unit vectors and distances are squared Euclidean. A graph is a matrix with one adjacency
list per row, padded with -1. Searches are vectorised over batches of queries.
"""

from __future__ import annotations

import math

import numpy as np

from terralap.llm.arrays import parent_indices, ranges
from terralap.llm.vectors import k_means, nearest_centres

# A candidate is pruned if a selected neighbour is closer to it than the node is by this factor.
_ALPHA = 1.2
_INSERT_BATCH_SIZE = 256


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the point nearest to each of a few k-means centroids."""
    return np.unique(
        nearest_centres(k_means(points, math.isqrt(len(points)) // 2 + 1, 2), points)
    )


def edges_to_graph(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert an edge list sorted by source into padded adjacency lists for ``num_nodes`` nodes."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), -1)
    graph[sources, ranges(np.zeros_like(degrees), degrees)] = targets
    return graph


def build(
    points: np.ndarray, max_degree: int, beam_width: int, radius: float
) -> np.ndarray:
    """Insert the points in growing batches: search for each, prune, and add the reverse edges."""
    medoids = find_medoids(points)
    graph = np.full((len(points), max_degree), -1)
    shuffled = np.random.default_rng(0).permutation(len(points))
    order = np.append(medoids, shuffled[~np.isin(shuffled, medoids)])
    offset = 0
    while len(
        batch := order[
            offset : offset + min(offset or len(medoids), _INSERT_BATCH_SIZE)
        ]
    ):
        neighbours = greedy_search(points, graph, medoids, batch, beam_width)
        batch_neighbours = batch[
            np.argsort(-points[batch] @ points[batch].T)[:, : max_degree // 2]
        ]
        graph[batch] = robust_prune(
            points, batch, np.hstack([neighbours, batch_neighbours]), max_degree, radius
        )
        sources = np.repeat(batch, max_degree)
        targets = graph[batch].ravel()
        sources = sources[targets >= 0]
        targets = targets[targets >= 0]
        edge_order = np.lexsort(
            [_distances(points, sources, targets[:, None])[:, 0], targets]
        )
        unique_targets, rows = np.unique(targets[edge_order], return_inverse=True)
        incoming = edges_to_graph(rows, sources[edge_order], len(unique_targets))[
            :, : max_degree // 2
        ]
        candidates = np.hstack([graph[unique_targets], incoming])
        graph[unique_targets] = robust_prune(
            points, unique_targets, candidates, max_degree, radius
        )
        offset += len(batch)
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    radius: float,
) -> np.ndarray:
    """Select neighbours nearest first, skipping candidates occluded by one already selected.

    Near-duplicates (within ``radius``) get at most half of the ``max_degree`` slots, so that a
    search can escape a dense cluster.
    """
    dists = _distances(points, nodes, candidates)
    dists[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(dists)
    candidates = np.take_along_axis(candidates, order, 1)
    dists = np.take_along_axis(dists, order, 1)
    vectors = points[candidates]
    occludes = (
        _ALPHA**2 * (2 - 2 * vectors @ vectors.swapaxes(1, 2)) <= dists[:, None, :]
    )
    neighbours = np.full((len(nodes), max_degree), -1)
    degrees = np.zeros(len(nodes), int)
    is_eligible = np.isfinite(dists)
    for rank in range(candidates.shape[1]):
        degree_limits = np.where(dists[:, rank] <= radius, max_degree // 2, max_degree)
        rows = np.flatnonzero(is_eligible[:, rank] & (degrees < degree_limits))
        neighbours[rows, degrees[rows]] = candidates[rows, rank]
        degrees[rows] += 1
        is_eligible[rows] &= ~occludes[rows, rank]
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    seeds: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's ``beam_width`` nearest points found by beam search from ``seeds``."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    beam = np.full((len(queries), beam_width), -1)
    dists = np.full(beam.shape, np.inf, points.dtype)
    in_frontier = np.zeros(beam.shape, bool)
    rows = np.arange(len(queries))
    candidates = np.tile(seeds, (len(queries), 1))
    while len(rows):
        is_new = ~visited[rows[:, None], candidates]
        visited[rows[:, None], candidates] = True
        new_dists = np.where(
            is_new, _distances(points, queries[rows], candidates), np.inf
        )
        order = np.argsort(np.hstack([dists[rows], new_dists]))[:, :beam_width]
        new_nodes = np.where(is_new, candidates, -1)
        for current, added in (
            (beam, new_nodes),
            (dists, new_dists),
            (in_frontier, is_new),
        ):
            current[rows] = np.take_along_axis(
                np.hstack([current[rows], added]), order, 1
            )
        rows = rows[in_frontier[rows].any(axis=1)]
        nearest = in_frontier[rows].argmax(axis=1)
        in_frontier[rows, nearest], candidates = False, graph[beam[rows, nearest]]
    return beam


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    seeds: np.ndarray,
    queries: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Search breadth-first from each query's seeds, expanding only points within ``radius`` of it.

    Returns the (query, point) pairs found within that radius, excluding self-matches.
    """
    rows = parent_indices(np.full(len(queries), seeds.shape[1]))
    candidates = seeds.ravel()
    visited = np.zeros((len(queries), len(points) + 1), bool)
    pairs = []
    visited[:, -1] = True
    while len(rows):
        is_candidate = np.zeros_like(visited)
        is_candidate[rows, candidates] = True
        rows, candidates = np.nonzero(is_candidate & ~visited)
        visited |= is_candidate
        unique_nodes, columns = np.unique(candidates, return_inverse=True)
        in_range = (
            2 - 2 * (points[queries] @ points[unique_nodes].T)[rows, columns] <= radius
        )
        rows = rows[in_range]
        candidates = candidates[in_range]
        pairs.append(
            np.stack([queries[rows], candidates])[:, queries[rows] != candidates]
        )
        rows = rows[:, None]
        candidates = graph[candidates]
    return np.hstack(pairs)


def _distances(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return 2 - 2 * (points[candidates] @ points[nodes, :, None])[:, :, 0]
