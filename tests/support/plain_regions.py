"""Find connected regions by brute force: split slabs into trapezoids and merge adjacent ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tests.support import plain_geometry as geo

# Tolerances in metres. Smaller slabs, trapezoids and shared sides are treated as rounding noise.
_LEAST_WIDTH = 1e-8
_LEAST_HEIGHT = 1e-7
_LEAST_SIDE = 1e-5


class Region(NamedTuple):
    area: float
    bounds: tuple[float, float, float, float]
    shapes: set[int]


@dataclass(eq=False)
class _Trapezoid:
    """Part of a region within one vertical slab, with bottom and top y values at both sides."""

    sides: tuple[float, float]
    bottom: list[float]
    top: list[float] = field(default_factory=list)
    shapes: frozenset[int] = frozenset()

    def area(self) -> float:
        return (self.sides[1] - self.sides[0]) * (sum(self.top) - sum(self.bottom)) / 2


def find_regions(
    shapes: Sequence[geo.Shape], predicate: Callable = bool
) -> list[Region]:
    """Find connected regions where the set of covering geometry indices satisfies ``predicate``.

    Ring interiors follow the nonzero winding rule, so the geometries need not be valid.
    """
    rings = {
        (shape_id, part_index, ring_index): ring
        for shape_id, shape in enumerate(shapes)
        for part_index, polygon in enumerate(shape.polygons)
        for ring_index, ring in enumerate(polygon)
    }
    if not rings:
        return []

    @cache
    def get_covering_ids(enclosing_rings: frozenset) -> frozenset[int]:
        in_shell, in_hole = (
            {key[:2] for key in enclosing_rings if bool(key[2]) == is_hole}
            for is_hole in (0, 1)
        )
        covering_ids = frozenset(shape_id for shape_id, _ in in_shell - in_hole)
        return covering_ids if covering_ids and predicate(covering_ids) else frozenset()

    keyed_edges = [
        (key, [*a, *b])
        for key, ring in rings.items()
        for a, b in pairwise([*ring, ring[0]])
    ]
    keys, edges = zip(
        *[(key, edge) for key, edge in keyed_edges if edge[0] != edge[2]] or keyed_edges
    )
    x, y = edges[0][:2]
    trapezoids, adjacent_pairs, previous = [], [], []
    for sides, active_edges in _slabs(np.array(edges, float) - [x, y, x, y]):
        winding_numbers, current, is_open = {}, [], False
        for (edge, direction, *bottom), (_, _, *top) in pairwise(active_edges):
            if winding_number := winding_numbers.pop(keys[edge], 0) + direction:
                winding_numbers[keys[edge]] = winding_number
            if sum(top) - sum(bottom) < _LEAST_HEIGHT:
                continue
            if covering_ids := get_covering_ids(frozenset(winding_numbers)):
                current += [] if is_open else [_Trapezoid(sides, bottom)]
                current[-1].top, current[-1].shapes = (
                    top,
                    current[-1].shapes | covering_ids,
                )
            is_open = bool(covering_ids)
        adjacent_pairs += _adjacent_trapezoids(previous, current)
        trapezoids += (previous := current)
    return [
        _build_region(component, x, y)
        for component in geo.groups(trapezoids, adjacent_pairs)
    ]


def _slabs(edges: np.ndarray) -> Iterator[tuple[tuple[float, float], list[tuple]]]:
    """Yield each slab's x bounds and edges, bottom up, as (index, direction, left y, right y)."""
    x0, y0, x1, y1 = edges.T
    xmin = np.minimum(x0, x1)
    xmax = np.maximum(x0, x1)
    slope = (y1 - y0) / np.where(x0 == x1, 1, x1 - x0)
    x_breaks = {*xmin.tolist(), *xmax.tolist()}
    for block in np.array_split(np.arange(len(edges)), 1 + len(edges) // 32):
        candidates = np.flatnonzero(
            (xmin < xmax[block].max()) & (xmax > xmin[block].min())
        )
        i, j = (grid.ravel() for grid in np.meshgrid(block, candidates))
        with np.errstate(all="ignore"):
            x = x0[i] + (y0[j] + slope[j] * (x0[i] - x0[j]) - y0[i]) / (
                slope[i] - slope[j]
            )
        crosses = (
            (i < j)
            & (np.maximum(xmin[i], xmin[j]) < x)
            & (x < np.minimum(xmax[i], xmax[j]))
        )
        x_breaks.update(x[crosses].tolist())
    slabs = [
        (left, right)
        for left, right in pairwise(sorted(x_breaks))
        if right - left > _LEAST_WIDTH
    ]
    for batch in (slabs[start : start + 256] for start in range(0, len(slabs), 256)):
        candidates = np.flatnonzero((xmin < batch[-1][1]) & (xmax > batch[0][0]))
        for left, right in batch:
            active = candidates[
                (xmin[candidates] <= left) & (xmax[candidates] >= right)
            ]
            active = active[
                np.argsort(
                    y0[active] + slope[active] * ((left + right) / 2 - x0[active])
                )
            ]
            ys = [
                (y0[active] + slope[active] * (side - x0[active])).tolist()
                for side in (left, right)
            ]
            directions = np.sign(x1[active] - x0[active]).tolist()
            yield (left, right), list(zip(active.tolist(), directions, *ys))


def _adjacent_trapezoids(
    left: list[_Trapezoid], right: list[_Trapezoid]
) -> Iterator[tuple[_Trapezoid, _Trapezoid]]:
    left, right = left[::-1], right[::-1]
    while left and right:
        a, b = left[-1], right[-1]
        if min(a.top[1], b.top[0]) - max(a.bottom[1], b.bottom[0]) > _LEAST_SIDE:
            yield a, b
        (left if a.top[1] < b.top[0] else right).pop()


def _build_region(
    trapezoids: list[_Trapezoid], x_origin: float, y_origin: float
) -> Region:
    xs = [x_origin + x for trapezoid in trapezoids for x in trapezoid.sides]
    ys = [
        y_origin + y
        for trapezoid in trapezoids
        for y in trapezoid.bottom + trapezoid.top
    ]
    shape_ids = set().union(*(trapezoid.shapes for trapezoid in trapezoids))
    return Region(
        sum(trapezoid.area() for trapezoid in trapezoids),
        (min(xs), min(ys), max(xs), max(ys)),
        shape_ids,
    )
