"""Brute-force reference geometry that shares no code or algorithms with the library.

Predicates compare all edge pairs with exact arithmetic, and areas use vertical slab decomposition.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, pairwise

import numpy as np

KINDS = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
]


class Shape:
    """A geometry stored as a WKB type code and (single-part type, nested coordinates) members."""

    def __init__(self, kind: int, members: list[tuple[int, list]]):
        self.kind, self.members = kind, members
        self.points, self.lines, self.polygons = (
            [coords for code, coords in members if code == target_code and coords]
            for target_code in (1, 2, 3)
        )
        self.rings = [ring for polygon in self.polygons for ring in polygon]
        self.paths = [[point, point] for point in self.points] + self.lines + self.rings
        self.vertices = [tuple(vertex) for path in self.paths for vertex in path]

    @cached_property
    def edges(self) -> np.ndarray:
        return np.array(
            [[*a, *b] for path in self.paths for a, b in pairwise(path)], float
        )

    @cached_property
    def box(self) -> tuple[float, float, float, float]:
        xs, ys = zip(*self.vertices)
        return min(xs), min(ys), max(xs), max(ys)

    @cached_property
    def area(self) -> float:
        def ring_area(ring):
            coords = [(Fraction(x), Fraction(y)) for x, y in ring]
            return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(coords))) / 2

        return float(
            sum(ring_area(p[0]) - sum(map(ring_area, p[1:])) for p in self.polygons)
        )

    @cached_property
    def length(self) -> float:
        return (
            sum(math.dist(a, b) for line in self.lines for a, b in pairwise(line)) + 0.0
        )

    @cached_property
    def pieces(self) -> list[Shape]:
        return [Shape(3, [(3, polygon)]) for polygon in self.polygons]

    @cached_property
    def wkb(self) -> bytes:
        def pack(coords, depth):
            if depth == 0:
                return struct.pack("<2d", *(coords or [math.nan] * 2))
            return struct.pack("<I", len(coords)) + b"".join(
                pack(c, depth - 1) for c in coords
            )

        parts = [
            struct.pack("<BI", 1, code) + pack(body, code - 1)
            for code, body in self.members
        ]
        header = struct.pack("<BII", 1, self.kind, len(parts)) if self.kind > 3 else b""
        return header + b"".join(parts)

    @cached_property
    def problem(self) -> str | None:
        if not self.vertices:
            return "empty"
        is_valid = (
            all(len(set(map(tuple, line))) > 1 for line in self.lines)
            and all(map(_is_simple_ring, self.rings))
            and not any(
                _shares_area_or_border(a, b) for a, b in combinations(self.pieces, 2)
            )
            and (
                len(self.rings) < 2
                or math.isclose(self.area, covered(self.pieces), rel_tol=1e-6)
            )
        )
        return None if is_valid else "invalid"


@cache
def parse(value: str | bytes | None) -> Shape | None:
    """Parse WKT or WKB as 2D geometry. Return None for null or malformed input."""
    try:
        return _parse_wkt(value) if isinstance(value, str) else _parse_wkb(value)
    except (ValueError, TypeError, AttributeError, struct.error):
        return None


def _parse_wkt(wkt: str) -> Shape:
    name, body = re.fullmatch(r"([A-Z]+) ?Z? ?(\(.*|EMPTY)", wkt.upper()).groups()
    kind = KINDS.index(name) + 1
    xy_text = re.sub(
        r"([-\d.E]+) ([-\d.E]+)( [-\d.E]+)?", r"[\1, \2]", body.replace("EMPTY", "()")
    )
    coords = json.loads(xy_text.replace("(", "[").replace(")", "]"), parse_int=float)
    if kind > 3:
        return Shape(kind, [(kind - 3, member) for member in coords])
    return Shape(kind, [(kind, coords[0] if kind == 1 and coords else coords)])


def _parse_wkb(data: bytes) -> Shape:
    offset = 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_geometry():
        endian = "><"[unpack("B")[0]]
        (code,) = unpack(endian + "I")
        kind = (code & 0xFFFF) % 1000
        ndim = 3 if code > 1000 else 2

        def read_coords(depth):
            if depth == 0:
                return [
                    value
                    for value in unpack(f"{endian}{ndim}d")[:2]
                    if not math.isnan(value)
                ]
            return [read_coords(depth - 1) for _ in range(unpack(endian + "I")[0])]

        if kind <= 3:
            return kind, [(kind, read_coords(kind - 1))]
        return kind, [
            member
            for _ in range(unpack(endian + "I")[0])
            for member in read_geometry()[1]
        ]

    return Shape(*read_geometry())


def _side(a, b, c) -> int:
    cross_product = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (cross_product > 0) - (cross_product < 0)


def _near_edges(a: np.ndarray, b: np.ndarray) -> Iterable[tuple[int, int]]:
    b_min = np.minimum(b[:, :2], b[:, 2:])
    b_max = np.maximum(b[:, :2], b[:, 2:])
    a_min = np.minimum(a[:, :2], a[:, 2:])
    a_max = np.maximum(a[:, :2], a[:, 2:])
    mask = np.ones((len(a), len(b)), bool)
    for axis in (0, 1):
        mask &= (a_min[:, axis, None] <= b_max[:, axis]) & (
            b_min[:, axis] <= a_max[:, axis, None]
        )
    return np.argwhere(mask).tolist()


def _segment_intersection(first: np.ndarray, second: np.ndarray) -> tuple | None:
    """Return the exact endpoints of the intersection (equal for a point), or None if disjoint."""
    a, b, c, d = (
        (Fraction(x), Fraction(y)) for x, y in np.r_[first, second].reshape(4, 2)
    )
    orientations = _side(a, b, c), _side(a, b, d), _side(c, d, a), _side(c, d, b)
    if not any(orientations):
        start = max(min(a, b), min(c, d))
        end = min(max(a, b), max(c, d))
        return (start, end) if start <= end else None
    if orientations[0] == orientations[1] or orientations[2] == orientations[3]:
        return None
    determinant = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
    t = ((c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0])) / determinant
    point = a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])
    return point, point


def edge_intersections(a: Shape, b: Shape) -> Iterable[tuple]:
    """Return the points and segments where the edges of two geometries intersect."""
    candidates = _near_edges(a.edges, b.edges)
    return filter(
        None, (_segment_intersection(a.edges[i], b.edges[j]) for i, j in candidates)
    )


def _is_simple_ring(ring: list) -> bool:
    edges = np.array([[*a, *b] for a, b in pairwise(ring) if a != b], float)
    if len(edges) < 3 or ring[0] != ring[-1] or not Shape(3, [(3, [ring])]).area:
        return False
    non_adjacent = [
        (i, j) for i, j in _near_edges(edges, edges) if 1 < j - i < len(edges) - 1
    ]
    return not any(_segment_intersection(edges[i], edges[j]) for i, j in non_adjacent)


def _point_in_polygon(point: Sequence[float], shape: Shape) -> bool:
    if not shape.polygons:
        return False
    x, y = point
    x0, y0, x1, y1 = shape.edges[(shape.edges[:, 1] > y) != (shape.edges[:, 3] > y)].T
    return bool(np.count_nonzero(x0 + (y - y0) * (x1 - x0) / (y1 - y0) > x) % 2)


@cache
def meets(a: Shape, b: Shape) -> bool:
    """Return whether two geometries intersect."""
    return (
        any(_point_in_polygon(path[0], b) for path in a.paths)
        or any(_point_in_polygon(path[0], a) for path in b.paths)
        or any(edge_intersections(a, b))
    )


@cache
def distance(a: Shape, b: Shape) -> float:
    """Return the minimum distance between two geometries."""

    def distance_to_edges(points, edges):
        offsets = np.array(points)[:, None] - edges[:, :2]
        vectors = edges[:, 2:] - edges[:, :2]
        lengths = np.maximum(np.hypot(*vectors.T), 1e-100)
        projection = (offsets * vectors).sum(2) / lengths
        perp_dist = (
            np.abs(offsets[..., 0] * vectors[:, 1] - offsets[..., 1] * vectors[:, 0])
            / lengths
        )
        endpoint_dist = np.linalg.norm(
            offsets - (projection > 0)[..., None] * vectors, axis=2
        )
        return (
            np.where(
                (0 < projection) & (projection < lengths), perp_dist, endpoint_dist
            )
            .min()
            .item()
        )

    return (
        0.0
        if meets(a, b)
        else min(
            distance_to_edges(a.vertices, b.edges),
            distance_to_edges(b.vertices, a.edges),
        )
    )


def overlay_areas(
    shapes: Sequence[Shape], x_range: Sequence[float] = (-math.inf, math.inf)
) -> Counter:
    """Return polygon overlay areas, keyed by the set of indices of the covering geometries."""
    shape_ids = np.concatenate(
        [[shape_id] * len(shape.edges) for shape_id, shape in enumerate(shapes)]
    )
    origin = shapes[0].vertices[0]
    edges = np.concatenate([shape.edges for shape in shapes]) - origin * 2
    west = x_range[0] - origin[0]
    east = x_range[1] - origin[0]
    xmin = edges[:, ::2].min(1)
    xmax = edges[:, ::2].max(1)
    mask = (xmin < xmax) & (xmax > west) & (xmin < east)
    edges = edges[mask]
    shape_ids = shape_ids[mask]
    xmin = xmin[mask]
    xmax = xmax[mask]
    x0, y0, x1, y1 = edges.T
    slope = (y1 - y0) / (x1 - x0)
    x_breaks = {*xmin.tolist(), *xmax.tolist()}
    for i, j in _near_edges(edges, edges):
        if i < j and slope[i] != slope[j]:
            x = x0[i] + (y0[j] + slope[j] * (x0[i] - x0[j]) - y0[i]) / (
                slope[i] - slope[j]
            )
            if max(xmin[i], xmin[j]) < x < min(xmax[i], xmax[j]):
                x_breaks.add(float(x))
    areas = Counter()
    for left, right in pairwise(sorted({min(max(x, west), east) for x in x_breaks})):
        active = (xmin <= left) & (xmax >= right)
        mid_ys = y0[active] + slope[active] * ((left + right) / 2 - x0[active])
        covering_ids = frozenset()
        crossings = sorted(zip(mid_ys.tolist(), shape_ids[active].tolist()))
        for (bottom, shape_id), (top, _) in pairwise(crossings):
            covering_ids ^= {shape_id}
            areas[covering_ids] += (top - bottom) * (right - left)
    areas.pop(frozenset(), None)
    return areas


def covered(covers: Sequence[Shape], zone: Shape | None = None) -> float:
    """Return the union area of polygon geometries, clipped to ``zone`` if given."""
    covers = list(dict.fromkeys(covers))
    if zone is None:
        return (
            sum(
                sum(overlay_areas(cluster).values())
                for cluster in cluster_by_bbox(covers)
            )
            + 0.0
        )
    if not covers:
        return 0.0
    west = max(zone.box[0], min(cover.box[0] for cover in covers))
    east = min(zone.box[2], max(cover.box[2] for cover in covers))
    areas = overlay_areas([zone, *covers], (west, east)) if west < east else {}
    return round(
        sum(area for key, area in areas.items() if 0 in key and len(key) > 1) + 0.0, 7
    )


@cache
def shared_area(a: Shape, b: Shape) -> float:
    """Return the intersection area of two geometries."""
    return covered([a], b) if a.polygons and b.polygons else 0.0


def length_inside(lines: Shape, *zone_groups: Sequence[Shape]) -> float:
    """Return the line length covered by at least one zone in every group, including boundaries."""
    total = 0.0
    zones = {zone for group in zone_groups for zone in group}
    for start, end in (pair for line in lines.lines for pair in pairwise(line)):
        segment = Shape(2, [(2, [start, end])])
        intersections = {
            zone: list(edge_intersections(segment, zone)) for zone in zones
        }
        split_points = {
            point
            for spans in intersections.values()
            for span in spans
            for point in span
        }
        for a, b in pairwise(sorted(split_points | {tuple(start), tuple(end)})):
            midpoint = [(float(a[axis]) + float(b[axis])) / 2 for axis in (0, 1)]
            covering_zones = {
                zone
                for zone in zones
                if _point_in_polygon(midpoint, zone)
                or any(low <= a < b <= high for low, high in intersections[zone])
            }
            total += math.dist(a, b) * all(
                covering_zones & set(group) for group in zone_groups
            )
    return total


def border_length(a: Shape, b: Shape) -> float:
    """Return the length over which the edges of two geometries coincide."""
    return sum(math.dist(*endpoints) for endpoints in edge_intersections(a, b)) + 0.0


def groups(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return the connected components of an undirected graph."""
    components = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger.extend(smaller)
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def near_pairs(
    left: Sequence[Shape], right: Sequence[Shape], margin: float = 0.0
) -> Iterable[tuple[int, int]]:
    """Yield the index pairs whose bounding boxes are within ``margin`` on both axes."""
    boxes = np.array([shape.box for shape in right]).reshape(-1, 4)
    mins = (boxes[:, :2] - margin).T.copy()
    maxs = (boxes[:, 2:] + margin).T.copy()
    for i, (xmin, ymin, xmax, ymax) in enumerate(shape.box for shape in left):
        mask = (
            (mins[0] <= xmax)
            & (mins[1] <= ymax)
            & (maxs[0] >= xmin)
            & (maxs[1] >= ymin)
        )
        yield from ((i, j) for j in np.flatnonzero(mask).tolist())


def cluster_by_bbox(shapes: Sequence[Shape]) -> list[list[Shape]]:
    """Group geometries into clusters connected by intersecting bounding boxes."""
    return groups(
        shapes, ((shapes[i], shapes[j]) for i, j in near_pairs(shapes, shapes))
    )


def _shares_area_or_border(a: Shape, b: Shape) -> bool:
    return meets(a, b) and (shared_area(a, b) > 0 or border_length(a, b) > 0)


def union_components(shapes: Sequence[Shape]) -> list[list[Shape]]:
    """Group polygons by connected component of their union, ignoring point-only contacts."""
    polygons = [polygon for shape in dict.fromkeys(shapes) for polygon in shape.pieces]
    candidates = (
        (polygons[i], polygons[j]) for i, j in near_pairs(polygons, polygons) if i < j
    )
    return groups(
        polygons, (pair for pair in candidates if _shares_area_or_border(*pair))
    )
