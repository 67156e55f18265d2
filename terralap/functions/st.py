"""Spark column functions for planar geometry.

Geometries are stored as WKB in binary columns. Every function runs in the executor JVM, using the
JTS library bundled with Spark, and is also available in SQL with the prefix ``st_``. Null input
returns null. Measurements ignore Z. Except for the conversions, the functions expect valid
geometries; see ``terralap.layer.filter_usable``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def inspect_wkt(text: ColumnOrName) -> Column:
    """Parse WKT into a struct of ``geometry``, ``bbox``, ``problem`` and ``detail``.

    Never raises an error or repairs the geometry. ``problem`` is null for a usable geometry, and
    otherwise 'null', 'unreadable', 'empty' or 'invalid'.
    """
    return F.call_function("st_inspect_wkt", text)


def inspect_wkb(wkb: ColumnOrName, keep_z: bool = False) -> Column:
    """Parse ISO or extended WKB of either byte order, with the same output as ``inspect_wkt``."""
    return F.call_function("st_inspect_wkb", wkb, F.lit(keep_z))


def geomfromtext(text: ColumnOrName) -> Column:
    """Convert WKT to 2D WKB, raising an error if the text is not a complete geometry."""
    return F.call_function("st_geomfromtext", text)


def fromwkt(text: ColumnOrName) -> Column:
    """Convert WKT to 2D WKB. An unusable shape gives null."""
    return F.call_function("st_fromwkt", text)


def fromwkb(wkb: ColumnOrName) -> Column:
    """Convert WKB of any byte order and dimension to 2D WKB. An unusable shape gives null."""
    return F.call_function("st_fromwkb", wkb)


def flat_paths(shape: ColumnOrName) -> Column:
    """Encode each ring, line or point as little-endian double pairs, exterior rings clockwise."""
    return F.call_function("st_flat_paths", shape)


def astext(shape: ColumnOrName) -> Column:
    """Return 2D WKT that round-trips without loss of precision."""
    return F.call_function("st_astext", shape)


def force2d(shape: ColumnOrName) -> Column:
    """Return little-endian WKB without Z and M, preserving geometry type and vertex order."""
    return F.call_function("st_force2d", shape)


def canonicalize(shape: ColumnOrName) -> Column:
    """Return canonical bytes that match for identical vertex sequences, ignoring MULTI wrappers.

    Returns null for an empty geometry.
    """
    return F.call_function("st_canonical", shape)


def nest_rings(shape: ColumnOrName) -> Column:
    """Assemble a file's flat list of rings into polygons: clockwise shells and their holes."""
    return F.call_function("st_nest_rings", shape)


def unpack(packed: ColumnOrName, grid: ColumnOrName) -> Column:
    """Decode a Shapefile geometry, or a geodatabase geometry with the given ``grid``, to WKB.

    The grid holds three origins and three scales. An undecodable geometry yields empty bytes.
    """
    return F.call_function("st_unpack", packed, grid)


def repair(shape: ColumnOrName) -> Column:
    """Repair a possibly invalid geometry into valid polygons; empty if it encloses no area.

    A ring encloses everything it winds around, regardless of orientation. Each polygon covers its
    exterior ring's area minus its holes, and the result is the union of all polygons.
    """
    return F.call_function("st_repair", shape)


def task() -> Column:
    """Return the row's partition id. Unlike ``spark_partition_id``, it allows filter pushdown."""
    return F.call_function("st_task")


def cached_geometry(digest: ColumnOrName, shape: Column) -> Column:
    """Look up a geometry by digest in the task's cache, evaluating ``shape`` only on a miss.

    The digest may be null. Spark copies a binary value each time it reads it from a row. For a
    large geometry with many join matches, copying costs far more than the spatial operation.
    """
    cached = F.call_function("st_recall", digest)
    return F.coalesce(cached, F.call_function("st_remember", digest, shape), shape)


def makeenvelope(*corners: Column | float) -> Column:
    """Build a rectangle from xmin, ymin, xmax and ymax."""
    return F.call_function("st_makeenvelope", *map(F.lit, corners))


def bounds(shape: ColumnOrName) -> Column:
    """Return a struct of ``xmin``, ``ymin``, ``xmax`` and ``ymax``; null for an empty geometry."""
    return F.call_function("st_bounds", shape)


def area(shape: ColumnOrName) -> Column:
    """Return the total polygon area in square metres, excluding holes; 0 for lines and points."""
    return F.call_function("st_area", shape)


def length(shape: ColumnOrName) -> Column:
    """Return the total line length in metres; 0 for polygons and points."""
    return F.call_function("st_length", shape)


def total_turning_angle(shape: ColumnOrName) -> Column:
    """Return the sum of the turning angles along the lines, in radians."""
    return F.call_function("st_turning", shape)


def dimension(shape: ColumnOrName) -> Column:
    """Return 2 if the geometry has polygons, else 1 if it has lines, else 0."""
    return F.call_function("st_dimension", shape)


def vertex_count(shape: ColumnOrName) -> Column:
    """Return the number of vertices, including each ring's closing vertex."""
    return F.call_function("st_vertex_count", shape)


def path_count(shape: ColumnOrName) -> Column:
    """Return the number of lines."""
    return F.call_function("st_path_count", shape)


def polygon_count(shape: ColumnOrName) -> Column:
    """Return the number of polygons."""
    return F.call_function("st_polygon_count", shape)


def hole_count(shape: ColumnOrName) -> Column:
    """Return the number of holes across all polygons."""
    return F.call_function("st_hole_count", shape)


def place_count(shape: ColumnOrName) -> Column:
    """Return the number of connected components, where parts that share a point are connected."""
    return F.call_function("st_place_count", shape)


def z_values(shape: ColumnOrName) -> Column:
    """Return the array of Z values; empty for a 2D geometry."""
    return F.call_function("st_heights", shape)


def line_endpoints(shape: ColumnOrName) -> Column:
    """Return the first and last vertex of each line, as an array of ``x``, ``y`` structs."""
    return F.call_function("st_line_ends", shape)


def min_vertex(shape: ColumnOrName) -> Column:
    """Return the minimum vertex, ordered by ``x`` and then ``y``."""
    return F.call_function("st_least_vertex", shape)


def anchor(shape: ColumnOrName) -> Column:
    """Return a point on the geometry that tends to match for heavily overlapping geometries."""
    return F.call_function("st_anchor", shape)


def pointonsurface(shape: ColumnOrName) -> Column:
    """Return a point geometry that lies on the input. For polygons, it lies in the interior."""
    return F.call_function("st_pointonsurface", shape)


def cells(
    shape: ColumnOrName, size: Column | float, margin: Column | float = 0.0
) -> Column:
    """Return the square grid cells that overlap the bounding box, expanded by ``margin``.

    Explode the cells on both sides of a join, and join on ``is_reference_cell``. In SQL, this is
    ``ST_Cells(shape, size)`` or ``ST_Cells_Within(shape, size, margin)``.
    """
    return F.call_function("st_cells_within", shape, F.lit(size), F.lit(margin))


def is_reference_cell(cell: ColumnOrName, other: ColumnOrName) -> Column:
    """Return whether two ``cells`` entries are the same cell and their pair's reference cell.

    This deduplicates join candidates: it is true in exactly one cell if the two bounding boxes
    intersect, and in none otherwise.
    """
    return F.call_function("st_owns_pair", cell, other)


def border_edges(polygon: ColumnOrName, window: ColumnOrName) -> Column:
    """Return the polygon edges that lie on the boundary of an enclosing window.

    Each edge is a struct. ``line`` is its constant x (``axis`` 0) or y coordinate, ``start`` and
    ``end`` give its extent, and ``ahead`` says whether the window is on the higher-coordinate side.
    """
    return F.call_function("st_border_edges", polygon, window)


def z_order(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a Z-order sort key that preserves spatial locality."""
    return F.call_function("st_z_order", x, y)


def intersects(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return whether the geometries intersect, including when they only touch."""
    return F.call_function("st_intersects", a, b)


def distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the minimum distance; 0 if the geometries intersect, and null if either is empty."""
    return F.call_function("st_distance", a, b)


def dwithin(a: ColumnOrName, b: ColumnOrName, metres: Column | float) -> Column:
    """Return whether the minimum distance is at most ``metres``. Empty geometries never match."""
    return F.call_function("st_dwithin", a, b, F.lit(metres))


def intersection(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the intersection of two geometries: polygons, lines, points or a mix of them."""
    return F.call_function("st_intersection", a, b)


def intersection_area(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the area of the intersection in square metres."""
    return F.call_function("st_intersection_area", a, b)


def boundary(shape: ColumnOrName) -> Column:
    """Return the polygon rings as lines."""
    return F.call_function("st_boundary", shape)


def parts(shape: ColumnOrName) -> Column:
    """Return an array of the geometry's individual polygons, lines and points."""
    return F.call_function("st_parts", shape)


def coverage_bitmap(zone: ColumnOrName, cover: ColumnOrName) -> Column:
    """Return a bitmap of 32,768 fixed sample points in the zone's bounding box.

    A bit is set if its point lies in both geometries.
    """
    return F.call_function("st_samples_inside", zone, cover)


def polygons(shape: ColumnOrName) -> Column:
    """Return an array of the geometry's individual polygons."""
    return F.call_function("st_polygons", shape)


def collect(shapes: ColumnOrName) -> Column:
    """Collect the parts of an array of geometries into one geometry, without unioning them."""
    return F.call_function("st_collect", shapes)


def clip(shape: ColumnOrName, window: ColumnOrName) -> Column:
    """Clip the geometry's polygons to a window; null if the result has no area."""
    return F.call_function("st_clip", shape, window)


def tiles(shape: ColumnOrName, size: Column | float) -> Column:
    """Split polygons along a square grid into an array of ``x``, ``y``, ``piece`` structs."""
    return F.call_function("st_tiles", shape, F.lit(size))


def erase(shape: ColumnOrName, mask: ColumnOrName) -> Column:
    """Subtract the polygons of ``mask`` from the polygons of ``shape``."""
    return F.call_function("st_erase", shape, mask)


def priority_overlay(shapes: ColumnOrName) -> Column:
    """Overlay an array of geometries in priority order, highest first.

    Returns an array with one struct per polygon: the zero-based input index ``sheet``, the
    ``polygon``, and its uncovered part ``exposed``, which is null if no higher-priority geometry
    intersects it.
    """
    return F.call_function("st_stack", shapes)


def split_interior_parts(
    shape: ColumnOrName, window: ColumnOrName, neighbours: ColumnOrName
) -> Column:
    """Split a geometry into up to two structs of ``settled`` and ``parts``.

    ``settled`` marks parts that lie strictly inside the window and don't intersect
    ``neighbours``, which may be null.
    """
    return F.call_function("st_settle", F.array(shape, window, neighbours))


def union_agg(shape: ColumnOrName) -> Column:
    """Aggregate function: return the union of a group's geometries, or null if there are none.

    For groups with a large spatial extent, use ``terralap.operators.dissolve``.
    """
    return F.call_function("st_union_agg", shape)


def intervals_inside(line: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the intervals, in metres along a line, that lie inside a zone or on its boundary."""
    return F.call_function("st_stretches_inside", line, zone)


def interval_union_agg(intervals: ColumnOrName) -> Column:
    """Aggregate function: merge intervals along the same line."""
    return F.call_function("st_stretch_union_agg", intervals)


def interval_length(intervals: ColumnOrName) -> Column:
    """Return the length covered by the intervals, in metres."""
    return F.call_function("st_stretch_length", intervals)


def interval_overlap_length(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the overlap in metres between two sets of intervals along the same line."""
    return F.call_function("st_stretch_common_length", a, b)
