"""Layers: DataFrames with attributes and one geometry per row.

A layer consists of attribute columns, two helper columns and the geometry:

* ``_bbox`` is the geometry's bounding box. Filters on it are pushed down to the Parquet scan.
* ``_problem`` is null if the geometry is usable, else 'null', 'unreadable', 'empty' or 'invalid'.
* ``geometry`` is little-endian WKB. Its metadata marks it as a geometry and holds the EPSG code.

Geometries are parsed and validated once, when the layer is created. Unusable ones are never
repaired: their rows remain in the layer, and the operators treat them as intersecting nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from terralap.functions import st
from terralap.functions.registry import register

GEOMETRY = "geometry"
BBOX = "_bbox"
PROBLEM = "_problem"
HELPER_COLUMNS = (BBOX, PROBLEM)
UNKNOWN_SRID = 0


def from_wkt(df: DataFrame, column: str, srid: int = UNKNOWN_SRID) -> DataFrame:
    """Create a 2D layer from a WKT column. The geometry becomes the last column."""
    return _from_inspected(df, column, st.inspect_wkt(named(column)), srid)


def from_wkb(
    df: DataFrame, column: str, srid: int = UNKNOWN_SRID, keep_z: bool = False
) -> DataFrame:
    """Create a layer from a WKB column of any byte order and dimension."""
    return _from_inspected(df, column, st.inspect_wkb(named(column), keep_z), srid)


def _from_inspected(
    df: DataFrame, column: str, inspected: Column, srid: int
) -> DataFrame:
    register(df.sparkSession)
    return df.select("*", evaluate_once(inspected).alias("_shape")).select(
        *[named(name) for name in df.drop(column, *HELPER_COLUMNS).columns],
        F.col("_shape.bbox").alias(BBOX),
        F.col("_shape.problem").alias(PROBLEM),
        as_geometry(F.col("_shape.geometry"), srid),
    )


def from_geometries(df: DataFrame, srid: int = UNKNOWN_SRID) -> DataFrame:
    """Create a layer from an operator-computed ``geometry`` column, which needs no validation."""
    with_bbox = df.drop(*HELPER_COLUMNS).withColumn(BBOX, st.bounds(GEOMETRY))
    problem = F.when(F.isnull(GEOMETRY), "null").when(F.isnull(BBOX), "empty")
    return with_bbox.select(
        *[named(name) for name in with_bbox.columns if name != GEOMETRY],
        problem.alias(PROBLEM),
        as_geometry(F.col(GEOMETRY), srid),
    )


def as_geometry(shape: Column, srid: int, name: str = GEOMETRY) -> Column:
    """Mark a WKB column as a layer's geometry in the given coordinate system."""
    return shape.alias(name, metadata={"encoding": "WKB", "srid": srid})


def is_geometry(field: StructField) -> bool:
    """Return whether a field's metadata marks it as a geometry."""
    return field.metadata.get("encoding") == "WKB"


def is_layer(df: DataFrame) -> bool:
    """Return whether a DataFrame has the columns that the operators expect."""
    return {GEOMETRY, *HELPER_COLUMNS} <= set(df.columns)


def geometry_column(layer: DataFrame) -> str:
    """Return the name of the first geometry column, identified by its field metadata."""
    for field in layer.schema:
        if is_geometry(field):
            return field.name
    raise ValueError(f"There is no geometry column among {layer.columns}")


def rename_geometry(layer: DataFrame, name: str = GEOMETRY) -> DataFrame:
    """Rename the geometry column, by default to the name that the operators expect."""
    return layer.withColumnRenamed(geometry_column(layer), name)


def srid_of(layer: DataFrame) -> int:
    """Return the layer's EPSG code, or 0 if it is unknown."""
    return layer.schema[geometry_column(layer)].metadata["srid"]


def with_srid(layer: DataFrame, srid: int) -> DataFrame:
    """Set the layer's EPSG code without reprojecting its coordinates."""
    return layer.withMetadata(geometry_column(layer), {"encoding": "WKB", "srid": srid})


def common_srid(*srids: int) -> int:
    """Return the shared EPSG code, ignoring unknown codes, or 0 if all are unknown.

    Conflicting codes raise ``ValueError``, because geometries are never reprojected.
    """
    known_srids = set(srids) - {UNKNOWN_SRID}
    if len(known_srids) > 1:
        raise ValueError(
            f"The shapes are in different coordinate systems: EPSG {sorted(known_srids)}"
        )
    return known_srids.pop() if known_srids else UNKNOWN_SRID


def select(layer: DataFrame, *columns: Column | str) -> DataFrame:
    """Select attribute columns or expressions, keeping the geometry and helper columns."""
    return layer.select(*columns, *HELPER_COLUMNS, GEOMETRY)


def filter_usable(layer: DataFrame) -> DataFrame:
    """Keep the rows whose geometry is usable in an overlay."""
    return layer.where(f"{PROBLEM} IS NULL")


def bbox_intersects(box: Sequence[float], margin: float = 0.0) -> Column:
    """Return whether the row's bounding box intersects ``box`` expanded by ``margin``.

    ``box`` is (xmin, ymin, xmax, ymax). The predicate only compares against literals, so it can be
    pushed down to skip Parquet row groups and pages.
    """
    (xmin, ymin, xmax, ymax), row_bbox = box, F.col(BBOX)
    return (
        (row_bbox.xmax >= xmin - margin)
        & (row_bbox.xmin <= xmax + margin)
        & (row_bbox.ymax >= ymin - margin)
        & (row_bbox.ymin <= ymax + margin)
    )


def if_usable(measure: Column) -> Column:
    """Evaluate ``measure`` for rows with a usable geometry, and return null otherwise."""
    return F.when(F.isnull(PROBLEM), measure)


def nullify_unusable(layer: DataFrame) -> DataFrame:
    """Put null in the place of every unusable shape."""
    column = geometry_column(layer)
    return layer.withColumn(
        column, as_geometry(if_usable(named(column)), srid_of(layer), column)
    )


def area() -> Column:
    """Return the row's area in square metres; null if its geometry is unusable."""
    return if_usable(st.area(GEOMETRY))


def length() -> Column:
    """Return the row's line length in metres; null if its geometry is unusable."""
    return if_usable(st.length(GEOMETRY))


def visible_columns(layer: DataFrame) -> list[str]:
    """List the user-facing columns, excluding underscore-prefixed helper columns."""
    return [name for name in layer.columns if not name.startswith("_")]


def drop_helper_columns(layer: DataFrame) -> DataFrame:
    """Return only the user-facing attribute and geometry columns."""
    return layer.selectExpr(*map(quoted, visible_columns(layer)))


def attributes(layer: DataFrame) -> DataFrame:
    """Return only the attribute columns."""
    return drop_helper_columns(layer).drop(geometry_column(layer))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column whose name may contain dots or other special characters."""
    return F.col(quoted(name))


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 of a geometry or other large value, as a grouping or join key."""
    return F.unhex(F.sha2(value, 256))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated exactly once per row, in this projection.

    Catalyst inlines a plain projection into every filter that references it, and pushes those
    filters into join conditions. It does neither with the output of a generator.
    """
    return F.explode(F.array(expr))
