"""Hierarchical square grid shared by the spatial join and tiling.

A cell at level ``n`` is ``4 ** n`` metres wide. A geometry's native level is the finest at which it
covers at most three cells per axis. The top level is a single cell covering all geometries.

The functions take and return SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TOP_LEVEL = 15
# Cells are about 16 km wide, so few typically sized features cross a cell boundary.
DEFAULT_LEVEL = 7


def cell_size(level: str | int) -> str:
    """Return the cell width in metres at the given level."""
    return f"if({level} = {TOP_LEVEL}, double('inf'), pow(4D, {level}))"


def native_level(box: str) -> str:
    """Return the finest level at which a bounding box is at most two cells wide."""
    extent = f"greatest({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin, 2D)"
    return f"int(least(ceil(log2({extent} / 2D) / 2D), {TOP_LEVEL}L))"


def expand_box(box: str, distance_m: float) -> str:
    """Expand a bounding box on all sides, adding a small tolerance so rounding drops no matches."""
    if distance_m == 0:
        return box
    margin = f"{distance_m * (1 + 1e-9) + 1e-6}D"
    return (
        f"struct({box}.xmin - {margin} AS xmin, {box}.ymin - {margin} AS ymin,"
        f" {box}.xmax + {margin} AS xmax, {box}.ymax + {margin} AS ymax)"
    )


def boxes_intersect(a: str, b: str) -> str:
    """Return a predicate that is true when two bounding boxes overlap or touch."""
    return (
        f"{a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax"
        f" AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax"
    )


def covered_cell_indices(box: str, axis: str, size: str) -> str:
    """Return the array of grid column (axis 'x') or row (axis 'y') indices that a box covers."""
    return f"sequence(floor({box}.{axis}min / {size}), floor({box}.{axis}max / {size}))"


def explode_cells(
    df: DataFrame, box: str, size: str, x_col: str, y_col: str
) -> DataFrame:
    """Explode to one row per cell covered by ``box``, with indices in ``x_col`` and ``y_col``."""
    for axis, name in (("x", x_col), ("y", y_col)):
        df = df.selectExpr(
            "*", f"explode({covered_cell_indices(box, axis, size)}) AS {name}"
        )
    return df
