"""Spatial partitioning into tiles small enough for a single task to merge their geometries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.layer import BBOX, GEOMETRY
from terralap.operators import cells
from terralap.operators.census import (
    HOT_CELL_ROWS,
    MAX_HOT_CELLS,
    EMPTY_STATS,
    JoinStats,
    collect_join_stats,
)
from terralap.operators.groups import salted_join

TILE_KEYS = ["_tile_x", "_tile_y", "_tile_size"]

_MIN_ROWS_PER_SALT = 64
# Merging even a few megabytes takes seconds, but AQE would coalesce them into a single partition.
_TASKS_FOR_SMALL_INPUT = 8


@dataclass(frozen=True)
class Tiling:
    """A grid of square tiles, ``size * unit`` metres wide, with hot tiles subdivided 4x4.

    ``divided`` has one entry per subdivision step: the (x, y) indices of the tiles to subdivide, or
    None to subdivide every tile from the previous step. If ``salts`` is greater than 1, each tile's
    geometries are pre-aggregated in that many salt buckets. ``tasks`` optionally sets the number of
    partitions used for merging.
    """

    size: int
    divided: list[set[tuple[int, int]] | None] = field(default_factory=list)
    salts: int = 1
    tasks: int | None = None
    unit: float = 1.0

    @classmethod
    def of_cells(cls, cell_size: float, *layers: DataFrame) -> Tiling:
        """Fit a tiling to one or two layers so that each tile lies within a single grid cell."""
        if not cell_size > 0:
            raise ValueError(f"The cell size must be positive: {cell_size}")
        unit = cell_size / 4**cells.DEFAULT_LEVEL
        stats = collect_join_stats(
            *[_scale_bbox_to_units(layer.select(df), unit) for df in layers]
        )
        return replace(cls.fit(stats, cells.DEFAULT_LEVEL), unit=unit)

    @classmethod
    def fit(cls, stats: JoinStats, level: int | None = None) -> Tiling:
        """Fit a tiling, subdividing tiles while they contain many geometries far below tile size.

        Subdividing would only replicate overlapping geometries as large as the tile, so that skew
        is handled by salting instead. ``level`` optionally sets the tile size before subdivision.
        """
        if stats is EMPTY_STATS:
            return cls(4**cells.DEFAULT_LEVEL, tasks=_TASKS_FOR_SMALL_INPUT)
        max_level = max(stats.left.levels[-1], stats.right.levels[-1])
        root_level = level or max(cells.DEFAULT_LEVEL, max_level - 3)
        subdivisions: list[set[tuple[int, int]] | None] = []
        for level in range(root_level, 0, -1):
            hot_cells = [cell for cell in stats.crowded if cell.level == level]
            tiles_to_split = {
                (cell.x, cell.y)
                for cell in hot_cells
                if max(side.rows - side.large for side in (cell.left, cell.right))
                > HOT_CELL_ROWS
            }
            if not tiles_to_split:
                break
            subdivisions.append(
                None if len(hot_cells) == MAX_HOT_CELLS else tiles_to_split
            )
        num_salts = max(math.isqrt(stats.largest_pile // _MIN_ROWS_PER_SALT), 1)
        return cls(4**root_level, subdivisions, num_salts)

    def merge(
        self, tiled: DataFrame, keys: Sequence[str], **aggregations: Column
    ) -> DataFrame:
        """Aggregate by tile and ``keys``.

        Salting applies each aggregation twice, so it must also accept its own named output as
        input. Without skew, pre-aggregation would not reduce the shuffle. Rows are then partitioned
        by tile only, so later per-tile operations need no further shuffle.
        """
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        if self.salts > 1:
            salt = F.expr(f"pmod(hash({BBOX}), {self.salts}) AS _salt")
            tiled = tiled.groupBy(*TILE_KEYS, *keys, salt).agg(*agg_exprs)
        else:
            tiled = (
                tiled.repartition(self.tasks, *TILE_KEYS)
                if self.tasks
                else tiled.repartition(*TILE_KEYS)
            )
        return tiled.groupBy(*TILE_KEYS, *keys).agg(*agg_exprs)

    def join(
        self, tiled: DataFrame, merged: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows to their tile's aggregates, using a salted join if the data is skewed."""
        if self.salts > 1:
            return salted_join(tiled, merged.hint("merge"), TILE_KEYS, how)
        return tiled.join(merged.hint("merge"), TILE_KEYS, how)

    def assign(self, df: DataFrame) -> DataFrame:
        """Replicate each usable row, unclipped, to every tile that its bounding box intersects.

        The returned bounding boxes are expressed in the tiling's units.
        """
        scaled = _scale_bbox_to_units(layer.filter_usable(df), self.unit)
        # A plain literal would be constant-folded out of some keys, causing extra shuffles.
        with_tile_size = scaled.withColumn(
            "_tile_size", layer.evaluate_once(F.expr(f"{self.size}L"))
        )
        tiled = cells.explode_cells(
            with_tile_size, BBOX, "_tile_size", "_tile_x", "_tile_y"
        )
        for depth, tiles in enumerate(self.divided):
            tiled = _subdivide_tiles(tiled, self.size // 4**depth, tiles)
        return tiled

    def cut(self, polygons: DataFrame, whole_below: int = 0) -> DataFrame:
        """Clip a polygon layer to the tile boundaries.

        Returns the attributes, the tile keys and the clipped ``geometry``. ``_bbox`` still bounds
        the original geometry. Geometries smaller than ``whole_below`` bytes are not clipped.
        """
        in_one_tile = " AND ".join(
            f"floor({BBOX}.{axis}min / _tile_size) = floor({BBOX}.{axis}max / _tile_size)"
            for axis in "xy"
        )
        skip_clip = F.expr(f"{in_one_tile} OR length({GEOMETRY}) < {whole_below}")
        clipped = F.when(skip_clip, F.col(GEOMETRY)).otherwise(
            st.clip(GEOMETRY, tile_window(self.unit))
        )
        return (
            self.assign(polygons)
            .withColumn("_piece", layer.evaluate_once(clipped))
            .where("_piece IS NOT NULL")
            .drop(GEOMETRY, layer.PROBLEM)
            .withColumnRenamed("_piece", GEOMETRY)
        )


def tile_window(unit: float = 1.0) -> Column:
    """Return the envelope of each row's tile."""
    bounds = ("_tile_x", "_tile_y", "(_tile_x + 1)", "(_tile_y + 1)")
    return st.makeenvelope(
        *[F.expr(f"{bound} * _tile_size") * unit for bound in bounds]
    )


def _scale_bbox_to_units(df: DataFrame, unit: float) -> DataFrame:
    bounds = [
        (F.col(BBOX)[bound] / unit).alias(bound)
        for bound in ("xmin", "ymin", "xmax", "ymax")
    ]
    return df if unit == 1 else df.withColumn(BBOX, F.struct(*bounds))


def _subdivide_tiles(
    tiled: DataFrame, size: int, tiles: set[tuple[int, int]] | None
) -> DataFrame:
    split_condition = f"_tile_size = {size}L"
    if tiles is not None:
        tile_literals = ", ".join(f"'{x} {y}'" for x, y in sorted(tiles))
        split_condition += f" AND concat(_tile_x, ' ', _tile_y) IN ({tile_literals})"
    tiled = tiled.selectExpr("*", f"if({split_condition}, 4, 1) AS _parts")
    tiled = tiled.withColumn("_tile_size", F.expr("_tile_size DIV _parts"))
    for axis in "xy":
        first_index = (
            f"greatest(_tile_{axis} * _parts, floor({BBOX}.{axis}min / _tile_size))"
        )
        last_index = f"least((_tile_{axis} + 1) * _parts - 1, floor({BBOX}.{axis}max / _tile_size))"
        tiled = tiled.withColumn(
            f"_tile_{axis}", F.expr(f"explode(sequence({first_index}, {last_index}))")
        )
    return tiled.drop("_parts")
