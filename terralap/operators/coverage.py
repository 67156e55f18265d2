"""Computes the area covered by polygons, counting overlaps once.

Polygons are clipped to tiles and unioned per tile. Tiles are disjoint, so their areas can be summed
and no task ever holds all the polygons of a zone, an owner or a year. Zones are intersected with
the unioned cover rather than with each polygon, so the cost stays linear even when both sides have
many duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import zero_if_null
from terralap.layer import BBOX, GEOMETRY
from terralap.operators import cells
from terralap.operators.census import collect_join_stats
from terralap.operators.groups import union_all
from terralap.operators.tiling import TILE_KEYS, Tiling

_SMALL_ZONE_BYTES = 2048


def footprint(
    polygons: DataFrame, keys: Sequence[str] = (), tiling: Tiling | None = None
) -> DataFrame:
    """Union each group's polygons per tile, returning the group keys, tile keys and ``geometry``."""
    tiling = tiling or Tiling.fit(collect_join_stats(layer.select(polygons)))
    clipped = tiling.cut(layer.select(polygons, *keys))
    return tiling.merge(clipped, keys, geometry=st.union_agg(GEOMETRY))


def covered_area(
    polygons: DataFrame, keys: Sequence[str], tiling: Tiling | None = None
) -> DataFrame:
    """Return the keys and ``area_m2``, the area of the union of each group's polygons."""
    return (
        footprint(polygons, keys, tiling)
        .groupBy(*keys)
        .agg(F.sum(st.area(GEOMETRY)).alias("area_m2"))
    )


def flatten(
    polygons: DataFrame,
    rank_col: str,
    highest_on_top: bool = False,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Union polygons by ``rank_col`` and overlay the results in rank order.

    Returns the tile keys, the rank, each ``polygon`` of its union, and the ``exposed`` part that no
    higher-priority rank covers. The exposed parts don't overlap, and their union equals the input's.
    """
    ranked_unions = F.sort_array(
        F.collect_list(F.struct(rank_col, GEOMETRY)), asc=not highest_on_top
    )
    return (
        footprint(polygons, [rank_col], tiling)
        .groupBy(*TILE_KEYS)
        .agg(ranked_unions.alias("_sheets"))
        .select(
            *TILE_KEYS,
            F.col("_sheets")[rank_col].alias("_ranks"),
            f"_sheets.{GEOMETRY}",
        )
        .select(*TILE_KEYS, "_ranks", F.inline(st.priority_overlay(GEOMETRY)))
        .select(
            *TILE_KEYS,
            F.expr("_ranks[sheet]").alias(rank_col),
            "polygon",
            F.coalesce("exposed", "polygon").alias("exposed"),
        )
    )


def zonal_cover(
    zones: DataFrame,
    key: str,
    covers: DataFrame,
    rank_col: str,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Compute the area of each zone covered by each rank of ``covers``.

    Returns the zone's unique ``key``, the rank, ``covered_m2``, and ``added_m2``, which is the area
    that no lower rank covers. Zone and rank pairs that don't overlap may be omitted.
    """
    zones = layer.select(zones, key)
    covers = layer.select(covers, rank_col)
    tiling = _resolve_tiling(zones, covers, tiling)
    cover_parts = flatten(covers, rank_col, tiling=tiling)
    added_area = F.when(F.expr("exposed = polygon"), F.col("covered_m2")).otherwise(
        st.intersection_area(GEOMETRY, "exposed")
    )
    return (
        _overlay(zones, cover_parts, tiling)
        .where("covered_m2 > 0")
        .groupBy(key, rank_col)
        .agg(
            F.sum("covered_m2").alias("covered_m2"), F.sum(added_area).alias("added_m2")
        )
    )


def layered_cover(
    zones: DataFrame, key: str, covers: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the coverage of every usable zone by several named layers, in order.

    Returns the zone's attributes and ``area_m2``. For each layer, ``<name>_m2`` is the area that it
    covers, and ``up_to_<name>_m2`` is the cumulative area covered by it or any earlier layer.
    """
    layer.common_srid(*map(layer.srid_of, covers.values()))
    ranked_covers, aggregates = [], {}
    for rank, (name, cover) in enumerate(covers.items()):
        ranked_covers.append(layer.select(cover, F.lit(rank).alias("_rank")))
        aggregates[f"{name}_m2"] = F.sum(
            F.when(F.col("_rank") == rank, F.col("covered_m2"))
        )
        aggregates[f"up_to_{name}_m2"] = F.sum(
            F.when(F.col("_rank") <= rank, F.col("added_m2"))
        )
    totals = (
        zonal_cover(zones, key, union_all(ranked_covers), "_rank")
        .groupBy(key)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    zone_areas = layer.attributes(
        layer.filter_usable(zones).withColumn("area_m2", st.area(GEOMETRY))
    )
    return zone_areas.join(totals, key, "left").withColumns(
        {name: F.least(zero_if_null(name), "area_m2") for name in aggregates}
    )


def zonal_area(
    zones: DataFrame,
    key: str,
    covers: DataFrame,
    group_cols: Sequence[str] = (),
    tiling: Tiling | None = None,
) -> DataFrame:
    """Like ``zonal_cover``, but measure each group of covers independently.

    Returns the zone's unique ``key``, the grouping columns and ``covered_m2``.
    """
    zones = layer.select(zones, key)
    covers = layer.select(covers, *group_cols)
    tiling = _resolve_tiling(zones, covers, tiling)
    cover_parts = footprint(covers, group_cols, tiling).select(
        *TILE_KEYS, *group_cols, F.explode(st.polygons(GEOMETRY)).alias("polygon")
    )
    return (
        _overlay(zones, cover_parts, tiling)
        .groupBy(key, *group_cols)
        .agg(F.sum("covered_m2").alias("covered_m2"))
    )


def holding_cover(
    holdings: DataFrame,
    keys: Sequence[str],
    covers: DataFrame,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Compute the coverage of groups of polygons that may overlap each other.

    Returns the keys, and the total ``area_m2`` and ``covered_m2`` of each group's union.
    """
    tiling = _resolve_tiling(layer.select(holdings), layer.select(covers), tiling)
    cover = footprint(covers, tiling=tiling).withColumnRenamed(GEOMETRY, "_cover")
    return (
        tiling.join(footprint(holdings, keys, tiling), cover, "left")
        .groupBy(*keys)
        .agg(
            F.sum(st.area(GEOMETRY)).alias("area_m2"),
            zero_if_null(F.sum(st.intersection_area(GEOMETRY, "_cover"))).alias(
                "covered_m2"
            ),
        )
    )


def erase(
    zones: DataFrame, key: str, covers: DataFrame, tiling: Tiling | None = None
) -> DataFrame:
    """Subtract the union of ``covers`` from each usable zone. The zones need a unique ``key``.

    Returns the zone layer with each remaining geometry, which may be an empty polygon.
    """
    tiling = _resolve_tiling(layer.select(zones), layer.select(covers), tiling)
    cover = footprint(covers, tiling=tiling).withColumnRenamed(GEOMETRY, "_cover")
    attribute_aggs = [
        F.first(name).alias(name) for name in layer.attributes(zones).drop(key).columns
    ]
    difference = (
        tiling.join(tiling.cut(zones), cover, "left")
        .withColumn(GEOMETRY, F.coalesce(st.erase(GEOMETRY, "_cover"), GEOMETRY))
        .groupBy(key)
        .agg(*attribute_aggs, st.union_agg(GEOMETRY).alias(GEOMETRY))
    )
    return layer.from_geometries(difference, layer.srid_of(zones))


def grid_cover(polygons: DataFrame, cell_size: int) -> DataFrame:
    """Return ``cell_x``, ``cell_y`` and ``covered_m2`` for the cells of a regular square grid."""
    parts = footprint(polygons).select(F.explode(st.polygons(GEOMETRY)).alias(GEOMETRY))
    return (
        Tiling(cell_size)
        .cut(layer.from_geometries(parts))
        .groupBy(F.col("_tile_x").alias("cell_x"), F.col("_tile_y").alias("cell_y"))
        .agg(F.least(F.sum(st.area(GEOMETRY)), F.lit(cell_size**2)).alias("covered_m2"))
    )


def _resolve_tiling(
    zones: DataFrame, covers: DataFrame, tiling: Tiling | None
) -> Tiling:
    layer.common_srid(layer.srid_of(zones), layer.srid_of(covers))
    return tiling or Tiling.fit(collect_join_stats(zones, covers))


def _overlay(zones: DataFrame, cover_parts: DataFrame, tiling: Tiling) -> DataFrame:
    """Join zones to each ``polygon`` in their tile by bounding box, and add ``covered_m2``.

    The polygons are already clipped to the tile, so a zone is clipped only to reduce shuffle size.
    """
    parts_with_bbox = cover_parts.withColumn("_polygon_box", st.bounds("polygon"))
    return (
        tiling.join(tiling.cut(zones, whole_below=_SMALL_ZONE_BYTES), parts_with_bbox)
        .where(cells.boxes_intersect(BBOX, "_polygon_box"))
        .withColumn(
            "covered_m2", layer.evaluate_once(st.intersection_area(GEOMETRY, "polygon"))
        )
    )
