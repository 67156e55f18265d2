"""Dissolve operators: union all geometries that share the same grouping keys.

One group may hold most of a layer, so geometries are first unioned per tile. Parts that cannot touch
anything outside their tile are finalized, and only the rest are merged on coarser tiles. Parts that
still cross a tile boundary are grouped with those they touch into connected components (chains),
and each component is unioned separately. Geometries are neither clipped to tiles nor snapped. For a
component too large for one value, such as a whole road network, see ``pieces.dissolve_to_grid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import zero_if_null
from terralap.layer import BBOX, GEOMETRY
from terralap.operators.census import LayerSize, collect_join_stats
from terralap.operators.components import component_labels
from terralap.operators.join import self_join
from terralap.operators.layout import place
from terralap.operators.tiling import TILE_KEYS, Tiling, tile_window
from terralap.session import checkpoint

FEATURE_COUNT = "feature_count"
CHAIN_ID = "chain_id"

_FINALIZED_IN = "_settled_in"
_SINGLE_TASK_BYTES = 4 << 20
_TILE_GROWTH_FACTOR = 8


def dissolve(
    df: DataFrame,
    keys: Sequence[str] = (),
    weight: str | None = None,
    tilings: Sequence[Tiling] | None = None,
) -> DataFrame:
    """Return a layer with one row per group: the keys, ``feature_count`` and the union.

    Without keys there is exactly one row, whose geometry is null if no input is usable. A group's
    union must fit in one value, although its task only collects finalized parts. If the input rows
    are already unions, ``weight`` names the column that holds their feature counts.
    """
    disjoint_parts = _finished(_merge_on_tiles(df, keys, tilings, weight), keys)
    groups = disjoint_parts.groupBy(*keys).agg(
        zero_if_null(F.sum(FEATURE_COUNT)).alias(FEATURE_COUNT),
        F.array_sort(F.collect_list(GEOMETRY)).alias(GEOMETRY),
    )
    geometry = F.when(F.col(FEATURE_COUNT) > 0, st.collect(GEOMETRY))
    return layer.from_geometries(
        groups.withColumn(GEOMETRY, layer.evaluate_once(geometry)), layer.srid_of(df)
    )


def dissolve_to_pieces(
    polygons: DataFrame,
    keys: Sequence[str] = (),
    tilings: Sequence[Tiling] | None = None,
) -> DataFrame:
    """Return a layer with the keys and one row for each polygon of each group's union.

    A group may be of any size, but each connected component of polygons must fit in one value.
    """
    disjoint_parts = _finished(_merge_on_tiles(polygons, keys, tilings), keys)
    pieces = disjoint_parts.select(
        *keys, F.explode(st.polygons(GEOMETRY)).alias(GEOMETRY)
    )
    return layer.from_geometries(pieces, layer.srid_of(polygons))


def dissolve_to_parts(
    df: DataFrame, keys: Sequence[str] = (), tiling: Tiling | None = None
) -> DataFrame:
    """Union only within tiles, so that even a component spanning the map needs no large value.

    Returns a layer with the keys and a ``chain_id``. Parts with the same ``chain_id`` may overlap,
    and together form one connected component of the group's union.
    """
    tiling = tiling or Tiling.fit(collect_join_stats(layer.select(df)))
    parts = _assign_chain_ids(
        _explode_parts_with_ids(_merge_on_tiles(df, keys, [tiling]), keys, F.lit(True))
    )
    return layer.from_geometries(
        parts.select(*keys, CHAIN_ID, GEOMETRY), layer.srid_of(df)
    )


def union_measures() -> list[Column]:
    """Return the columns that describe a union: ``area_m2``, ``piece_count`` and the geometry."""
    return [
        st.area(GEOMETRY).alias("area_m2"),
        st.polygon_count(GEOMETRY).cast("bigint").alias("piece_count"),
        F.col(GEOMETRY),
    ]


def _finished(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the remaining connected parts, so that the geometries in each group are disjoint."""
    parts = _explode_parts_with_ids(parts, keys, is_split=F.isnull(_FINALIZED_IN))
    components = _assign_chain_ids(parts.where(F.isnull(_FINALIZED_IN))).groupBy(
        *keys, CHAIN_ID
    )
    aggregates = F.sum(FEATURE_COUNT).alias(FEATURE_COUNT), st.union_agg(
        GEOMETRY
    ).alias(GEOMETRY)
    merged = components.agg(*aggregates).drop(CHAIN_ID)
    return merged.union(parts.where(F.isnotnull(_FINALIZED_IN)).select(*merged.columns))


def _explode_parts_with_ids(
    parts: DataFrame, keys: Sequence[str], is_split: Column
) -> DataFrame:
    """Explode rows matching ``is_split`` into single parts, and give every row a unique ``_id``."""
    part_array = F.when(is_split, st.parts(GEOMETRY)).otherwise(F.array(GEOMETRY))
    exploded = parts.select(
        "*", F.posexplode(part_array).alias("_position", "_part")
    ).select(
        *keys,
        _FINALIZED_IN,
        F.expr(f"if(_position = 0, {FEATURE_COUNT}, 0) AS {FEATURE_COUNT}"),
        F.xxhash64(F.lit(0), *keys, *map(F.isnull, keys)).alias("_group"),
        F.col("_part").alias(GEOMETRY),
    )
    return checkpoint(
        layer.from_geometries(exploded).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )


def _assign_chain_ids(parts: DataFrame) -> DataFrame:
    """Assign a ``chain_id`` to each connected component of single parts within a group."""
    edges = self_join(layer.select(parts, "_id", "_group"), "_id").where(
        "_group_a = _group_b"
    )
    labels = component_labels(
        edges.select("_id_a", "_id_b", place()).toDF("a", "b", "place")
    )
    labelled = parts.join(labels.toDF("_id", "_label"), "_id", "left")
    return labelled.withColumn(CHAIN_ID, F.coalesce("_label", "_id"))


def _merge_on_tiles(
    df: DataFrame,
    keys: Sequence[str],
    tilings: Sequence[Tiling] | None,
    weight: str | None = None,
) -> DataFrame:
    """Merge parts on each tiling in turn, recording the tile in which a part was finalized."""
    feature_count = (F.col(weight) if weight else F.lit(1)).alias(FEATURE_COUNT)
    parts = layer.select(
        df, *keys, feature_count, F.expr(f"string(NULL) AS {_FINALIZED_IN}")
    )
    for tiling in tilings or _fit_tilings(layer.select(df)):
        parts = _merge_step(parts, keys, tiling)
    return parts


def _fit_tilings(df: DataFrame) -> list[Tiling]:
    """Plan fine-to-coarse tilings: undo hot tile splits, then grow tiles until few bytes cross them."""
    stats = collect_join_stats(df)
    base_tiling = Tiling.fit(stats)
    tilings = [base_tiling]
    for depth in reversed(range(0, len(base_tiling.divided), 2)):
        tilings.append(Tiling(base_tiling.size, base_tiling.divided[:depth]))
    while _estimate_cross_tile_bytes(stats.left, tilings[-1].size) > _SINGLE_TASK_BYTES:
        tilings.append(Tiling(tilings[-1].size * _TILE_GROWTH_FACTOR))
    return tilings


def _estimate_cross_tile_bytes(size: LayerSize, tile_size: int) -> float:
    """Estimate the total bytes of the geometries that cross a tile boundary."""
    return sum(
        num_bytes * min(2 * 4**level / tile_size, 1)
        for level, num_bytes in size.bytes_by_level.items()
    )


def _merge_step(parts: DataFrame, keys: Sequence[str], tiling: Tiling) -> DataFrame:
    """Merge each geometry in the tile of its lower left corner; its other tiles get only its bbox.

    A finalized row forms its own group, so it passes through unchanged.
    """
    is_primary_tile = F.expr(
        f"floor({BBOX}.xmin / _tile_size) = _tile_x AND floor({BBOX}.ymin / _tile_size) = _tile_y"
    )
    envelope = st.makeenvelope(
        *[F.col(f"{BBOX}.{bound}") for bound in ("xmin", "ymin", "xmax", "ymax")]
    )
    tiled = tiling.assign(parts).withColumns(
        {
            FEATURE_COUNT: F.when(is_primary_tile, F.col(FEATURE_COUNT)),
            GEOMETRY: F.when(is_primary_tile, F.col(GEOMETRY)),
            "_reaching_in": F.when(~is_primary_tile, envelope),
        }
    )
    merged = tiling.merge(
        tiled,
        [*keys, _FINALIZED_IN],
        feature_count=F.sum(FEATURE_COUNT),
        geometry=st.union_agg(GEOMETRY),
        _reaching_in=st.union_agg("_reaching_in"),
    )
    classified_parts = F.when(
        F.isnull(_FINALIZED_IN),
        st.split_interior_parts(GEOMETRY, tile_window(), "_reaching_in"),
    ).otherwise(F.expr(f"array(struct(true AS settled, {GEOMETRY} AS parts))"))
    return layer.from_geometries(
        merged.select(
            "*", F.posexplode(classified_parts).alias("_position", "_side")
        ).selectExpr(
            *map(layer.quoted, keys),
            f"if(_position = 0, {FEATURE_COUNT}, 0) AS {FEATURE_COUNT}",
            f"""coalesce({_FINALIZED_IN}, if(_side.settled, concat_ws(' ', {", ".join(TILE_KEYS)}), NULL))
                AS {_FINALIZED_IN}""",
            f"_side.parts AS {GEOMETRY}",
        )
    )
