"""Exact nearest neighbour search with no distance limit.

Targets are indexed in a pyramid of cells, each storing the bounding box of its geometries and one
of their vertices. Queries descend the pyramid through joins using branch and bound: a vertex gives
an upper bound on the nearest distance, and cells whose box is farther away are pruned. Queries in
sparse and dense areas therefore have similarly few candidates, and no search radius is needed.

The targets in a leaf cell are hashed into buckets. Distances are computed to the target with the
smallest key in each bucket, and to the rest only if they could still be nearer or win a tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import round_to_hundredths
from terralap.layer import BBOX, GEOMETRY
from terralap.operators.groups import salted_join
from terralap.session import checkpoint, kept

_LEAF_METRES = 512
_NUM_BUCKETS = 256
_BUCKET_KEYS = ["x", "y", "bucket"]
# Each cell has 8 x 8 children.
_LEVEL_SHIFT_BITS = 3
_FAN_OUT = 64
# A cell takes about 120 bytes.
_MAX_BROADCAST_CELLS = 80_000
# Distances are compared at two decimal places, so slightly farther targets may still win a tie.
_TIE_TOLERANCE_METRES = 0.011

_ENCLOSING_BOX_SQL = """struct(min(box.xmin) AS xmin, min(box.ymin) AS ymin,
                        max(box.xmax) AS xmax, max(box.ymax) AS ymax) AS box"""
_ANY_VERTEX_SQL = "struct(first(vertex.x) AS x, first(vertex.y) AS y) AS vertex"
_CHILDREN_SQL = "collect_list(struct(x, y, box, vertex)) AS children"
_BOX_DISTANCE_SQL = f"""hypot(greatest(box.xmin - {BBOX}.xmax, {BBOX}.xmin - box.xmax, 0D),
                          greatest(box.ymin - {BBOX}.ymax, {BBOX}.ymin - box.ymax, 0D))"""


def nearest(queries: DataFrame, targets: DataFrame, target_key: str) -> DataFrame:
    """Add the nearest target's ``target_key`` and ``distance_m`` to each query row.

    Distances are rounded to two decimal places, and ties are broken by the smallest key. Both
    columns are null if the query geometry is unusable or no target has a usable geometry.
    """
    layer.common_srid(layer.srid_of(queries), layer.srid_of(targets))
    leaves = checkpoint(_assign_leaf_cells(targets, target_key))
    distinct_queries = (
        layer.filter_usable(queries)
        .select(layer.digest(GEOMETRY).alias("_query"), BBOX, GEOMETRY)
        .distinct()
    )
    candidates = _find_candidate_leaves(distinct_queries, leaves).join(
        distinct_queries.drop(BBOX).hint("merge"), "_query"
    )
    nearest_targets = _find_nearest_in_leaves(candidates, leaves).select(
        "_query", F.col("_best.key").alias(target_key), "_best.distance_m"
    )
    keyed_queries = queries.withColumn("_query", layer.digest(GEOMETRY))
    return salted_join(keyed_queries, nearest_targets, ["_query"], "left").drop(
        "_query"
    )


def _assign_leaf_cells(targets: DataFrame, key: str) -> DataFrame:
    """Deduplicate targets by geometry, keeping the smallest key, and assign each to a leaf cell.

    The cell is the one containing the geometry's minimum vertex.
    """
    return (
        layer.filter_usable(targets)
        .groupBy(F.col(GEOMETRY).alias("target"), F.col(BBOX).alias("box"))
        .agg(F.min(key).alias("key"))
        .withColumn("vertex", layer.evaluate_once(st.min_vertex("target")))
        .selectExpr(
            "*",
            *[f"floor(vertex.{axis} / {_LEAF_METRES}) AS {axis}" for axis in "xy"],
            f"pmod(hash(box), {_NUM_BUCKETS}) AS bucket",
        )
    )


def _build_cell_pyramid(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the top-level cells and a parent-to-children lookup per level, ordered top down.

    Upper levels have too few cells to make good shuffle keys, so small levels are broadcast.
    """
    aggregates = F.expr(_ENCLOSING_BOX_SQL), F.expr(_ANY_VERTEX_SQL)
    parent_keys = [F.shiftright(axis, _LEVEL_SHIFT_BITS).alias(axis) for axis in "xy"]
    level = checkpoint(leaves.groupBy("x", "y").agg(*aggregates))
    child_lookups = []
    while (cell_count := level.count()) > _FAN_OUT:
        level = checkpoint(
            level.groupBy(*parent_keys).agg(*aggregates, F.expr(_CHILDREN_SQL))
        )
        join_hint = "broadcast" if cell_count <= _MAX_BROADCAST_CELLS else "merge"
        child_lookups.insert(0, level.select("x", "y", "children").hint(join_hint))
    return level, child_lookups


def _find_candidate_leaves(queries: DataFrame, leaves: DataFrame) -> DataFrame:
    """Pair each query with the leaf cells that may contain its nearest target."""
    top_level, child_lookups = _build_cell_pyramid(leaves)
    candidates = _expand_child_cells(
        queries.select(
            "_query",
            BBOX,
            layer.evaluate_once(st.min_vertex(GEOMETRY)).alias("start"),
            F.lit(float("inf")).alias("bound"),
        ).withColumn("children", top_level.agg(F.expr(_CHILDREN_SQL)).scalar())
    )
    for level in child_lookups:
        candidates = (
            _expand_child_cells(candidates.join(level, ["x", "y"]))
            .withColumn("bound", F.min("bound").over(Window.partitionBy("_query")))
            .where("at_least <= bound")
        )
    return candidates


def _expand_child_cells(candidates: DataFrame) -> DataFrame:
    """Explode each cell into its ``children``, pruning those beyond the distance upper bound."""
    upper_bound = "array_min(transform(children.vertex, v -> hypot(v.x - start.x, v.y - start.y)))"
    query_cols = ["_query", BBOX, "start", "bound"]
    return (
        candidates.withColumn(
            "bound", F.expr(f"least(bound, {upper_bound} + {_TIE_TOLERANCE_METRES}D)")
        )
        .selectExpr(*query_cols, "inline(children)")
        .selectExpr(*query_cols, "x", "y", f"{_BOX_DISTANCE_SQL} AS at_least")
        .where("at_least <= bound")
    )


def _find_nearest_in_leaves(candidates: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each query's ``_best`` distance and key among the targets in its candidate leaves."""

    def build_sort_key(distance: Column) -> Column:
        return F.struct(round_to_hundredths(distance).alias("distance_m"), "key")

    sort_key = build_sort_key(st.distance(GEOMETRY, "target"))
    buckets = leaves.groupBy(*_BUCKET_KEYS).agg(
        F.expr(_ENCLOSING_BOX_SQL),
        F.min("key").alias("key"),
        F.min_by("target", "key").alias("target"),
        F.expr("count(*) > 1 AS has_more"),
    )
    lower_bound = build_sort_key(F.expr(f"greatest({_BOX_DISTANCE_SQL} - 1e-6, 0D)"))
    probed_buckets = (
        salted_join(kept(candidates), buckets.hint("merge"), ["x", "y"])
        .where(f"{_BOX_DISTANCE_SQL} <= bound")
        .repartition("_query")
        .withColumn("_best", F.min(sort_key).over(Window.partitionBy("_query")))
        .withColumn("open", F.col("has_more") & (lower_bound < F.col("_best")))
        .where("open OR key = _best.key")
        .select("_query", BBOX, GEOMETRY, "_best", "open", *_BUCKET_KEYS)
    )
    bucket_targets = leaves.withColumnsRenamed(
        {name: f"other_{name}" for name in _BUCKET_KEYS}
    ).hint("merge")
    join_condition = " AND ".join(
        [
            *[f"{name} = other_{name}" for name in _BUCKET_KEYS],
            f"open AND {_BOX_DISTANCE_SQL} <= _best.distance_m + {_TIE_TOLERANCE_METRES}D",
            "(_best.distance_m > 0 OR key < _best.key)",
        ]
    )
    return (
        probed_buckets.join(bucket_targets, F.expr(join_condition), "left")
        .select(
            "_query",
            F.least("_best", F.when(F.isnotnull("target"), sort_key)).alias("_best"),
        )
        .groupBy("_query")
        .agg(F.min("_best").alias("_best"))
    )
