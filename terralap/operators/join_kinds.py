"""All spatial join types, with an optional additional join condition.

Without a condition, identical geometries have identical matches, and unmatched rows are found by
flagging matches per cell (see ``join``). With a condition, each row is keyed by a digest of its
geometry and the attributes the condition references. Pairs that satisfy the condition yield the
digests of the matched rows, which each task deduplicates before the shuffle. Pairs are never
materialised, and a row's matches are never gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.layer import BBOX, GEOMETRY, PROBLEM
from terralap.operators.grid import fit_grid
from terralap.operators.groups import salted_join, union_all
from terralap.operators.join import (
    RIGHT_GEOMETRY,
    validate_and_collect_stats,
    spatial_anti_join,
    spatial_join,
    spatial_left_join,
    spatial_semi_join,
    find_unmatched_rows,
)

PASSES = "_passes"

# For each join type, the sides whose rows must be tracked as matched or unmatched.
MATCH_TRACKED_SIDES = {
    "inner": (),
    "left": ("left",),
    "right": ("right",),
    "full": ("left", "right"),
    "semi": ("left",),
    "anti": ("left",),
}

_ROW_DIGEST = "_row"
# The default JSON timestamp formats drop microseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class JoinPredicate(NamedTuple):
    """An additional join condition.

    ``flag`` adds the boolean ``PASSES`` column to joined pairs, using their geometries and the
    columns listed in ``reads``.
    """

    flag: Callable[[DataFrame], DataFrame]
    reads: Collection[str]


def join_by_shape(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    within: float = 0.0,
    condition: Column | str | JoinPredicate | None = None,
) -> DataFrame:
    """Perform an 'inner', 'left', 'right', 'full', 'semi' or 'anti' spatial join of two layers.

    Rows match if their geometries intersect, or lie ``within`` a distance, and ``condition`` is
    true. The condition must be deterministic and may reference any attribute, ``geometry`` and
    ``right_geometry``. It is evaluated only on pairs that match spatially.

    The output schema is that of ``spatial_join``, or the left schema for 'semi' and 'anti'.
    Unmatched rows keep their geometry, even if unusable, and have nulls for the other layer.
    Duplicate rows are preserved.
    """
    if how not in MATCH_TRACKED_SIDES:
        raise ValueError(f"A join is one of {list(MATCH_TRACKED_SIDES)}, not {how!r}")
    if condition is not None:
        predicate = (
            condition
            if isinstance(condition, JoinPredicate)
            else _build_join_predicate(left, right, condition)
        )
        return _join_with_predicate(left, right, how, within, predicate)
    join_fns = {
        "inner": spatial_join,
        "left": spatial_left_join,
        "right": partial(_right_or_full_outer_join, keep_left=False),
        "full": partial(_right_or_full_outer_join, keep_left=True),
        "semi": spatial_semi_join,
        "anti": spatial_anti_join,
    }
    return join_fns[how](left, right, within)


def _right_or_full_outer_join(
    left: DataFrame, right: DataFrame, within: float, keep_left: bool
) -> DataFrame:
    stats = validate_and_collect_stats(left, right, within)
    parts = [spatial_join(left, right, within, fit_grid(left.sparkSession, stats))]
    if keep_left:
        parts.append(find_unmatched_rows(left, layer.select(right), within, stats))
    # A distance join expands only the right bounding boxes, so its stats can't simply be swapped.
    swapped_stats = (
        validate_and_collect_stats(right, layer.select(left), within)
        if within
        else stats.swapped()
    )
    unmatched_right = find_unmatched_rows(
        right, layer.select(left), within, swapped_stats
    )
    return union_all([*parts, _as_unmatched_right(unmatched_right)])


def _join_with_predicate(
    left: DataFrame, right: DataFrame, how: str, within: float, predicate: JoinPredicate
) -> DataFrame:
    sides = {"left": left, "right": right}
    grid = fit_grid(left.sparkSession, validate_and_collect_stats(left, right, within))

    def join_and_filter(layers: dict[str, DataFrame]) -> DataFrame:
        flagged = predicate.flag(spatial_join(**layers, within=within, grid=grid))
        return (
            flagged.withColumn(PASSES, layer.evaluate_once(F.col(PASSES)))
            .where(PASSES)
            .drop(PASSES)
        )

    if how == "inner":
        return join_and_filter(sides)
    keyed_sides = {
        side: _with_digest(sides[side], side, predicate.reads)
        for side in MATCH_TRACKED_SIDES[how]
    }
    digests = F.explode(F.array(*[f"_{side}{_ROW_DIGEST}" for side in keyed_sides]))
    matched_digests = (
        join_and_filter(sides | keyed_sides)
        .select(digests.alias(_ROW_DIGEST))
        .distinct()
    )

    def filter_by_match(side: str, join_type: str) -> DataFrame:
        rows = keyed_sides[side].withColumnRenamed(f"_{side}{_ROW_DIGEST}", _ROW_DIGEST)
        filtered = salted_join(rows, matched_digests, [_ROW_DIGEST], join_type).drop(
            _ROW_DIGEST
        )
        return _as_unmatched_right(filtered) if side == "right" else filtered

    if how in ("semi", "anti"):
        return filter_by_match("left", f"left_{how}")
    return union_all(
        [
            join_and_filter(sides),
            *(filter_by_match(side, "left_anti") for side in keyed_sides),
        ]
    )


def _build_join_predicate(
    left: DataFrame, right: DataFrame, condition: Column | str
) -> JoinPredicate:
    condition_expr = F.expr(condition) if isinstance(condition, str) else condition
    combined = union_all([left, _as_unmatched_right(right)])
    references = (
        combined.where(condition_expr)
        ._jdf.queryExecution()
        .analyzed()
        .references()
        .toSeq()
    )
    referenced_cols = {
        references.apply(index).name().lower() for index in range(references.size())
    }
    return JoinPredicate(
        lambda pairs: pairs.withColumn(PASSES, condition_expr),
        [name for name in combined.columns if name.lower() in referenced_cols],
    )


def _with_digest(
    df: DataFrame, side: str, referenced_cols: Collection[str]
) -> DataFrame:
    """Add a digest of the side, geometry and referenced columns, which determine a row's matches."""
    values = [
        layer.named(name)
        for name in df.columns
        if name in referenced_cols and name != GEOMETRY
    ]
    row_json = F.to_json(
        F.struct(F.lit(side), layer.digest(GEOMETRY), *values),
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    return df.withColumn(
        f"_{side}{_ROW_DIGEST}", layer.evaluate_once(layer.digest(row_json))
    )


def _as_unmatched_right(df: DataFrame) -> DataFrame:
    """Convert right-layer rows to join output rows with no left geometry."""
    unmatched = df.drop(BBOX).withColumn(PROBLEM, F.lit("null"))
    return unmatched.withColumnRenamed(GEOMETRY, RIGHT_GEOMETRY)
