"""Plans the grid that partitions a spatial join between two layers.

Most pairs are joined on one base grid, the coarsest that still gives each row few candidates in its
cell. A geometry too large for that grid is not replicated to every cell it covers: it is assigned
to a coarser tier, and the other layer's rows are replicated to that tier. Skewed cells that would
cause straggler tasks are split into buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import SparkSession

from terralap.operators.cells import TOP_LEVEL, DEFAULT_LEVEL
from terralap.operators.census import EMPTY_STATS, JoinStats, CellCounts, LayerSize
from terralap.session import broadcast_limit, get_shuffle_partitions

Side = Literal["left", "right"]

# Bounding box comparisons are cheap enough to allow this many candidates per row.
CANDIDATES_PER_ROW = 32
# Adaptive query execution splits buckets further if they are still too large at this limit.
MAX_BUCKETS = 1024
LARGE_ROW_BYTES = 32 << 10

# The minimum work that justifies a separate task when a layer has too few input partitions.
_BYTES_PER_TASK = 1 << 20
_PAIRS_PER_TASK = 10_000
_TOP_BUCKETS = 16


class Tier(NamedTuple):
    """A grid level, and the range of native levels from each layer that are joined on it."""

    level: int
    left: tuple[int, int]
    right: tuple[int, int]


class CellSplit(NamedTuple):
    """A hot cell in a tier, and the number of buckets for each layer's rows in it."""

    tier: int
    x: int
    y: int
    left: int
    right: int


@dataclass(frozen=True)
class Grid:
    """The partitioning plan for joining two layers. Each pair of geometries shares exactly one tier.

    If one side is broadcast, ``spread_over`` optionally sets the partition count for the other.
    ``heavy`` lists the sides that have rows larger than ``LARGE_ROW_BYTES``.
    """

    tiers: Sequence[Tier]
    splits: Sequence[CellSplit] = ()
    broadcast: Side | None = None
    spread_over: int | None = None
    heavy: Sequence[Side] = ()


def fit_grid(
    spark: SparkSession, stats: JoinStats, may_broadcast_left: bool = True
) -> Grid:
    """Choose a grid. A layer is broadcast only if its replicated size fits Spark's threshold."""
    if stats is EMPTY_STATS:
        return default_grid()
    sizes: dict[Side, LayerSize] = {"right": stats.right, "left": stats.left}
    tiers = build_tiers(
        _choose_base_level(stats), stats.left.levels, stats.right.levels
    )
    large_row_sides = [
        side for side, size in sizes.items() if size.longest > LARGE_ROW_BYTES
    ]
    build_left = may_broadcast_left and stats.left.bytes < stats.right.bytes
    build_side, stream_side = ("left", "right") if build_left else ("right", "left")
    if _estimate_replicated_bytes(
        sizes[build_side], build_side, tiers
    ) > broadcast_limit(spark):
        return Grid(
            tiers,
            _plan_cell_splits(stats, tiers, get_shuffle_partitions(spark)),
            heavy=large_row_sides,
        )
    estimated_tasks = (
        sizes[stream_side].bytes / _BYTES_PER_TASK
        + stats.all_close_pairs / _PAIRS_PER_TASK
    )
    num_tasks = min(int(estimated_tasks), spark.sparkContext.defaultParallelism)
    repartition = 3 * sizes[stream_side].tasks <= min(num_tasks, 64)
    return Grid(
        tiers,
        broadcast=build_side,
        spread_over=num_tasks if repartition else None,
        heavy=large_row_sides,
    )


def build_tiers(
    base_level: int, left: Sequence[int], right: Sequence[int]
) -> list[Tier]:
    """Build the base tier and any coarser tiers required by the layers' native levels."""
    coarse_levels: list[int] = []
    for level in sorted({*left, *right}, reverse=True):
        if level > base_level and (not coarse_levels or level < coarse_levels[0] - 1):
            coarse_levels.insert(0, level)
    tiers = [
        Tier(
            base_level,
            _get_level_range(left, -1, base_level),
            _get_level_range(right, -1, base_level),
        )
    ]
    for prev_level, level in zip([base_level, *coarse_levels], coarse_levels):
        tiers.append(
            Tier(
                level,
                _get_level_range(left, prev_level, level),
                _get_level_range(right, -1, level),
            )
        )
        tiers.append(
            Tier(
                level,
                _get_level_range(left, -1, prev_level),
                _get_level_range(right, prev_level, level),
            )
        )
    return [tier for tier in tiers if tier.left and tier.right]


def default_grid() -> Grid:
    """Return a base grid plus the top-level cell for larger geometries.

    Every row is replicated to the top-level cell, so it is split into buckets.
    """
    levels = DEFAULT_LEVEL, TOP_LEVEL
    splits = [CellSplit(1, 0, 0, 1, _TOP_BUCKETS), CellSplit(2, 0, 0, _TOP_BUCKETS, 1)]
    return Grid(build_tiers(DEFAULT_LEVEL, levels, levels), splits)


def _estimate_replicated_bytes(
    size: LayerSize, side: Side, tiers: Sequence[Tier]
) -> float:
    """Return an upper bound on a layer's bytes after replicating rows to their cells in all tiers."""
    return sum(
        num_bytes * (9 if level == tier.level else 4)
        for tier in tiers
        for level, num_bytes in size.bytes_by_level.items()
        if getattr(tier, side)[0] <= level <= getattr(tier, side)[1]
    )


def _get_level_range(
    observed_levels: Sequence[int], lower: int, upper: int
) -> tuple[int, int] | None:
    """Return a range covering the observed levels in ``(lower, upper]``, or None if there are none.

    Unobserved levels are grouped with an observed one, so that no level is dropped.
    """
    in_range = [level for level in observed_levels if lower < level <= upper]
    if not in_range:
        return None
    min_level = max(
        (level + 1 for level in observed_levels if level <= lower), default=0
    )
    return min_level, TOP_LEVEL if in_range[-1] == observed_levels[-1] else in_range[-1]


def _choose_base_level(stats: JoinStats) -> int:
    """Find the coarsest level with few candidate pairs, excluding those that no grid could prune."""
    pair_budget = CANDIDATES_PER_ROW * stats.rows
    max_level = min(max(stats.left.levels[-1], stats.right.levels[-1]) + 2, TOP_LEVEL)
    for level in range(1, max_level + 1):
        pair_budget += 2 * stats.close_pairs.get(level, 0)
        if stats.pairs.get(level, 0) > pair_budget + 2 * stats.close_pairs.get(0, 0):
            return level - 1
    return max_level


def _plan_cell_splits(
    stats: JoinStats, tiers: list[Tier], num_partitions: int
) -> list[CellSplit]:
    """Allocate buckets to each hot cell in proportion to its share of the total join cost."""
    total_cost = 2 * stats.rows + stats.all_close_pairs / CANDIDATES_PER_ROW
    splits = []
    for tier_index, tier in enumerate(tiers):
        for cell in stats.crowded:
            if cell.level != tier.level:
                continue
            left_rows = _estimate_tier_rows(
                cell.left, tier.level, tier.left, stats.left.levels
            )
            right_rows = _estimate_tier_rows(
                cell.right, tier.level, tier.right, stats.right.levels
            )
            cost_share = min(
                (left_rows + right_rows + left_rows * right_rows / CANDIDATES_PER_ROW)
                / total_cost,
                1,
            )
            num_buckets = min(math.ceil(8 * num_partitions * cost_share), MAX_BUCKETS)
            if num_buckets > 1:
                left_buckets = min(
                    math.ceil(math.sqrt(num_buckets * left_rows / right_rows)),
                    num_buckets,
                )
                splits.append(
                    CellSplit(
                        tier_index,
                        cell.x,
                        cell.y,
                        left_buckets,
                        num_buckets // left_buckets,
                    )
                )
    return splits


def _estimate_tier_rows(
    counts: CellCounts,
    level: int,
    level_range: tuple[int, int],
    observed_levels: Sequence[int],
) -> int:
    only_large = all(
        native_level >= level - 1
        for native_level in observed_levels
        if native_level >= level_range[0]
    )
    return max(counts.large if only_large else counts.rows, 1)
