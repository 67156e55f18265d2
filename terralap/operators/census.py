"""Collects size and skew statistics for two layers to guide partitioning.

The statistics only affect partitioning, never the rows that an operator returns. Each write of a
large layer to a workspace stores a summary alongside the data, which is read instead of scanning
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from terralap import layer
from terralap.operators import cells
from terralap.session import is_small
from terralap.sources.folders import exists, read_parquet

# Sizes and levels are exact. Cell density is estimated by sampling one row in this many.
ROWS_PER_SAMPLE = 16
# A cell is hot if its row count or its number of left-right candidate pairs exceeds these limits.
HOT_CELL_ROWS = 2048
HOT_CELL_PAIRS = 250_000
# Keep only this many of the hottest cells per level, to bound the size of the statistics.
MAX_HOT_CELLS = 1000

_SOURCE_FOLDERS_KEY = "stored_in_folders"
_SUMMARY_PATH = "_census/boxes"
# Each box summarises ``rows`` rows: total bytes, largest row, and a bitmask of tasks that read them.
_BOXES_SCHEMA = """box struct<xmin: double, ymin: double, xmax: double, ymax: double>, rows bigint,
    bytes bigint, longest bigint, tasks bigint, is_probe boolean"""
_SIDE_COUNTS_SQL = """
    sum(if({on}, weight, 0)) AS {side}_rows,
    sum(if({on} AND own >= probed - 1, weight, 0)) AS {side}_large,
    sum(if({on} AND own < probed, weight, 0)) AS {side}_finer,
    struct(sum(if({on}, bytes, 0L)) AS bytes,
           max(if({on}, longest, 0L)) AS longest,
           bit_or(if({on}, tasks, 0L)) AS tasks) AS {side}_size
"""

# Every row is counted at its native level, without a cell. Sampled rows are also counted in each cell
# they cover at that level and all coarser ones. The result has both totals and the hottest cells.
_COUNTS_SQL = f"""
    WITH levelled AS (
        SELECT *, {cells.native_level("box")} AS own FROM {{boxes}}
    ), per_cell AS (
        SELECT coalesce(probed, own) AS level, x, y,
               {_SIDE_COUNTS_SQL.format(side="left", on="is_left")},
               {_SIDE_COUNTS_SQL.format(side="right", on="NOT is_left")}
        FROM (
            SELECT *, if(probed IS NULL, rows, {ROWS_PER_SAMPLE}) AS weight,
                   {cells.cell_size("probed")} AS size
            FROM levelled
            LATERAL VIEW OUTER
                explode(if(is_probe, array_append(sequence(own, {cells.TOP_LEVEL}), NULL), NULL))
                AS probed
        )
        LATERAL VIEW OUTER explode({cells.covered_cell_indices("box", "x", "size")}) AS x
        LATERAL VIEW OUTER explode({cells.covered_cell_indices("box", "y", "size")}) AS y
        GROUP BY ALL
    ), totals AS (
        SELECT kind, level, if(kind = 'cell', x, 0L) AS x, if(kind = 'cell', y, 0L) AS y,
               sum(left_rows) AS left_rows, sum(right_rows) AS right_rows,
               sum(left_large) AS left_large, sum(right_large) AS right_large,
               first(left_size) AS left_size, first(right_size) AS right_size,
               sum(pairs) AS pairs, sum(pairs - double(left_finer) * right_finer) AS close_pairs
        FROM (SELECT *, double(left_rows) * right_rows AS pairs FROM per_cell)
        LATERAL VIEW explode(CASE
            WHEN x IS NULL THEN array('size')
            WHEN left_rows + right_rows > {HOT_CELL_ROWS} OR pairs > {HOT_CELL_PAIRS}
                THEN array('level', 'cell')
            ELSE array('level')
        END) AS kind
        GROUP BY ALL
    ), ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY kind, level ORDER BY left_rows + right_rows + sqrt(pairs) DESC, x, y
        ) AS rank
        FROM totals
    )
    SELECT * FROM ranked WHERE rank <= {MAX_HOT_CELLS}
"""


class CellCounts(NamedTuple):
    """One layer's row counts in a cell; ``large`` rows are at most one level finer than the cell."""

    rows: int
    large: int


class HotCell(NamedTuple):
    """A skewed cell that may be too much work for one task."""

    level: int
    x: int
    y: int
    left: CellCounts
    right: CellCounts


class LayerSize(NamedTuple):
    """A layer's usable row count and its size in bytes per native grid level.

    ``longest`` is the largest row in bytes. ``tasks`` counts non-empty read tasks, up to 64.
    """

    rows: int
    bytes_by_level: dict[int, float]
    longest: int = 0
    tasks: int = 64

    @property
    def bytes(self) -> float:
        """The total size of all rows in bytes."""
        return sum(self.bytes_by_level.values())

    @property
    def levels(self) -> list[int]:
        """The sorted native levels in the layer, or ``[0]`` if it is empty."""
        return sorted(self.bytes_by_level) or [0]


@dataclass(frozen=True)
class JoinStats:
    """Statistics collected in a single pass over two layers.

    ``pairs`` estimates, per level, the candidate pairs that would share a cell. ``close_pairs``
    counts only those with a geometry native to that level, which no finer grid could prune.
    """

    left: LayerSize
    right: LayerSize
    pairs: dict[int, float]
    close_pairs: dict[int, float]
    crowded: list[HotCell]

    @property
    def rows(self) -> int:
        """The total number of usable rows in both layers."""
        return self.left.rows + self.right.rows

    @property
    def all_close_pairs(self) -> float:
        """The number of pairs that are close relative to their size, and so likely to intersect."""
        return sum(self.close_pairs.values())

    @property
    def largest_pile(self) -> int:
        """The most co-located geometries in either layer; 0 unless above ``HOT_CELL_ROWS``."""
        max_rows = max(
            (max(cell.left.large, cell.right.large) for cell in self.crowded), default=0
        )
        return max_rows if max_rows > HOT_CELL_ROWS else 0

    @property
    def has_stacks(self) -> bool:
        """Whether both layers may have many geometries in the same location, such as duplicates."""
        return self is EMPTY_STATS or self.all_close_pairs > 16 * self.rows + 10_000

    def swapped(self) -> JoinStats:
        """Return the same statistics with the left and right sides swapped."""
        if self is EMPTY_STATS:
            return self
        hot_cells = [
            cell._replace(left=cell.right, right=cell.left) for cell in self.crowded
        ]
        return JoinStats(self.right, self.left, self.pairs, self.close_pairs, hot_cells)


EMPTY_STATS = JoinStats(LayerSize(0, {}), LayerSize(0, {}), {}, {}, [])


def collect_join_stats(
    left: DataFrame, right: DataFrame | None = None, within: float = 0.0
) -> JoinStats:
    """Like ``compute_layer_stats``, but return ``EMPTY_STATS`` for a few MB, where any grid works."""
    if is_small(left) if right is None else is_small(left, right):
        return EMPTY_STATS
    return compute_layer_stats(left, right, within)


def compute_layer_stats(
    left: DataFrame, right: DataFrame | None = None, within: float = 0.0
) -> JoinStats:
    """Compute statistics for two layers in one pass, or for a self-join if ``right`` is omitted.

    ``within`` expands the right layer's bounding boxes for a distance join.
    """
    if right is None:
        boxes = _side(left, within, is_left="explode(array(true, false))")
    else:
        boxes = _side(left, 0.0, is_left="true").union(
            _side(right, within, is_left="false")
        )
    counts = left.sparkSession.sql(_COUNTS_SQL, boxes=boxes).collect()
    size_rows, level_rows, hot_cell_rows = (
        [row for row in counts if row.kind == kind]
        for kind in ("size", "level", "cell")
    )
    return JoinStats(
        left=_build_layer_size(size_rows, "left"),
        right=_build_layer_size(size_rows, "right"),
        pairs={row.level: row.pairs for row in level_rows},
        close_pairs={row.level: row.close_pairs for row in level_rows},
        crowded=[
            HotCell(
                row.level,
                row.x,
                row.y,
                CellCounts(row.left_rows, row.left_large),
                CellCounts(row.right_rows, row.right_large),
            )
            for row in hot_cell_rows
        ],
    )


def write_layer_summary(stored_df: DataFrame, folder: str) -> None:
    """Write a summary alongside a large stored layer: sampled rows and totals per size class."""
    if is_small(stored_df):
        return
    extent = F.expr("greatest(box.xmax - box.xmin, box.ymax - box.ymin, 1D)")
    sample_flags = F.expr("explode(if(is_probe, array(true, false), array(false)))")
    boxes = _compute_box_stats(stored_df).withColumn("is_probe", sample_flags)
    size_class = F.ceil(F.log2(extent))
    group_key = F.when(boxes.is_probe, F.monotonically_increasing_id()).otherwise(
        size_class
    )
    totals = (
        boxes.withColumn("group", group_key)
        .groupBy("is_probe", "group")
        .agg(
            F.max_by("box", extent).alias("box"),
            *[
                F.expr(f"if(is_probe, 0, sum({name})) AS {name}")
                for name in ("rows", "bytes")
            ],
            F.max("longest").alias("longest"),
            F.bit_or("tasks").alias("tasks"),
        )
    )
    totals.select(*boxes.columns).write.parquet(f"{folder}/{_SUMMARY_PATH}")


def with_source_folders(stored_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Record a layer's source folders in column metadata, so that its summaries can be found."""
    return stored_df.withMetadata(layer.BBOX, {_SOURCE_FOLDERS_KEY: list(folders)})


def has_source_folders(df: DataFrame) -> bool:
    """Return whether a layer is derived from a stored layer."""
    return _SOURCE_FOLDERS_KEY in df.schema[layer.BBOX].metadata


def _side(df: DataFrame, margin: float, is_left: str) -> DataFrame:
    boxes = _read_stored_boxes(df) or _compute_box_stats(df)
    expanded = boxes.withColumn("box", F.expr(cells.expand_box("box", margin)))
    return expanded.selectExpr("*", f"{is_left} AS is_left")


def _read_stored_boxes(df: DataFrame) -> DataFrame | None:
    """Read a layer's stored summaries if it is unchanged. Folders without a summary are scanned."""
    spark = df.sparkSession
    folders = df.schema[layer.BBOX].metadata.get(_SOURCE_FOLDERS_KEY, [])
    summarised = [
        folder
        for folder in folders
        if exists(spark, f"{folder}/{_SUMMARY_PATH}/_SUCCESS")
    ]
    if not summarised or not _is_unchanged(df, read_parquet(spark, *folders)):
        return None
    boxes = spark.read.schema(_BOXES_SCHEMA).parquet(
        *[f"{folder}/{_SUMMARY_PATH}" for folder in summarised]
    )
    if unsummarised := [folder for folder in folders if folder not in summarised]:
        boxes = boxes.union(_compute_box_stats(read_parquet(spark, *unsummarised)))
    return boxes.withColumn("bytes", F.expr(f"bytes + rows * {16 * len(df.columns)}"))


def _is_unchanged(df: DataFrame, stored_df: DataFrame) -> bool:
    """Return whether the rows match storage and each variable-length column is a distinct stored one."""
    columns = [layer.BBOX, *_variable_length_size_exprs(df.drop(layer.PROBLEM))]
    current_plan = _get_projection_plan(df, columns)
    exprs = current_plan.expressions()
    references = [exprs.apply(i).references().toSeq() for i in range(exprs.size())]
    referenced_names = (
        refs.apply(i).name() for refs in references for i in range(refs.size())
    )
    source_columns = [name for name in referenced_names if name != layer.PROBLEM]
    if (
        not len(columns)
        == len(source_columns)
        == len(set(source_columns) & set(stored_df.columns))
    ):
        return False
    variants = stored_df, layer.nullify_unusable(stored_df)
    return any(
        current_plan.sameResult(_get_projection_plan(variant, source_columns))
        for variant in variants
    )


def _get_projection_plan(df: DataFrame, columns: Sequence[str]) -> JavaObject:
    """Return the optimized plan that selects ``columns`` from usable rows, aliased by position."""
    aliased = [
        layer.named(name).alias(f"_{position}") for position, name in enumerate(columns)
    ]
    return layer.filter_usable(df).select(aliased)._jdf.queryExecution().optimizedPlan()


def _compute_box_stats(df: DataFrame) -> DataFrame:
    size_exprs = [
        f"{64 + 16 * len(df.columns)}L",
        *_variable_length_size_exprs(df).values(),
    ]
    boxes = layer.filter_usable(df).selectExpr(
        f"{layer.BBOX} AS box", f"{' + '.join(size_exprs)} AS bytes"
    )
    return boxes.selectExpr(
        "box",
        "1L AS rows",
        "bytes",
        "bytes AS longest",
        "shiftleft(1L, spark_partition_id()) AS tasks",
        f"rand(0) * {ROWS_PER_SAMPLE}D < 1D AS is_probe",
    )


def _variable_length_size_exprs(df: DataFrame) -> dict[str, str]:
    """Map each variable-length column to a SQL expression that estimates its size in bytes."""
    size_exprs = {}
    for field in df.schema:
        column = layer.quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs[field.name] = f"coalesce(octet_length({column}), 0)"
        elif not isinstance(field.dataType, AtomicType) and field.name != layer.BBOX:
            size_exprs[field.name] = f"8L * coalesce(octet_length(string({column})), 0)"
    return size_exprs


def _build_layer_size(size_rows: list[Row], side: str) -> LayerSize:
    size_by_level = {
        row.level: row[f"{side}_size"] for row in size_rows if row[f"{side}_rows"]
    }
    return LayerSize(
        rows=sum(row[f"{side}_rows"] for row in size_rows),
        bytes_by_level={level: size.bytes for level, size in size_by_level.items()},
        longest=max((size.longest for size in size_by_level.values()), default=0),
        tasks=sum(
            any(size.tasks >> bit & 1 for size in size_by_level.values())
            for bit in range(64)
        ),
    )
