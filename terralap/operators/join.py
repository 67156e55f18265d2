"""Spatial joins that match rows whose geometries intersect or lie within a given distance.

Both layers are exploded into grid cells and joined on the cell, as in Patel and DeWitt's partition
based spatial merge join (SIGMOD 1996). Bounding boxes are compared in generated code, and the exact
predicate runs on the few remaining candidates. Two geometries may share several cells, but only the
cell containing the lower left corner of their bounding box intersection emits the pair (Dittrich
and Seeger, ICDE 2000). No deduplication step is needed, so duplicate input rows are preserved.

Touching counts as intersecting. Unusable geometries never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from terralap import layer
from terralap.functions import st
from terralap.functions.registry import instantiate_jar_class
from terralap.layer import BBOX, GEOMETRY, PROBLEM
from terralap.operators import cells
from terralap.operators.census import JoinStats, collect_join_stats
from terralap.operators.grid import LARGE_ROW_BYTES, Grid, Side, CellSplit, fit_grid
from terralap.operators.groups import salted_join
from terralap.session import create_local_dataframe

RIGHT_GEOMETRY = "right_geometry"
PAIR_COUNT = "pair_count"

_CELL_KEYS = ["_cell_x", "_cell_y", "_tier"]
_MAX_INLINE_SPLITS = 8
# Caps the Bloom filter of mask cells at 8 MB. More cells than this raise the false positive rate.
_MAX_FILTER_CELLS = 4_000_000
_FILTER_BITS_PER_CELL = 16
_FILTER_TASKS = 8


def spatial_join(
    left: DataFrame, right: DataFrame, within: float = 0.0, grid: Grid | None = None
) -> DataFrame:
    """Inner join two layers spatially, returning one row per matching pair.

    The result has the left columns, the right attributes, and the right geometry as
    ``right_geometry``. If no ``grid`` is given, one is fitted eagerly, which scans large layers
    once.
    """
    _validate_join_inputs(left, right, within)
    grid = grid or fit_grid(
        left.sparkSession, validate_and_collect_stats(left, right, within)
    )
    left_cells, right_cells, is_candidate = _prepare_grid_join(
        left, right, within, grid
    )
    is_reference_cell = F.expr(
        f"floor(greatest({BBOX}.xmin, right_{BBOX}.xmin) / _size) = _cell_x AND "
        f"floor(greatest({BBOX}.ymin, right_{BBOX}.ymin) / _size) = _cell_y"
    )
    candidates = left_cells.join(right_cells, is_candidate & is_reference_cell)
    if "left" in grid.heavy:
        candidates = _unwrap_geometry(candidates, "", layer.srid_of(left))
    if "right" in grid.heavy:
        candidates = _unwrap_geometry(candidates, "right_", layer.srid_of(right))
    exact_predicate = _spatial_predicate(F.col(GEOMETRY), F.col(RIGHT_GEOMETRY), within)
    return (
        candidates.select("*", layer.evaluate_once(exact_predicate).alias("_partners"))
        .where("_partners")
        .selectExpr(
            *map(
                layer.quoted, [*left.columns, *_attribute_names(right), RIGHT_GEOMETRY]
            )
        )
    )


def counted_join(
    left: DataFrame,
    right: DataFrame,
    within: float = 0.0,
    census: JoinStats | None = None,
) -> DataFrame:
    """Like ``spatial_join``, but each row represents ``pair_count`` identical pairs.

    Use this when the pairs will be summed or deduplicated. If both layers have stacked geometries
    in the same area, duplicate rows are pre-aggregated to limit join fan-out.
    """
    census = census or collect_join_stats(left, right, within)
    grid = fit_grid(left.sparkSession, census)
    if not census.has_stacks:
        return spatial_join(left, right, within, grid).withColumn(
            PAIR_COUNT, F.expr("1L")
        )
    pairs = spatial_join(
        _count_duplicates(left, "_left_copies"),
        _count_duplicates(right, "_right_copies"),
        within,
        grid,
    )
    return pairs.withColumn(PAIR_COUNT, F.expr("_left_copies * _right_copies")).drop(
        "_left_copies", "_right_copies"
    )


def spatial_semi_join(
    left: DataFrame, right: DataFrame, within: float = 0.0, key: str | None = None
) -> DataFrame:
    """Return the left rows that have a match, unclipped and with duplicates preserved.

    This implements filtering by a mask: a geometry intersects the union of the right layer if and
    only if it intersects one of its members, so the union is never computed. Passing a unique
    ``key`` of the left layer saves a pass. Rows far from the mask are not shuffled, even if the
    mask is too large to broadcast.
    """
    if key is not None:
        mask = layer.select(right)
        census = collect_join_stats(left, mask, within)
        return _find_matched_rows(left, mask, within, census).dropDuplicates([key])
    return _filter_by_spatial_match(left, right, within, "left_semi")


def spatial_anti_join(
    left: DataFrame, right: DataFrame, within: float = 0.0
) -> DataFrame:
    """Keep the left rows that have no partner, including all those with unusable shapes."""
    return _filter_by_spatial_match(left, right, within, "left_anti")


def spatial_left_join(
    left: DataFrame, right: DataFrame, within: float = 0.0
) -> DataFrame:
    """Like ``spatial_join``, but each unmatched left row appears once, with null right columns.

    Pairs are not computed eagerly or persisted, and downstream filters on the left attributes are
    pushed down to the scan.
    """
    census = validate_and_collect_stats(left, right, within)
    pairs = spatial_join(left, right, within, fit_grid(left.sparkSession, census))
    unmatched = find_unmatched_rows(left, layer.select(right), within, census)
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def self_join(
    df: DataFrame, key: str, census: JoinStats | None = None, within: float = 0.0
) -> DataFrame:
    """Spatially join a layer to itself, returning each pair once with the smaller ``key`` first.

    Attribute columns are suffixed with ``_a`` and ``_b``.
    """
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in _attribute_names(df)})
        for suffix in ("_a", "_b")
    )
    grid = fit_grid(df.sparkSession, census or collect_join_stats(df, within=within))
    return spatial_join(left, right, within, grid).where(
        layer.named(f"{key}_a") < layer.named(f"{key}_b")
    )


def _validate_join_inputs(left: DataFrame, right: DataFrame, within: float) -> None:
    layer.common_srid(layer.srid_of(left), layer.srid_of(right))
    if within < 0:
        raise ValueError(f"The distance must not be negative: {within}")
    right_cols = [*_attribute_names(right), RIGHT_GEOMETRY]
    if conflicts := set(map(str.lower, left.columns)) & set(map(str.lower, right_cols)):
        raise ValueError(
            f"Both layers have the columns {sorted(conflicts)}; rename them on one side"
        )


def validate_and_collect_stats(
    left: DataFrame, right: DataFrame, within: float
) -> JoinStats:
    """Collect join statistics, raising ``ValueError`` if either input is streaming."""
    if left.isStreaming or right.isStreaming:
        raise ValueError(
            "A grid can't be fitted to a stream; join each batch in foreachBatch"
        )
    return collect_join_stats(left, right, within)


def _attribute_names(df: DataFrame) -> list[str]:
    return [
        name for name in df.columns if name not in (GEOMETRY, *layer.HELPER_COLUMNS)
    ]


def _count_duplicates(df: DataFrame, name: str) -> DataFrame:
    grouped = layer.filter_usable(df).groupBy(*map(layer.named, df.columns))
    return grouped.agg(F.count("*").alias(name))


def _with_shape_key(df: DataFrame) -> DataFrame:
    """Add a geometry digest as a join key, since identical geometries have identical matches."""
    return df.withColumn("_shape", layer.evaluate_once(layer.digest(GEOMETRY)))


def _filter_by_spatial_match(
    left: DataFrame, right: DataFrame, within: float, how: str
) -> DataFrame:
    keyed_left = _with_shape_key(left)
    mask = layer.select(right)
    census = collect_join_stats(layer.select(left), mask, within)
    matched = _find_matched_rows(
        layer.select(keyed_left, "_shape"), mask, within, census
    )
    # Hot keys come only from duplicate geometries, or from null ones, which the anti join keeps.
    join_fn = (
        salted_join if census.largest_pile or how == "left_anti" else DataFrame.join
    )
    return join_fn(
        keyed_left, matched.select("_shape").distinct(), ["_shape"], how
    ).drop("_shape")


def _find_matched_rows(
    left: DataFrame, mask: DataFrame, within: float, census: JoinStats
) -> DataFrame:
    """Return each distinct left row that has a match, at least once.

    The semi join short-circuits on a row's first match in a cell, so stacked geometries don't fan
    out into pairs. Spark can't broadcast the left side of a semi join, so the left layer is
    broadcast, using an inner join, only when few pairs are expected.
    """
    _validate_join_inputs(left, mask, within)
    grid = fit_grid(left.sparkSession, census, may_broadcast_left=not census.has_stacks)
    if grid.broadcast == "left":
        return spatial_join(left, mask, within, grid).drop(RIGHT_GEOMETRY)
    if census.has_stacks:
        left = layer.filter_usable(left).distinct()
        mask = layer.filter_usable(mask).distinct()
    left_cells, mask_cells, is_candidate, exact_predicate = _prepare_match_join(
        left, mask, within, grid
    )
    if grid.broadcast is None and census.left.bytes > census.right.bytes:
        left_cells = left_cells.where(
            _build_bloom_predicate(mask_cells, census.right.rows * len(grid.tiers))
        )
    matched = left_cells.join(mask_cells, is_candidate & exact_predicate, "left_semi")
    return _unwrap_geometry(matched, "", layer.srid_of(left)).select(
        *map(layer.named, left.columns)
    )


def find_unmatched_rows(
    left: DataFrame, mask: DataFrame, within: float, census: JoinStats
) -> DataFrame:
    """Return the unmatched left rows, scanning each layer once.

    A row is flagged in each cell where it has a match, and a window propagates the flags to the
    replica in its first cell. Identical geometries have identical matches, so the geometry digest
    is a sufficient row key. The window is also partitioned by the attributes, to allow predicate
    pushdown, and by the input partition (``_lot``), to avoid skew from duplicates.
    """
    grid = fit_grid(left.sparkSession, census, may_broadcast_left=False)
    mask = layer.filter_usable(mask).distinct() if census.has_stacks else mask
    # Carry unusable geometries through the join with one placeholder box per input partition.
    placeholder_bbox = (
        "struct(_lot * 1e6 AS xmin, -1e9 AS ymin, _lot * 1e6 AS xmax, -1e9 AS ymax)"
    )
    prepared_left = (
        _with_shape_key(left)
        .withColumns({"_lot": st.task(), "_own": F.struct(*layer.HELPER_COLUMNS)})
        .withColumn(BBOX, F.expr(f"if({PROBLEM} IS NULL, {BBOX}, {placeholder_bbox})"))
        .withColumn(PROBLEM, F.lit(None).cast("string"))
    )
    left_cells, mask_cells, is_candidate, exact_predicate = _prepare_match_join(
        prepared_left, mask, within, grid
    )
    is_match = is_candidate & F.when(F.isnull(f"_own.{PROBLEM}"), exact_predicate)
    # Without the alias, Spark would resolve the left columns against the mask's upstream columns.
    matches = mask_cells.alias("mask").where(is_match.outer())
    flagged = (
        left_cells.withColumn("_matched", matches.exists())
        .withColumn("_matched", layer.evaluate_once(F.col("_matched")))
        .withColumn("_is_first", _is_first_cell(grid))
        .where("_matched OR _is_first")
        .withColumn(GEOMETRY, F.when(~F.col("_matched"), _get_wrapped_geometry("")))
    )
    attribute_keys = [
        layer.named(name)
        for name in _attribute_names(left)
        if _has_key_compatible_type(left, name)
    ]
    has_match = F.max("_matched").over(
        Window.partitionBy("_shape", "_lot", *attribute_keys)
    )
    original_helpers = {
        name: F.col("_own")[name].alias(name) for name in layer.HELPER_COLUMNS
    }
    return (
        flagged.withColumn("_matched", has_match)
        .where("NOT _matched")
        .select(
            *[original_helpers.get(name, layer.named(name)) for name in left.columns]
        )
    )


def _has_key_compatible_type(rows: DataFrame, name: str) -> bool:
    data_type = rows.schema[name].dataType
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def _is_first_cell(grid: Grid) -> Column:
    """Return a predicate for the one replica of a left row in its first tier, cell and bucket."""
    cases = " ".join(
        f"WHEN {cells.native_level(BBOX)} BETWEEN {tier.left[0]} AND {tier.left[1]} THEN {index}"
        for index, tier in enumerate(grid.tiers)
    )
    conditions = [f"_cell_{axis} = floor({BBOX}.{axis}min / _size)" for axis in "xy"]
    conditions += [f"_tier = CASE {cases} END", "_each = 0" if grid.splits else "true"]
    return F.expr(" AND ".join(conditions))


def _prepare_match_join(
    left: DataFrame, mask: DataFrame, within: float, grid: Grid
) -> tuple[DataFrame, DataFrame, Column, Column]:
    """Like ``_prepare_grid_join``, but also return the exact predicate as a join condition."""
    # Without wrapping, the join condition copies both geometries before comparing their boxes.
    wrapping_grid = replace(grid, heavy=("left", "right"))
    geometries = (
        (
            _get_wrapped_geometry(prefix)
            if side in grid.heavy
            else F.col(prefix + GEOMETRY)[0]
        )
        for side, prefix in (("left", ""), ("right", "right_"))
    )
    return *_prepare_grid_join(left, mask, within, wrapping_grid), _spatial_predicate(
        *geometries, within
    )


def _build_bloom_predicate(mask_cells: DataFrame, max_rows: int) -> Column:
    """Eagerly build a Bloom filter of the mask's cells and return a predicate for left cells."""
    spark = mask_cells.sparkSession
    expected_items = min(9 * max_rows + 1, _MAX_FILTER_CELLS)
    hashes = mask_cells.select(F.xxhash64(*[f"right_{name}" for name in _CELL_KEYS]))
    # Add a dummy row, since Spark builds no filter from empty input. Limit the partition count,
    # since a single task merges all the partial filters.
    distinct_hashes = spark.range(1).union(hashes).distinct().repartition(_FILTER_TASKS)
    build_predicate = instantiate_jar_class(spark, "Cells").mayBeAmong
    return Column(
        build_predicate(
            distinct_hashes._jdf,
            expected_items,
            expected_items * _FILTER_BITS_PER_CELL,
            F.xxhash64(*_CELL_KEYS)._jc,
        )
    )


def _spatial_predicate(a: Column, b: Column, within: float) -> Column:
    return st.dwithin(a, b, within) if within else st.intersects(a, b)


def _prepare_grid_join(
    left: DataFrame, right: DataFrame, within: float, grid: Grid
) -> tuple[DataFrame, DataFrame, Column]:
    """Return both layers exploded by cell, and a join condition on cell keys and box overlap."""
    join_keys = [*_CELL_KEYS, "_bucket"] if grid.splits else _CELL_KEYS
    expanded_right = (
        right.withColumn(BBOX, F.expr(cells.expand_box(BBOX, within)))
        if within
        else right
    )
    shared_cols = (
        GEOMETRY,
        *layer.HELPER_COLUMNS,
        *join_keys,
        "_size",
        "_digest",
        "_each",
    )
    right_cells = _explode_to_grid(expanded_right, grid, "right").withColumnsRenamed(
        {name: f"right_{name}" for name in shared_cols}
    )
    conditions = [
        *[f"{key} = right_{key}" for key in join_keys],
        cells.boxes_intersect(BBOX, f"right_{BBOX}"),
    ]
    return (
        _explode_to_grid(left, grid, "left"),
        right_cells,
        F.expr(" AND ".join(conditions)),
    )


def _explode_to_grid(df: DataFrame, grid: Grid, side: Side) -> DataFrame:
    """Explode each usable row into one row per cell, in every tier that covers its native level."""
    rows = layer.filter_usable(df)
    if grid.spread_over and side != grid.broadcast:
        rows = rows.repartition(grid.spread_over)
    if side in grid.heavy:
        rows = _wrap_geometry(rows)
    rows = cells.explode_cells(
        _explode_to_tiers(rows, grid, side), BBOX, "_size", "_cell_x", "_cell_y"
    )
    if grid.splits:
        rows = _salt_hot_cells(rows, grid, side)
    if grid.broadcast is None:
        return rows.hint("merge")
    return F.broadcast(rows) if side == grid.broadcast else rows


def _explode_to_tiers(df: DataFrame, grid: Grid, side: Side) -> DataFrame:
    tier_structs = []
    for index, tier in enumerate(grid.tiers):
        finest, coarsest = getattr(tier, side)
        size = cells.cell_size(tier.level)
        level_range = f"{finest} AS _finest, {coarsest} AS _coarsest"
        tier_structs.append(f"struct({index} AS _tier, {size} AS _size, {level_range})")
    return (
        df.selectExpr("*", f"inline(array({', '.join(tier_structs)}))")
        .where(f"{cells.native_level(BBOX)} BETWEEN _finest AND _coarsest")
        .drop("_finest", "_coarsest")
    )


def _wrap_geometry(df: DataFrame) -> DataFrame:
    """Wrap each geometry in an array so the join doesn't copy it for every match."""
    digest = F.when(
        F.expr(f"length({GEOMETRY}) > {LARGE_ROW_BYTES}"), layer.digest(GEOMETRY)
    )
    return df.withColumns({"_digest": digest, GEOMETRY: F.array(GEOMETRY)})


def _get_wrapped_geometry(prefix: str) -> Column:
    return st.cached_geometry(f"{prefix}_digest", F.expr(f"{prefix}{GEOMETRY}[0]"))


def _unwrap_geometry(pairs: DataFrame, prefix: str, srid: int) -> DataFrame:
    name = prefix + GEOMETRY
    return pairs.withColumn(
        name, layer.as_geometry(_get_wrapped_geometry(prefix), srid, name)
    )


def _salt_hot_cells(cell_rows: DataFrame, grid: Grid, side: Side) -> DataFrame:
    """Salt each hot cell into a matrix of buckets.

    Each left row is replicated across one matrix row, and each right row across one column. The
    salt hashes the input partition along with the bounding box, so duplicates are spread too. Both
    are stable across task retries.
    """
    other_side = "right" if side == "left" else "left"
    salt = f"pmod(xxhash64({BBOX}, st_task()), coalesce(_split.{side}, 1))"
    bucket_row, bucket_col = (salt, "_each") if side == "left" else ("_each", salt)
    return (
        _with_cell_split(cell_rows, grid.splits)
        .selectExpr(
            "*", f"explode(sequence(0, coalesce(_split.{other_side}, 1) - 1)) AS _each"
        )
        .selectExpr(
            "*", f"{bucket_row} * coalesce(_split.right, 1) + {bucket_col} AS _bucket"
        )
        .drop("_split")
    )


def _with_cell_split(cell_rows: DataFrame, splits: Sequence[CellSplit]) -> DataFrame:
    """Add the ``_split`` of each row's cell, which is null unless the cell is hot.

    Join statistics list at most 1000 cells per level, so the splits are safe to broadcast.
    """
    if len(splits) <= _MAX_INLINE_SPLITS:
        cases = " ".join(
            f"WHEN _tier = {tier} AND _cell_x = {x} AND _cell_y = {y}"
            f" THEN named_struct('left', {left}, 'right', {right})"
            for tier, x, y, left, right in splits
        )
        return cell_rows.selectExpr("*", f"CASE {cases} END AS _split")
    split_lookup = create_local_dataframe(
        cell_rows.sparkSession,
        [(split.tier, split.x, split.y, (split.left, split.right)) for split in splits],
        "_tier int, _cell_x bigint, _cell_y bigint, _split struct<left: int, right: int>",
    )
    return cell_rows.join(F.broadcast(split_lookup), _CELL_KEYS, "left")
