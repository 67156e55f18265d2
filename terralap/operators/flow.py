"""Reachability in a directed line network, such as rivers, including braided channels and cycles."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.layer import GEOMETRY
from terralap.operators.blocks import (
    BLOCK_ROWS,
    collect_block_columns,
    partition_into_blocks,
)
from terralap.operators.groups import salted_join, union_all
from terralap.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_START_COLUMNS = ("from_x", "from_y")
_UNREACHED = 2**31 - 1


def trace_downstream(
    lines: DataFrame, key: str, origins: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Trace the network downstream from the lines listed in ``origins``.

    ``key`` must be a bigint column that is unique in both ``lines`` and ``origins``. A line flows
    into those that start exactly where it ends. Returns each reachable line with the minimum
    ``hops`` from any origin, and the smallest ``origin_id`` at that distance.
    """
    active_lines = (
        layer.filter_usable(lines)
        .select(key, layer.evaluate_once(st.line_endpoints(GEOMETRY)).alias("ends"))
        .join(origins.select(key, F.lit(0).alias("hops")), key, "left")
        .select(
            F.col(key).alias("id"),
            *[F.expr(f"element_at(ends, 1).{axis} AS from_{axis}") for axis in "xy"],
            *[F.expr(f"element_at(ends, -1).{axis} AS to_{axis}") for axis in "xy"],
            F.coalesce("hops", F.lit(_UNREACHED)).alias("hops"),
            F.col(key).alias("origin_id"),
        )
    )
    active_lines = checkpoint(active_lines)
    results = []
    while active_lines is not None:
        finalized, active_lines = _trace_pass(active_lines, block_rows)
        results.append(finalized.select(F.col("id").alias(key), "hops", "origin_id"))
    return union_all(results).where(F.col("hops") < _UNREACHED)


def _trace_pass(
    lines: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Propagate labels per block. Return finalized lines and those another block may still update."""
    blocks, num_blocks = partition_into_blocks(
        lines, block_rows, st.z_order("from_x", "from_y"), "id"
    )
    if num_blocks == 1:
        return _propagate_labels(blocks.withColumn("open", F.lit(False))), None
    blocks = checkpoint(blocks.withColumn("block", F.spark_partition_id()))
    upstream_blocks = _aggregate_by_outlet(
        blocks, F.min("block").alias("least"), F.max("block").alias("greatest")
    )
    with_inlets = salted_join(blocks, upstream_blocks, _START_COLUMNS, "left").select(
        *blocks.columns, F.expr("(least <> block OR greatest <> block) IS TRUE AS open")
    )
    propagated = checkpoint(
        _propagate_labels(with_inlets.repartitionById(num_blocks, "block"))
    )

    reached = propagated.where(F.col("hops") < _UNREACHED)
    candidates = _aggregate_by_outlet(
        reached, F.expr("min(struct(hops + 1 AS hops, origin_id)) AS offer")
    )
    with_candidates = checkpoint(
        salted_join(propagated.where("open"), candidates, _START_COLUMNS, "left")
    )
    if with_candidates.where("offer < struct(hops, origin_id)").isEmpty():
        return propagated, None
    min_label = F.expr("least(offer, struct(hops, origin_id))")
    updated = with_candidates.withColumns(
        {"hops": min_label.hops, "origin_id": min_label.origin_id}
    )
    return propagated.where("NOT open"), updated.select(lines.columns)


def _aggregate_by_outlet(lines: DataFrame, *aggregates: Column) -> DataFrame:
    return lines.groupBy(
        F.col("to_x").alias("from_x"), F.col("to_y").alias("from_y")
    ).agg(*aggregates)


def _propagate_labels(blocks: DataFrame) -> DataFrame:
    return blocks.mapInArrow(_propagate_labels_in_block, blocks.schema.toNullable())


def _propagate_labels_in_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate labels with Dijkstra's algorithm, and mark lines downstream of an inlet ``open``."""
    block = collect_block_columns(batches)
    if not block:
        return
    outlets = list(zip(block["to_x"].tolist(), block["to_y"].tolist()))
    lines_by_start: dict[tuple[float, float], list[int]] = {}
    for line, start in enumerate(
        zip(block["from_x"].tolist(), block["from_y"].tolist())
    ):
        lines_by_start.setdefault(start, []).append(line)
    labels = list(zip(block["hops"].tolist(), block["origin_id"].tolist()))

    unvisited = dict(lines_by_start)
    queue = sorted(
        (label, line) for line, label in enumerate(labels) if label[0] < _UNREACHED
    )
    while queue:
        (hops, origin), line = heapq.heappop(queue)
        for successor in unvisited.pop(outlets[line], ()):
            if (hops + 1, origin) < labels[successor]:
                labels[successor] = (hops + 1, origin)
                heapq.heappush(queue, (labels[successor], successor))
    block["hops"][:], block["origin_id"][:] = zip(*labels)

    pending = np.flatnonzero(block["open"]).tolist()
    while pending:
        line = pending.pop()
        block["open"][line] = labels[line][0] > 0
        if block["open"][line]:
            pending.extend(lines_by_start.pop(outlets[line], ()))
    yield pa.record_batch(block)
