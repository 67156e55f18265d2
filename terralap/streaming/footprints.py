"""Incrementally dissolves incoming road buffers into one footprint per map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terralap import layer
from terralap.operators.dissolve import FEATURE_COUNT, dissolve, union_measures
from terralap.operators.groups import union_all
from terralap.session import checkpoint
from terralap.sources.tables import ParquetTables, to_layer
from terralap.sources.workspace import Workspace
from terralap.streaming.batches import BATCH, start_foreach_batch

ROAD_FOOTPRINTS = "road_footprints"


def start_road_footprints(
    buffers: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the union of each tile's road buffers in ``road_footprints``."""
    return start_foreach_batch(
        buffers, workspace, ROAD_FOOTPRINTS, merge_buffers, trigger_interval
    )


def merge_buffers(buffers: DataFrame, batch: int, workspace: Workspace) -> None:
    """Dissolve a batch with the existing footprints of the affected tiles and upsert the result."""
    feature_count = F.expr("1L").alias(FEATURE_COUNT)
    features = layer.select(to_layer(buffers), "map_tile", feature_count)
    if workspace.exists(ROAD_FOOTPRINTS):
        existing = workspace.read(ROAD_FOOTPRINTS, matching=buffers.select("map_tile"))
        features = union_all([features, checkpoint(existing.drop(BATCH))])
    footprints = dissolve(features, ["map_tile"], weight=FEATURE_COUNT).withColumn(
        BATCH, F.lit(batch)
    )
    workspace.upsert(ROAD_FOOTPRINTS, footprints, ["map_tile"], [BATCH], batch)


def stream_dissolve_by_tile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge new road buffers into each map tile's footprint and return the footprints."""
    store = Workspace(spark, workspace)
    buffers = ParquetTables(spark, data_dir).stream("road_buffers")
    start_road_footprints(buffers, store).awaitTermination()
    schema = f"map_tile string, {FEATURE_COUNT} bigint, geometry binary"
    return store.read_or_empty(ROAD_FOOTPRINTS, schema).select(
        "map_tile", F.col(FEATURE_COUNT).alias("buffer_count"), *union_measures()
    )
