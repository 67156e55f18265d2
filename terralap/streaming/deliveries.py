"""Imports Shapefiles and geodatabase layers as their files arrive, each exactly once.

A source's files may arrive in any order and across batches. They are staged in the ``held_files``
table until the source is complete. The ``delivery_log`` table has one row per source, recording
that it was imported or why it is still pending.

A Shapefile is imported without waiting for its .cpg or .prj. Its files stay staged while either is
missing. If one arrives later, the source is reimported and its existing rows are replaced.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terralap import layer
from terralap.layer import GEOMETRY
from terralap.operators.groups import filter_by_keys, latest, union_all
from terralap.session import checkpoint, run_concurrently
from terralap.sources.tables import ParquetTables
from terralap.sources.vector_files import (
    DELIVERY_LOG,
    HELD_FILES,
    SOURCE,
    VectorScan,
    identify_source_files,
    source_base,
    get_layer_table_name,
)
from terralap.sources.workspace import APPENDS_PER_REWRITE, Workspace
from terralap.streaming.batches import BATCH, start_foreach_batch

_SOURCE_KEYS = ["source", "layer_name"]
_FILE_KEYS = ["base", "table_number"]
_LOG_SCHEMA = f"""source string, layer_name string, base string, table_number bigint, status string,
    detail string, srid int, imported boolean, final boolean, row_count bigint,
    null_geometry_count bigint, undecodable_count bigint, {BATCH} int"""

log = logging.getLogger(__name__)


def start_delivery_import(
    files: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each complete source's features to its layer's table."""
    return start_foreach_batch(
        files, workspace, DELIVERY_LOG, import_arrivals, trigger_interval
    )


def import_arrivals(files: DataFrame, batch: int, workspace: Workspace) -> None:
    """Import the sources completed by a batch of files. The delivery log is written last."""
    if workspace.has_batch(DELIVERY_LOG, batch):
        return
    new_files = identify_source_files(files).withColumn(BATCH, F.lit(batch))
    existing_log = workspace.read_or_empty(DELIVERY_LOG, _LOG_SCHEMA)
    available_files = _with_held_files(new_files, workspace)
    scan = VectorScan.of(available_files)
    if workspace.exists(DELIVERY_LOG):
        scan = VectorScan(
            checkpoint(
                scan.chunks.join(existing_log.where("final"), _SOURCE_KEYS, "anti")
            )
        )
    layers = scan.to_layers(keep_z=True)
    entries = checkpoint(
        _build_log_entries(scan, layers, available_files).withColumn(
            BATCH, F.lit(batch)
        )
    )
    merged_log = latest(union_all([existing_log, entries]), _SOURCE_KEYS, [BATCH])
    layer_srids = dict(
        merged_log.groupBy("layer_name").agg(F.collect_set("srid")).collect()
    )
    reimported = existing_log.where("imported").join(
        entries.where("imported"), _SOURCE_KEYS, "semi"
    )
    reimported_layers = {
        name for (name,) in reimported.select("layer_name").distinct().collect()
    }

    def write_layer(name: str) -> None:
        table = get_layer_table_name(name)
        rows = layers[name]
        srid = (
            layer_srids[name][0] if len(layer_srids[name]) == 1 else layer.UNKNOWN_SRID
        )
        if len(layer_srids[name]) > 1:
            log.warning(
                "The sources of %s declare the EPSG codes %s",
                name,
                sorted(layer_srids[name]),
            )
        write = workspace.append
        if workspace.exists(table):
            existing = workspace.read(table)
            if name in reimported_layers or layer.srid_of(existing) != srid:
                outdated = (
                    reimported.where(F.col("layer_name") == name)
                    .select("source")
                    .toDF(SOURCE)
                )
                rows = union_all([existing.join(outdated, SOURCE, "anti"), rows])
                write = workspace.replace
        write(table, layer.with_srid(rows, srid), batch=batch)

    def stage_files() -> None:
        write, files = workspace.append, new_files
        if batch % APPENDS_PER_REWRITE == 0 and workspace.exists(HELD_FILES):
            write = workspace.replace
            files = union_all([workspace.read(HELD_FILES), new_files])
        finalized_keys = merged_log.where("final").select(*_FILE_KEYS)
        write(
            HELD_FILES, filter_by_keys(files, finalized_keys, "left_anti"), batch=batch
        )

    run_concurrently(
        workspace.spark, stage_files, *[partial(write_layer, name) for name in layers]
    )
    workspace.upsert(DELIVERY_LOG, entries, _SOURCE_KEYS, [BATCH], batch)


def get_pending_sources(workspace: Workspace) -> DataFrame:
    """Return the sources that are still incomplete or damaged, with the reason for each."""
    entries = workspace.read_or_empty(DELIVERY_LOG, _LOG_SCHEMA)
    # An incomplete catalog's entry is obsolete once any of its layers appears in the log.
    resolved_sources = entries.where("layer_name IS NOT NULL").select(
        F.col("source").alias("listed")
    )
    return (
        entries.where("NOT imported")
        .join(
            resolved_sources,
            F.expr("layer_name IS NULL AND source = listed"),
            "left_anti",
        )
        .select(*_SOURCE_KEYS, "status", "detail")
    )


def stream_import_deliveries(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Import newly completed deliveries and return all sources imported so far."""
    store = Workspace(spark, workspace)
    files = ParquetTables(spark, data_dir).stream("vector_files")
    start_delivery_import(files, store).awaitTermination()
    if count := get_pending_sources(store).count():
        log.warning(
            "%d sources stay damaged; see %s/%s", count, store.folder, DELIVERY_LOG
        )
    imported = store.read_or_empty(DELIVERY_LOG, _LOG_SCHEMA).where("imported")
    if count := imported.agg(F.sum("undecodable_count")).first()[0]:
        log.warning(
            "%d records could not be decoded; see %s/%s",
            count,
            store.folder,
            DELIVERY_LOG,
        )
    return imported.select(*_SOURCE_KEYS, "row_count", "null_geometry_count")


def _with_held_files(new_files: DataFrame, workspace: Workspace) -> DataFrame:
    if not workspace.exists(DELIVERY_LOG):
        return new_files
    staged_files = workspace.read(HELD_FILES, matching=new_files.select("base"))
    return checkpoint(
        latest(
            union_all([new_files, staged_files]), ["file_path"], [BATCH, "modified_at"]
        )
    )


def _build_log_entries(
    scan: VectorScan, layers: dict[str, DataFrame], files: DataFrame
) -> DataFrame:
    """Build a log entry per scanned source, marked ``final`` once no file can change its rows."""
    sidecars = files.where("ending IN ('cpg', 'prj')").groupBy("base")
    statuses = (
        scan.sources.select("*", source_base())
        .join(
            sidecars.agg(F.expr("min(ending) <> max(ending) AS has_both")),
            "base",
            "left",
        )
        .selectExpr(
            *_SOURCE_KEYS,
            *_FILE_KEYS,
            "status",
            "detail",
            "srid",
            "fields IS NOT NULL AS imported",
            "imported AND (table_number IS NOT NULL OR has_both IS TRUE) AS final",
            *[
                f"0L AS {metric}_count"
                for metric in ("row", "null_geometry", "undecodable")
            ],
        )
    )
    counts = [
        features.groupBy(
            F.col(SOURCE).alias("source"), F.lit(name).alias("layer_name")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(GEOMETRY)).alias("null_geometry_count"),
            F.count_if(F.col(layer.PROBLEM) == "unreadable").alias("undecodable_count"),
        )
        for name, features in layers.items()
    ]
    return (
        union_all([statuses, *counts])
        .groupBy(*_SOURCE_KEYS)
        .agg(
            *[F.max(name).alias(name) for name in statuses.drop(*_SOURCE_KEYS).columns]
        )
    )
