"""Incrementally sync a workspace's layer tables with a tree of delivery folders.

A sync costs one listing of the tree, plus work proportional to what has changed:

1. Checksum the files whose size or modification time is new. Touching or restoring a file does not
   count as a change, and a content change that preserves both size and time goes undetected.
2. Scan only the Shapefiles and geodatabases in which at least one file differs.
3. Record each source's current and target version in the write-ahead log table ``sync_log``.
4. Update each table whose sources changed in a single commit, tagged with the log's batch ID.

After an interruption, the batch IDs show which tables have applied the log, so the next sync can
recover every table's state even if the files have changed since. No other job may write to these
tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.operators.groups import union_all
from terralap.session import (
    run_concurrently,
    get_shuffle_partitions,
    create_local_dataframe,
    materialize_to_storage,
)
from terralap.sources.folders import qualify_path, read_range
from terralap.sources.vector_files import (
    DAMAGED_SOURCES,
    FILE_CHECKSUMS,
    SOURCE,
    SYNC_LOG,
    VectorScan,
    list_files,
    identify_source_files,
    source_base,
    get_layer_table_name,
)
from terralap.sources.workspace import Workspace

_KEYS = ["source", "layer_name"]
_FILE_METADATA_COLUMNS = ["file_path", "modified_at", "file_length"]
_CHECKSUM_BLOCK_BYTES = 8 << 20
_COUNTS_SCHEMA = "row_count bigint, undecodable_count bigint"
# A source's version in its table, and its scan result. Corrupt sources have no fingerprint.
_VERSION_SCHEMA = f"struct<fingerprint bigint, srid int, {_COUNTS_SCHEMA}>"
_SCAN_RESULT_SCHEMA = (
    "struct<fingerprint bigint, srid int, format string, status string, detail string>"
)
_LOG_SCHEMA = f"""source string, layer_name string, base string, base_print bigint, found {_SCAN_RESULT_SCHEMA},
    before {_VERSION_SCHEMA}, after {_VERSION_SCHEMA}"""
_ACTION_SQL = """CASE
    WHEN found IS NULL THEN 'removed'
    WHEN found.fingerprint IS NULL THEN 'damaged'
    WHEN before IS NULL THEN 'added'
    WHEN before.fingerprint <> found.fingerprint THEN 'replaced'
    ELSE 'unchanged'
END"""
_IS_IMPORTED_SQL = "action IN ('added', 'replaced')"
_HAS_CHANGED_SQL = "NOT before <=> after"

log = logging.getLogger(__name__)


def sync_delivery_folders(
    spark: SparkSession, workspace: str, folders: Sequence[str]
) -> DataFrame:
    """Import new and changed sources under ``folders``, and delete the rows of removed sources.

    Returns each source in this sync or the previous one, identified by ``folder`` and relative
    path. ``action`` is 'added', 'replaced', 'unchanged', 'removed' or 'damaged', and ``row_count``
    is the number of rows the source now has in its layer table. A corrupt source keeps its existing
    rows and is listed in ``damaged_sources``. A missing folder fails the sync without deleting
    anything.
    """
    store = Workspace(spark, workspace)
    files = _with_checksums(identify_source_files(list_files(spark, *folders)), store)
    last_state = _read_last_state(store)
    datasets = materialize_to_storage(_summarize_datasets(files, last_state))
    files_to_scan = files.join(datasets.where("touched"), "base", "left_semi")
    scan = VectorScan.of(files_to_scan)
    actions = materialize_to_storage(
        _determine_sync_actions(
            last_state,
            _describe_scanned_sources(scan, files_to_scan, last_state),
            datasets,
        )
    )

    import_scan = VectorScan(
        scan.chunks.join(actions.where(_IS_IMPORTED_SQL), _KEYS, "left_semi")
    )
    layers = import_scan.to_layers(keep_z=True) if import_scan.layer_names else {}
    entries = _with_new_versions(actions, layers)
    if not (store.exists(SYNC_LOG) and actions.where("is_news").isEmpty()):
        _report_corrupt_sources(actions, store)
        batch_id = (store.last_batch(SYNC_LOG) or 0) + 1
        entries = store.replace(SYNC_LOG, entries, batch=batch_id)
        _apply_table_changes(entries, layers, store, batch_id)
    return _split_paths_by_folder(entries.where("layer_name IS NOT NULL"), folders)


def _with_checksums(files: DataFrame, store: Workspace) -> DataFrame:
    """Add a ``checksum`` column. Only files with no cached checksum are read, block by block."""
    schema = (
        "file_path string, modified_at timestamp, file_length bigint, checksum bigint"
    )
    cached = store.read_or_empty(FILE_CHECKSUMS, schema).select(
        *_FILE_METADATA_COLUMNS, "checksum"
    )
    # Force a sort-merge join: paths compress so well that Spark would broadcast a large listing.
    uncached = materialize_to_storage(
        files.join(cached.hint("merge"), _FILE_METADATA_COLUMNS, "left_anti")
    )
    if (
        store.exists(FILE_CHECKSUMS)
        and uncached.isEmpty()
        and files.count() == cached.count()
    ):
        return store.read(FILE_CHECKSUMS)
    offsets = F.expr(
        f"explode(sequence(0, file_length, {_CHECKSUM_BLOCK_BYTES})) AS start"
    )
    blocks = uncached.select(*_FILE_METADATA_COLUMNS, offsets).repartition(
        get_shuffle_partitions(store.spark)
    )
    size = F.expr(f"least(file_length - start, {_CHECKSUM_BLOCK_BYTES})")
    content = F.when(
        size > 0, read_range(store.spark, F.col("file_path"), F.col("start"), size)
    )
    computed = blocks.groupBy(*_FILE_METADATA_COLUMNS).agg(
        F.bit_xor(F.xxhash64("start", content))
    )
    return store.replace(
        FILE_CHECKSUMS,
        files.join(cached.union(computed).hint("merge"), _FILE_METADATA_COLUMNS),
    )


def _read_last_state(store: Workspace) -> DataFrame:
    """Return each source's last scan result (``found``) and committed version (``before``).

    A source whose change was never committed gets a null ``base_print``, which forces a rescan.
    """
    entries = store.read_or_empty(SYNC_LOG, _LOG_SCHEMA)
    batch_id = store.last_batch(SYNC_LOG)
    changed = _get_changed_layers(entries) if batch_id else ()
    uncommitted = [
        name
        for name in changed
        if not store.has_batch(get_layer_table_name(name), batch_id)
    ]
    is_committed = ~(F.col("layer_name").isin(uncommitted) & F.expr(_HAS_CHANGED_SQL))
    return entries.select(
        *_KEYS,
        "base",
        "found",
        F.when(is_committed, F.col("base_print")).alias("base_print"),
        F.when(is_committed, F.col("after")).otherwise(F.col("before")).alias("before"),
    ).where("found IS NOT NULL OR before IS NOT NULL")


def _get_changed_layers(entries: DataFrame) -> dict[str, list[int]]:
    """Map each layer changed by the log entries to its sources' EPSG codes after the change."""
    has_changes = F.expr(f"bool_or({_HAS_CHANGED_SQL}) AS changes")
    srids = F.collect_set("after.srid")
    layers = entries.groupBy("layer_name").agg(has_changes, srids)
    return dict(layers.where("changes").drop("changes").collect())


def _fingerprint() -> Column:
    return F.bit_xor(F.xxhash64("file_path", "checksum"))


def _summarize_datasets(files: DataFrame, last_state: DataFrame) -> DataFrame:
    """Fingerprint each Shapefile and each whole geodatabase, and flag those that changed."""
    last_fingerprint = F.expr(
        "if(count(base_print) = count(*), min(base_print), NULL) AS last_print"
    )
    return (
        files.groupBy("base")
        .agg(_fingerprint().alias("base_print"))
        .join(last_state.groupBy("base").agg(last_fingerprint), "base", "full")
        .selectExpr(
            "base", "base_print", "(base_print = last_print) IS NOT TRUE AS touched"
        )
    )


def _describe_scanned_sources(
    scan: VectorScan, files: DataFrame, last_state: DataFrame
) -> DataFrame:
    """Build scan results per source. A corrupt catalog's known layers are damaged, not removed."""
    table = F.coalesce("table_number", F.lit(-1)).alias("table")
    fingerprints = files.groupBy("base", table).agg(_fingerprint().alias("print"))
    sources = scan.sources.select("*", source_base(), table).join(
        fingerprints, ["base", "table"], "left"
    )
    fingerprint = F.expr("if(fields IS NULL, NULL, print) AS fingerprint")
    result_struct = F.struct(fingerprint, "srid", "format", "status", "detail").alias(
        "found"
    )
    scan_results = sources.select(*_KEYS, "base", result_struct)
    corrupt_catalogs = scan_results.where("layer_name IS NULL").drop("layer_name")
    return union_all(
        [scan_results, last_state.select(*_KEYS).join(corrupt_catalogs, "source")]
    )


def _determine_sync_actions(
    last_state: DataFrame, scan_results: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Determine each source's ``action``. ``is_news`` flags sources that require a log write."""
    combined = union_all(
        [last_state.withColumnRenamed("found", "last_found"), scan_results]
    )
    return (
        combined.groupBy(*_KEYS, "base")
        .agg(*[F.max(name).alias(name) for name in ("found", "last_found", "before")])
        .join(datasets.withColumnRenamed("touched", "is_news"), "base")
        .withColumn("found", F.expr("if(is_news, found, last_found)"))
        .withColumn("action", F.expr(_ACTION_SQL))
        .drop("last_found")
    )


def _with_new_versions(
    actions: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    counts = [
        features.groupBy(
            F.col(SOURCE).alias("source"), F.lit(name).alias("layer_name")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(layer.PROBLEM) == "unreadable").alias("undecodable_count"),
        )
        for name, features in layers.items()
    ]
    empty_counts = create_local_dataframe(
        actions.sparkSession, [], f"source string, layer_name string, {_COUNTS_SCHEMA}"
    )
    count_columns = empty_counts.drop(*_KEYS).columns
    version = F.struct("found.fingerprint", "found.srid", *count_columns)
    after = F.when(F.expr(_IS_IMPORTED_SQL), version).when(
        F.isnotnull("found"), F.col("before")
    )
    with_counts = actions.join(
        union_all([empty_counts, *counts]), _KEYS, "left"
    ).fillna(0, count_columns)
    return with_counts.withColumn("after", after).drop("is_news", *count_columns)


def _report_corrupt_sources(actions: DataFrame, store: Workspace) -> None:
    corrupt = actions.where("action = 'damaged'")
    report = corrupt.select(*_KEYS, "found.format", "found.status", "found.detail")
    if count := store.replace(DAMAGED_SOURCES, report).count():
        log.warning(
            "%d sources are damaged; see %s/%s", count, store.folder, DAMAGED_SOURCES
        )


def _apply_table_changes(
    entries: DataFrame, layers: Mapping[str, DataFrame], store: Workspace, batch_id: int
) -> None:
    def update_table(name: str, srids: list[int]) -> None:
        if len(srids) > 1:
            log.warning(
                "The sources of %s declare the EPSG codes %s", name, sorted(srids)
            )
        rows = (
            layers[name]
            if name in layers
            else store.read(get_layer_table_name(name)).limit(0)
        )
        rows = layer.with_srid(
            rows, srids[0] if len(srids) == 1 else layer.UNKNOWN_SRID
        )
        changes = entries.where(F.col("layer_name") == name).where(_HAS_CHANGED_SQL)
        stale_sources = changes.where("before IS NOT NULL").select(
            F.col("source").alias(SOURCE)
        )
        store.revise(get_layer_table_name(name), rows, stale_sources, batch=batch_id)

    updates = [
        partial(update_table, name, srids)
        for name, srids in _get_changed_layers(entries).items()
    ]
    run_concurrently(store.spark, *updates)
    if count := entries.agg(F.sum("after.undecodable_count")).first()[0]:
        log.warning(
            "%d records could not be decoded; see %s/%s", count, store.folder, SYNC_LOG
        )


def _split_paths_by_folder(entries: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Split each path at the first matching folder. Paths matched by a glob are not split."""
    roots = [
        qualify_path(entries.sparkSession, folder).rstrip("/") + "/"
        for folder in folders
    ]
    matching_roots = [
        F.when(F.col("source").startswith(prefix), prefix) for prefix in roots
    ]
    root = F.coalesce(*matching_roots, F.lit(""))
    return entries.select(
        root.alias("folder"),
        F.substr("source", F.length(root) + 1).alias("source"),
        "layer_name",
        "action",
        F.coalesce("after.row_count", F.lit(0)).alias("row_count"),
    )
