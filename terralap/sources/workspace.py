"""Table storage for a project, with one Parquet folder per table.

Every write goes to a new subfolder and is committed only once Spark writes its ``_SUCCESS`` marker.
A failed job therefore leaves the previous version readable, a plan may read the table it replaces,
and nothing is ever deleted. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from terralap import layer
from terralap.functions.registry import register
from terralap.operators import census, layout
from terralap.operators.groups import filter_by_keys, latest, union_all
from terralap.session import (
    LARGE_ROW_PARQUET_OPTIONS,
    broadcast_if_small,
    is_small,
    new_temp_path,
    run_concurrently,
    create_local_dataframe,
)
from terralap.sources.folders import (
    SCHEMA_FILE,
    encode_folder_name,
    glob,
    read_parquet,
    write_text,
)

Action = Literal["created", "replaced", "skipped"]

# After this many upserts or revisions, a table is compacted to remove its outdated rows.
UPSERTS_PER_REWRITE = 16
# After this many appends, a table is compacted into a single commit.
APPENDS_PER_REWRITE = 64

# Commit kinds that leave no outdated rows, so their summaries are additive.
_PLAIN_WRITES = ("whole", "added")
_OUTDATED_KEYS = "_outdated/keys"
_MERGE_RULE = "merge_rule"
_PROFILE_SCHEMA = """table_name string, column_name string, column_position int, data_type string,
    row_count bigint, null_count bigint"""

log = logging.getLogger(__name__)


class TableExistsError(ValueError):
    """Raised when creating a table that already exists."""


class _Commit(NamedTuple):
    """A committed write: a full overwrite, append, upsert, revision or drop marker."""

    number: int
    kind: str
    batch: int | None
    path: str


class Workspace:
    """Named tables in a folder.

    Write methods return the stored table. Passing a ``batch`` ID makes a write idempotent: it is
    skipped if that micro-batch has already been committed to the table.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open a workspace; without a folder, create an empty one in the shared temp folder."""
        self.spark = register(spark)
        self.folder = str(folder or new_temp_path(spark, "workspace")).rstrip("/")

    def tables(self) -> list[str]:
        """List the names of the committed tables."""
        folders = [
            path.rpartition("/")[2] for path in glob(self.spark, f"{self.folder}/[^_]*")
        ]
        return [name for name in map(unquote, folders) if self.exists(name)]

    def exists(self, name: str) -> bool:
        """Return whether a table exists, ignoring uncommitted writes."""
        return bool(self._live(name))

    def has_batch(self, name: str, batch: int | None) -> bool:
        """Return whether a micro-batch has already been committed to a table."""
        last_batch_id = None if batch is None else self.last_batch(name)
        return last_batch_id is not None and last_batch_id >= batch

    def last_batch(self, name: str) -> int | None:
        """Return the ID of the last batch committed to a table, or None."""
        return max({commit.batch for commit in self._live(name)} - {None}, default=None)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``matching``."""
        commits = self._live(name)
        if not commits:
            raise KeyError(f"There is no table {name!r} in {self.folder}")
        rows = read_parquet(self.spark, *[commit.path for commit in commits])
        if revisions := [commit for commit in commits if commit.kind == "revised"]:
            rows = self._without_outdated(rows, revisions)
        elif layer.is_layer(rows) and all(
            commit.kind in _PLAIN_WRITES for commit in commits
        ):
            rows = census.with_source_folders(rows, [commit.path for commit in commits])
        if matching is not None:
            keys = (
                matching if is_small(rows) else broadcast_if_small(matching.distinct())
            )
            rows = filter_by_keys(rows, keys)
        if any(commit.kind == "merged" for commit in commits):
            return latest(rows, **rows.schema[0].metadata[_MERGE_RULE])
        return rows

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it doesn't exist."""
        return (
            self.read(name)
            if self.exists(name)
            else create_local_dataframe(self.spark, [], schema)
        )

    def create(self, name: str, rows: DataFrame, searchable: bool = False) -> DataFrame:
        """Create a table, failing if it already exists."""
        self.require_absent(name)
        return self.replace(name, rows, searchable)

    def require_absent(self, name: str) -> None:
        """Fail fast if a table exists, before any rows are computed."""
        if self.exists(name):
            raise TableExistsError(
                f"The table {name!r} exists already in {self.folder}"
            )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        searchable: bool = False,
        batch: int | None = None,
    ) -> DataFrame:
        """Create or replace a table. A ``searchable`` layer is clustered for spatial queries."""
        if not self.has_batch(name, batch):
            self._write_whole(name, rows, searchable, batch)
        return self.read(name)

    def append(self, name: str, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append rows, matching columns by name. New columns or wider types rewrite the table."""
        if not self.exists(name) or self.has_batch(name, batch):
            return self.replace(name, rows, batch=batch)
        existing = self.read(name)
        if (
            not _matches_schema(rows, existing)
            or len(self._live(name)) > APPENDS_PER_REWRITE
        ):
            return self.replace(name, union_all([existing, rows]), batch=batch)
        self._write(name, "added", _align_to_schema(rows, existing), batch)
        return self.read(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        batch: int | None = None,
    ) -> DataFrame:
        """Upsert rows, keeping the row with the greatest ``order`` values for each key.

        Usually only the new rows are written, and ``read`` deduplicates (merge-on-read). Upserts
        are idempotent and give the same result in any order.
        """
        if self.has_batch(name, batch):
            return self.read(name)
        merge_rule = {"keys": list(keys), "order": list(order)}
        if self.exists(name):
            existing = self.read(name)
            same_rule = existing.schema[0].metadata.get(_MERGE_RULE) == merge_rule
            if (
                same_rule
                and _matches_schema(rows, existing)
                and len(self._live(name)) <= UPSERTS_PER_REWRITE
            ):
                self._write(
                    name,
                    "merged",
                    latest(_align_to_schema(rows, existing), **merge_rule),
                    batch,
                )
                return self.read(name)
            rows = union_all([existing, rows])
        first_field = rows.schema[0]
        annotated = rows.withMetadata(
            first_field.name, first_field.metadata | {_MERGE_RULE: merge_rule}
        )
        return self.replace(name, latest(annotated, **merge_rule), batch=batch)

    def revise(
        self, name: str, rows: DataFrame, outdated: DataFrame, batch: int | None = None
    ) -> DataFrame:
        """Atomically delete the existing rows whose keys are in ``outdated`` and insert ``rows``.

        Usually only the deleted keys and new rows are written, and ``read`` applies the deletes.
        New columns, wider types, different key columns or a different EPSG code rewrite the table.
        """
        if not self.exists(name) or self.has_batch(name, batch):
            return self.replace(name, rows, batch=batch)
        existing = self.read(name)
        commits = self._live(name)
        prior_deletes = (
            self._outdated_by(commit) for commit in commits if commit.kind == "revised"
        )
        same_key_schema = next(prior_deletes, outdated).dtypes == outdated.dtypes
        same_srid = not layer.is_layer(rows) or layer.srid_of(rows) == layer.srid_of(
            existing
        )
        if (
            same_key_schema
            and same_srid
            and _matches_schema(rows, existing)
            and len(commits) <= UPSERTS_PER_REWRITE
        ):
            self._write(
                name, "revised", _align_to_schema(rows, existing), batch, outdated
            )
            return self.read(name)
        updated = union_all([filter_by_keys(existing, outdated, "left_anti"), rows])
        updated = (
            updated if same_srid else layer.with_srid(updated, layer.srid_of(rows))
        )
        return self.replace(name, updated, batch=batch)

    def compact(self, name: str, searchable: bool = False) -> DataFrame:
        """Rewrite a table as a single commit. Useful after many appends."""
        self._write_whole(name, self.read(name), searchable, self.last_batch(name))
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        if self.exists(name):
            self._write(name, "dropped", self.spark.range(0), None)

    def refresh(
        self,
        name: str,
        rows: DataFrame,
        force: bool = False,
        counted: DataFrame | None = None,
    ) -> Action:
        """Write rows only if the table is missing, or its row count or column names differ.

        This check is cheap, but misses changed values and types. Use ``force`` to always write.
        ``counted`` may hold the same rows in a form that is cheaper to count, e.g. before parsing.
        """
        action: Action = "created"
        if self.exists(name):
            existing = self.read(name)
            same_columns = set(layer.visible_columns(existing)) == set(
                layer.visible_columns(rows)
            )
            unchanged = (
                not force
                and same_columns
                and existing.count() == (counted or rows).count()
            )
            action = "skipped" if unchanged else "replaced"
        if action != "skipped":
            self._write(name, "whole", rows, None)
        log.info("Table %s: %s", name, action)
        return action

    def refresh_all(
        self, tables: Mapping[str, DataFrame], force: bool = False
    ) -> dict[str, Action]:
        """Refresh tables concurrently. A rerun after an interruption skips the completed ones."""
        tasks = [
            partial(self.refresh, name, rows, force) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))

    def outdated_folders(self, name: str) -> list[str]:
        """List a table's superseded and uncommitted folders, for a retention job to remove."""
        active_folders = {commit.path.rpartition("/")[2] for commit in self._live(name)}
        paths = glob(self.spark, f"{self._table_folder(name)}/*")
        return [path for path in paths if path.rpartition("/")[2] not in active_folders]

    def profile(self) -> DataFrame:
        """Profile every column of every table: position, type, row count and null count."""
        empty = create_local_dataframe(self.spark, [], _PROFILE_SCHEMA)
        return union_all(
            [empty, *[_profile_table(name, self.read(name)) for name in self.tables()]]
        )

    def _table_folder(self, name: str) -> str:
        return f"{self.folder}/{encode_folder_name(name)}"

    def _finished(self, name: str) -> list[_Commit]:
        folder = self._table_folder(name)
        commits = []
        for marker in glob(self.spark, f"{folder}/*-*-*-*/_SUCCESS"):
            subfolder = marker.split("/")[-2]
            version, kind, batch, _ = subfolder.split("-")
            batch_id = int(batch) if batch.isdigit() else None
            commits.append(
                _Commit(int(version), kind, batch_id, f"{folder}/{subfolder}")
            )
        return commits

    def _live(self, name: str) -> list[_Commit]:
        """List the commits that make up the table's current snapshot."""
        active_commits: list[_Commit] = []
        for commit in self._finished(name):
            if commit.kind in ("whole", "dropped"):
                active_commits.clear()
            if commit.kind != "dropped":
                active_commits.append(commit)
        return active_commits

    def _outdated_by(self, revision: _Commit) -> DataFrame:
        return read_parquet(self.spark, f"{revision.path}/{_OUTDATED_KEYS}")

    def _without_outdated(
        self, rows: DataFrame, revisions: Sequence[_Commit]
    ) -> DataFrame:
        """Filter out rows whose key was deleted by a revision later than the row's own commit."""
        keys = [self._outdated_by(commit) for commit in revisions]
        versioned_keys = [
            df.select(F.struct("*"), F.lit(commit.number))
            for df, commit in zip(keys, revisions)
        ]
        row_version = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*$", 1
        ).cast("int")
        key_conditions = [
            layer.named(key).eqNullSafe(F.col("_key")[key]) for key in keys[0].columns
        ]
        tombstones = union_all([df.toDF("_key", "_since") for df in versioned_keys])
        versioned_rows = rows.withColumn("_write", row_version)
        return versioned_rows.join(
            tombstones, [*key_conditions, F.expr("_write < _since")], "anti"
        ).drop("_write")

    def _write_whole(
        self, name: str, rows: DataFrame, searchable: bool, batch: int | None
    ) -> None:
        if searchable:
            self._write(
                name,
                "whole",
                layout.cluster_spatially(rows),
                batch,
                **layout.PARQUET_PRUNING_OPTIONS,
            )
        else:
            self._write(name, "whole", rows, batch)

    def _write(
        self,
        name: str,
        kind: str,
        rows: DataFrame,
        batch: int | None,
        outdated: DataFrame | None = None,
        **options,
    ) -> None:
        version = max((commit.number for commit in self._finished(name)), default=0) + 1
        subfolder = f"{version:010d}-{kind}-{'x' if batch is None else batch}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_folder(name)}/{subfolder}"
        if outdated is not None:
            _write_parquet(outdated, f"{path}/{_OUTDATED_KEYS}")
        _write_parquet(rows, path, **options)
        if kind in _PLAIN_WRITES and layer.is_layer(rows):
            census.write_layer_summary(read_parquet(self.spark, path), path)


def _write_parquet(rows: DataFrame, path: str, **options) -> None:
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
    # The schema embedded in Parquet may lack field metadata that the optimizer dropped.
    write_text(rows.sparkSession, f"{path}/{SCHEMA_FILE}", rows.schema.json())
    rows.write.options(**LARGE_ROW_PARQUET_OPTIONS, **options).parquet(
        path, mode="append"
    )


def _align_to_schema(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Align rows with the target table's column order and metadata."""
    return union_all([target.limit(0), rows])


def _matches_schema(rows: DataFrame, target: DataFrame) -> bool:
    return _align_to_schema(rows, target).dtypes == target.dtypes


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    def profile_column(position: int, field: StructField) -> Column:
        dtype = (
            "geometry" if layer.is_geometry(field) else field.dataType.simpleString()
        )
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(layer.named(field.name).isNull()).alias("null_count"),
        )

    fields = layer.drop_helper_columns(df).schema
    profiles = F.array(
        *[profile_column(position, field) for position, field in enumerate(fields, 1)]
    )
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))
