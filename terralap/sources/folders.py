"""File listing and I/O helpers for any file system that Spark can read."""

from __future__ import annotations

import itertools
import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terralap.functions.registry import instantiate_jar_class, register
from terralap.session import (
    FILE_REFERENCE_METADATA,
    get_shuffle_partitions,
    create_local_dataframe,
    materialize_to_storage,
)

SCHEMA_FILE = "_schema.json"

_WILDCARD = re.compile(r"[*?\[{\\]")
_FOLDER_SCHEMA = "root int, path string, patterns array<string>, trees array<string>"
_FOLDERS_PER_TASK = 32


def list_files_recursive(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List all files at or under ``paths`` as ``file_path``, ``modified_at`` and ``file_length``.

    The tree is traversed breadth-first, with each level's folders distributed across tasks and only
    aggregates collected to the driver. Hidden and empty files are included. Paths may be glob
    patterns, which are matched during traversal. A path that matches nothing raises an error, so
    that an inaccessible tree is not mistaken for an empty one. Files under overlapping paths are
    deduplicated.

    Symlinks to folders are followed unless they point to an ancestor. If a folder is reachable by
    several paths, its files are listed once, preferring a path without symlinks. A symlink to a
    file is listed as a separate file under its own name.
    """
    start_paths = [
        (root, *start)
        for root, path in enumerate(paths)
        for start in _starts(spark, path)
    ]
    folders_df = create_local_dataframe(
        spark, [(*start, []) for start in start_paths], _FOLDER_SCHEMA
    )
    has_symlinks = False
    file_functions = instantiate_jar_class(register(spark), "FileFunctions")
    level_dfs = []
    matched_roots = set()
    while True:
        entries_df = DataFrame(file_functions.list(folders_df._jdf), spark)
        level_dfs.append(
            materialize_to_storage(
                entries_df.withMetadata("path", FILE_REFERENCE_METADATA)
            )
        )
        folder_count, symlinked_count, roots = (
            level_dfs[-1]
            .selectExpr(
                "count_if(is_folder)",
                "count(real_path)",
                "collect_set(root) FILTER (WHERE size(patterns) = 0)",
            )
            .first()
        )
        matched_roots.update(roots)
        has_symlinks |= symlinked_count > 0
        if not folder_count:
            break
        num_partitions = min(
            math.ceil(folder_count / _FOLDERS_PER_TASK), get_shuffle_partitions(spark)
        )
        subfolders_df = level_dfs[-1].where("is_folder")
        subfolders_df = (
            _deduplicate_entries(subfolders_df, "root", "patterns")
            if symlinked_count
            else subfolders_df
        )
        folders_df = subfolders_df.select(folders_df.columns).repartition(
            num_partitions
        )
    if (
        unmatched_roots := {root for root, _, patterns in start_paths if patterns}
        - matched_roots
    ):
        raise FileNotFoundError(f"Nothing matches {paths[min(unmatched_roots)]}")
    files_df = reduce(DataFrame.union, level_dfs).where(
        "NOT is_folder AND size(patterns) = 0"
    )
    return (
        _deduplicate_entries(files_df)
        if has_symlinks or len(start_paths) > 1
        else files_df
    ).selectExpr(
        "path AS file_path",
        "timestamp_millis(modified_ms) AS modified_at",
        "length AS file_length",
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path, without glob expansion."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_parquet(spark: SparkSession, *folders: str) -> DataFrame:
    """Read Parquet folders using the schema and column metadata saved in the first folder."""
    schema = StructType.fromJson(
        json.loads(read_text(spark, f"{folders[0]}/{SCHEMA_FILE}"))
    )
    return spark.read.schema(schema).parquet(*folders)


def read_range(
    spark: SparkSession, path: Column, start: Column, size: Column
) -> Column:
    """Read a byte range from a file on an executor. Storage errors fail the task."""
    file_functions = instantiate_jar_class(register(spark), "FileFunctions")
    return Column(
        file_functions.readRange(spark._jsparkSession, path._jc, start._jc, size._jc)
    )


def read_cells(
    spark: SparkSession, path: Column, start: Column, size: Column, cells: Column
) -> Column:
    """Like ``read_range``, but read whole rows from a column-pruned view of a fixed-width table.

    ``cells`` holds the first row's offset, the row size in bytes, and each cell's start and width.
    """
    file_functions = instantiate_jar_class(register(spark), "FileFunctions")
    return Column(
        file_functions.readCells(
            spark._jsparkSession, path._jc, start._jc, size._jc, cells._jc
        )
    )


def write_file(spark: SparkSession, path: Column, content: Column) -> Column:
    """Write a file on an executor and return its length. A retried task overwrites the file."""
    file_functions = instantiate_jar_class(register(spark), "FileFunctions")
    return Column(file_functions.write(spark._jsparkSession, path._jc, content._jc))


def move_files(df: DataFrame, source: Column, target: Column) -> None:
    """Move one file or folder per row on the executors. A retried task skips completed moves."""
    spark = df.sparkSession
    move = instantiate_jar_class(register(spark), "FileFunctions").move
    df.select(
        Column(move(spark._jsparkSession, source._jc, target._jc))
    ).groupBy().sum().collect()


@contextmanager
def draft_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Create a staging folder next to a path, on the same file system, and delete it on exit."""
    parent = qualify_path(spark, beside).rpartition("/")[0]
    fs, staging_path = _locate(spark, f"{parent}/_draft-{uuid.uuid4().hex}")
    fs.mkdirs(staging_path)
    try:
        yield staging_path.toString()
    finally:
        fs.delete(staging_path, True)


def encode_folder_name(name: str) -> str:
    """Percent-encode a name as one non-hidden path component. ``urllib.parse.unquote`` decodes it."""
    if not name:
        raise ValueError("A name must not be empty")
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))


def _deduplicate_entries(entries_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by resolved path and ``keys``, preferring no symlinks, then the shortest path."""
    sort_key = F.struct(F.isnotnull("real_path"), F.length("path"), "path")
    grouped = entries_df.groupBy(F.coalesce("real_path", "path"), *keys)
    return grouped.agg(F.min_by(F.struct("*"), sort_key).alias("entry")).select(
        "entry.*"
    )


def _starts(spark: SparkSession, path: str) -> Iterator[tuple[str, list[str]]]:
    """Split a path into its wildcard-free prefix and a glob pattern for each remaining level."""
    if exists(spark, path):
        yield qualify_path(spark, path), []
        return
    for pattern in spark._jvm.org.apache.hadoop.fs.GlobExpander.expand(
        qualify_path(spark, path)
    ):
        parts = pattern.split("/")
        literal_parts = list(
            itertools.takewhile(lambda part: not _WILDCARD.search(part), parts)
        )
        if not exists(spark, prefix := "/".join([*literal_parts, ""])):
            raise FileNotFoundError(f"Nothing matches {path}")
        yield prefix, parts[len(literal_parts) :]


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
