"""Spark session setup, and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terralap.functions.registry import register

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_INPUT_SETTING = "spark.terralap.smallInputBytes"

# A row may hold megabytes of geometry, so Parquet must check page size from the first row on.
LARGE_ROW_PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Marks a column whose values are small but reference files of arbitrary size.
FILE_REFERENCE_METADATA = {"stands_for_files": True}

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single analysis generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Allow small partitions: geometries cost far more to process per byte than numeric data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session and register the spatial functions. Any other session works too."""
    builder = SparkSession.builder.appName("terralap").config(
        map=_SETTINGS | (settings or {})
    )
    return register(builder.getOrCreate())


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without the setting.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="terralap-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/terralap/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared directory, so that it survives executor loss.

    ``DataFrame.checkpoint`` runs the last stage twice, so large DataFrames are written as Parquet.
    This also gives downstream steps size statistics, column pruning and partition pruning.
    """
    if partition_by is None and is_small(frame):
        get_shared_dir(frame.sparkSession)
        return frame.checkpoint()
    return materialize_to_storage(frame, partition_by)


def materialize_to_storage(
    frame: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. Only one attempt per task commits."""
    path = new_temp_path(frame.sparkSession, "step")
    frame.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        path, partitionBy=partition_by
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def kept(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, unless it is cheap to recompute."""
    return frame if is_small(frame) else checkpoint(frame)


def is_small(*frames: DataFrame) -> bool:
    """Return whether the DataFrames' total input is too small to be worth profiling or storing."""
    leaves_by_plan = [
        frame._jdf.queryExecution().analyzed().collectLeaves() for frame in frames
    ]
    leaves = [
        nodes.apply(index) for nodes in leaves_by_plan for index in range(nodes.size())
    ]
    if any(
        key in leaf.schema().json()
        for leaf in leaves
        for key in FILE_REFERENCE_METADATA
    ):
        return False
    try:
        total_bytes = sum(int(leaf.computeStats().sizeInBytes()) for leaf in leaves)
    except (Py4JError, PySparkException):
        return False
    return total_bytes <= int(
        frames[0].sparkSession.conf.get(SMALL_INPUT_SETTING, str(10 << 20))
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and hint a broadcast or sort-merge join based on its measured size."""
    checkpointed = checkpoint(frame)
    (size_bytes,) = checkpointed.selectExpr(
        "coalesce(sum(32 + octet_length(to_json(struct(*)))), 0)"
    ).first()
    return checkpointed.hint(
        "broadcast" if size_bytes <= broadcast_limit(frame.sparkSession) else "merge"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a log, that can be read without running tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so executors do not need terralap installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
