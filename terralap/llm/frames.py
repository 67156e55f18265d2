"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terralap.session import (
    LARGE_ROW_PARQUET_OPTIONS,
    new_temp_path,
    get_shuffle_partitions,
)

T = TypeVar("T")

# Composite document key: rows share it only if both their ids and their texts are equal.
DOCUMENT_KEY = ["doc", "tag"]
_MAX_ID = 2**63 - 1


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in shared storage so that it survives executor loss."""
    path = new_temp_path(df.sparkSession, "corpus")
    df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession, total: int, per_task: int) -> int:
    """Return the shuffle partition count, raised if needed to cap tasks at about ``per_task``."""
    return max(get_shuffle_partitions(spark), math.ceil(total / per_task))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` from a corpus."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def document_key() -> list[Column]:
    """Compute ``DOCUMENT_KEY``, which is non-null, sorts by id and is stable across retries."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(F.col("text").cast("string"), doc_id).alias("tag"),
    ]


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, used to avoid column name collisions, and replace its text."""
    names = df.schema["row"].dataType.names
    fields = (text if name.lower() == "text" else F.col("row")[name] for name in names)
    return df.select(*fields).toDF(*names)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size. A worker evicts the
    cached value when it switches to another job.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def sample_rows(
    df: DataFrame, total: int, limit: int, sample_hash: Column
) -> DataFrame:
    """Sample up to ``limit`` of ``total`` rows by ``sample_hash``, regardless of partitioning."""
    uniform = F.pmod(sample_hash, F.lit(2**52)) / 2**52
    return (
        df.where(uniform < (2 * limit + 50) / max(total, 1))
        .orderBy(uniform)
        .limit(limit)
    )


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    *order_cols: str,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` over rows with the same ``keys``.

    Rows are ordered by ``bucket_cols``, then ``order_cols``. Buckets are summed in parallel and only
    their totals are combined. The totals are broadcast, so the caller must bound the bucket count.
    """
    group_cols = [*keys, *bucket_cols]

    def sum_preceding(
        amount: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    totals = df.groupBy(*group_cols).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *group_cols, sum_preceding(F.col("total"), keys, bucket_cols).alias("before")
    )
    joined = df.join(F.broadcast(offsets), group_cols)
    return joined.withColumn(
        "before", F.col("before") + sum_preceding(value, group_cols, order_cols)
    )
