"""Skew-resistant joins and per-group operations."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from terralap.layer import named
from terralap.session import is_small, get_shuffle_partitions

# A key with more rows than this is hot. Counts are estimated from a 1/``_ROWS_PER_SAMPLE`` sample.
HOT_KEY_ROWS = 10_000
_ROWS_PER_SAMPLE = 100
# Any key outside the top 1000 holds at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 1024
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, salting hot keys to mitigate skew.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Adaptive query execution can't handle
    the skew when ``table`` is itself an aggregate on the join keys. Unless ``rows`` is small, it is
    scanned once eagerly to detect hot keys.
    """
    hot_key_hashes = _find_hot_key_hashes(rows, keys)
    if not hot_key_hashes:
        return rows.join(table, list(keys), how)
    salts_per_hot_key = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    num_salts = F.when(
        F.xxhash64(*keys).isin(hot_key_hashes), salts_per_hot_key
    ).otherwise(1)
    hashable_cols = [
        named(name)
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    # The input partition ID spreads exact duplicates and is stable across task retries.
    salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), num_salts)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def has_hot_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``salted_join`` would salt any key. Reads only the key columns."""
    return bool(_find_hot_key_hashes(rows, keys))


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    if is_small(rows):
        return []
    sample_counts = (
        rows.sample(1 / _ROWS_PER_SAMPLE, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys = sample_counts.where(F.col("count") * _ROWS_PER_SAMPLE > HOT_KEY_ROWS)
    return [row[0] for row in hot_keys.orderBy(F.desc("count")).head(_MAX_HOT_KEYS)]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null.

    Equivalent to a window aggregate, but avoids sending a whole group to one task.
    """
    return salted_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Partial aggregation keeps keys with many versions from causing skew. Ties are broken
    deterministically by the remaining columns, never by input order.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_rows = rows.groupBy(*map(named, keys)).agg(
        F.max(F.struct(*map(named, [*order, *other_cols]))).alias("_winner")
    )

    def restore_column(field: StructField) -> Column:
        value = (
            named(field.name) if field.name in keys else F.col("_winner")[field.name]
        )
        return value.alias(field.name, metadata=field.metadata)

    return latest_rows.select(*map(restore_column, rows.schema))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in ``keys``, or drop them with 'left_anti'. Matching is null-safe."""
    renamed_keys = keys.toDF(*[f"_listed_{name}" for name in keys.columns])
    join_conditions = [
        named(name).eqNullSafe(named(f"_listed_{name}")) for name in keys.columns
    ]
    return rows.join(renamed_keys, join_conditions, how)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
