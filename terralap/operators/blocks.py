"""Partition a network into blocks of bounded size, each solved entirely within one task.

Blocks follow a space-filling curve, so only the few cross-block edges remain for the next pass,
regardless of chain length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from terralap.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ROWS = 1_000_000
_MIN_BLOCK_ROWS = 25_000


def partition_into_blocks(
    df: DataFrame, block_rows: int, *sort_cols: Column | str
) -> tuple[DataFrame, int]:
    """Range-partition into blocks of up to about ``block_rows`` rows, or fewer for parallelism."""
    num_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1,
        math.ceil(num_rows / block_rows),
        min(parallelism, num_rows // _MIN_BLOCK_ROWS),
    )
    return (
        df.repartitionByRange(num_blocks, *sort_cols)
        if num_blocks > 1
        else df.coalesce(1)
    ), num_blocks


def collect_block_columns(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Concatenate a task's batches into one array per column. Return ``{}`` for an empty block."""
    block = [batch for batch in batches if batch.num_rows]
    names = block[0].schema.names if block else []
    return {
        name: np.concatenate([np.asarray(batch[name]) for batch in block])
        for name in names
    }
