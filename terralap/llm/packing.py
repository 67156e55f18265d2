"""Packs documents into full training sequences with balanced attention cost.

Documents are tokenized once and split into pieces no longer than a sequence. The pieces are
hash-partitioned into pools of bounded size, which also mixes the sources, and each pool is packed
by one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    ranges,
    split_text_batches,
    unpack,
)
from terralap.llm.frames import materialize, task_count, texts, with_prefix_sum
from terralap.llm.vocabulary import TEXT_BATCH_BYTES, DocumentEncoder

_POOL_PIECES = 100_000
_POOL_BUCKETS = 1024
_POOLS_PER_TASK = 8
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, repeat boolean"
_PACKED_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, ids binary"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    hidden_size: int = 1024,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents, each terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence (both contiguous from
    0), and its ``ids`` as little-endian unsigned 32-bit integers. Each pool of about
    ``pool_tokens`` tokens needs less than one sequence of padding. See ``attention_cost`` for
    ``hidden_size``.

    A null or empty text encodes to just ``end_id``. Rows with null or duplicate ids are packed like
    any other. Pieces of equal length are ordered by ``doc_id``, so with unique ids the result is
    deterministic regardless of input partitioning.
    """
    encoder = DocumentEncoder.load(docs.sparkSession, tokenizer_file, end_id)
    tokenized_df = texts(docs).mapInArrow(
        lambda batches: _tokenize_and_split(batches, encoder, capacity), _PIECES_SCHEMA
    )
    salt = F.when(F.col("repeat"), F.monotonically_increasing_id())
    pieces_df = materialize(
        tokenized_df.withColumn("draw", F.xxhash64("doc_id", "start", salt)).drop(
            "repeat"
        )
    )

    num_tokens, num_pieces = pieces_df.selectExpr(
        "coalesce(sum(length), 0)", "count(*)"
    ).first()
    num_pools = max(
        1, math.ceil(num_tokens / pool_tokens), math.ceil(num_pieces / _POOL_PIECES)
    )
    pool_id = F.pmod("draw", F.lit(num_pools)).cast("int").alias("pool")
    sequence_counts = pieces_df.groupBy(pool_id).agg(
        F.ceil(F.sum("length") / capacity).alias("sequences")
    )
    sequence_counts = sequence_counts.withColumn(
        "bucket", F.col("pool") % _POOL_BUCKETS
    )
    pool_offsets = with_prefix_sum(
        sequence_counts, F.col("sequences"), [], ["bucket"], "pool"
    )
    dtype = encoder.dtype

    def pack_pool(pieces: pa.Table, pool_offset: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        )
        lengths = pieces["length"].to_pylist()
        placements = place(
            lengths, capacity, lambda length: attention_cost(length, hidden_size)
        )
        sequence_id, offset, piece_idx, piece_offset, length = np.array(
            sorted(placements)
        ).T
        ids, token_offsets = unpack(pieces["ids"], dtype)
        segments = [
            ids[start : start + n]
            for start, n in zip(token_offsets[piece_idx] + piece_offset, length)
        ]
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(piece_idx),
                "start": pieces["start"].to_numpy()[piece_idx] + piece_offset,
                "length": length,
                "doc_tokens": pieces["doc_tokens"].take(piece_idx),
                "sequence_id": pool_offset["before"][0].as_py() + sequence_id,
                "offset": offset,
                "ids": pack(
                    np.concatenate(segments, dtype="<u4"), lengths_to_offsets(length)
                ),
            }
        )

    # Assign pools round-robin, since hash partitioning would give some tasks several times their
    # share.
    num_tasks = task_count(docs.sparkSession, num_pools, _POOLS_PER_TASK)
    pooled_df = pieces_df.select("*", pool_id.alias("own_pool")).repartitionById(
        num_tasks, "own_pool"
    )
    offsets_by_pool = pool_offsets.repartitionById(num_tasks, "pool").groupBy("pool")
    return (
        pooled_df.groupBy("own_pool")
        .cogroup(offsets_by_pool)
        .applyInArrow(pack_pool, _PACKED_SCHEMA)
    )


def attention_cost(length: int, hidden_size: int) -> float:
    """Estimate the compute cost of a piece that attends only to itself.

    The unit is the dense-layer cost of one token. A transformer with hidden size d spends about
    24 d^2 operations per token on its dense layers and 4 d per pair of tokens on attention.
    """
    return length + length * length / (6 * hidden_size)


def place(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign each piece, longest first, to the lowest-cost sequence that has room for it.

    Uses the minimum number of sequences. A piece that fits nowhere is split: it fills the sequence
    with the most free space, and the remainder is requeued. Yields the sequence id, offset in the
    sequence, piece index, offset in the piece, and length.
    """
    pending = sorted(
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)
    )
    by_cost = [
        (0.0, 0, sequence_id) for sequence_id in range(-(-sum(lengths) // capacity))
    ]
    too_full = []
    while pending:
        neg_length, piece_idx, piece_offset = heapq.heappop(pending)
        length = -neg_length
        while too_full and too_full[0][0] + length <= capacity:
            used, cost, sequence_id = heapq.heappop(too_full)
            heapq.heappush(by_cost, (cost, used, sequence_id))
        while by_cost and by_cost[0][1] + length > capacity:
            cost, used, sequence_id = heapq.heappop(by_cost)
            heapq.heappush(too_full, (used, cost, sequence_id))
        if by_cost:
            cost, used, sequence_id = heapq.heappop(by_cost)
        else:
            used, cost, sequence_id = heapq.heappop(too_full)
            free_space = capacity - used
            heapq.heappush(
                pending, (free_space - length, piece_idx, piece_offset + free_space)
            )
            length = free_space
        yield sequence_id, used, piece_idx, piece_offset, length
        heapq.heappush(by_cost, (cost + cost_fn(length), used + length, sequence_id))


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, TEXT_BATCH_BYTES):
        ids, doc_offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // capacity)
        doc_idx = parent_indices(piece_counts)
        start = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        piece_offsets = np.append(doc_offsets[doc_idx] + start, len(ids))
        is_duplicate = (
            batch["doc_id"].to_pandas(integer_object_nulls=True).duplicated(keep=False)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pack(ids, piece_offsets),
                "repeat": is_duplicate.to_numpy()[doc_idx],
            }
        )
