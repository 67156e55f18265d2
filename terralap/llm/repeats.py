"""Exact substring deduplication for a corpus, using a sparse suffix array.

A *window* is any ``min_length`` consecutive bytes of a text. Each window selects an *anchor* (a
minimizer) from its first three quarters by hashing the bytes there, so equal windows select the
same offset and adjacent windows usually share an anchor. Only the suffixes at anchors are sorted,
each with the surrounding bytes that its windows cover:

1. Anchors with a unique prefix can't be part of a repeat and are filtered out.
2. The remaining suffixes are range-partitioned by prefix, using sampled boundaries. Equal suffixes
   are salted by location, so a very common passage is spread over many buckets instead of one.
3. Each bucket sorts its suffixes and their reversed left contexts with multikey quicksort. Two
   windows are equal if the longest common prefix (LCP) is long enough in both sort orders.
4. Windows that match the suffix at a bucket boundary are compared across buckets.

Texts are shuffled once. A heavily duplicated row is spread over many tasks, each of which emits its
suffixes only twice. Nothing is persisted on the executors except Spark's shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terralap.llm import arrays
from terralap.llm.arrays import (
    lengths_to_offsets,
    lists,
    pack,
    ranges,
    split_text_batches,
    unpack,
)
from terralap.llm.frames import DOCUMENT_KEY, document_key, with_text
from terralap.llm.suffix_sort import to_padded_matrix, sort_strings
from terralap.operators.groups import has_hot_keys, salted_join
from terralap.session import get_shuffle_partitions

_BATCH_BYTES = 2 << 20
_SCAN_BYTES = 1 << 16
_ANCHORS_PER_MERGE = 1 << 15
_LOCATION_DTYPE = np.dtype([("doc", "<i8"), ("tag", "<i8"), ("at", "<i4")])
_RESULT_SCHEMA = "kept binary, spans array<struct<start int, end int>>"


def remove_repeats(
    docs: DataFrame, min_length: int = 200, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are compared as UTF-8. Matches may be in the same document and may overlap, but never
    cross document boundaries. All occurrences are removed, so duplicate rows are all emptied. Texts
    that are null or shorter than ``min_length`` are kept intact, and very long texts are scanned in
    full. Each bucket holds the suffixes of at most about ``bucket_bytes`` of text and needs up to
    20 times that in memory; increase it for larger executors.

    Returns, per row, the input ``row`` as a struct, the ``kept`` bytes and the maximal removed
    ``spans`` (``start`` and exclusive ``end``, in bytes).
    """
    if min_length < 32:
        raise ValueError("min_length must be at least 32")
    (total_bytes,) = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / bucket_bytes)
    )
    rows = docs.select(*document_key(), F.struct("*").alias("row"))
    # A hot join key implies a hot id, and ids can be counted without reading the texts.
    join = salted_join if has_hot_keys(rows, ["doc"]) else DataFrame.join

    anchors = docs.select(*document_key(), F.col("text").alias("text")).mapInArrow(
        partial(_hash_anchors, length=min_length),
        "lead bigint, doc bigint, tag bigint, at int",
    )
    location_aggs = [F.min(name).alias(name) for name in _LOCATION_DTYPE.names]
    unique_anchors = (
        anchors.groupBy("lead")
        .agg(F.count("*").alias("count"), *location_aggs)
        .where("count = 1")
    )
    excluded = unique_anchors.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("at").alias("left_out")
    )
    suffixes = join(rows, excluded.hint("merge"), DOCUMENT_KEY, "left").mapInArrow(
        partial(_extract_suffixes, length=min_length),
        "suffix binary, before binary, places binary",
    )
    # Rows with a window still need a cross-bucket match, which each other bucket emits at most once.
    matches = suffixes.repartitionByRange(
        num_buckets, "suffix", F.xxhash64("places")
    ).mapInArrow(
        partial(_match_bucket, length=min_length, targets=num_buckets),
        "target bigint, windows binary, places binary, lengths binary",
    )
    removed = (
        matches.groupBy("target")
        .applyInArrow(
            lambda group: _match_across_buckets(group, min_length),
            "doc bigint, tag bigint, start int, end int",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    )
    return join(rows, removed.hint("merge"), DOCUMENT_KEY, "left").mapInArrow(
        _merge_and_remove_spans,
        StructType([rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def deduplicate_passages(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove the passages found by ``remove_repeats`` from the corpus, preserving all columns."""
    return remove_spans(remove_repeats(docs, min_length))


def remove_spans(spans_df: DataFrame) -> DataFrame:
    """Unpack each ``row`` into a document and remove its sorted byte ``spans`` from the text.

    A partially covered character is removed entirely. A document is dropped if a removal leaves
    only whitespace. Documents without spans are unchanged.
    """
    has_spans = F.size("spans") > 0
    remaining_text = _join_intact_characters(F.col("row.text"), F.col("spans"))
    retained = spans_df.where(~has_spans | remaining_text.rlike(r"\S"))
    return with_text(
        retained, F.when(has_spans, remaining_text).otherwise(F.col("row.text"))
    )


def _join_intact_characters(text: Column, spans: Column) -> Column:
    """Concatenate the characters that do not overlap any span."""
    data = text.cast("binary")

    def is_continuation_byte(position: Column) -> Column:
        byte = F.substring(data, position + 1, 1)
        return byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))

    def find_char_boundary(position: Column, step: int) -> Column:
        candidates = [
            F.when(~is_continuation_byte(position + n * step), position + n * step)
            for n in range(3)
        ]
        return F.coalesce(*candidates, position + 3 * step)

    starts = F.array_prepend(
        F.transform(spans["end"], lambda end: find_char_boundary(end, 1)), 0
    )
    ends = F.transform(spans["start"], lambda start: find_char_boundary(start, -1))
    gaps = F.zip_with(
        starts,
        F.array_append(ends, F.octet_length(text)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield chunks of anchors: text index, anchor position, and first and last window start."""
    search_width, chunks = 3 * length // 4, []
    for base in range(0, len(data) - length + 1, _SCAN_BYTES):
        count = min(_SCAN_BYTES, len(data) - length + 1 - base)
        min_hash = _sliding_uint64_view(data)[
            base : base + count + search_width - 1
        ] * np.uint64(0x9E3779B97F4A7C15)
        min_hash.view("<u4")[::2] = np.arange(len(min_hash), dtype="<u4")
        covered = 1
        while step := min(covered, search_width - covered):
            min_hash = np.minimum(min_hash[:-step], min_hash[step:])
            covered = covered + step
        is_run_start = np.append(True, min_hash[1:] != min_hash[:-1])
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + count]))] - base
        ] = True
        first = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(offsets, base + first, "right") - 1
        last = np.minimum(
            base + np.append(first[1:], count) - 1, offsets[text_idx + 1] - length
        )
        anchor_pos = base + min_hash.view("<u4")[2 * first].astype(np.int64)
        chunks.append(
            np.stack([text_idx, anchor_pos, base + first, last])[
                :, base + first <= last
            ]
        )
        if sum(chunk.shape[1] for chunk in chunks) >= _ANCHORS_PER_MERGE:
            yield np.hstack(chunks)
            chunks = []
    if chunks:
        yield np.hstack(chunks)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _split_row_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_batches = (
        batch.append_column("text", _get_text_field(batch["row"])) for batch in batches
    )
    return split_text_batches(text_batches, _BATCH_BYTES)


def _get_text_field(rows: pa.StructArray) -> pa.Array:
    return rows.field([name.lower() for name in rows.type.names].index("text"))


def _hash_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Hash the prefix at each anchor that all of its windows are guaranteed to cover."""
    for batch in split_text_batches(batches, _BATCH_BYTES):
        data, offsets = unpack(batch["text"])
        for text_idx, anchor_pos, _, _ in _find_anchors(data, offsets, length):
            prefix_hash = np.zeros(len(anchor_pos), np.uint64)
            for word_offset in range(0, length // 4 - 7, 8):
                prefix_hash = arrays.mix64(
                    prefix_hash ^ _sliding_uint64_view(data)[anchor_pos + word_offset]
                )
            keys = {name: batch[name].take(text_idx) for name in DOCUMENT_KEY}
            pos_in_text = (anchor_pos - offsets[text_idx]).astype(np.int32)
            yield pa.record_batch(
                {"lead": prefix_hash.view(np.int64), **keys, "at": pos_in_text}
            )


def _keep_two_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep two rows per run of equal keys, enough to detect the repeat. All copies get its spans."""
    prev_keys = np.empty((len(DOCUMENT_KEY), 0), np.int64)
    for batch in filter(len, batches):
        keys = np.hstack([prev_keys, [batch[name].to_numpy() for name in DOCUMENT_KEY]])
        run_lengths = np.diff(arrays.run_offsets(*keys))
        prev_keys = keys[:, -2:]
        keep_mask = ranges(np.zeros_like(run_lengths), run_lengths)[-len(batch) :] < 2
        yield batch if keep_mask.all() else batch.filter(keep_mask)


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes around the remaining anchors, merging duplicates in a chunk into one row."""
    for batch in _split_row_batches(_keep_two_per_key(batches)):
        data, offsets = unpack(batch["text"])
        padded = np.pad(data, (0, 2 * length))
        excluded = batch["left_out"]
        keep_mask = np.ones(len(data), bool)
        text_starts = offsets[excluded.value_parent_indices().to_numpy()]
        keep_mask[text_starts + excluded.flatten().to_numpy()] = False
        for chunk in _find_anchors(data, offsets, length):
            text_idx, anchor_pos, first, last = chunk[:, keep_mask[chunk[1]]]
            locations = np.empty(len(anchor_pos), _LOCATION_DTYPE)
            locations["doc"], locations["tag"] = (
                batch[name].to_numpy()[text_idx] for name in DOCUMENT_KEY
            )
            locations["at"] = anchor_pos - offsets[text_idx]
            suffix = _pack_byte_ranges(
                padded, anchor_pos, last + length - anchor_pos, length
            )
            left_context = _pack_byte_ranges(padded, first, anchor_pos - first, length)
            codes = [
                part.dictionary_encode().indices.to_numpy()
                for part in (suffix, left_context)
            ]
            order = np.lexsort(codes)
            runs = arrays.run_offsets(*(code[order] for code in codes))
            distinct = pa.record_batch({"suffix": suffix, "before": left_context}).take(
                order[runs[:-1]]
            )
            yield distinct.append_column("places", pack(locations[order], runs))


def _pack_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.Array:
    rows = sliding_window_view(data, max_length)[starts]
    return pack(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _match_bucket(
    batches: Iterator[pa.RecordBatch], length: int, targets: int
) -> Iterator[pa.RecordBatch]:
    """Find a bucket's repeated windows, and the boundary windows that may match another bucket."""
    if not (non_empty_batches := list(filter(len, batches))):
        return
    bucket = pa.Table.from_batches(non_empty_batches)
    (right, right_offsets), (left, left_offsets) = map(unpack, bucket.columns[:2])
    locations, location_offsets = unpack(bucket["places"], _LOCATION_DTYPE)
    right_rank, right_lcp = sort_strings(right, right_offsets)
    left_rank, left_lcp = sort_strings(left[::-1], len(left) - left_offsets[::-1])
    left_rank = left_rank[::-1]
    counts = np.diff(location_offsets)
    min_shift = length - np.diff(right_offsets)
    max_shift = np.diff(left_offsets)
    # A suffix's windows overlap, so the two outermost repeated windows determine the covered span.
    min_match_shift = np.full(len(bucket), length)
    max_match_shift = np.full(len(bucket), -1)
    boundary_windows = []
    for shift in range(int(max_shift.max()) + 1):
        rows = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        right_groups = np.cumsum(right_lcp < length - shift)
        left_groups = np.cumsum(left_lcp < shift)
        row_right_groups = right_groups[right_rank[rows]]
        window_keys = row_right_groups << 32 | left_groups[left_rank[rows]]
        order = np.argsort(window_keys)
        rows = rows[order]
        runs = arrays.run_offsets(window_keys[order])
        repeated = rows[np.repeat(np.diff(runs), np.diff(runs)) * counts[rows] > 1]
        min_match_shift[repeated], max_match_shift[repeated] = (
            np.minimum(min_match_shift[repeated], shift),
            shift,
        )
        boundary_rows = rows[runs[:-1]][
            np.isin(row_right_groups[order[runs[:-1]]], right_groups[[0, -1]])
        ]
        boundary_windows.append(
            np.stack([boundary_rows, np.full_like(boundary_rows, shift)])
        )

    rows = np.flatnonzero(max_match_shift >= 0)
    span_starts = locations[ranges(location_offsets[rows], counts[rows])]
    span_starts["at"] -= np.repeat(max_match_shift[rows], counts[rows])
    lengths = np.repeat(
        length + max_match_shift[rows] - min_match_shift[rows], counts[rows]
    )
    partition_hash = span_starts["tag"] ^ span_starts["at"] >> 16
    yield _pack_by_target(
        partition_hash % targets,
        np.empty((len(span_starts), 0), np.uint8),
        span_starts,
        lengths,
    )

    rows, shift = np.hstack(boundary_windows)
    contexts = pc.binary_join_element_wise(bucket["before"], bucket["suffix"], b"")
    data, offsets = unpack(contexts)
    for chunk in arrays.slice_by_size(np.full(len(rows), length), 8 * _BATCH_BYTES):
        row_idx = rows[chunk]
        window_lengths = np.full(len(rows[chunk]), length)
        windows = to_padded_matrix(
            data,
            offsets[row_idx] + max_shift[row_idx] - shift[chunk],
            window_lengths,
            _padded_width(length),
        )
        starts = locations[location_offsets[row_idx]]
        starts["at"] -= shift[chunk]
        partition_hash = arrays.mix64(windows.view("<u8")).sum(axis=1).view(np.int64)
        yield _pack_by_target(partition_hash % targets, windows, starts, window_lengths)


def _padded_width(length: int) -> int:
    return length + -length % 8


def _pack_by_target(
    target: np.ndarray, windows: np.ndarray, locations: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Pack all records for the same target task into one row."""
    order = np.argsort(target)
    runs = arrays.run_offsets(target[order])
    return pa.record_batch(
        {
            "target": target[order[runs[:-1]]],
            "windows": pack(windows[order].ravel(), runs * windows.shape[1]),
            "places": pack(locations[order], runs),
            "lengths": pack(lengths[order].astype("<i4"), runs),
        }
    )


def _match_across_buckets(matches: pa.Table, length: int) -> pa.Table:
    """Return the spans confirmed within a bucket, plus the windows emitted by multiple buckets."""
    locations, offsets = unpack(matches["places"], _LOCATION_DTYPE)
    lengths, _ = unpack(matches["lengths"], "<i4")
    data, window_offsets = unpack(matches["windows"])
    is_repeated = np.repeat(np.diff(window_offsets) == 0, np.diff(offsets))
    windows = arrays.pack_rows(data.reshape(-1, _padded_width(length)))
    codes = windows.dictionary_encode().indices.to_numpy()
    is_repeated[~is_repeated] = np.bincount(codes)[codes] > 1
    doc, tag, start = (locations[name][is_repeated] for name in _LOCATION_DTYPE.names)
    return pa.table(
        {"doc": doc, "tag": tag, "start": start, "end": start + lengths[is_repeated]}
    )


def _merge_and_remove_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans, and concatenate the bytes outside them."""
    for batch in _split_row_batches(batches):
        data, offsets = unpack(batch["text"])
        text_idx = batch["removed"].value_parent_indices().to_numpy()
        start, end = (
            np.sort(text_idx << 32 | endpoint.to_numpy())
            for endpoint in batch["removed"].flatten().flatten()
        )
        has_gap = np.ones(len(start) + 1, bool)
        has_gap[1:-1] = start[1:] > end[:-1]
        text_idx = text_idx[has_gap[1:]]
        start = start[has_gap[:-1]].astype(np.int32)
        end = end[has_gap[1:]].astype(np.int32)
        split_points = (offsets[text_idx] + np.stack([start, end])).T.ravel()
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        output_offsets = offsets - lengths_to_offsets(end - start)[span_offsets]
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "kept": pack(
                    np.concatenate(np.split(data, split_points)[::2]), output_offsets
                ),
                "spans": lists(spans, span_offsets),
            }
        )
