"""Sorts the suffixes of one bucket with multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from terralap.llm.arrays import lengths_to_offsets, parent_indices, ranges


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Copy each slice of ``data`` into a zero-padded row of ``width`` bytes."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    return rows


def sort_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's rank and the longest common prefix (LCP) array, indexed by rank.

    Each LCP is relative to the previous string. Strings are compared zero-padded, so an LCP may
    exceed the length of the shorter string.
    """
    lengths = np.diff(offsets)
    rows = to_padded_matrix(
        data, offsets[:-1], lengths, 8 * (int(lengths.max()) // 8 + 1)
    )
    order = multikey_quicksort(rows.view(">u8"))
    rows = rows[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return np.argsort(order), np.concatenate([[0], mismatches.argmax(axis=1)]).astype(
        np.int32
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a key matrix lexicographically.

    Each unsorted range is three-way partitioned around a pivot on one key. Only rows equal to the
    pivot advance to the next key. Each iteration is vectorized across all ranges.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (is_unsorted := (size > 1) & (depth < keys.shape[1])).any():
        start = start[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
        positions = ranges(start, size)
        range_idx = parent_indices(size)
        pivot = keys[order[start + rng.integers(size)], depth][range_idx]
        key = keys[order[positions], depth[range_idx]]
        partition_idx = 3 * range_idx + (key >= pivot) + (key > pivot)
        order[positions] = order[positions[np.argsort(partition_idx, kind="stable")]]
        new_size = np.bincount(partition_idx, minlength=3 * len(size))
        start = (
            np.repeat(start - lengths_to_offsets(size)[:-1], 3)
            + lengths_to_offsets(new_size)[:-1]
        )
        size = new_size
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order
