"""Byte ranges over a shared buffer, for vectorized slicing and conversion in decoders."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view


class Spans(NamedTuple):
    """A byte buffer with the offset and size of each record or value in it."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Spans]) -> Spans:
        """Concatenate the spans of multiple buffers, adjusting their offsets."""
        if len(parts) == 1:
            return parts[0]
        buffers, starts, sizes = zip(*parts)
        base_offsets = np.cumsum([0, *map(len, buffers[:-1])]).repeat(
            list(map(len, starts))
        )
        return cls(
            np.concatenate(buffers),
            np.concatenate(starts) + base_offsets,
            np.concatenate(sizes),
        )

    def of(self, rows: np.ndarray) -> Spans:
        """Select spans by index or boolean mask."""
        return Spans(self.data, self.starts[rows], self.sizes[rows])

    def cells(self, offset: int, width: int) -> np.ndarray:
        """Copy a fixed-width slice of each span into a matrix. Too-short spans yield zero rows."""
        in_bounds = offset + width <= self.sizes
        if not (width and in_bounds.any()):
            return np.zeros((len(in_bounds), width), np.uint8)
        cells = sliding_window_view(self.data, width)[
            (self.starts + offset) * in_bounds
        ]
        cells[~in_bounds] = 0
        return cells

    def numbers(self, dtype: str, offset: int = 0, count: int = 1) -> np.ndarray:
        """Read ``count`` values of ``dtype`` from each span into a matrix, one row per span."""
        return self.cells(offset, count * np.dtype(dtype).itemsize).view(dtype)

    def binaries(self, validity_mask: np.ndarray) -> pa.Array:
        """Convert the spans to an Arrow binary array, null where ``validity_mask`` is false."""
        sizes = self.sizes * validity_mask
        return _build_arrow_array(
            pa.binary(), self._flat(sizes), sizes.cumsum(), validity_mask
        )

    def texts(self, validity_mask: np.ndarray, encoding: str = "utf-8") -> pa.Array:
        """Like ``binaries``, but decode to strings. Undecodable bytes are replaced with U+FFFD.

        Values are temporarily NUL-delimited so that they can all be transcoded in a single call.
        """
        sizes = self.sizes * validity_mask
        value_bytes = self._flat(sizes)
        ends = sizes.cumsum()
        delimited = np.insert(value_bytes, ends, 0)
        transcoded = (
            delimited.tobytes().decode(encoding, "replace").encode("utf-8", "replace")
        )
        if transcoded != delimited.tobytes():
            row_indices = np.arange(len(ends))
            delimiter_ranks = np.flatnonzero(delimited == 0).searchsorted(
                ends + row_indices
            )
            utf8 = np.frombuffer(transcoded, np.uint8)
            delimiter_offsets = np.flatnonzero(utf8 == 0)[delimiter_ranks]
            value_bytes = np.delete(utf8, delimiter_offsets)
            ends = delimiter_offsets - row_indices
        return _build_arrow_array(pa.string(), value_bytes, ends, validity_mask)

    def _flat(self, sizes: np.ndarray) -> np.ndarray:
        views = pa.LargeListViewArray.from_arrays(
            self.starts * (sizes > 0), sizes, self.data
        )
        return views.flatten().to_numpy()


def _build_arrow_array(
    kind: pa.DataType,
    value_bytes: np.ndarray,
    ends: np.ndarray,
    validity_mask: np.ndarray,
) -> pa.Array:
    offsets = pa.array(np.concatenate([[0], ends])).cast(pa.int32())
    buffers = [
        pa.array(validity_mask).buffers()[1],
        offsets.buffers()[1],
        pa.py_buffer(value_bytes),
    ]
    return pa.Array.from_buffers(kind, len(ends), buffers)
