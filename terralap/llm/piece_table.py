"""A piece table that represents texts as lists of descriptors over two immutable buffers.

A descriptor holds a buffer index, a start offset and a length in bytes. Splitting, inserting and
reordering touch only descriptors, so cost is independent of text length until a text is hashed or
materialized. One table holds all texts of an Arrow batch, each with the same number of descriptors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from terralap.llm.arrays import unpack

# Buffer indices and descriptor field indices.
TEXT, SENTINELS = 0, 1
BUFFER, START, LENGTH = 0, 1, 2


@dataclass(frozen=True)
class PieceTable:
    """A piece table for a batch of texts. ``pieces`` has shape (texts, descriptors, 3 fields)."""

    buffers: tuple[memoryview, memoryview]
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, sentinels: bytes = b"") -> PieceTable:
        """Build a table with one descriptor per text, without copying the array's data."""
        data, offsets = unpack(texts)
        pieces = np.stack(
            [np.full(len(texts), TEXT), offsets[:-1], np.diff(offsets)], axis=1
        )
        return cls((memoryview(data), memoryview(sentinels)), pieces[:, None])

    def cut(self, column: int, offsets: np.ndarray) -> PieceTable:
        """Split each text's descriptor in ``column`` in two, at a byte offset from its start."""
        pieces = np.insert(self.pieces, column, self.pieces[:, column], axis=1)
        pieces[:, column, LENGTH] = offsets
        pieces[:, column + 1, START] += offsets
        pieces[:, column + 1, LENGTH] -= offsets
        return replace(self, pieces=pieces)

    def with_sentinels(self, starts: np.ndarray, lengths: np.ndarray) -> PieceTable:
        """Append descriptors over the sentinel buffer: one for each column of ``lengths``."""
        sentinel_pieces = np.stack(
            np.broadcast_arrays(SENTINELS, starts, lengths), axis=2
        )
        return replace(
            self, pieces=np.concatenate([self.pieces, sentinel_pieces], axis=1)
        )

    def permuted(self, orders: np.ndarray) -> PieceTable:
        """Reorder each text's descriptors by the permutation in its row of ``orders``."""
        return replace(
            self, pieces=np.take_along_axis(self.pieces, orders[:, :, None], axis=1)
        )

    def unpermuted(self, orders: np.ndarray) -> PieceTable:
        """Undo ``permuted``."""
        return self.permuted(np.argsort(orders, axis=1))

    def first(self, num_columns: int) -> PieceTable:
        """Keep only the first ``num_columns`` descriptors of each text."""
        return replace(self, pieces=self.pieces[:, :num_columns])

    def digests(self) -> pa.Array:
        """Return the hex SHA-256 of each text, computed incrementally from the buffers."""
        digests = []
        for views in self._views():
            hasher = hashlib.sha256()
            for view in views:
                hasher.update(view)
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    def texts(self) -> pa.Array:
        """Materialize the texts as strings. This is the only step that copies their bytes."""
        return pa.array(map(b"".join, self._views()), pa.binary()).cast(pa.string())

    def _views(self) -> Iterator[list[memoryview]]:
        for row in self.pieces.tolist():
            yield [
                self.buffers[buffer][start : start + length]
                for buffer, start, length in row
            ]
