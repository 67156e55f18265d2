"""Byte-range file access and interfaces shared by the Shapefile and geodatabase decoders."""

from __future__ import annotations

import bisect
import re
import struct
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from terralap.sources.spans import Spans

ByteRange = tuple[int, int]
BoundingBox = tuple[float, float, float, float]

# Reading through a gap of up to this size is cheaper than making a second storage request.
_MAX_RANGE_GAP_BYTES = 16 << 10
# Tolerance in metres for declared bounds, because some software rounds them.
_BOUNDS_TOLERANCE = 1.0
_EPSG_CODE = re.compile(
    r'\b(?:AUTHORITY|ID)\s*\[\s*"EPSG"\s*,\s*"?(\d{1,9})\b', re.IGNORECASE
)

# Shape type codes used by both formats.
SHAPE_TYPES = {
    "point": (1, 9, 11, 21, 52),
    "line": (3, 10, 13, 23, 50),
    "polygon": (5, 15, 19, 25, 51),
    "multipoint": (8, 18, 20, 28, 53),
}

# Exceptions raised when decoding malformed data.
DECODING_ERRORS = (struct.error, ValueError, LookupError, OverflowError)


class MissingFile(ValueError):
    """A source is missing a required file."""


class CutShort(ValueError):
    """A file ends before an offset referenced by its header or index."""


class NotFetched(Exception):
    """Spark has not yet fetched a requested byte range."""


class FileParts:
    """A file with only some byte ranges loaded. Requested ranges are tracked in ``asked``.

    If the file is ``in_place``, Spark can fetch more ranges from storage between steps. If
    ``cells`` is set, this is a column-pruned view of the file's table; see ``folders.read_cells``.
    """

    def __init__(
        self,
        path: str,
        length: int,
        in_place: bool,
        parts: list[dict],
        cells: list | None = None,
    ):
        self.path = path
        self.length = length
        self.in_place = in_place
        self.cells = cells
        self._starts = [part["start"] for part in parts]
        self._parts = [part["content"] for part in parts]
        self.asked: list[ByteRange] = []

    def require(self, length: int) -> None:
        """Raise ``CutShort`` if the file is shorter than ``length`` bytes."""
        if self.length < length:
            raise CutShort(f"{self.path} has {self.length} of {length} bytes")

    def need(self, ranges: Sequence[ByteRange]) -> None:
        """Request several ranges so they are fetched together, and raise if any is not loaded."""
        self.asked += ranges
        for start, size in ranges:
            self._locate(start, size)

    def read(self, start: int, size: int) -> bytes:
        """Read a byte range from the file."""
        self.asked.append((start, size))
        part, offset = self._locate(start, size)
        return part[offset : offset + size]

    def unpack(self, fmt: str, start: int) -> tuple:
        """Unpack the values at offset ``start`` using a ``struct`` format string."""
        return struct.unpack(fmt, self.read(start, struct.calcsize(fmt)))

    def text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        return self.read(0, self.length).decode("utf-8-sig", "replace").strip()

    def runs(self, starts: np.ndarray, sizes: np.ndarray | int) -> list[ByteRange]:
        """Coalesce nearby record ranges, dropping any that are out of bounds."""
        order = np.argsort(starts)
        starts, ends = starts[order], (starts + sizes)[order]
        in_bounds = (starts >= 0) & (starts <= ends) & (ends <= self.length)
        if not in_bounds.any():
            return []
        starts = starts[in_bounds]
        ends = np.maximum.accumulate(ends[in_bounds])
        is_run_start = np.append(True, starts[1:] > ends[:-1] + _MAX_RANGE_GAP_BYTES)
        starts = starts[is_run_start]
        ends = ends[np.append(is_run_start[1:], True)]
        return list(zip(starts.tolist(), (ends - starts).tolist()))

    def spans(self, starts: np.ndarray, sizes: np.ndarray | int) -> Spans:
        """Return a span for each record range. Ranges that are not loaded give empty spans."""
        part_starts = np.array([0, *self._starts])
        lengths = np.array([0, *map(len, self._parts)])
        part_indices = part_starts[1:].searchsorted(starts, "right")
        offsets = starts - part_starts[part_indices]
        is_loaded = (offsets >= 0) & (offsets <= lengths[part_indices] - sizes)
        buffer_offsets = (lengths.cumsum() - lengths)[part_indices] + offsets
        data = np.frombuffer(b"".join(self._parts), np.uint8)
        return Spans(data, buffer_offsets * is_loaded, sizes * is_loaded)

    def excerpt(self, ranges: Iterable[ByteRange]) -> dict:
        """Serialize the file's metadata and the given (start, size) ranges for another task.

        For an ``in_place`` file, the content is omitted and fetched when that task needs it.
        """
        merged: list[list[int]] = []
        for start, size in sorted(ranges):
            if merged and start <= merged[-1][1] + self.in_place * _MAX_RANGE_GAP_BYTES:
                merged[-1][1] = max(merged[-1][1], start + size)
            elif 0 <= start <= start + size <= self.length:
                merged.append([start, start + size])
        parts = [
            {"start": start, "size": min(end, self.length) - start}
            for start, end in merged
        ]
        if not self.in_place:
            parts = [part | {"content": self.read(**part)} for part in parts]
        metadata = {"path": self.path, "length": self.length, "in_place": self.in_place}
        return metadata | {"parts": parts, "cells": self.cells}

    def _locate(self, start: int, size: int) -> tuple[bytes, int]:
        self.require(start + size)
        index = bisect.bisect_right(self._starts, start) - 1
        if index < 0 or start + size > self._starts[index] + len(self._parts[index]):
            error_class = NotFetched if self.in_place and start >= 0 else ValueError
            raise error_class(
                f"Bytes {start} to {start + size} of {self.path} are not at hand"
            )
        return self._parts[index], start - self._starts[index]


class DecodedRecords(NamedTuple):
    """Row indices, attribute columns and packed shapes of the decoded records.

    A corrupt record has a zero-length shape.
    """

    rows: np.ndarray
    columns: list[pa.Array]
    shapes: pa.Array


class Layout(Protocol):
    """A source's binary record layout. Sources with equal layouts are decoded in one batch."""

    # Coordinate grid parameters that ``st.unpack`` needs to unpack the shapes.
    grid: bytes | None

    def decode(
        self,
        raw_records: Sequence[Spans],
        wanted: Sequence[int],
        box: BoundingBox | None,
    ) -> DecodedRecords:
        """Decode the fields at the ``wanted`` indices for records that may intersect ``box``."""


class Source(Protocol):
    """Reader for a layer's files. Opening reads only headers, and fails if a file is truncated."""

    # Whether the format stores all values as text, regardless of their type.
    SPELLS_VALUES: bool

    slot_count: int
    row_count: int | None
    geometry_kind: str | None
    geometry_field: str | None
    srid: int | None
    extent: BoundingBox
    fields: list[tuple[str, str]]
    layout: Layout
    warning: str | None

    def narrowed(self, wanted: Sequence[int]) -> dict[str, FileParts]:
        """Return extra column-pruned file views for fetching only the ``wanted`` field indices."""

    def pick(self, slots: np.ndarray, box: BoundingBox) -> np.ndarray:
        """Filter out record slots outside the bounding box, where doing so saves I/O."""

    def ranges(self, slots: np.ndarray) -> dict[str, Iterable[ByteRange]]:
        """Return the byte ranges needed to open the source and read ``slots``, by extension."""

    def stored(self, slots: np.ndarray) -> tuple[np.ndarray, list[Spans]]:
        """Return the record numbers and raw bytes of the non-deleted records in ``slots``."""


def may_intersect(bounds: np.ndarray, box: BoundingBox) -> np.ndarray:
    """Check whether bounds may intersect ``box``. All-zero, inverted or NaN bounds always pass."""
    low, high = bounds[..., :2], bounds[..., 2:]
    is_valid = (bounds != 0).any(axis=-1) & (low <= high).all(axis=-1)
    is_disjoint = (high + _BOUNDS_TOLERANCE < box[:2]) | (
        low - _BOUNDS_TOLERANCE > box[2:]
    )
    return ~(is_valid & is_disjoint.any(axis=-1))


def parse_epsg_code(crs_wkt: str) -> int | None:
    """Return the EPSG code of the outermost element of a CRS WKT string, if it has one."""
    for match in _EPSG_CODE.finditer(crs_wkt):
        prefix = re.sub(r'"[^"]*"', "", crs_wkt[: match.start()])
        if prefix.count("[") - prefix.count("]") == 1:
            return int(match[1])
    return None
