"""Decodes rows of the tables of uncompressed File Geodatabases (version 10), a column at a time.

Values vary in length, so a field can be found only by passing those before it. One array of cursors
does that for all rows at once. ``vector_files`` matches the tables with their catalog and spreads
their rows over tasks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from terralap.sources.file_parts import (
    SHAPE_TYPES,
    BoundingBox,
    FileParts,
    ByteRange,
    DecodedRecords,
    parse_epsg_code,
    may_intersect,
)
from terralap.sources.spans import Spans

# The format's field type codes.
_TEXT = 4
_DATETIME = 5
_OBJECT_ID = 6
_SHAPE = 7
_BINARY = 8
_XML = 12
# Per attribute type code: the column type, and the NumPy type of a value if its width is fixed.
_ATTRIBUTE_TYPES = {
    0: ("int", "<i2"),
    1: ("int", "<i4"),
    2: ("double", "<f4"),
    3: ("double", "<f8"),
    _TEXT: ("string", None),
    _DATETIME: ("timestamp_ntz", "<f8"),
    _BINARY: ("binary", None),
    10: ("string", "V16"),
    11: ("string", "V16"),
    _XML: ("string", None),
    13: ("bigint", "<i8"),
}
_TYPES_WITH_DEFAULT = {0, 1, 2, 3, _TEXT, _DATETIME, 13}
_LAYER_KINDS = {1: "point", 2: "multipoint", 3: "line", 4: "polygon"}
_Z_FLAG, _M_FLAG = 1 << 31, 1 << 30
# Times are days since this one. The years 1 to 9999 lie between the two numbers of days.
_DAY_ZERO = np.datetime64("1899-12-30", "s")
_FIRST_DAY = -693_593
_END_DAY = 2_958_466
# A GUID is spelled with its bytes in this order, and with these marks before these hex digits.
_GUID_BYTES = [3, 2, 1, 0, 5, 4, 7, 6, *range(8, 16)]
_GUID_MARKS = b"{----}"
_GUID_MARK_PLACES = [0, 8, 12, 16, 20, 32]

_INDEX_HEADER_BYTES = _INDEX_TRAILER_BYTES = 16
_TABLE_HEADER_BYTES = 40
_SLOTS_PER_BLOCK = 1024


class _Field(NamedTuple):
    name: str
    code: int
    nullable: bool


class _Cursor:
    """Reads the consecutive values of a header."""

    def __init__(self, data: bytes):
        self._data, self._at = data, 0

    def take(self, size: int) -> bytes:
        self._at += size
        if self._at > len(self._data):
            raise ValueError("A value runs past the end of its record")
        return self._data[self._at - size : self._at]

    def value(self, layout: str) -> int | float | bytes:
        return struct.unpack(layout, self.take(struct.calcsize(layout)))[0]

    def name(self) -> str:
        return self.take(2 * self.value("B")).decode("utf-16-le")

    def unsigned(self) -> int:
        value = shift = 0
        while True:
            byte = self._data[self._at]
            self._at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7


class _VectorizedCursor:
    """A cursor in each of many records. One that would pass its record's end is ``broken``."""

    def __init__(self, records: Spans):
        self._data = records.data
        self._at = records.starts.copy()
        self._ends = records.starts + records.sizes
        self.broken = np.zeros(len(self._at), bool)

    def take(self, sizes: np.ndarray | int) -> Spans:
        self.broken |= sizes > self._ends - self._at
        taken = Spans(self._data, self._at, sizes * ~self.broken)
        self._at = self._at + taken.sizes
        return taken

    def unsigned(self, present: np.ndarray | bool = True) -> np.ndarray:
        """Read a number of seven bits a byte wherever one is present, and give 0 elsewhere."""
        values = np.zeros(len(self._at), np.int64)
        rows = np.flatnonzero(present & ~self.broken)
        for shift in range(0, 63, 7):
            at_end = self._at[rows] >= self._ends[rows]
            self.broken[rows[at_end]] = True
            rows = rows[~at_end]
            digits = self._data[self._at[rows]].astype(np.int64)
            values[rows] |= (digits & 0x7F) << shift
            self._at[rows] += 1
            if not len(rows := rows[digits >= 0x80]):
                break
        self.broken[rows] = True
        return values


class _Layout(NamedTuple):
    """A table's fields, and the three origins and three scales of its coordinates."""

    fields: tuple[_Field, ...]
    grid: bytes

    def decode(
        self, stored: Sequence[Spans], wanted: Sequence[int], box: BoundingBox | None
    ) -> DecodedRecords:
        """All values are located, but only the wanted ones of the rows in the box are converted."""
        (records,) = stored
        cursors = _VectorizedCursor(records)
        flag_bytes = (sum(field.nullable for field in self.fields) + 7) // 8
        flags = cursors.take(flag_bytes).cells(0, flag_bytes)
        nullables = iter(np.unpackbits(flags, axis=1, bitorder="little").T == 0)
        attributes, shapes = [], []
        for field in self.fields:
            present = next(nullables) if field.nullable else np.ones(len(flags), bool)
            if field.code == _SHAPE:
                shapes.append(cursors.take(cursors.unsigned(present)))
            elif field.code != _OBJECT_ID:
                fixed = _ATTRIBUTE_TYPES[field.code][1]
                sizes = (
                    np.dtype(fixed).itemsize * present
                    if fixed
                    else cursors.unsigned(present)
                )
                attributes.append((field.code, cursors.take(sizes), present))

        sound = ~cursors.broken
        packed = shapes[0] if shapes else cursors.take(0)
        packed = packed._replace(sizes=packed.sizes * sound)
        has_shape, rows = (packed.sizes > 0) | ~sound, np.arange(len(sound))
        if box is not None:
            rows = rows[has_shape & may_intersect(self._bounds(packed), box)]
        columns = [
            _decode_column(code, values.of(rows), (present & sound)[rows])
            for code, values, present in (attributes[position] for position in wanted)
        ]
        return DecodedRecords(rows, columns, packed.of(rows).binaries(has_shape[rows]))

    def _bounds(self, shapes: Spans) -> np.ndarray:
        """Read each point, and the corner and size that each other shape declares."""
        cursors = _VectorizedCursor(shapes)
        codes = cursors.unsigned() & 0xFF
        is_list = ~np.isin(codes, SHAPE_TYPES["point"])
        cursors.unsigned(is_list)
        cursors.unsigned(is_list & ~np.isin(codes, SHAPE_TYPES["multipoint"]))
        low = np.column_stack([cursors.unsigned() - ~is_list for _ in "xy"])
        high = low + np.column_stack([cursors.unsigned(is_list) for _ in "xy"])
        origin, scale = np.frombuffer(self.grid, "<f8").reshape(2, 3)[:, :2]
        bounds = np.hstack([low / scale + origin, high / scale + origin])
        return np.where((high.any(axis=1) & ~cursors.broken)[:, None], bounds, np.nan)


class GeodatabaseTable:
    """A .gdbtable with its .gdbtablx index of row offsets."""

    NEEDED = ("gdbtable", "gdbtablx")
    SPELLS_VALUES = False

    warning = None

    def __init__(self, files: dict[str, FileParts]):
        self._table, self._index = (files[ending] for ending in self.NEEDED)
        blocks, slots, self._offset_bytes = self._index.unpack("<III", 4)
        self._trailer = (
            _INDEX_HEADER_BYTES + blocks * _SLOTS_PER_BLOCK * self._offset_bytes
        )
        self.row_count, table_bytes, fields_start = self._table.unpack("<i16xqq", 4)
        self._index.require(self._trailer + _INDEX_TRAILER_BYTES)
        self._table.require(table_bytes)
        if not 4 <= self._offset_bytes <= 6:
            raise ValueError(
                f"{self._index.path} has offsets of {self._offset_bytes} bytes"
            )
        self.slot_count = min(slots, blocks * _SLOTS_PER_BLOCK)
        self._block_numbers = self._stored_blocks(blocks)

        (header_bytes,) = self._table.unpack("<I", fields_start)
        self._fields_range = fields_start, 4 + header_bytes
        header = _Cursor(self._table.read(*self._fields_range))
        flags = header.value("<8xI")
        count = header.value("<H")
        self.geometry_kind = _LAYER_KINDS.get(flags & 0xFF)
        self.geometry_field = self.srid = None
        self.extent = (0, 0, 0, 0)
        self._grid = (0, 0, 0, 1, 1, 1)
        stored_fields = tuple(self._read_field(header, flags) for _ in range(count))
        self.layout = _Layout(stored_fields, struct.pack("<6d", *self._grid))
        self.fields = [
            (field.name, _ATTRIBUTE_TYPES[field.code][0])
            for field in stored_fields
            if field.code not in (_OBJECT_ID, _SHAPE)
        ]

    def narrowed(self, wanted: Sequence[int]) -> dict[str, FileParts]:
        """Fields have no fixed places in their rows, so rows are fetched whole."""
        return {}

    def pick(self, slots: np.ndarray, box: BoundingBox) -> np.ndarray:
        """A shape's bounds lie in its row, so testing them now would spare no reading."""
        return slots

    def ranges(self, slots: np.ndarray) -> dict[str, Iterable[ByteRange]]:
        """Per file ending, the bytes needed to open the source and read these record slots.

        Each row starts with its length. Of rows that lie close together, only the last one's
        counts.
        """
        table, offsets = self._table, self._offsets(slots)
        runs = [
            (start, start + size)
            for start, size in table.runs(offsets[offsets != 0], 4)
        ]
        table.need([(end - 4, 4) for _, end in runs])
        ends = [
            min(end + table.unpack("<I", end - 4)[0], table.length) for _, end in runs
        ]
        rows = [(start, end - start) for (start, _), end in zip(runs, ends)]
        trailer = (self._trailer, self._index.length - self._trailer)
        return {
            "gdbtable": [(0, _TABLE_HEADER_BYTES), self._fields_range, *rows],
            "gdbtablx": [(0, _INDEX_HEADER_BYTES), self._index_range(slots), trailer],
        }

    def stored(self, slots: np.ndarray) -> tuple[np.ndarray, list[Spans]]:
        """The object ids and the bytes of the rows in these slots that aren't deleted."""
        offsets = self._offsets(slots)
        blocks, places = np.divmod(slots[offsets != 0], _SLOTS_PER_BLOCK)
        offsets = offsets[offsets != 0]
        sizes = self._table.spans(offsets, 4).numbers("<u4")[:, 0].astype(np.int64)
        ids = self._block_numbers[blocks] * _SLOTS_PER_BLOCK + places + 1
        return ids, [self._table.spans(offsets + 4, sizes)]

    def _stored_blocks(self, blocks: int) -> np.ndarray:
        """An index may leave out blocks without rows, and then lists the others in a bitmap."""
        (words,) = self._index.unpack("<I", self._trailer)
        if not words:
            return np.arange(blocks)
        bitmap = self._index.read(self._trailer + _INDEX_TRAILER_BYTES, 4 * words)
        numbers = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        )
        if len(numbers) < blocks:
            raise ValueError(
                f"{self._index.path} lists {len(numbers)} of its {blocks} blocks"
            )
        return numbers

    def _index_range(self, slots: np.ndarray) -> ByteRange:
        first = int(slots[0]) if len(slots) else 0
        return (
            _INDEX_HEADER_BYTES + first * self._offset_bytes,
            len(slots) * self._offset_bytes,
        )

    def _offsets(self, slots: np.ndarray) -> np.ndarray:
        entries = np.frombuffer(self._index.read(*self._index_range(slots)), np.uint8)
        return entries.reshape(-1, self._offset_bytes) @ 256 ** np.arange(
            self._offset_bytes
        )

    def _read_field(self, header: _Cursor, layer_flags: int) -> _Field:
        name = header.name()
        _ = header.name()
        code = header.value("B")
        if code not in (*_ATTRIBUTE_TYPES, _OBJECT_ID, _SHAPE):
            raise ValueError(f"The field {name} has the unsupported type {code}")
        flag = header.value("<4xB" if code == _TEXT else "<xB")
        if code in _TYPES_WITH_DEFAULT:
            header.take(header.unsigned())
        elif code == _SHAPE:
            self._read_shape_field(header, name, layer_flags)
        return _Field(name, code, bool(flag & 1))

    def _read_shape_field(self, header: _Cursor, name: str, layer_flags: int) -> None:
        crs_text = header.take(header.value("<H")).decode("utf-16-le")
        axes = header.value("B")
        has_m, has_z = bool(axes & 2), bool(axes & 4)
        x_origin, y_origin, xy_scale = struct.unpack("<3d", header.take(24))
        header.take(16 * has_m)
        z_origin, z_scale = (
            struct.unpack("<2d", header.take(16)) if has_z else (0.0, 1.0)
        )
        tolerances = 1 + has_m + has_z
        extent = struct.unpack("<4d", header.take(8 * (tolerances + 4))[-32:])
        header.take(
            16 * bool(layer_flags & _Z_FLAG) + 16 * bool(layer_flags & _M_FLAG) + 1
        )
        header.take(8 * header.value("<I"))
        if self.geometry_field is None:
            self.geometry_field, self.srid, self.extent = (
                name,
                parse_epsg_code(crs_text),
                extent,
            )
            self._grid = x_origin, y_origin, z_origin, xy_scale, xy_scale, z_scale


def _decode_column(code: int, values: Spans, present: np.ndarray) -> pa.Array:
    """Convert one field of many rows. A time outside the years 1 to 9999 is null."""
    kind, fixed = _ATTRIBUTE_TYPES[code]
    if fixed is None:
        return values.binaries(present) if code == _BINARY else values.texts(present)
    if kind == "string":
        return _decode_guids(values.cells(0, 16), present)
    numbers = values.numbers(fixed)[:, 0]
    if code == _DATETIME:
        present = present & (numbers >= _FIRST_DAY) & (numbers < _END_DAY)
        seconds = np.rint(np.where(present, numbers, 0) * 86_400).astype(np.int64)
        numbers = _DAY_ZERO + seconds
    return pa.array(numbers, mask=~present)


def _decode_guids(cells: np.ndarray, present: np.ndarray) -> pa.Array:
    digits = np.frombuffer(
        cells[:, _GUID_BYTES].tobytes().hex().upper().encode(), np.uint8
    )
    spelled = np.insert(
        digits.reshape(-1, 32), _GUID_MARK_PLACES, list(_GUID_MARKS), axis=1
    )
    count, width = spelled.shape
    return Spans(
        spelled.ravel(), width * np.arange(count), np.full(count, width)
    ).texts(present)
