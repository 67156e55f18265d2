"""Columnar decoder for Shapefile records. ``vector_files`` distributes the records across tasks."""

from __future__ import annotations

import itertools
import re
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

_DEFAULT_ENCODING = "cp1252"
_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8
_RECORD_HEADER_BYTES = 8
_FIELD_BYTES = 32
# Pseudo file extension for the column-pruned .dbf.
_CELLS = "cells"


class _Layout(NamedTuple):
    """The offset and width of each field in a dBASE row, and the text encoding."""

    columns: tuple[ByteRange, ...]
    encoding: str
    grid: None = None

    def decode(
        self,
        raw_records: Sequence[Spans],
        wanted: Sequence[int],
        box: BoundingBox | None,
    ) -> DecodedRecords:
        """Decode the requested columns. The ``box`` filter was applied before reading the rows."""
        shapes, rows = raw_records
        columns = [
            self._texts(rows.cells(*self.columns[field_index]))
            for field_index in wanted
        ]
        all_rows_mask = np.ones(len(rows.starts), bool)
        return DecodedRecords(
            np.flatnonzero(all_rows_mask), columns, shapes.binaries(all_rows_mask)
        )

    def _texts(self, cells: np.ndarray) -> pa.Array:
        """Decode cells as strings, trimming trailing spaces and NULs. Empty values become null."""
        row_count, width = cells.shape
        is_content = np.ones((row_count, width + 1), bool)
        is_content[:, :width] = (cells & ~np.uint8(ord(" ")))[:, ::-1]
        sizes = width - is_content.argmax(axis=1)
        return Spans(cells.ravel(), width * np.arange(row_count), sizes).texts(
            sizes > 0, self.encoding
        )


class Shapefile:
    """Reader for a .shp with its .shx index, .dbf attributes, and optional .cpg and .prj files."""

    NEEDED = ("shp", "shx", "dbf")
    SPELLS_VALUES = True

    geometry_field = None
    row_count = None
    warning = None

    def __init__(self, files: dict[str, FileParts]):
        self._files = files
        shp, shx, dbf = (files[ext] for ext in self.NEEDED)
        shp_bytes, shx_bytes = (2 * file.unpack(">I", 24)[0] for file in (shp, shx))
        dbf_row_count, self._rows_start, self._row_bytes = dbf.unpack("<IHH", 4)
        shp.require(shp_bytes)
        shx.require(shx_bytes)
        dbf.require(self._rows_start + dbf_row_count * self._row_bytes)
        self.slot_count = (shx_bytes - _HEADER_BYTES) // _INDEX_ENTRY_BYTES
        if dbf_row_count != self.slot_count:
            raise ValueError(
                f"{shp.path} has {self.slot_count} shapes for {dbf_row_count} attribute rows"
            )

        (type_code,), self.extent = shp.unpack("<i", 32), shp.unpack("<4d", 36)
        self.geometry_kind = next(
            (kind for kind in SHAPE_TYPES if type_code in SHAPE_TYPES[kind]), None
        )
        self.srid = parse_epsg_code(files["prj"].text()) if "prj" in files else None
        code_page = files["cpg"].text() if "cpg" in files else ""
        self._encoding = _encoding(code_page) or _DEFAULT_ENCODING
        if code_page and not _encoding(code_page):
            self.warning = (
                f"{shp.path} is read as Windows-1252, not as {code_page[:40]!r}"
            )
        self.fields: list[tuple[str, str]] = []
        columns: list[ByteRange] = []
        for offset in range(
            _FIELD_BYTES, self._rows_start - _FIELD_BYTES, _FIELD_BYTES
        ):
            raw_name, type_code, width, decimals = dbf.unpack("<11sc4xBB", offset)
            if raw_name.startswith(b"\r"):
                break
            columns.append((sum(columns[-1]) if columns else 1, width))
            field_name = (
                raw_name.partition(b"\0")[0]
                .rstrip(b" ")
                .decode(self._encoding, "replace")
            )
            self.fields.append((field_name, _column_type(type_code, width, decimals)))
        self._table = "dbf", self._rows_start, self._row_bytes
        if _CELLS in files:
            starts = files[_CELLS].cells[2::2]
            widths = files[_CELLS].cells[3::2]
            pruned_ranges = dict(
                zip(starts, zip(itertools.accumulate(widths, initial=0), widths))
            )
            columns = [
                pruned_ranges.get(start, (0, 0)) if width else (0, 0)
                for start, width in columns
            ]
            self._table = _CELLS, 0, sum(widths)
        self.layout = _Layout(tuple(columns), self._encoding)

    def narrowed(self, wanted: Sequence[int]) -> dict[str, FileParts]:
        """Prune the .dbf to its deletion flag and the requested columns, if it is read in place."""
        dbf = self._files["dbf"]
        cell_ranges = [(0, 1), *(self.layout.columns[i] for i in wanted)]
        if not dbf.in_place or max(map(sum, cell_ranges)) > self._row_bytes:
            return {}
        length = self.slot_count * sum(width for _, width in cell_ranges)
        layout = [self._rows_start, self._row_bytes, *itertools.chain(*cell_ranges)]
        return {_CELLS: FileParts(dbf.path, length, True, [], layout)}

    def pick(self, slots: np.ndarray, box: BoundingBox) -> np.ndarray:
        """Filter slots by the bounding box in each shape header, to read fewer attribute rows."""
        shp = self._files["shp"]
        shape_ranges = self._shape_places(slots)
        shp.need(shp.runs(*shape_ranges))
        shapes = shp.spans(*shape_ranges)
        type_codes = shapes.numbers("<i4")
        is_point = np.isin(type_codes, SHAPE_TYPES["point"])
        points = shapes.numbers("<f8", 4, 2)
        bounds = np.where(is_point, np.tile(points, 2), shapes.numbers("<f8", 4, 4))
        return slots[may_intersect(bounds, box) & (type_codes[:, 0] != 0)]

    def ranges(self, slots: np.ndarray) -> dict[str, Iterable[ByteRange]]:
        """Return the byte ranges needed to open the source and read ``slots``, by extension."""
        shp = self._files["shp"]
        table_ext = self._table[0]
        byte_ranges = {
            ext: [(0, self._files[ext].length)] for ext in self._files.keys() - {_CELLS}
        } | {
            "shp": [(0, _HEADER_BYTES), *shp.runs(*self._shape_places(slots))],
            "shx": [(0, _HEADER_BYTES), self._index_range(slots)],
            "dbf": [(0, self._rows_start)],
        }
        byte_ranges.setdefault(table_ext, []).extend(
            self._files[table_ext].runs(*self._row_places(slots))
        )
        return byte_ranges

    def stored(self, slots: np.ndarray) -> tuple[np.ndarray, list[Spans]]:
        """Return the record numbers, raw shapes and rows for ``slots``, skipping deleted ones."""
        rows = self._files[self._table[0]].spans(*self._row_places(slots))
        not_deleted = rows.cells(0, 1)[:, 0] != ord("*")
        shapes = self._files["shp"].spans(*self._shape_places(slots))
        return slots[not_deleted] + 1, [shapes.of(not_deleted), rows.of(not_deleted)]

    def _index_range(self, slots: np.ndarray) -> ByteRange:
        start_slot, end_slot = (
            (int(slots[0]), int(slots[-1]) + 1) if len(slots) else (0, 0)
        )
        return (
            _HEADER_BYTES + start_slot * _INDEX_ENTRY_BYTES,
            (end_slot - start_slot) * _INDEX_ENTRY_BYTES,
        )

    def _row_places(self, slots: np.ndarray) -> tuple[np.ndarray, int]:
        _, start, row_bytes = self._table
        return start + slots * row_bytes, row_bytes

    def _shape_places(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shape's offset and size in bytes. The .shx measures both in 16-bit words."""
        index = np.frombuffer(self._files["shx"].read(*self._index_range(slots)), ">u4")
        starts, sizes = 2 * index.reshape(-1, 2)[slots - slots[:1]].T.astype(np.int64)
        return starts + _RECORD_HEADER_BYTES, sizes


def _encoding(code_page: str) -> str | None:
    """Resolve a .cpg value (encoding name, Windows code page or ISO 8859 part) to a codec name."""
    codec = re.sub(r"(?i)^(ansi|oem|iso)\W*(?=\d)", "", code_page)
    if codec.startswith("8859"):
        codec = f"iso8859-{codec[4:].lstrip('-_')}"
    elif codec.isdigit():
        codec = f"cp{codec}"
    try:
        return codec if b"text \0".decode(codec, "replace") == "text \0" else None
    except (LookupError, ValueError):
        return None


def _column_type(type_code: bytes, width: int, decimals: int) -> str:
    if type_code == b"N" and decimals == 0 and width <= 18:
        return "int" if width <= 9 else "bigint"
    return {b"N": "double", b"F": "double", b"D": "date", b"L": "boolean"}.get(
        type_code, "string"
    )
