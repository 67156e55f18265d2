"""Non-vectorized reference readers for Shapefiles and geodatabases, independent of the library.

Files are passed as a mapping from path to bytes. Only the field and geometry types used by the
input tables are supported.
"""

from __future__ import annotations

import io
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.support import plain_geometry as geo


class Record(NamedTuple):
    number: int
    values: dict
    shape: geo.Shape | None


class DamagedSourceError(Exception):
    """A required file is missing or truncated."""


def delivered_files(folder: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{folder}/vector_files.parquet").to_pylist()
    return {row["file_path"]: row["file_bytes"] for row in rows}


def project_files(folder: str) -> dict[str, bytes]:
    files = defaultdict(bytes)
    for row in (
        pq.read_table(f"{folder}/file_blocks.parquet").sort_by("block_id").to_pylist()
    ):
        files[row["file_path"]] += row["block_bytes"]
    return dict(files)


def sources(files: dict[str, bytes]) -> dict[tuple[str, str], list[Record] | None]:
    """Map each (source path, layer name) to its records, or to None if the source is corrupt."""
    normalized = {
        re.sub(r"\.\w+$", lambda ext: ext[0].lower(), p): data
        for p, data in files.items()
    }
    layers = {}
    for path in files:
        if path.lower().endswith(".shp"):
            layers[path, path[:-4].split("/")[-1]] = _read_all_or_none(
                _read_shapefile(normalized, path[:-4])
            )
        elif path.lower().endswith(".gdb/a00000001.gdbtable"):
            folder = path.rpartition("/")[0]
            for table_number, entry, _ in (
                _read_all_or_none(_table(normalized, f"{folder}/a00000001")) or ()
            ):
                if not entry["name"].startswith("GDB_"):
                    records = _read_all_or_none(
                        _table(normalized, f"{folder}/a{table_number:08x}")
                    )
                    layers[folder, entry["name"]] = records
    return layers


def _read_all_or_none(records: Iterator[Record]) -> list[Record] | None:
    try:
        return list(records)
    except DamagedSourceError:
        return None


def _at(data: bytes, offset: int, fmt: str):
    if offset + struct.calcsize(fmt) > len(data):
        raise DamagedSourceError
    values = struct.unpack_from(fmt, data, offset)
    return values[0] if len(values) == 1 else values


def _read_shapefile(files: dict[str, bytes], stem: str) -> Iterator[Record]:
    shp, shx, dbf, cpg = (
        files.get(f"{stem}.{ext}", b"") for ext in ("shp", "shx", "dbf", "cpg")
    )
    num_rows, header_size, row_size = _at(dbf, 4, "<IHH")
    _at(dbf, header_size, f"{num_rows * row_size}x")
    for file in (shp, shx):
        _at(file, 0, f"{2 * _at(file, 24, '>i')}x")
    fields = [
        _at(dbf, offset, "<11sc4xBB") for offset in range(32, header_size - 1, 32)
    ]
    for row_index in range(num_rows):
        row = io.BytesIO(_at(dbf, header_size + row_index * row_size, f"{row_size}s"))
        values = {}
        if row.read(1) == b"*":
            continue
        for name, type_code, width, decimals in fields:
            text = (
                row.read(width)
                .decode("utf-8" if b"UTF" in cpg else "cp1252")
                .rstrip(" ")
            )
            values[name.rstrip(b"\0").decode().lower()] = _parse_dbase_value(
                text, type_code, decimals
            )
        start = 2 * _at(shx, 100 + 8 * row_index, ">i") + 8
        type_code = _at(shp, start, "<i") % 10
        paths = None
        if type_code == 1:
            paths = [[_at(shp, start + 4, "<2d")]]
        elif type_code:
            num_parts, num_points = _at(shp, start + 36, "<2i")
            points = [
                _at(shp, start + 44 + 4 * num_parts + 16 * n, "<2d")
                for n in range(num_points)
            ]
            part_starts = [_at(shp, start + 44 + 4 * n, "<i") for n in range(num_parts)]
            paths = [points[a:b] for a, b in pairwise([*part_starts, num_points])]
        yield Record(
            row_index + 1, values, _shape(type_code, paths) if type_code else None
        )


def _parse_dbase_value(text: str, field_type: bytes, decimals: int):
    if field_type == b"L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper())
    try:
        convert = {b"C": str, b"D": date.fromisoformat}.get(
            field_type, float if decimals else int
        )
        return convert(text) if text else None
    except ValueError:
        return None


class _Stream(io.BytesIO):
    def value(self, fmt: str):
        return _at(self.read(struct.calcsize(fmt)), 0, fmt)

    def unsigned(self) -> int:
        byte = self.value("B")
        return byte if byte < 128 else byte - 128 + 128 * self.unsigned()

    def signed(self) -> int:
        byte = self.value("B")
        magnitude = byte % 64 + (64 * self.unsigned() if byte >= 128 else 0)
        return -magnitude if byte & 64 else magnitude


def _table(files: dict[str, bytes], stem: str) -> Iterator[Record]:
    table, index = (files.get(f"{stem}.{ext}", b"") for ext in ("gdbtable", "gdbtablx"))
    num_blocks, num_slots, offset_size = _at(index, 4, "<3i")
    _at(index, 32, f"{1024 * num_blocks * offset_size}x")
    _at(table, 0, f"{_at(table, 24, '<q')}x")
    stream, fields, grid = _Stream(table), [], None
    stream.seek(_at(table, 32, "<q"))
    layer_flags, num_fields = stream.value("<8xIh")
    for _ in range(num_fields):
        name, _ = (
            stream.read(2 * stream.value("B")).decode("utf-16-le") for _ in range(2)
        )
        field_type = stream.value("B")
        field_flags = stream.value({4: "4xBx", 6: "xB", 7: "xB"}.get(field_type, "xBx"))
        fields.append((name.lower(), field_type, field_flags))
        if field_type == 7:
            stream.read(stream.value("<H") + 1)
            grid = stream.value(f"<{14 + 2 * (layer_flags >> 31)}dx")[:3]
            stream.read(8 * stream.value("<I"))
    for slot in range(num_slots):
        if offset := int.from_bytes(
            _at(index, 16 + slot * offset_size, f"{offset_size}s"), "little"
        ):
            stream.seek(offset + 4)
            yield Record(slot + 1, *_row(stream, fields, grid))


def _row(
    stream: _Stream, fields: list[tuple], grid: tuple
) -> tuple[dict, geo.Shape | None]:
    nullable = [name for name, _, field_flags in fields if field_flags & 1]
    null_bitmap = int.from_bytes(stream.read((len(nullable) + 7) // 8), "little")
    values = {name: None for name, field_type, _ in fields if field_type not in (6, 7)}
    shape = None
    for name, field_type, _ in fields:
        if field_type == 6 or (
            name in nullable and null_bitmap >> nullable.index(name) & 1
        ):
            continue
        if field_type == 7:
            shape = _decode_packed_shape(_Stream(stream.read(stream.unsigned())), *grid)
        elif field_type == 4:
            values[name] = stream.read(stream.unsigned()).decode()
        else:
            values[name] = stream.value(
                {0: "<h", 1: "<i", 2: "<f"}.get(field_type, "<d")
            )
    return values, shape


def _decode_packed_shape(
    stream: _Stream, x_origin: float, y_origin: float, scale: float
) -> geo.Shape:
    shape_type, part_starts = stream.unsigned(), [0]
    if shape_type == 1:
        deltas = [stream.unsigned() - 1 for _ in "xy"]
    else:
        num_points, num_parts, *_ = (stream.unsigned() for _ in range(6))
        part_starts += accumulate(stream.unsigned() for _ in range(num_parts - 1))
        deltas = [stream.signed() for _ in range(2 * num_points)]
    grid_coords = zip(accumulate(deltas[::2]), accumulate(deltas[1::2]))
    points = [(x / scale + x_origin, y / scale + y_origin) for x, y in grid_coords]
    return _shape(
        shape_type, [points[a:b] for a, b in pairwise([*part_starts, len(points)])]
    )


def _shape(shape_type: int, paths: list[list]) -> geo.Shape:
    if shape_type == 1:
        return geo.Shape(1, [(1, paths[0][0])])
    if shape_type != 5:
        return geo.Shape(5, [(2, path) for path in paths])
    ring_shapes = [geo.Shape(3, [(3, [ring])]) for ring in paths]
    orientations = [
        sum((b[0] - a[0]) * (a[1] + b[1]) for a, b in pairwise(ring)) for ring in paths
    ]
    polygons = {
        shape: [*shape.rings]
        for shape, orientation in zip(ring_shapes, orientations)
        if orientation > 0
    }
    shells = list(polygons)
    for hole in (shape for shape in ring_shapes if shape not in shells):
        enclosing = [
            shell for shell in shells if geo.shared_area(hole, shell) > 0.99 * hole.area
        ]
        parent = min(enclosing, key=lambda shell: shell.area, default=hole)
        polygons.setdefault(parent, []).extend(hole.rings)
    return geo.Shape(6, [(3, rings) for rings in polygons.values()])
