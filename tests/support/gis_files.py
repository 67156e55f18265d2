"""Builds small Shapefiles and File Geodatabases as mappings from file path to bytes.

A record is a ``(shape, attribute values)`` pair, or ``DELETED``. A shape is None or a list of
parts, each a list of vertices.
"""

from __future__ import annotations

import struct
from datetime import datetime
from itertools import accumulate
from pathlib import Path

DELETED = None
POINT, LINE, POLYGON, MULTIPOINT = 1, 3, 5, 8
SHAPEFILE_LINE_Z, GEODATABASE_LINE_Z = 13, 10
INT16 = 0
INT32 = 1
DOUBLE = 3
TEXT = 4
DATETIME = 5
OBJECT_ID = 6
SHAPE = 7

CRS_WITHOUT_CODE = (
    'PROJCS["Albers [x]",GEOGCS["NAD83",AUTHORITY["EPSG","4269"]],UNIT["metre",1]]'
)
CRS = CRS_WITHOUT_CODE[:-1] + ',AUTHORITY["EPSG","3005"]]'

_ORIGIN, _SCALE = -1024.0, 256.0


def clockwise_ring(x, y, size):
    return [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]


def hole(x, y, size):
    return clockwise_ring(x, y, size)[::-1]


def bounds(vertices):
    xs, ys = zip(*[vertex[:2] for vertex in vertices] or [(0, 0)])
    return min(xs), min(ys), max(xs), max(ys)


def _extent(records):
    shapes = [record[0] for record in records if record and record[0]]
    return bounds([vertex for parts in shapes for part in parts for vertex in part])


def save(folder: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def shapefile(stem, shape_type, fields, records, code_page=None, crs=CRS, upper=False):
    """Build a Shapefile. Fields are ``(name, dBASE type, width, decimals)``; values are strings."""
    encoding = "utf-8" if code_page == "UTF-8" else "cp1252"
    shp_body = shx_body = dbf_body = b""
    for record_number, record in enumerate(records, 1):
        parts, values = record or (None, [""] * len(fields))
        content = _shapefile_shape(shape_type, parts)
        shx_body += struct.pack(">ii", (100 + len(shp_body)) // 2, len(content) // 2)
        shp_body += struct.pack(">ii", record_number, len(content) // 2) + content
        cells = [
            value.encode(encoding).ljust(field[2])
            for value, field in zip(values, fields)
        ]
        dbf_body += (b" " if record else b"*") + b"".join(cells)

    def with_header(body):
        header_prefix = struct.pack(">i20xi", 9994, (100 + len(body)) // 2)
        return (
            header_prefix
            + struct.pack("<ii4d32x", 1000, shape_type, *_extent(records))
            + body
        )

    row_size = 1 + sum(field[2] for field in fields)
    dbf_header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), row_size
    )
    for name, field_type, width, decimals in fields:
        dbf_header += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    files = {
        "shp": with_header(shp_body),
        "shx": with_header(shx_body),
        "dbf": dbf_header + b"\r" + dbf_body + b"\x1a",
        "cpg": code_page and code_page.encode(),
        "prj": crs and crs.encode(),
    }
    return {
        f"{stem}.{ext.upper() if upper else ext}": data
        for ext, data in files.items()
        if data
    }


def _shapefile_shape(shape_type, parts):
    if parts is None:
        return struct.pack("<i", 0)
    vertices = [vertex for part in parts for vertex in part]
    xy_bytes = b"".join(struct.pack("<2d", *vertex[:2]) for vertex in vertices)
    if shape_type == POINT:
        return struct.pack("<i", shape_type) + xy_bytes
    header = struct.pack("<i4d", shape_type, *bounds(vertices))
    if shape_type == MULTIPOINT:
        return header + struct.pack("<i", len(vertices)) + xy_bytes
    part_offsets = [0, *accumulate(map(len, parts))][:-1]
    header += struct.pack(f"<ii{len(parts)}i", len(parts), len(vertices), *part_offsets)
    z_bytes = b"".join(
        struct.pack("<d", vertex[2]) for vertex in vertices if len(vertex) > 2
    )
    return header + xy_bytes + (z_bytes and bytes(16) + z_bytes)


def geodatabase(folder, layers):
    """Build a File Geodatabase. Layers are ``(name, shape type, fields, records)`` or ``DELETED``.

    Fields are ``(name, type code)`` pairs. Layer tables are numbered from 3.
    """
    names = [
        "GDB_SystemCatalog",
        "GDB_Items",
        *[layer and layer[0] for layer in layers],
    ]
    catalog_fields = [("ID", OBJECT_ID), ("Name", TEXT), ("FileFormat", INT32)]
    tables = {1: (0, catalog_fields, [name and (None, [name, 0]) for name in names])}
    tables |= {table_id: layer[1:] for table_id, layer in enumerate(layers, 3) if layer}
    return {
        f"{folder}/a{table_id:08x}.{ext}": content
        for table_id, table in tables.items()
        for ext, content in zip(("gdbtable", "gdbtablx"), _table(*table))
    }


def _table(shape_type, fields, records):
    has_z = shape_type == GEODATABASE_LINE_Z
    flags = {0: 0, POINT: 1, MULTIPOINT: 2, POLYGON: 4}.get(shape_type, 3) | has_z << 31
    descriptors = b"".join(
        _encode_field(name, type_code, has_z, _extent(records))
        for name, type_code in fields
    )
    body = _length_prefixed(struct.pack("<iIH", 4, flags, len(fields)) + descriptors)
    offsets = [0] * (-(-len(records) // 1024) * 1024)
    # Store rows in reverse order to mimic real files, where edits leave rows out of order.
    for row_index, record in reversed(list(enumerate(records))):
        if record:
            offsets[row_index] = 40 + len(body)
            body += _length_prefixed(_row(shape_type, fields, *record))
    table = (
        struct.pack("<ii16xqq", 3, sum(map(bool, records)), 40 + len(body), 40) + body
    )
    index_header = struct.pack("<4i", 3, len(offsets) // 1024, len(records), 5)
    return table, index_header + b"".join(
        offset.to_bytes(5, "little") for offset in offsets
    ) + bytes(16)


def _length_prefixed(content):
    return struct.pack("<i", len(content)) + content


def _encode_field(name, type_code, has_z, extent):
    header = bytes([len(name)]) + name.encode("utf-16-le") + bytes([0, type_code])
    if type_code == SHAPE:
        grid_params = [
            _ORIGIN,
            _ORIGIN,
            _SCALE,
            0,
            1,
            _ORIGIN,
            _SCALE,
            0,
            0,
            0,
            *extent,
        ] + [0, 0] * has_z
        crs = struct.pack("<BBH", 0, 7, 2 * len(CRS)) + CRS.encode("utf-16-le")
        return (
            header
            + crs
            + struct.pack(f"<B{len(grid_params)}dBId", 7, *grid_params, 0, 1, 1000)
        )
    return header + {TEXT: struct.pack("<iBB", 99, 5, 0), OBJECT_ID: b"\4\2"}.get(
        type_code, b"\4\5\0"
    )


def _row(shape_type, fields, parts, values):
    values = iter(values)
    type_codes = [type_code for _, type_code in fields if type_code != OBJECT_ID]
    null_bitmap, content = 0, b""
    for bit, type_code in enumerate(type_codes):
        value = parts if type_code == SHAPE else next(values)
        if value is None:
            null_bitmap |= 1 << bit
        elif type_code in (TEXT, SHAPE):
            packed = (
                value.encode()
                if type_code == TEXT
                else _geodatabase_shape(shape_type, value)
            )
            content += _encode_varuints(len(packed)) + packed
        elif type_code == DATETIME:
            content += struct.pack(
                "<d", (value - datetime(1899, 12, 30)).total_seconds() / 86400
            )
        else:
            content += struct.pack(
                {INT16: "<h", INT32: "<i", DOUBLE: "<d"}[type_code], value
            )
    return null_bitmap.to_bytes(-(-len(type_codes) // 8), "little") + content


def _encode_varuints(*values):
    packed = bytearray()
    for value in values:
        while value > 127:
            value, low_bits = divmod(value, 128)
            packed.append(128 + low_bits)
        packed.append(value)
    return bytes(packed)


def _geodatabase_shape(shape_type, parts):
    vertices = [vertex for part in parts for vertex in part]
    quantized = [
        [int((value - _ORIGIN) * _SCALE) for value in vertex] for vertex in vertices
    ]
    if shape_type == POINT:
        return _encode_varuints(shape_type, quantized[0][0] + 1, quantized[0][1] + 1)
    deltas = [
        [b - a for a, b in zip(*pair)]
        for pair in zip([[0, 0, 0], *quantized], quantized)
    ]
    flat_deltas = [value for delta in deltas for value in delta[:2]] + [
        z for d in deltas for z in d[2:]
    ]
    part_count = [] if shape_type == MULTIPOINT else [len(parts)]
    # Bounds are unsigned, so values below the origin can't be encoded.
    xmin, ymin, xmax, ymax = (
        bounds(quantized) if min(bounds(quantized)) >= 0 else (0, 0, 0, 0)
    )
    return _encode_varuints(
        shape_type,
        len(quantized),
        *part_count,
        *(xmin, ymin, xmax - xmin, ymax - ymin),
        *map(len, parts[:-1]),
        *[
            abs(value) // 64 * 128 + 64 * (value < 0) + abs(value) % 64
            for value in flat_deltas
        ],
    )
