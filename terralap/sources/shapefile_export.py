"""Export a layer as Shapefiles for desktop GIS, partitioned into one folder per column value.

Spark formats the attributes and hashes each folder's rows into parts well below the format's 2 GB
limit. Each task encodes the files for a part and stages them under temporary names unique to the
task attempt. The files are renamed and committed only after all of them have been written.
"""

from __future__ import annotations

import itertools
import logging
import re
import struct
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructField

from terralap import layer
from terralap.functions import st
from terralap.layer import GEOMETRY, PROBLEM
from terralap.operators.groups import with_group_aggregates
from terralap.session import (
    checkpoint,
    register_pickle_by_value,
    create_local_dataframe,
    materialize_to_storage,
)
from terralap.sources.file_tasks import SHAPEFILE
from terralap.sources.folders import (
    draft_folder,
    exists,
    glob,
    move_files,
    qualify_path,
    write_file,
)
from terralap.sources.projections import get_projection_wkt
from terralap.sources.report import CSV_OPTIONS
from terralap.sources.vector_files import VectorScan, list_files

register_pickle_by_value(__name__)

MAX_PART_BYTES = 64 << 20

_MAX_TEXT_BYTES = 254
_MAX_NAME_LENGTH = 10
# Shapefile type codes for MultiPoint, PolyLine and Polygon, indexed by geometry dimension.
_SHAPE_TYPES = (8, 3, 5)
_FILE_SCHEMA = "name string, draft string, content binary"

log = logging.getLogger(__name__)


class _Field(NamedTuple):
    name: str
    code: str
    width: int
    decimals: int


def export_shapefiles(
    features: DataFrame,
    partition_by: str,
    folder: str,
    part_bytes: int = MAX_PART_BYTES,
    projection: str | None = None,
) -> DataFrame:
    """Write a layer as 2D Shapefiles to a new folder, then read the rows back and return them.

    Strings are truncated to 254 bytes on a character boundary, and unusable geometries are written
    as null shapes. Both are recorded in ``_losses`` in the output folder, and ``_field_names`` maps
    each column to its shortened field name.

    Each ``.prj`` contains ``projection``, which defaults to the WKT for the layer's EPSG code. If
    neither is available, the ``.prj`` is omitted and a warning is logged.

    A failed export leaves no output in the folder and is safe to retry. If the folder does not
    exist, it is committed in a single move. An existing empty folder is populated at the very end,
    one complete partition folder at a time.
    """
    spark = features.sparkSession
    features = layer.rename_geometry(features)
    if glob(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    columns = layer.attributes(features).schema.fields
    serialized_df = checkpoint(_serialize_features(features, columns, partition_by))
    dimensions, *widths = serialized_df.agg(
        F.collect_set("dimension"),
        *[F.max(F.length(serialized_df.cells[i])) for i in range(len(columns))],
    ).first()
    if len(dimensions) > 1:
        raise ValueError("A Shapefile holds either points or lines or polygons")
    field_names = _shorten_field_names([column.name for column in columns])
    fields = list(map(_build_field, columns, field_names, widths))
    shape_type = _SHAPE_TYPES[min(dimensions, default=2)]
    if not (projection := projection or get_projection_wkt(layer.srid_of(features))):
        log.warning(
            "The files in %s get no .prj, since no text for it is known", folder
        )

    shape_bytes = F.aggregate(
        "paths", F.lit(64), lambda acc, path: acc + 4 + F.length(path)
    )
    num_parts = F.ceil(
        F.sum(shape_bytes + sum(field.width for field in fields)) / part_bytes
    )
    files_df = (
        with_group_aggregates(serialized_df, ["delivery"], num_parts.alias("parts"))
        .selectExpr(
            "delivery", "pmod(xxhash64(id), parts) AS part", "id", "cells", "paths"
        )
        .groupBy("delivery", "part")
        .applyInArrow(
            lambda part: _files(part, fields, shape_type, projection), _FILE_SCHEMA
        )
    )
    name_pairs = zip([column.name for column in columns], field_names)
    field_names_df = create_local_dataframe(
        spark, name_pairs, "column string, field string"
    ).coalesce(1)
    losses_df = serialized_df.where("attributes IS NOT NULL").select(
        "delivery", "cut", "problem", "attributes"
    )
    _commit(files_df, {"_field_names": field_names_df, "_losses": losses_df}, folder)
    if loss_count := losses_df.count():
        log.warning(
            "%d rows lost text or an unusable shape; see %s/_losses", loss_count, folder
        )

    field_types = {
        name: column.dataType.simpleString()
        for name, column in zip(field_names, columns)
    }
    exported_df = VectorScan.of(
        list_files(spark, folder), file_format=SHAPEFILE
    ).to_layer(types=field_types)
    attribute_cols = [
        F.col(name).alias(column.name) for name, column in zip(field_names, columns)
    ]
    return layer.with_srid(
        layer.select(exported_df, *attribute_cols), layer.srid_of(features)
    )


def _commit(files_df: DataFrame, reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write the files and reports to a sibling staging folder, then move them to ``folder``."""
    spark = files_df.sparkSession

    def join_path(parent: str, column: str) -> Column:
        return F.concat(F.lit(f"{parent}/"), column)

    with draft_folder(spark, beside=folder) as staging_folder:
        size = write_file(
            spark, join_path(staging_folder, "draft"), F.col("content")
        ).alias("size")
        staged_df = materialize_to_storage(files_df.select("name", "draft", size))
        ready_folder = f"{staging_folder}/ready"
        for name, report_df in reports.items():
            report_df.write.options(**CSV_OPTIONS).csv(f"{ready_folder}/{name}")
        move_files(
            staged_df,
            join_path(staging_folder, "draft"),
            join_path(ready_folder, "name"),
        )
        entries_df = create_local_dataframe(spark, [("",)], "name string")
        if exists(spark, folder):
            partitions_df = staged_df.select(
                F.substring_index("name", "/", 1)
            ).distinct()
            entries_df = create_local_dataframe(
                spark, zip(reports), "name string"
            ).union(partitions_df)
        move_files(
            entries_df,
            join_path(ready_folder, "name"),
            join_path(qualify_path(spark, folder), "name"),
        )


def _serialize_features(
    features: DataFrame, columns: Sequence[StructField], partition_by: str
) -> DataFrame:
    """Serialize attributes and geometries, assign partition folders and record any data loss."""
    partition_value = layer.named(partition_by).cast("string")
    text_cols = list(map(_as_text, columns))
    slug = F.regexp_replace(F.left(partition_value, F.lit(40)), "[^A-Za-z0-9]", "-")
    partition_folder = F.concat(
        slug, F.lit("-"), F.left(F.sha2(partition_value, 256), F.lit(16))
    )
    names_if_truncated = [
        F.when(F.octet_length(text) > _MAX_TEXT_BYTES, column.name)
        for text, column in zip(text_cols, columns)
    ]
    truncated_columns = F.nullif(F.concat_ws(" ", *names_if_truncated), F.lit(""))
    attributes_json = F.to_json(
        F.struct(*[layer.named(column.name) for column in columns])
    )
    return features.select(
        F.coalesce(partition_folder, F.lit("null")).alias("delivery"),
        F.monotonically_increasing_id().alias("id"),
        F.array(*map(_truncate_text, text_cols)).alias("cells"),
        F.coalesce(layer.if_usable(st.flat_paths(GEOMETRY)), F.array()).alias("paths"),
        layer.if_usable(st.dimension(GEOMETRY)).alias("dimension"),
        truncated_columns.alias("cut"),
        F.nullif(F.col(PROBLEM), F.lit("null")).alias("problem"),
        F.when(
            truncated_columns.isNotNull() | (F.col(PROBLEM) != "null"), attributes_json
        ).alias("attributes"),
    )


def _as_text(column: StructField) -> Column:
    value = layer.named(column.name)
    formatted_by_type = {
        "date": F.replace(value.cast("string"), F.lit("-")),
        "boolean": F.upper(F.left(value.cast("string"), F.lit(1))),
        "binary": F.hex(value),
    }
    return formatted_by_type.get(column.dataType.typeName(), value.cast("string"))


def _truncate_text(text: Column) -> Column:
    """Encode text as UTF-8 and truncate it at the last character boundary within the byte limit."""
    encoded = F.coalesce(text.cast("binary"), F.lit(b""))
    char_boundaries = [
        F.when(
            ~F.substring(encoded, end + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf")),
            end,
        )
        for end in range(_MAX_TEXT_BYTES, _MAX_TEXT_BYTES - 3, -1)
    ]
    return F.substring(
        encoded, 1, F.coalesce(*char_boundaries, F.lit(_MAX_TEXT_BYTES - 3))
    )


def _shorten_field_names(columns: Sequence[str]) -> list[str]:
    field_names: list[str] = []
    for column in columns:
        sanitized = (
            re.sub("[^a-z0-9]+", "_", column.lower()).lstrip("_0123456789") or "field"
        )
        suffixes = itertools.chain(
            [""], (f"_{number}" for number in itertools.count(1))
        )
        candidates = (
            sanitized[: _MAX_NAME_LENGTH - len(suffix)] + suffix for suffix in suffixes
        )
        field_names.append(
            next(name for name in candidates if name not in (*field_names, GEOMETRY))
        )
    return field_names


def _build_field(column: StructField, name: str, width: int | None) -> _Field:
    data_type, width = column.dataType, width or 1
    if isinstance(data_type, IntegralType | DecimalType):
        return _Field(name, "N", width, getattr(data_type, "scale", 0))
    if isinstance(data_type, NumericType):
        return _Field(name, "F", max(width, 19), 11)
    type_code = {"date": "D", "boolean": "L"}.get(data_type.typeName(), "C")
    return _Field(name, type_code, max(width, 8) if type_code == "D" else width, 0)


def _files(
    part: pa.Table, fields: Sequence[_Field], shape_type: int, projection: str | None
) -> pa.Table:
    part = part.sort_by("id")
    shp, shx = _encode_shp_and_shx(part["paths"].to_pylist(), shape_type)
    dbf = _encode_dbf(part["cells"].to_pylist(), fields)
    files = {"shp": shp, "shx": shx, "dbf": dbf, "cpg": b"UTF-8"}
    if projection:
        files["prj"] = projection.encode()
    stem = f"{part['delivery'][0]}/part_{part['part'][0].as_py():05d}/features"
    final_names = [f"{stem}.{ext}" for ext in files]
    staging_names = [uuid.uuid4().hex for _ in files]
    return pa.table(
        {"name": final_names, "draft": staging_names, "content": list(files.values())}
    )


def _encode_dbf(rows: list[list[bytes]], fields: Sequence[_Field]) -> bytes:
    def pad_cell(cell: bytes, field: _Field) -> bytes:
        return (
            cell.rjust(field.width) if field.code in "NF" else cell.ljust(field.width)
        )

    sizes = len(rows), 33 + 32 * len(fields), 1 + sum(field.width for field in fields)
    header = struct.pack("<4BIHH20x", 3, 100, 1, 1, *sizes)
    for name, type_code, width, decimals in fields:
        header += struct.pack(
            "<11sc4xBB14x", name.encode(), type_code.encode(), width, decimals
        )
    body = [b" " + b"".join(map(pad_cell, cells, fields)) for cells in rows]
    return b"".join([header, b"\r", *body, b"\x1a"])


def _encode_shp_and_shx(
    shapes: list[list[bytes]], shape_type: int
) -> tuple[bytes, bytes]:
    """Encode the .shp and .shx contents. Both measure offsets and lengths in 16-bit words."""
    records, index, bbox_corners = bytearray(), bytearray(), bytearray()
    for record_number, paths in enumerate(shapes, 1):
        content = struct.pack("<i", shape_type if paths else 0)
        if paths:
            vertices = b"".join(paths)
            *starts, vertex_count = 0, *itertools.accumulate(
                len(path) // 16 for path in paths
            )
            header_values = (
                [vertex_count]
                if shape_type == _SHAPE_TYPES[0]
                else [len(paths), vertex_count, *starts]
            )
            bbox_corners += (bbox := _encode_bbox(vertices))
            content += (
                bbox + struct.pack(f"<{len(header_values)}i", *header_values) + vertices
            )
        index += struct.pack(">2i", 50 + len(records) // 2, len(content) // 2)
        records += struct.pack(">2i", record_number, len(content) // 2) + content
    header_tail = (
        struct.pack("<2i", 1000, shape_type)
        + _encode_bbox(bbox_corners or bytes(16))
        + bytes(32)
    )
    return tuple(
        struct.pack(">i20xi", 9994, 50 + len(body) // 2) + header_tail + body
        for body in (records, index)
    )


def _encode_bbox(vertices: bytes) -> bytes:
    points = np.frombuffer(vertices, "<f8").reshape(-1, 2)
    return struct.pack("<4d", *points.min(axis=0), *points.max(axis=0))
