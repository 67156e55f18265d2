"""Reads any number of Shapefiles and File Geodatabases as layers.

The input is a DataFrame with ``file_path`` and ``file_bytes``, or a listing from ``list_files``.
A *source* is one Shapefile or one geodatabase layer. Spark groups the files into sources, tasks
validate the headers and split each source into chunks of records, and the chunks are decoded in
parallel. Many small deliveries therefore parallelize as well as one huge file. Bounding box filters
and field selections are pushed down, so only the requested records and fields are decoded.

A source is *damaged* if a required file is missing or truncated. Damaged sources are skipped and
reported, as are complete sources with invalid headers. Storage errors fail the job instead. File
extensions are case-insensitive, and unrelated files are ignored.
"""

from __future__ import annotations

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.registry import register
from terralap.layer import GEOMETRY
from terralap.operators.groups import union_all
from terralap.session import checkpoint, is_small, get_shuffle_partitions
from terralap.sources import file_tasks
from terralap.sources.file_parts import BoundingBox
from terralap.sources.file_tasks import (
    GEODATABASE,
    HEAD_BYTES,
    SHAPEFILE,
    Carrier,
    Field,
)
from terralap.sources.folders import list_files_recursive
from terralap.sources.workspace import Workspace

SOURCE = "_source"
RECORD_NUMBER = "_record_number"
ANY_GEODATABASE = "*"
# Table names reserved by the import jobs. Delivered layers must not overwrite them.
DAMAGED_SOURCES = "damaged_sources"
DELIVERY_LOG = "delivery_log"
FILE_CHECKSUMS = "file_checksums"
HELD_FILES = "held_files"
SYNC_LOG = "sync_log"
UNDECODABLE_RECORDS = "undecodable_records"

RECORDS_PER_CHUNK = 2048
# Larger files are never copied or shuffled. Each task reads its own byte ranges from them.
MAX_INLINE_BYTES = 1 << 20

# Path suffixes of source files, as (suffix length, regex for that suffix).
_SHAPEFILE_SUFFIX = 5, r"(?i)^[^/]\.(shp|shx|dbf|cpg|prj)"
_GEODATABASE_SUFFIX = 23, r"(?i)^\.gdb/a[0-9a-f]{8}\.gdbtabl[ex]"
_CATALOG_TABLE = 1
_RECORDS_PER_TASK = 4096
_NUMBER_TYPES = ["int", "bigint", "double"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorPath:
    """Path to a Shapefile or geodatabase layer. ``stem`` is the source path without extension."""

    format: str
    stem: str
    layer_name: str

    @classmethod
    def parse(cls, path: str) -> VectorPath:
        """Parse a path like ``roads.shp`` or ``data.gdb/transport/roads``, inferring the format."""
        if shp_match := re.fullmatch(r"(?i)((?:.*/)?([^/]+))\.shp", path):
            return cls(SHAPEFILE, *shp_match.groups())
        if gdb_match := re.fullmatch(r"(?i)(.*)\.gdb/(?:.*/)?([^/]+)/?", path):
            return cls(GEODATABASE, *gdb_match.groups())
        raise ValueError(
            f"{path!r} is neither a .shp file nor a layer in a .gdb folder"
        )

    def matches(self) -> Column:
        """Return a predicate that matches this source. A relative path matches in any folder.

        ``*.gdb`` matches every geodatabase.
        """
        stem = F.concat(F.lit("/"), F.expr("left(source, length(source) - 4)"))
        return (
            (F.col("format") == self.format)
            & (F.col("layer_name") == self.layer_name)
            & (
                stem.endswith("/" + self.stem.lstrip("/"))
                | (self.stem == ANY_GEODATABASE)
            )
        )

    def file_pattern(self) -> str:
        """Return the glob pattern for the source's files."""
        return self.stem + (".???" if self.format == SHAPEFILE else ".[gG][dD][bB]")


def read_vector(
    spark: SparkSession,
    path: str,
    keep_z: bool = False,
    fields: Sequence[str] | None = None,
    box: BoundingBox | None = None,
) -> DataFrame:
    """Read one layer from a file system. Folders in the path may be glob patterns.

    ``fields`` and ``box`` limit what is read and decoded, as in ``VectorScan``.
    """
    vector_path = VectorPath.parse(path)
    files = list_files(spark, vector_path.file_pattern())
    scan = VectorScan.of(
        files, [vector_path.layer_name], vector_path.format, box=box, fields=fields
    )
    scan.warn_of_damage()
    if scan.sound_sources.isEmpty():
        raise ValueError(f"There is no sound source at {path!r}")
    return scan.to_layer(keep_z, scan.field_types(fields))


def list_files(
    spark: SparkSession, *paths: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """List all files under the given paths or globs, regardless of name, as input for a scan.

    A path ending in ``.shp`` also matches its sidecar files.
    """
    files = list_files_recursive(
        spark, [re.sub(r"(?i)\.shp$", ".???", path) for path in paths]
    )
    return files.withColumn("in_place", F.col("file_length") > max_inline_bytes)


def get_layer_table_name(layer_name: str) -> str:
    """Return the table name for a layer, appending ``_layer`` if its name is reserved."""
    reserved = (
        DAMAGED_SOURCES,
        DELIVERY_LOG,
        FILE_CHECKSUMS,
        HELD_FILES,
        SYNC_LOG,
        UNDECODABLE_RECORDS,
    )
    return f"{layer_name}_layer" if layer_name in reserved else layer_name


def source_base() -> Column:
    """Return a scanned source's ``base``, as ``identify_source_files`` derives it for its files."""
    return F.expr(
        f"if(format = '{GEODATABASE}', source, left(source, length(source) - 4)) AS base"
    )


def identify_source_files(files: DataFrame) -> DataFrame:
    """Filter to candidate source files and add ``base``, ``table_number`` and ``ending``.

    The base is a geodatabase's folder, or a Shapefile's path without the extension. Only
    geodatabase files have a table number.
    """

    def matches_suffix(length: int, pattern: str) -> Column:
        return F.substring("file_path", -length, length).rlike(pattern)

    is_gdb_file = matches_suffix(*_GEODATABASE_SUFFIX)
    suffix_length = F.when(is_gdb_file, len("/a00000001.gdbtable")).otherwise(
        len(".shp")
    )
    table_hex = F.substring("file_path", -len("00000001.gdbtable"), 8)
    return files.where(matches_suffix(*_SHAPEFILE_SUFFIX) | is_gdb_file).withColumns(
        {
            "base": F.left("file_path", F.length("file_path") - suffix_length),
            "table_number": F.when(
                is_gdb_file, F.conv(table_hex, 16, 10).cast("bigint")
            ),
            "ending": F.lower(F.substring_index("file_path", ".", -1)),
        }
    )


@dataclass(frozen=True)
class VectorScan:
    """Sources whose headers have been checked, and whose records are ready to be decoded."""

    chunks: DataFrame
    box: BoundingBox | None = None

    @classmethod
    def of(
        cls,
        files: DataFrame,
        layer_names: Collection[str] | None = None,
        file_format: str | None = None,
        records_per_chunk: int = RECORDS_PER_CHUNK,
        source_filter: Column | None = None,
        box: BoundingBox | None = None,
        fields: Collection[str] | None = None,
    ) -> VectorScan:
        """Scan a DataFrame of files, optionally filtering by layer name or format.

        ``source_filter`` is an extra predicate on ``source``, ``layer_name`` and ``format``.
        ``box`` (xmin, ymin, xmax, ymax) limits the scan to records whose bounds intersect it.
        Other records are pruned using the bounds declared in their files and are never decoded.
        ``fields`` restricts each source's schema to those fields.
        """
        register(files.sparkSession)
        sources = _group_into_sources(files, layer_names, file_format)
        if source_filter is not None:
            sources = sources.where(source_filter | F.isnull("layer_name"))
        field_names = fields and set(map(str.lower, fields))
        in_place = _is_listing(files)
        chunks = file_tasks.split_sources(
            sources, records_per_chunk, in_place, box, field_names
        )
        return cls(chunks if in_place else checkpoint(chunks), box)

    def where(self, condition: Column) -> VectorScan:
        """Filter the scan by a condition on the columns of ``sources``."""
        return replace(self, chunks=self.chunks.where(condition))

    @property
    def sources(self) -> DataFrame:
        """One row per source, with its status and header metadata."""
        return _select_headers(self.chunks)

    @property
    def sound_sources(self) -> DataFrame:
        """The sources that can be read."""
        return self.sources.where("fields IS NOT NULL")

    @property
    def damaged_sources(self) -> DataFrame:
        """The skipped sources, with reasons. A geodatabase catalog has a null ``layer_name``."""
        damaged = self.sources.where("fields IS NULL")
        return damaged.select("source", "layer_name", "format", "status", "detail")

    @cached_property
    def _summary(self) -> list[Row]:
        """One row per layer name, aggregating the metadata of its sources."""
        return (
            self.chunks.groupBy("layer_name")
            .agg(
                F.collect_set("fields").alias("schemas"),
                F.collect_set("srid").alias("srids"),
                F.expr(
                    "sum(coalesce(array_size(picked), end_slot - first_slot)) AS slots"
                ),
                F.expr("count_if(fields IS NULL) AS damaged"),
                F.expr("min(source) FILTER (WHERE fields IS NULL) AS example"),
                F.expr("min(detail) FILTER (WHERE fields IS NOT NULL) AS warning"),
            )
            .collect()
        )

    @property
    def layer_names(self) -> set[str]:
        """The layer names of all sources, including damaged ones."""
        return {row.layer_name for row in self._summary} - {None}

    def warn_of_damage(self) -> None:
        """Log damaged sources, unknown code pages and conflicting EPSG codes for each layer."""
        for row in self._summary:
            if row.damaged:
                log.warning(
                    "Left out %d damaged sources, such as %s", row.damaged, row.example
                )
            if row.warning:
                log.warning("%s", row.warning)
            if len(row.srids) > 1:
                log.warning(
                    "The sources of %s declare the EPSG codes %s. All rows are kept as they are,"
                    " in a layer without a code",
                    row.layer_name,
                    sorted(row.srids),
                )

    def report_damage(self, workspace: Workspace) -> None:
        """Write the damaged sources to the ``damaged_sources`` table and log a warning."""
        workspace.replace(DAMAGED_SOURCES, self.damaged_sources)
        self.warn_of_damage()

    def field_types(self, names: Sequence[str] | None = None) -> dict[str, str]:
        """Map lowercase field names (all by default) to types. Unknown names raise ValueError."""
        types = _merge_schemas(
            [schema for row in self._summary for schema in row.schemas]
        )
        requested = list(types) if names is None else [name.lower() for name in names]
        if unknown := [name for name in requested if name not in types]:
            raise ValueError(f"No source has a field called {' or '.join(unknown)}")
        return {name: types[name] for name in requested}

    def records(
        self, keep_z: bool = False, fields: Collection[str] | None = None
    ) -> DataFrame:
        """Decode all valid sources into one layer, with attributes in generic shared columns."""
        chunks = self.chunks.where("fields IS NOT NULL AND files IS NOT NULL")
        num_slots = sum(row.slots or 0 for row in self._summary)
        num_partitions = min(
            1 + num_slots // _RECORDS_PER_TASK,
            get_shuffle_partitions(chunks.sparkSession),
        )
        chunks = chunks.repartition(
            num_partitions, "source", "layer_name", "first_slot"
        )
        decoded = file_tasks.decode_chunks(
            chunks, _assign_shared_columns(self._summary, fields), self.box
        )
        unpacked = decoded.withColumn("shape", st.unpack("shape", "grid")).drop("grid")
        features = layer.from_wkb(unpacked, "shape", keep_z=keep_z)
        return (
            features
            if self.box is None
            else features.where(layer.bbox_intersects(self.box))
        )

    def to_layer(
        self, keep_z: bool = False, types: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Decode all valid sources into one layer, with the columns that their files declare.

        Fields are matched by name. The helper columns ``_source`` and ``_record_number`` track
        each row's lineage. The EPSG code is unknown unless all sources that declare one agree.
        If ``types`` gives explicit column names and types, only those columns are decoded.
        """
        return _with_declared_columns(self.records(keep_z, types), self._summary, types)

    def to_layers(self, keep_z: bool = False) -> dict[str, DataFrame]:
        """Like ``to_layer``, but return one layer per name. Records are decoded once, eagerly."""
        records = checkpoint(self.records(keep_z), partition_by="layer_name")
        return {
            row.layer_name: _with_declared_columns(
                records.where(F.col("layer_name") == row.layer_name), [row]
            )
            for row in self._summary
            if row.schemas
        }


def list_sources(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Return header metadata for every source, without decoding or retaining any records."""
    sources = _group_into_sources(files, None, file_format)
    return _select_headers(file_tasks.split_sources(sources, 0, _is_listing(files)))


def report_undecodable(workspace: Workspace, layers: Mapping[str, DataFrame]) -> None:
    """List the loaded layers' undecodable records in the ``undecodable_records`` table.

    These are corrupt, or contain curves or multipatches. Their rows are kept with a null geometry.
    """
    undecodable_dfs = [
        df.where(F.col(layer.PROBLEM) == "unreadable")
        .select(F.lit(name), SOURCE, RECORD_NUMBER)
        .toDF("table_name", "source", "record_number")
        for name, df in layers.items()
    ]
    if undecodable_dfs and (
        workspace.exists(UNDECODABLE_RECORDS)
        or not union_all(undecodable_dfs).isEmpty()
    ):
        if count := workspace.replace(
            UNDECODABLE_RECORDS, union_all(undecodable_dfs)
        ).count():
            table_path = f"{workspace.folder}/{UNDECODABLE_RECORDS}"
            log.warning("%d records could not be decoded; see %s", count, table_path)


def _is_listing(files: DataFrame) -> bool:
    return "file_length" in files.columns


def _select_headers(chunks: DataFrame) -> DataFrame:
    return chunks.where("first_slot = 0").drop(
        "first_slot", "end_slot", "picked", "files"
    )


def _group_into_sources(
    files: DataFrame, layer_names: Collection[str] | None, file_format: str | None
) -> DataFrame:
    if _is_listing(files):
        files = files.withColumn("file_bytes", F.lit(None).cast("binary"))
    else:
        files = files.selectExpr(
            "*", "bigint(length(file_bytes)) file_length", "false AS in_place"
        )
    size_expr = f"least(file_length, if(in_place, {HEAD_BYTES}, NULL))"
    parts = identify_source_files(files).selectExpr(
        "base",
        "table_number",
        f"""struct(ending, file_path AS path, file_length AS length, in_place,
                   array(struct(0L AS start, {size_expr} AS size, file_bytes AS content)) AS parts,
                   cast(NULL AS array<int>) AS cells) AS file""",
    )
    if not is_small(files):
        # AQE sees only file names or highly compressed bytes, and would use too few tasks.
        parts = parts.repartition(
            get_shuffle_partitions(files.sparkSession), "base", "table_number"
        )
    group_gdb_layers = partial(_group_geodatabase_layers, in_place=_is_listing(files))
    groupers = {SHAPEFILE: _group_shapefiles, GEODATABASE: group_gdb_layers}
    sources = union_all(
        [
            grouper(parts).withColumn("format", F.lit(format_name))
            for format_name, grouper in groupers.items()
            if file_format in (None, format_name)
        ]
    )
    if layer_names is None:
        return sources
    return sources.where(
        F.col("layer_name").isin(*layer_names) | F.isnull("layer_name")
    )


def _group_shapefiles(parts: DataFrame) -> DataFrame:
    """Group each .shp with its sidecar files, placing those with matching extension case last."""
    is_upper = "(ascii(right({0}.path, 1)) < ascii('a'))".format
    same_case = f"{is_upper('f')} = {is_upper('shp')}"
    return (
        parts.where("table_number IS NULL")
        .groupBy(
            "base",
            "table_number",
            F.substring_index("base", "/", -1).alias("layer_name"),
        )
        .agg(F.collect_list("file").alias("files"))
        .withColumn("shp", F.expr("explode(filter(files, f -> f.ending = 'shp'))"))
        .selectExpr(
            "shp.path AS source",
            "layer_name",
            "table_number",
            f"filter(files, f -> NOT {same_case}) || filter(files, f -> {same_case}) AS files",
        )
    )


def _group_geodatabase_layers(parts: DataFrame, in_place: bool) -> DataFrame:
    """Group each active catalog entry with its table's files, if there are any."""
    files = F.collect_list("file").alias("files")
    catalogs = parts.where(F.col("table_number") == _CATALOG_TABLE).groupBy(
        "base", "table_number"
    )
    entries = file_tasks.read_catalogs(catalogs.agg(files), in_place).where(
        "layer_name IS NULL OR NOT startswith(layer_name, 'GDB_')"
    )
    combined = union_all([entries, parts.where("table_number IS NOT NULL")])
    if in_place:
        combined = combined.repartition(
            get_shuffle_partitions(parts.sparkSession), "base", "table_number"
        )
    return (
        combined.groupBy(F.col("base").alias("source"), "table_number")
        .agg(
            F.max("layer_name").alias("layer_name"),
            files,
            F.expr("bool_or(file IS NULL) listed"),
        )
        .where("listed")
        .drop("listed")
    )


def _assign_shared_columns(
    summaries: list[Row], field_names: Collection[str] | None
) -> file_tasks.SharedColumnMap:
    """Map each layer's fields to columns numbered per type, so layers reuse the same columns."""
    shared_columns, counts = {}, Counter()
    for row in summaries:
        for field in sorted(
            {Field(*field) for schema in row.schemas for field in schema}
        ):
            if field_names is None or field.name in field_names:
                dtype = "string" if field.spelled else field.type
                counts[row.layer_name, dtype] += 1
                shared_columns[row.layer_name, field] = Carrier(
                    dtype, counts[row.layer_name, dtype]
                )
    return shared_columns


def _with_declared_columns(
    records: DataFrame, summaries: list[Row], types: Mapping[str, str] | None = None
) -> DataFrame:
    srids = {srid for row in summaries for srid in row.srids}
    if types is None:
        types = _merge_schemas([schema for row in summaries for schema in row.schemas])
    values = defaultdict(list)
    for (layer_name, field), shared_column in _assign_shared_columns(
        summaries, types
    ).items():
        value = F.when(F.col("layer_name") == layer_name, F.col(shared_column.name))
        dtype = types.get(field.name, field.type)
        values[field.name].append(
            _parse_field(value, dtype) if field.spelled else value.cast(dtype)
        )
    return records.select(
        F.col("source").alias(SOURCE),
        F.col("record_number").alias(RECORD_NUMBER),
        *[
            F.coalesce(*values[name], F.lit(None).cast(types[name])).alias(name)
            for name in types
        ],
        *layer.HELPER_COLUMNS,
        layer.as_geometry(
            F.col(GEOMETRY), srids.pop() if len(srids) == 1 else layer.UNKNOWN_SRID
        ),
    )


def _merge_schemas(schemas: list[list[Row]]) -> dict[str, str]:
    """Merge fields by name, widening numeric types and using string for other type conflicts."""
    merged: dict[str, str] = {}
    for fields in sorted(schemas, key=lambda fields: (-len(fields), fields)):
        for name, dtype, _ in fields:
            dtypes = {merged.get(name, dtype), dtype}
            if dtypes <= set(_NUMBER_TYPES):
                merged[name] = max(dtypes, key=_NUMBER_TYPES.index)
            else:
                merged[name] = dtype if len(dtypes) == 1 else "string"
    return merged


def _parse_field(text: Column, dtype: str) -> Column:
    """Parse text as ``dtype``. Missing-value placeholders, such as '?' or '****', become null."""
    if dtype == "boolean":
        letter = F.upper(F.trim(text))
        return F.when(letter.isin("T", "Y"), True).when(letter.isin("F", "N"), False)
    if dtype == "date":
        text = F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3")
    return F.unhex(text) if dtype == "binary" else text.try_cast(dtype)
