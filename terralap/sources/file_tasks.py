"""Executor-side steps for reading GIS files, operating on Arrow batches.

These steps never access storage directly. When a step needs more bytes from a large file, it
returns the required ranges, and Spark fetches them and reruns the step.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terralap.operators.groups import union_all
from terralap.session import (
    FILE_REFERENCE_METADATA,
    checkpoint,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from terralap.sources import file_parts, geodatabase, shapefile, spans
from terralap.sources.file_parts import (
    DECODING_ERRORS,
    BoundingBox,
    CutShort,
    FileParts,
    Layout,
    MissingFile,
    NotFetched,
    Source,
    may_intersect,
)
from terralap.sources.folders import read_cells, read_range
from terralap.sources.spans import Spans

register_pickle_by_value(
    __name__,
    *(module.__name__ for module in (file_parts, geodatabase, shapefile, spans)),
)

SHAPEFILE = "shapefile"
GEODATABASE = "geodatabase"
STATUS_OK = "sound"
# Bytes to prefetch from the start of a large file. This almost always covers all headers.
HEAD_BYTES = 16 << 10

_DECODERS = {SHAPEFILE: shapefile.Shapefile, GEODATABASE: geodatabase.GeodatabaseTable}
_STATUS_WAITING = "waiting"
_FILES_TYPE = """array<struct<ending: string, path: string, length: bigint, in_place: boolean,
    parts: array<struct<start: bigint, size: bigint, content: binary>>, cells: array<int>>>"""
_CHUNK_SCHEMA = f"""source string, layer_name string, format string, table_number bigint,
    status string, detail string, srid int, geometry_kind string, geometry_field string,
    row_count bigint, fields array<struct<name: string, type: string, spelled: boolean>>,
    first_slot bigint, end_slot bigint, picked array<bigint>, files {_FILES_TYPE}"""
_SOURCE_COLUMNS = ("source", "layer_name", "format")
_RECORD_SCHEMA = """source string, layer_name string, format string, record_number bigint, shape binary,
    grid binary"""
_BYTES_PER_BATCH = 4 << 20
_CATALOGS_PER_BATCH = 256
# Launching a task and writing its output file costs as much as fetching many ranges.
_WAITING_ROWS_PER_TASK = 16


class Field(NamedTuple):
    """An attribute declared by a source. ``spelled`` means its values are stored as text."""

    name: str
    type: str
    spelled: bool


class Carrier(NamedTuple):
    """A typed column of the decoded records, shared by fields from different layers."""

    type: str
    number: int

    @property
    def name(self) -> str:
        """The column name."""
        return f"{self.type}_{self.number}"


SharedColumnMap = Mapping[tuple[str, Field], Carrier]


class _Undecoded(NamedTuple):
    origin: list[str]
    numbers: np.ndarray
    stored: list[Spans]


def read_catalogs(catalogs: DataFrame, in_place: bool) -> DataFrame:
    """List the tables in each geodatabase catalog.

    An unreadable catalog yields a single unnamed entry for itself, so that it gets reported.
    """
    schema = f"base string, table_number bigint, layer_name string, status string, files {_FILES_TYPE}"
    step = partial(
        _flat_map, expand=_catalog_entries, schema=schema, rows_per_batch=4096
    )
    return _retry_until_fetched(catalogs, step, in_place).drop("status", "files")


def split_sources(
    sources: DataFrame,
    records_per_chunk: int,
    in_place: bool,
    box: BoundingBox | None = None,
    field_names: Collection[str] | None = None,
) -> DataFrame:
    """Validate each source's headers and split readable ones into independently decodable chunks.

    Every source yields at least one row, with ``first_slot`` 0. That is its only row if
    ``records_per_chunk`` is 0 or the source is outside ``box``. Only readable sources have
    ``fields``, optionally restricted to ``field_names``. ``in_place`` indicates that the content of
    some files may still need to be fetched.
    """

    def split_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            chunk
            for row in rows
            for chunk in _generate_chunks(row, records_per_chunk, box, field_names)
        )

    step = partial(
        _flat_map, expand=split_partition, schema=_CHUNK_SCHEMA, rows_per_batch=32
    )
    return _retry_until_fetched(sources, step, in_place)


def decode_chunks(
    chunks: DataFrame, carriers: SharedColumnMap, box: BoundingBox | None = None
) -> DataFrame:
    """Return one row per record that may intersect ``box``, with its shape still packed.

    Only the fields in ``carriers`` are decoded, each into the shared column it maps to.
    """
    column_ddls = [
        f"{column.name} {column.type}" for column in sorted(set(carriers.values()))
    ]
    spark_schema = StructType.fromDDL(", ".join([_RECORD_SCHEMA, *column_ddls]))
    fetched_df = _fetched(
        chunks.select(*_SOURCE_COLUMNS, "first_slot", "end_slot", "picked", "files")
    )
    decode = partial(
        _decode, carriers=carriers, box=box, schema=to_arrow_schema(spark_schema)
    )
    return fetched_df.mapInArrow(decode, spark_schema)


def _retry_until_fetched(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], in_place: bool
) -> DataFrame:
    """Run ``step``, retrying rows that need more bytes. Each pass follows one more file pointer."""
    if not in_place:
        return step(rows)
    completed_dfs = []
    while True:
        result_df = checkpoint(
            step(_fetched(rows)).withMetadata("files", FILE_REFERENCE_METADATA)
        )
        is_waiting = result_df["status"].eqNullSafe(_STATUS_WAITING)
        completed_dfs.append(result_df.where(~is_waiting))
        if not (waiting_count := result_df.where(is_waiting).count()):
            return union_all(completed_dfs)
        num_partitions = min(
            math.ceil(waiting_count / _WAITING_ROWS_PER_TASK),
            get_shuffle_partitions(rows.sparkSession),
        )
        rows = result_df.where(is_waiting).repartition(num_partitions, "files")


def _fetched(rows: DataFrame) -> DataFrame:
    def fetch_parts(file: Column) -> Column:
        def with_content(part: Column) -> Column:
            read_args = rows.sparkSession, file["path"], part["start"], part["size"]
            cells = F.when(
                file["cells"].isNotNull(), read_cells(*read_args, file["cells"])
            )
            return part.withField(
                "content", F.coalesce(part["content"], cells, read_range(*read_args))
            )

        return file.withField("parts", F.transform(file["parts"], with_content))

    return rows.withColumn("files", F.transform("files", fetch_parts))


def _flat_map(
    rows: DataFrame,
    expand: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    rows_per_batch: int,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = expand(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(itertools.islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return rows.mapInArrow(map_partition, spark_schema)


def _index_by_extension(files: list[dict]) -> dict[str, FileParts]:
    """Index files by extension, keeping the last duplicate. If any is ``in_place``, all are."""
    in_place = any(file["in_place"] for file in files)
    return {
        f["ending"]: FileParts(f["path"], f["length"], in_place, f["parts"], f["cells"])
        for f in files
    }


def _open_source(file_format: str, files: dict[str, FileParts]) -> Source:
    decoder = _DECODERS[file_format]
    if missing := [f".{ext}" for ext in decoder.NEEDED if ext not in files]:
        raise MissingFile(f"There is no {' and no '.join(missing)}")
    return decoder(files)


def _mark_waiting(row: dict, files: dict[str, FileParts], whole: bool = False) -> dict:
    def build_fetch_request(file: FileParts) -> dict:
        prefetch_bytes = file.length if whole else min(file.length, HEAD_BYTES)
        return file.excerpt([(0, prefetch_bytes), *file.asked])

    file_specs = [
        {"ending": ext} | build_fetch_request(file) for ext, file in files.items()
    ]
    return row | {"status": _STATUS_WAITING, "files": file_specs}


def _catalog_entries(catalogs: Iterator[dict]) -> Iterator[dict]:
    """Yield each catalog's table entries. Catalogs are small, so they are batched by layout."""
    while batch := list(itertools.islice(catalogs, _CATALOGS_PER_BATCH)):
        layout_groups = defaultdict(list)
        for catalog in batch:
            files = _index_by_extension(catalog["files"])
            catalog_entry = {
                "base": catalog["base"],
                "table_number": catalog["table_number"],
            }
            try:
                table = _open_source(GEODATABASE, files)
                for file in files.values():
                    file.need([(0, file.length)])
                record_numbers, raw_records = table.stored(np.arange(table.slot_count))
                name_index = [field.name for field in _fields(table)].index("name")
                layout_groups[table.layout, name_index].append(
                    (catalog_entry, record_numbers, raw_records)
                )
            except NotFetched:
                yield _mark_waiting(catalog, files, whole=True)
            except DECODING_ERRORS:
                yield catalog_entry
        for key, group in layout_groups.items():
            yield from _decode_catalog_batch(group, *key)


def _decode_catalog_batch(
    catalogs: Sequence[tuple[dict, np.ndarray, list[Spans]]],
    layout: Layout,
    name_index: int,
) -> list[dict]:
    """Decode catalogs in one batch. On failure, retry each separately to isolate corrupt ones."""
    origins, record_numbers, raw_records = zip(*catalogs)
    try:
        records = layout.decode(
            list(map(Spans.joined, zip(*raw_records))), [name_index], None
        )
        table_names = records.columns[0].to_pylist()
    except DECODING_ERRORS:
        if len(catalogs) == 1:
            return list(origins)
        return [
            entry
            for catalog in catalogs
            for entry in _decode_catalog_batch([catalog], layout, name_index)
        ]
    tables = [
        (origin, number)
        for origin, numbers in zip(origins, record_numbers)
        for number in numbers.tolist()
    ]
    return [
        origin | {"table_number": number, "layer_name": str(name)}
        for (origin, number), name in zip(tables, table_names)
        if name
    ]


def _generate_chunks(
    row: dict,
    records_per_chunk: int,
    box: BoundingBox | None,
    field_names: Collection[str] | None,
) -> Iterator[dict]:
    """Yield the chunks of a source, or retry a single chunk that was waiting for a fetch."""
    files = _index_by_extension(row["files"])
    try:
        source = _open_source(row["format"], files)
        if row["layer_name"] is None:
            raise ValueError("The catalog has no names")
    except NotFetched:
        yield _mark_waiting(row, files)
        return
    except DECODING_ERRORS as error:
        status = {MissingFile: "missing_file", CutShort: "cut_short"}.get(
            type(error), STATUS_OK
        )
        yield row | {
            "first_slot": 0,
            "files": None,
            "status": status,
            "detail": str(error),
        }
        return
    selected_fields = {
        i: f
        for i, f in enumerate(_fields(source))
        if field_names is None or f.name in field_names
    }
    all_files = (
        files if field_names is None else files | source.narrowed(list(selected_fields))
    )
    if len(all_files) > len(files):
        source = _open_source(row["format"], all_files)
    source_metadata = row | {
        "status": STATUS_OK,
        "detail": source.warning,
        "srid": source.srid,
        "geometry_kind": source.geometry_kind,
        "geometry_field": source.geometry_field,
        "row_count": source.row_count,
        "fields": list(selected_fields.values()),
    }
    header_ranges = {file: list(file.asked) for file in files.values()}
    if box is not None and not may_intersect(np.array(source.extent), box):
        records_per_chunk = 0
    chunk_starts = (
        range(0, source.slot_count or 1, records_per_chunk)
        if records_per_chunk
        else [0]
    )
    for first_slot in (
        chunk_starts if row.get("first_slot") is None else [row["first_slot"]]
    ):
        slots = np.arange(
            first_slot, min(first_slot + records_per_chunk, source.slot_count)
        )
        chunk = source_metadata | {
            "first_slot": first_slot,
            "end_slot": first_slot + len(slots),
        }
        for file, ranges in header_ranges.items():
            file.asked = list(ranges)
        try:
            selected_slots = slots if box is None else source.pick(slots, box)
            required_ranges = (
                source.ranges(selected_slots) if len(selected_slots) else {}
            )
        except NotFetched:
            yield _mark_waiting(chunk, files)
            continue
        if required_ranges or first_slot == 0:
            file_specs = [
                {"ending": ext} | all_files[ext].excerpt(required_ranges[ext])
                for ext in required_ranges
            ]
            slot_filter = None if len(selected_slots) == len(slots) else selected_slots
            yield chunk | {"picked": slot_filter, "files": file_specs or None}


def _decode(
    batches: Iterator[pa.RecordBatch],
    carriers: SharedColumnMap,
    box: BoundingBox | None,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Buffer and decode chunks grouped by layout, so even small sources are decoded in bulk."""

    def decode_buffered() -> Iterator[pa.RecordBatch]:
        return (
            _decode_layout_group(group, *key, box, schema)
            for key, group in layout_groups.items()
        )

    layout_groups, buffered_bytes = defaultdict(list), 0
    for chunk in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        source = _open_source(chunk["format"], _index_by_extension(chunk["files"]))
        slots = chunk["picked"] or np.arange(chunk["first_slot"], chunk["end_slot"])
        record_numbers, raw_records = source.stored(np.asarray(slots))
        columns = tuple(
            carriers.get((chunk["layer_name"], field)) for field in _fields(source)
        )
        origin = [chunk[name] for name in _SOURCE_COLUMNS]
        layout_groups[source.layout, columns].append(
            _Undecoded(origin, record_numbers, raw_records)
        )
        if (
            buffered_bytes := buffered_bytes
            + sum(len(part.data) for part in raw_records)
        ) >= _BYTES_PER_BATCH:
            yield from decode_buffered()
            layout_groups, buffered_bytes = defaultdict(list), 0
    yield from decode_buffered()


def _decode_layout_group(
    chunks: Sequence[_Undecoded],
    layout: Layout,
    carriers: Sequence[Carrier | None],
    box: BoundingBox | None,
    schema: pa.Schema,
) -> pa.RecordBatch:
    origins, record_numbers, raw_records = zip(*chunks)
    projection = {
        field_index: column.name
        for field_index, column in enumerate(carriers)
        if column
    }
    rows, fields, shapes = layout.decode(
        list(map(Spans.joined, zip(*raw_records))), list(projection), box
    )
    chunk_indices = np.repeat(np.arange(len(chunks)), list(map(len, record_numbers)))[
        rows
    ]
    columns = {
        **{
            name: pa.array(values).take(chunk_indices)
            for name, values in zip(_SOURCE_COLUMNS, zip(*origins))
        },
        **dict(zip(projection.values(), fields)),
        "record_number": pa.array(np.concatenate(record_numbers)[rows]),
        "shape": shapes,
        "grid": pa.repeat(layout.grid, len(rows)),
    }
    nulls = pa.nulls(len(rows))
    return pa.record_batch(
        [columns.get(f.name, nulls).cast(f.type) for f in schema], schema=schema
    )


def _fields(source: Source) -> list[Field]:
    """Return fields with lowercased names, prefixing any that are duplicate, empty or reserved."""
    fields: dict[str, Field] = {}
    for raw_name, data_type in source.fields:
        name = raw_name.lower()
        while name in (*fields, "geometry", "") or name.startswith("_"):
            name = f"field_{name}"
        fields[name] = Field(name, data_type, source.SPELLS_VALUES)
    return list(fields.values())
