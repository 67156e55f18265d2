"""The ``warc`` Spark data source: one row per record in a directory of web archives.

Each column maps to a WARC header field, named in snake_case without the ``WARC-`` prefix;
``record_type`` maps to ``WARC-Type``. A schema may include any field as a string, bigint or
timestamp. Missing or unparseable values are null. The following columns are special:

* ``file`` and ``offset`` locate the record, and ``file_version`` changes whenever that file does.
* ``http_head`` and ``payload`` hold the two raw parts of the content block.
* ``http_status`` and any other ``http_``-prefixed column are parsed from the HTTP headers.
* ``body`` is the dechunked, decompressed payload, or null if it can't be decoded.

Filters on WARC headers are evaluated before filters on HTTP headers. Payloads are read only for
matching records, and only if the schema requires them. Tasks open files through PyArrow, so the
directory must be on a filesystem it supports: a mounted one, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import itertools
import json
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terralap.llm.http_messages import decode_body, split_message
from terralap.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records,
)

FORMAT = "warc"
MANIFEST = "_manifest.jsonl"
HEADER_SCHEMA = """file string, offset bigint, record_type string, record_id string, date timestamp,
    target_uri string, content_type string, content_length bigint, payload_digest string,
    refers_to string"""
DEFAULT_SCHEMA = f"{HEADER_SCHEMA}, http_head binary, payload binary"

# Standard fields with the ``WARC-`` prefix, capitalized as in the specification.
_STANDARD_FIELDS = (
    """Block-Digest Concurrent-To Date Filename Identified-Payload-Type IP-Address
    Payload-Digest Profile Record-ID Refers-To Refers-To-Date Refers-To-Target-URI Segment-Number
    Segment-Origin-ID Segment-Total-Length Target-URI Truncated Warcinfo-ID""".split()
)
_FIELD_NAMES = {
    name.lower().replace("-", "_"): f"WARC-{name}" for name in _STANDARD_FIELDS
}
_FIELD_NAMES["record_type"] = "WARC-Type"
_STORED_PARTS = ("http_head", "payload")
_BLOCK_COLUMNS = (*_STORED_PARTS, "body")
_LOCATION_COLUMNS = ("file", "file_version", "offset")
_HTTP_PREFIX = "http_"
# Filename prefix of archives written by this source. Scans skip them unless listed in a manifest.
_CUSTOM_FIELD_PREFIX = "terralap-"
_FILE_EXTENSIONS = tuple(
    f".{kind}{suffix}" for kind in ("warc", "wat", "wet") for suffix in ("", ".gz")
)

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}
_NULL_AWARE_FILTERS = (api.IsNull, api.IsNotNull, api.EqualNullSafe)
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 256 << 10
# Estimated per-row overhead and cost of opening a file, in bytes.
_ROW_BYTES = 512
_OPEN_COST_BYTES = 4 << 20


class Segment(NamedTuple):
    """A byte range of complete records in a file, with their record types if known."""

    file: str
    start: int
    stop: int
    record_types: Sequence[str] | None = None


@dataclass
class TaskSegments(api.InputPartition, api.WriterCommitMessage):
    """The segments read or written by a single task."""

    segments: list[Segment]


class WarcSource(api.DataSource):
    """Data source for reading and writing web archives. Size options refer to bytes on disk.

    Read options: ``partition_bytes`` and ``index`` (a directory written by ``index_warc``).
    Write options: ``file_bytes``, ``segment_bytes`` and ``compression`` ('gzip' or 'none').
    """

    @classmethod
    def name(cls) -> str:
        """Return the short name to pass to ``format``."""
        return FORMAT

    def schema(self) -> str:
        """Return the default read schema."""
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        """Create a reader for the file or directory passed to ``load``."""
        partition_bytes = int(self.options.get("partition_bytes", 32 << 20))
        path = self.options["path"]
        index = self.options.get("index")
        return WarcReader(path, to_arrow_schema(schema), partition_bytes, index)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        """Create a writer for a directory with no committed archives. Never overwrites data."""
        fs, output_dir = _resolve_filesystem(self.options["path"])
        if fs.get_file_info(f"{output_dir}/{MANIFEST}").is_file:
            raise FileExistsError(f"{self.options['path']} holds archives already")
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"Every record needs the columns {sorted(missing)}")
        for name in schema.names:
            if (part := _get_block_part_name(name)) and part not in schema.names:
                raise ValueError(f"The column {name} can be written only within {part}")
        return WarcWriter(
            self.options["path"],
            gzip_level={"gzip": 1, "none": None}[
                self.options.get("compression", "gzip")
            ],
            file_bytes=int(self.options.get("file_bytes", 1 << 30)),
            segment_bytes=int(self.options.get("segment_bytes", 32 << 20)),
        )


class WarcReader(api.DataSourceReader):
    """Plans and reads record-aligned partitions. A corrupt or missing file fails the read."""

    def __init__(
        self,
        path: str,
        schema: pa.Schema,
        partition_bytes: int,
        index: str | None = None,
    ):
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._index = index
        self._fields = {
            column.name: (
                get_field_name(column.name).lower(),
                _get_field_parser(column.type),
            )
            for column in schema
            if column.name not in (*_BLOCK_COLUMNS, *_LOCATION_COLUMNS)
        }
        self._filters: list[tuple[str, api.Filter]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down supported filters on header fields and yield the rest for Spark to evaluate."""
        for condition in filters:
            predicate = condition.child if isinstance(condition, api.Not) else condition
            is_supported = isinstance(predicate, (*_COMPARISONS, *_NULL_AWARE_FILTERS))
            if is_supported and predicate.attribute[0] in self._fields:
                self._filters.append((predicate.attribute[0], condition))
                self._filters.sort(key=lambda entry: entry[0].startswith(_HTTP_PREFIX))
            else:
                yield condition

    def partitions(self) -> list[TaskSegments]:
        """Prune segments by record type and pack the remaining ones into partitions."""
        type_filters = [
            condition for name, condition in self._filters if name == "record_type"
        ]
        partitions, current_bytes = [TaskSegments([])], 0
        for segment in _list_segments(self._path, self._index):
            types = segment.record_types
            if types is None or any(
                all(_evaluate_filter(c, t) for c in type_filters) for t in types
            ):
                if current_bytes >= self._partition_bytes:
                    partitions.append(TaskSegments([]))
                    current_bytes = 0
                partitions[-1].segments.append(segment)
                current_bytes += segment.stop - segment.start + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: TaskSegments) -> Iterator[pa.RecordBatch]:
        """Yield batches of a few megabytes. Larger records are never split."""
        rows, batch_bytes = [], 0
        for row in itertools.chain.from_iterable(map(self._rows, partition.segments)):
            rows.append(row)
            batch_bytes += (
                _ROW_BYTES + len(row.get("payload", b"")) + len(row.get("body") or b"")
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, segment: Segment) -> Iterator[dict]:
        fs, _ = _resolve_filesystem(self._path)
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        needs_body = "body" in self._schema.names
        location = {"file": segment.file}
        if "file_version" in self._schema.names:
            location["file_version"] = _get_file_version(fs.get_file_info(segment.file))
        with io.BufferedReader(fs.open_input_file(segment.file), _BUFFER_BYTES) as file:
            try:
                if file.seek(0, io.SEEK_END) < segment.stop:
                    raise CorruptArchiveError(f"It ends before byte {segment.stop}")
                for record in read_records(file, segment.start, segment.stop):
                    if all(
                        _evaluate_filter(c, self._value(record, name))
                        for name, c in self._filters
                    ):
                        row = {name: self._value(record, name) for name in self._fields}
                        row |= {**location, "offset": record.offset}
                        yield (
                            row | _read_block_parts(record, needs_body)
                            if needs_block
                            else row
                        )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(
                    f"{segment.file} is damaged. {error}"
                ) from error

    def _value(self, record: WarcRecord, column: str) -> str | int | datetime | None:
        name, parse = self._fields[column]
        fields = (
            record.http_fields() if column.startswith(_HTTP_PREFIX) else record.fields
        )
        try:
            return parse(fields[name.removeprefix("http-")])
        except (KeyError, ValueError, OverflowError):
            return None


@dataclass(frozen=True)
class WarcWriter(api.DataSourceArrowWriter):
    """Writes separate files per task attempt and lists the committed ones in a manifest.

    Readers therefore see no output from failed jobs and no duplicates from task retries.
    Null fields are omitted, and line breaks in field values are percent-encoded.
    """

    path: str
    gzip_level: int | None
    file_bytes: int
    segment_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskSegments:
        """Write one task's records, preserving their order."""
        fs, output_dir = _resolve_filesystem(self.path)
        records = itertools.chain.from_iterable(map(self._encoded, iterator))
        segments = []
        for first_record in records:
            name = f"{_CUSTOM_FIELD_PREFIX}{uuid.uuid4().hex}.warc{'' if self.gzip_level is None else '.gz'}"
            fs.create_dir(output_dir)
            with fs.open_output_stream(
                f"{output_dir}/{name}", None, _BUFFER_BYTES
            ) as file:
                segments += self._fill(
                    file, name, itertools.chain([first_record], records)
                )
        return TaskSegments(segments)

    def commit(self, messages: list[TaskSegments]) -> None:
        """Publish the manifest atomically by moving a temporary file into place."""
        fs, output_dir = _resolve_filesystem(self.path)
        temp_path = f"{output_dir}/{MANIFEST}.{uuid.uuid4().hex}"
        fs.create_dir(output_dir)
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            for message in messages:
                for segment in message.segments:
                    file.write(json.dumps(segment._asdict()).encode() + b"\n")
        fs.move(temp_path, f"{output_dir}/{MANIFEST}")

    def _fill(
        self, file: pa.NativeFile, file_name: str, records: Iterator[tuple[str, bytes]]
    ) -> Iterator[Segment]:
        start, offset, record_types = 0, 0, set()
        for record_type, record in records:
            if offset - start >= self.segment_bytes:
                yield Segment(file_name, start, offset, list(record_types))
                start, record_types = offset, set()
            record_types.add(record_type)
            offset += file.write(record)
            if offset >= self.file_bytes:
                break
        yield Segment(file_name, start, offset, list(record_types))

    def _encoded(self, batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        names = batch.schema.names
        derived = (
            *filter(_get_block_part_name, names),
            *_LOCATION_COLUMNS,
            "content_length",
        )
        lines = [
            _format_header_lines(name, batch[name])
            for name in names
            if name not in derived
        ]
        headers = pc.binary_join_element_wise(*lines, "").cast(pa.binary()).to_pylist()
        parts = [
            batch[name].cast(pa.binary()) for name in _STORED_PARTS if name in names
        ]
        for record_type, header, *block in zip(
            batch["record_type"].to_pylist(), headers, *parts
        ):
            content = b"".join(part.as_py() or b"" for part in block)
            yield record_type, encode_record(header, content, self.gzip_level)


def get_field_name(column: str) -> str:
    """Return the header field name for a column."""
    return _FIELD_NAMES.get(column) or column.title().replace("_", "-")


def _get_block_part_name(column: str) -> str | None:
    """Return the name of the block part that a column is read from, if any."""
    if column.startswith(_HTTP_PREFIX):
        return "http_head"
    return "payload" if column in _BLOCK_COLUMNS else None


def _format_header_lines(column: str, values: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(values.type):
        seconds = values.cast(pa.timestamp("s", "UTC"), safe=False).cast(
            pa.timestamp("s")
        )
        values = pc.strftime(seconds, "%Y-%m-%dT%H:%M:%SZ")
    strings = values.cast(pa.string())
    for line_break in "\r\n":
        strings = pc.replace_substring(strings, line_break, quote(line_break))
    return pc.binary_join_element_wise(
        f"{get_field_name(column)}: ", strings, "\r\n", ""
    ).fill_null("")


def _get_field_parser(data_type: pa.DataType) -> Callable[[str], str | int | datetime]:
    if pa.types.is_timestamp(data_type):
        return _parse_timestamp
    if data_type not in (pa.string(), pa.int64()):
        raise ValueError(
            f"A field is read as a string, a bigint or a timestamp, not as {data_type}"
        )
    return str if data_type == pa.string() else _parse_bigint


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_bigint(text: str) -> int:
    if not -(2**63) <= (number := int(text)) < 2**63:
        raise OverflowError(text)
    return number


def _evaluate_filter(condition: api.Filter, value: object) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, value)
        return None if child_result is None else not child_result
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_AWARE_FILTERS):
        return (value is None) == isinstance(condition, api.IsNull)
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)


def _read_block_parts(record: WarcRecord, needs_body: bool) -> dict[str, bytes | None]:
    header, payload = (
        split_message(record.block()) if record.is_http else (None, record.block())
    )
    body = decode_body(header or b"", payload) if needs_body else None
    return {"http_head": header, "payload": payload, "body": body}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if ":/" not in path:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(quote(path.rstrip("/"), safe="/:@"))


def _get_file_version(info: FileInfo) -> str:
    return f"{info.size}@{info.mtime_ns}"


def _read_index(index: str) -> dict[tuple[str, str], list[dict]]:
    """Load each segment's ``start`` and ``record_types``, keyed by file path and version."""
    fs, index_dir = _resolve_filesystem(index)
    entries = pq.read_table(index_dir, filesystem=fs).to_pylist()
    return {
        (entry["file"], entry["file_version"]): entry["segments"] for entry in entries
    }


def _list_segments(path: str, index: str | None) -> Iterator[Segment]:
    """Yield segments from manifests or the index, and one per unindexed external archive."""
    fs, root = _resolve_filesystem(path)
    indexed = _read_index(index) if index else {}
    whole_file = [{"start": 0, "record_types": None}]
    file_infos = [fs.get_file_info(root)]
    if not file_infos[0].is_file:
        file_infos = fs.get_file_info(FileSelector(root, recursive=True))
    for info in sorted(file_infos, key=lambda info: info.path):
        name = info.base_name
        is_external = name.lower().endswith(_FILE_EXTENSIONS) and not name.startswith(
            _CUSTOM_FIELD_PREFIX
        )
        if name == MANIFEST:
            with io.BufferedReader(fs.open_input_file(info.path)) as manifest:
                for entry in map(json.loads, manifest):
                    yield Segment(
                        **entry | {"file": info.path.removesuffix(name) + entry["file"]}
                    )
        elif info.is_file and (is_external or info.path == root):
            entries = indexed.get((info.path, _get_file_version(info)), whole_file)
            for entry, next_entry in itertools.pairwise(
                [*entries, {"start": info.size}]
            ):
                yield Segment(info.path, stop=next_entry["start"], **entry)
