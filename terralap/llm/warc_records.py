"""Encode WARC (ISO 28500) records and read them lazily, headers first.

A record consists of a header of named fields and a content block, whose length is given in the
header. Files are uncompressed or gzipped. Unread blocks are skipped with a seek, which in a gzipped
file requires the gzip member length. Members written by this module store that length; members from
other writers are decompressed and discarded.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from terralap.llm.http_messages import HEADER_END, http_fields

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, 'sl', holding the member's compressed and uncompressed sizes.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8
_HEADER_CHUNK_BYTES = 512
_BLOCK_CHUNK_BYTES = 64 << 10
_MAX_HEADER_BYTES = 16 << 20
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or does not contain valid WARC records."""


def encode_record(fields: bytes, block: bytes, gzip_level: int | None) -> bytes:
    """Serialize header lines and a block as a record, gzipped if ``gzip_level`` is set."""
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )
    if gzip_level is None:
        return record
    compressed = zlib.compress(record, gzip_level, -zlib.MAX_WBITS)
    member_bytes = len(_SIZED_GZIP_HEADER) + len(compressed) + 2 * _PAIR_BYTES
    header = _SIZED_GZIP_HEADER + struct.pack(_PAIR, member_bytes, len(record))
    return header + compressed + struct.pack(_PAIR, zlib.crc32(record), len(record))


class WarcRecord:
    """A WARC record with its header ``fields``, keyed by lowercase name, and its file ``offset``.

    Records that start inside a gzip member share the offset of the last record that started on a
    member boundary. The HTTP headers and the block can be read, in that order, until the iterator
    advances to the next record.
    """

    def __init__(self, content: _PlainRangeReader, offset: int, header: bytes):
        version, *lines = _LINE_FOLD_PATTERN.sub(
            " ", header.decode("utf-8", "replace").strip()
        ).split("\r\n")
        split_lines = (line.partition(":") for line in reversed(lines))
        self.fields = {
            name.strip().lower(): value.strip(" \t") for name, _, value in split_lines
        }
        length = self.fields.get("content-length", "")
        if not (version.startswith("WARC/") and length.isdecimal()):
            raise CorruptArchiveError(f"There is no record at byte {offset}")
        self.offset = offset
        self.unread = int(length)
        self._content = content
        self.is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        self._http_fields = None if self.is_http else {}

    def http_fields(self) -> dict[str, str]:
        """Parse the HTTP headers without reading the whole block. Empty for non-HTTP records."""
        if self._http_fields is None:
            self._http_fields = http_fields(self._content.http_head(self.unread))
        return self._http_fields

    def block(self) -> bytes:
        """Read the content block, decompressing it if necessary."""
        size, self.unread = self.unread, 0
        return self._content.read(size)


def read_records(file: BinaryIO, start: int, stop: int) -> Iterator[WarcRecord]:
    """Yield the records in a byte range. Each offset must be a record boundary or EOF."""
    file.seek(start)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    reader = (_GzipRangeReader if is_gzipped else _PlainRangeReader)(file, start, stop)
    while reader.has_more():
        record = WarcRecord(reader, reader.offset(), reader.head())
        yield record
        reader.pass_over(record.unread + len(BLANK_LINE), whole=not record.unread)


class _PlainRangeReader:
    """Buffered reader for a byte range of an uncompressed file."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        self._file = file
        self._stop = stop
        self._held = bytearray()
        self._at = file.seek(start)

    def has_more(self) -> bool:
        return bool(self._held) or self._fill(_HEADER_CHUNK_BYTES)

    def offset(self) -> int:
        return self._at - len(self._held)

    def head(self) -> bytes:
        while (end := self._held.find(BLANK_LINE)) < 0:
            if len(self._held) > _MAX_HEADER_BYTES or not self._fill(
                len(self._held) + _HEADER_CHUNK_BYTES
            ):
                raise CorruptArchiveError(f"The head before byte {self._at} has no end")
        return self.read(end + len(BLANK_LINE))

    def http_head(self, block_bytes: int) -> bytes:
        """Peek at the HTTP headers at the start of a block without consuming them."""
        while not (match := HEADER_END.search(self._held, 0, block_bytes)):
            if (remaining := block_bytes - len(self._held)) <= 0:
                break
            if not self._fill(min(remaining, len(self._held) + _HEADER_CHUNK_BYTES)):
                raise CorruptArchiveError(
                    f"The record before byte {self._at} is cut short"
                )
        return bytes(self._held[: match.end() if match else block_bytes])

    def read(self, size: int) -> bytes:
        while len(self._held) < size:
            if not self._fill(size - len(self._held)):
                raise CorruptArchiveError(
                    f"The record before byte {self._at} is cut short"
                )
        data = bytes(memoryview(self._held)[:size])
        del self._held[:size]
        return data

    def pass_over(self, size: int, whole: bool) -> None:
        """Skip the rest of a record. ``whole`` indicates that its block has been fully read."""
        unbuffered_bytes = size - len(self._held)
        del self._held[:size]
        if unbuffered_bytes > 0:
            self._seek(self._at + unbuffered_bytes)

    def _fill(self, size: int) -> bool:
        self._held += (chunk := self._take(size))
        return bool(chunk)

    def _take(self, size: int) -> bytes:
        chunk = self._file.read(min(size, self._stop - self._at))
        self._at += len(chunk)
        return chunk

    def _seek(self, offset: int) -> None:
        if offset > self._stop:
            raise CorruptArchiveError(
                f"The record before byte {self._stop} is cut short"
            )
        self._at = self._file.seek(offset, io.SEEK_SET)


class _GzipRangeReader(_PlainRangeReader):
    """Buffered reader for a range of gzip members, decompressed on demand."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        super().__init__(file, start, stop)
        self._inflater = None
        self._member_start = self._member_stop = self._promised = self._given = 0
        self._entry = start

    def offset(self) -> int:
        if self._given == len(self._held):
            self._entry = self._member_start
        return self._entry

    def pass_over(self, size: int, whole: bool) -> None:
        """Skip the rest of a record, reading on to verify the checksum if its block was read."""
        if (
            not whole
            and self._promised > 0
            and self._promised + len(self._held) == size
        ):
            self._held.clear()
            self._inflater = None
            self._seek(self._member_stop)
            return
        for skipped_bytes in range(0, size, _BLOCK_CHUNK_BYTES):
            self.read(min(size - skipped_bytes, _BLOCK_CHUNK_BYTES))

    def _fill(self, size: int) -> bool:
        decompressed = b""
        while not decompressed and (self._inflater or self._start_member()):
            compressed = self._inflater.unconsumed_tail or self._take(
                size + _HEADER_CHUNK_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The member at byte {self._member_start}: {error}"
                ) from error
            if self._inflater.eof:
                self._seek(self._at - len(self._inflater.unused_data))
                self._inflater = None
            elif not (compressed or decompressed):
                raise CorruptArchiveError(
                    f"The member at byte {self._member_start} is cut short"
                )
        self._held += decompressed
        self._promised -= len(decompressed)
        self._given += len(decompressed)
        return bool(decompressed)

    def _start_member(self) -> bool:
        self._member_start, self._promised, self._given = self._at, 0, 0
        header = self._take(len(_SIZED_GZIP_HEADER) + _PAIR_BYTES)
        if header[:-_PAIR_BYTES] == _SIZED_GZIP_HEADER:
            member_bytes, self._promised = struct.unpack(_PAIR, header[-_PAIR_BYTES:])
            self._member_stop = self._member_start + max(member_bytes, len(header))
        if header:
            self._seek(self._member_start)
            self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return bool(header)
