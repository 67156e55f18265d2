"""Header parsing and body decoding for HTTP messages in web archives."""

from __future__ import annotations

import gzip
import io
import re
import zlib

# Some servers end lines with LF instead of CRLF.
HEADER_END = re.compile(rb"\n\r?\n")
# Guards against decompression bombs: bodies that inflate beyond this size are left encoded.
MAX_BODY_BYTES = 256 << 20

_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def split_message(message: bytes) -> tuple[bytes, bytes]:
    """Split into header block and payload after the first blank line. Without one, the payload is empty."""
    header_end = match.end() if (match := HEADER_END.search(message)) else len(message)
    return message[:header_end], message[header_end:]


def http_fields(header_block: bytes) -> dict[str, str]:
    """Parse headers by lowercase name, joining repeated values. ``status`` holds the response code."""
    start_line, *lines = _HEADER_FOLD.sub(
        " ", header_block.decode("utf-8", "replace")
    ).split("\n")
    headers: dict[str, list[str]] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            headers.setdefault(name.strip().lower(), []).append(value.strip())
    headers["status"] = (
        [status_match[1]] if (status_match := _STATUS.match(start_line)) else []
    )
    return {name: ", ".join(values) for name, values in headers.items() if values}


def decode_body(header_block: bytes, payload: bytes) -> bytes | None:
    """Decode the content and transfer encodings listed in the headers: chunked, gzip and deflate.

    Returns None if an encoding is unsupported, the data is corrupt, or the decompressed size exceeds
    ``MAX_BODY_BYTES``. An empty payload decodes to an empty body regardless of the headers.
    """
    headers = http_fields(header_block)
    encodings = " ".join(
        headers.get(f"{kind}-encoding", "") for kind in ("content", "transfer")
    )
    decoders = {
        "chunked": _decode_chunked,
        "gzip": _decode_gzip,
        "deflate": _decode_deflate,
        "identity": bytes,
    }
    try:
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            payload = payload and decoders[encoding.removeprefix("x-")](payload)
    except (KeyError, ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        return None
    return payload


def _decode_chunked(payload: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(payload) and (match := _CHUNK_SIZE.match(payload, offset)):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        offset = match.end() + size
        chunks.append(payload[match.end() : offset])
    raise ValueError("The last chunk is missing")


def _decode_gzip(payload: bytes) -> bytes:
    with gzip.GzipFile(fileobj=io.BytesIO(payload)) as file:
        body = bytearray()
        while chunk := file.read(1 << 16):
            body += chunk
            if len(body) > MAX_BODY_BYTES:
                raise ValueError("The body is too large")
    return bytes(body)


def _decode_deflate(payload: bytes) -> bytes:
    """Decompress zlib-wrapped or raw deflate data, since servers send both."""
    has_zlib_header = (
        payload[0] & 15 == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    )
    body = decompressor.decompress(payload, MAX_BODY_BYTES + 1)
    if not decompressor.eof or len(body) > MAX_BODY_BYTES:
        raise ValueError("The body is cut short or too large")
    return body
