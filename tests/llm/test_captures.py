"""Tests for WARC revisit resolution and digest checks. All records and corruption are synthetic."""

import base64
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terralap.llm.captures import read_captures
from terralap.llm.warc_records import encode_record
from terralap.llm.web_archives import index_warc
from tests.llm.corpora import row_multiset
from tests.support.compare import get_physical_plan


def in_hex(payload, algorithm="sha1"):
    return f"{algorithm}:{hashlib.new(algorithm, payload).hexdigest()}"


def in_base32(payload, algorithm="sha1"):
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, payload).digest()).decode()}"


def make_warc_record(kind, name, payload=b"", http_headers="", **fields):
    fields = {"type": kind, "record_id": f"<{name}>", **fields}
    header_lines = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in fields.items()
    )
    header = (
        f"{header_lines}Content-Type: application/http; msgtype=response\r\n".encode()
    )
    return encode_record(
        header, f"HTTP/1.1 200 OK\r\n{http_headers}\r\n".encode() + payload, 1
    )


def timestamp_for_day(day):
    return f"2024-05-{day:02d}T10:00:00Z"


def test_revisits_resolve_by_highest_priority_matching_key(spark, tmp_path):
    page = b"page"
    other = b"other"
    large_payload = bytes(range(256)) * 20_000
    digest_field = {"payload_digest": in_base32(page)}
    responses = [
        make_warc_record("response", "undated", page, **digest_field),
        make_warc_record(
            "response", "late", page, date=timestamp_for_day(9), **digest_field
        ),
        *[
            make_warc_record(
                "response", "early", page, date=timestamp_for_day(2), **digest_field
            )
        ]
        * 2,
        make_warc_record(
            "response", "spoiled", b"pa9e", date=timestamp_for_day(1), **digest_field
        ),
        make_warc_record(
            "response",
            "cut",
            b"pa",
            date=timestamp_for_day(1),
            truncated="length",
            **digest_field,
        ),
        make_warc_record(
            "response",
            "other",
            other,
            date=timestamp_for_day(3),
            target_uri="<http://a.example/>",
        ),
        make_warc_record("response", "empty"),
        make_warc_record("response", "long", large_payload),
        make_warc_record("request", "ignored", page),
    ]
    uri_and_date = {
        "refers_to_target_uri": "http://a.example/",
        "refers_to_date": timestamp_for_day(3),
    }
    revisits = [
        *[
            make_warc_record(
                "revisit", "by_id", refers_to="late", **uri_and_date, **digest_field
            )
        ]
        * 2,
        make_warc_record(
            "revisit", "by_place", refers_to="<gone>", **uri_and_date, **digest_field
        ),
        make_warc_record("revisit", "by_digest", payload_digest=in_hex(page).upper()),
        make_warc_record("revisit", "of_long", payload_digest=in_base32(large_payload)),
        make_warc_record("revisit", "of_spoiled", refers_to="<spoiled>"),
        make_warc_record(
            "revisit",
            "wrong_day",
            **uri_and_date | {"refers_to_date": timestamp_for_day(4)},
        ),
        make_warc_record(
            "revisit",
            "unmodified",
            profile="/server-not-modified",
            payload_digest=in_hex(b""),
        ),
        make_warc_record("revisit", "no_clue"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(revisits))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(responses))
    captures = read_captures(spark, str(tmp_path))
    actual = row_multiset(
        captures, "record_id", "original_id", "resolved_by", "intact", "payload"
    )
    assert actual == {
        ("<undated>", None, None, True, page): 1,
        ("<late>", None, None, True, page): 1,
        ("<early>", None, None, True, page): 2,
        ("<spoiled>", None, None, False, b"pa9e"): 1,
        ("<cut>", None, None, None, b"pa"): 1,
        ("<other>", None, None, None, other): 1,
        ("<empty>", None, None, None, b""): 1,
        ("<long>", None, None, None, large_payload): 1,
        ("<by_id>", "<late>", "record_id", True, page): 2,
        ("<by_place>", "<other>", "uri_and_date", None, other): 1,
        ("<by_digest>", "<early>", "payload_digest", True, page): 1,
        ("<of_long>", "<long>", "payload_digest", None, large_payload): 1,
        ("<of_spoiled>", "<spoiled>", "record_id", False, b"pa9e"): 1,
        ("<wrong_day>", None, None, None, None): 1,
        ("<unmodified>", None, None, None, None): 1,
        ("<no_clue>", None, None, None, None): 1,
    }


def test_verifies_digests_across_algorithms_and_encodings(spark, tmp_path):
    cases = [
        (
            format_digest(payload, algorithm),
            stored_payload,
            "",
            stored_payload == payload,
        )
        for algorithm in ("md5", "sha1", "sha256", "sha512")
        for format_digest in (
            in_hex,
            in_base32,
            lambda *args: in_base32(*args).rstrip("=").lower(),
        )
        for payload in (b"%d" % i for i in range(20))
        for stored_payload in (payload, payload + b"!")
    ]
    chunked_header = "Transfer-Encoding: chunked\r\n"
    cases += [(in_hex(b"a"), b"1\r\na\r\n0\r\n\r\n", chunked_header, None)]
    cases += [(in_hex(b""), b"", chunked_header, True)]
    cases += [(in_hex(b"a", "sha256").replace("sha", "SHA-"), b"a", "", True)]
    invalid_digests = "", "sha1:", "crc:" + "0" * 40, "sha1:" + "9" * 32
    cases += [(digest, b"a", "", None) for digest in invalid_digests]
    records = [
        make_warc_record(
            "response", i, stored_payload, http_headers, payload_digest=digest
        )
        for i, (digest, stored_payload, http_headers, _) in enumerate(cases)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    expected = Counter((f"<{i}>", case[-1]) for i, case in enumerate(cases))
    assert (
        row_multiset(read_captures(spark, str(tmp_path)), "record_id", "intact")
        == expected
    )


def test_salts_join_for_skewed_payload_digest(spark, tmp_path):
    digest_field = {"payload_digest": in_base32(b"not found")}
    warc_path = tmp_path / "crawl.warc.gz"
    responses = [
        make_warc_record(
            "response", n, b"not found", date=timestamp_for_day(9 - n), **digest_field
        )
        for n in range(5)
    ]
    warc_path.write_bytes(
        b"".join(responses) * 400
        + make_warc_record("revisit", "again", **digest_field) * 20_000
    )
    index_warc(spark, str(warc_path), f"{tmp_path}/index", segment_bytes=1 << 20)
    captures = read_captures(
        spark, str(warc_path), f"{tmp_path}/index", size=F.length("payload")
    )
    assert row_multiset(captures, "original_id", "size") == {
        (None, 9): 2000,
        ("<4>", 9): 20_000,
    }
    assert "_salt" in get_physical_plan(captures) and "payload" not in captures.columns


def test_empty_input_returns_no_rows_and_conflicting_measure_names_raise(
    spark, tmp_path
):
    assert read_captures(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="date"):
        read_captures(spark, str(tmp_path), Date=F.lit(1))
