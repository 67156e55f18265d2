"""Read captures from any crawler's web archives, verifying responses and resolving revisits.

A revisit record has no payload. Crawlers reference its original response by record id, by URL and
date, or by payload digest alone, and each of these becomes a join key. Responses are deduplicated
per key before any join, so even a payload repeated in a third of a crawl causes no join explosion.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.llm.frames import materialize
from terralap.llm.web_archives import read_warc
from terralap.operators.groups import salted_join, union_all

# Keys for matching a revisit to its original response, most reliable first.
MATCH_KEYS = ("record_id", "uri_and_date", "payload_digest")

_OUTPUT_COLUMNS = ("file", "offset", "record_type", "record_id", "target_uri", "date")
_HEADER_SCHEMA = """file string, offset bigint, record_type string, record_id string, target_uri string,
    date timestamp, payload_digest string"""
_RESPONSE_SCHEMA = (
    f"{_HEADER_SCHEMA}, truncated string, http_transfer_encoding string, payload binary"
)
_REVISIT_SCHEMA = f"""{_HEADER_SCHEMA}, profile string, refers_to string, refers_to_target_uri string,
    refers_to_date timestamp"""
# Hex digest length for each hash algorithm used in archives.
_HEX_DIGITS = {"md5": 32, "sha1": 40, "sha256": 64, "sha512": 128}
_BASE32 = string.ascii_uppercase + "234567"


def read_captures(
    spark: SparkSession, path: str, index: str | None = None, **measures: Column
) -> DataFrame:
    """Return one row per response or revisit, with its resolved ``payload``.

    Rows have their own ``file``, ``offset``, ``record_type``, ``record_id``, ``target_uri`` and
    ``date``. A revisit also has ``original_id`` and ``resolved_by``, the first of ``MATCH_KEYS``
    that matched a response. For unmatched revisits, both columns and the payload are null. If
    several responses match a key, corrupt or truncated ones rank last, and ties go to the earliest
    by date, file and offset. The digest of a 'server-not-modified' revisit is ignored because it
    may be the digest of the empty reply.

    ``intact`` indicates whether the payload matches its response's declared hex or base32 digest.
    It is null if no digest can be parsed, or if truncation or a transfer encoding may explain a
    mismatch. ``measures`` are computed from ``payload`` once per response and replace that column.
    Duplicate records are kept, long payloads are not truncated, and empty input yields no rows.
    """
    measures = measures or {"payload": F.col("payload")}
    if conflicts := set(map(str.lower, measures)) & {
        *_OUTPUT_COLUMNS,
        "original_id",
        "resolved_by",
        "intact",
    }:
        raise ValueError(f"The result has the columns {sorted(conflicts)} already")

    def read_records(record_type: str, schema: str) -> DataFrame:
        options = {"index": index} if index else {}
        records = read_warc(
            spark, path, F.col("record_type") == record_type, schema, **options
        )
        return _with_declared_digest(records).withColumn(
            "number", F.monotonically_increasing_id()
        )

    responses = materialize(
        _prepare_responses(read_records("response", _RESPONSE_SCHEMA), measures)
    )
    revisits = materialize(_prepare_revisits(read_records("revisit", _REVISIT_SCHEMA)))
    linked = materialize(
        revisits.drop("keys").join(
            _resolve_revisits(revisits, responses), "number", "left"
        )
    )
    contents = responses.selectExpr(
        "number AS original", "record_id AS original_id", "content"
    )
    resolved = salted_join(linked, contents, ["original"], "left")
    captures = union_all([responses, resolved])
    return captures.select(*_OUTPUT_COLUMNS, "original_id", "resolved_by", "content.*")


def _prepare_responses(records: DataFrame, measures: dict[str, Column]) -> DataFrame:
    digests = (
        F.md5("payload"),
        F.sha1("payload"),
        F.sha2("payload", 256),
        F.sha2("payload", 512),
    )
    algorithm = F.when(F.isnull("declared"), "sha1").otherwise(F.col("algorithm"))
    actual = F.coalesce(
        *[
            F.when(algorithm == name, digest)
            for name, digest in zip(_HEX_DIGITS, digests)
        ]
    )
    mismatch_allowed = F.expr(
        "truncated IS NOT NULL OR http_transfer_encoding IS NOT NULL"
    )
    digest_matches = F.expr("actual = declared")
    validated = records.withColumn("actual", actual).withColumn(
        "intact", F.when(digest_matches | ~mismatch_allowed, digest_matches)
    )
    measure_cols = [measure.alias(name) for name, measure in measures.items()]
    return validated.select(
        *_OUTPUT_COLUMNS,
        "number",
        _build_join_keys(
            "record_id", "target_uri", "date", F.coalesce("declared", "actual")
        ),
        F.expr("intact <=> false OR truncated IS NOT NULL").alias("is_spoiled"),
        F.struct("intact", *measure_cols).alias("content"),
    )


def _prepare_revisits(records: DataFrame) -> DataFrame:
    is_unmodified = F.col("profile").contains("server-not-modified").eqNullSafe(True)
    digest = F.when(~is_unmodified, F.col("declared"))
    keys = _build_join_keys(
        "refers_to", "refers_to_target_uri", "refers_to_date", digest
    )
    return records.select(*_OUTPUT_COLUMNS, "number", keys)


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``number``, ``original`` and ``resolved_by`` for each matched revisit."""
    exploded_keys = F.posexplode("keys").alias("clue", "key")
    sort_cols = "is_spoiled", F.isnull("date"), "date", "file", "offset", "number"
    response_keys = responses.select(
        exploded_keys, F.struct(*sort_cols).alias("rank")
    ).dropna(subset="key")
    best_responses = response_keys.groupBy("clue", "key").agg(
        F.min("rank")["number"].alias("original")
    )
    revisit_keys = revisits.select("number", exploded_keys).dropna(subset="key")
    matches = salted_join(revisit_keys, best_responses, ["clue", "key"]).groupBy(
        "number"
    )
    return matches.agg(
        F.min_by("original", "clue").alias("original"),
        F.lit(list(MATCH_KEYS))[F.min("clue")].alias("resolved_by"),
    )


def _build_join_keys(
    record_id_col: str, uri_col: str, date_col: str, digest: Column
) -> Column:
    """Build a nullable 32-byte join key for each of ``MATCH_KEYS``.

    Angle brackets are stripped because only some writers wrap URIs in them.
    """
    trimmed_id, trimmed_uri = (
        F.btrim(name, F.lit("<>")) for name in (record_id_col, uri_col)
    )
    uri_and_date = F.concat(
        F.unix_seconds(date_col).cast("string"), F.lit(" "), trimmed_uri
    )
    keys = [F.unhex(F.sha2(value, 256)) for value in (trimmed_id, uri_and_date, digest)]
    return F.array(*keys).alias("keys")


def _with_declared_digest(records: DataFrame) -> DataFrame:
    """Parse ``payload_digest`` into its ``algorithm`` and its hex value, ``declared``."""
    pattern = r"^([\w-]+): *([0-9A-Za-z]{26,128})=*$"
    label, value = (
        F.regexp_extract("payload_digest", pattern, group) for group in (1, 2)
    )
    algorithm = F.replace(F.lower(label), F.lit("-"))
    hex_length = F.coalesce(
        *[F.when(algorithm == name, size) for name, size in _HEX_DIGITS.items()]
    )
    is_hex = (F.length(value) == hex_length) & value.rlike("^[0-9A-Fa-f]+$")
    is_base32 = (F.length(value) == F.ceil(hex_length * 4 / 5)) & value.rlike(
        "^[2-7A-Za-z]+$"
    )
    declared = F.when(is_hex, value).when(
        is_base32, F.left(_base32_to_hex(value), hex_length)
    )
    return records.withColumns({"algorithm": algorithm, "declared": F.lower(declared)})


def _base32_to_hex(base32: Column) -> Column:
    """Convert each group of 8 base32 digits to 10 hex digits, zero-padding the last group."""
    base32hex = F.translate(
        F.upper(base32), _BASE32, (string.digits + string.ascii_uppercase)[:32]
    )
    groups = F.regexp_extract_all(base32hex, F.lit(".{1,8}"), 0)
    hex_groups = F.transform(
        groups, lambda x: F.lpad(F.conv(F.rpad(x, 8, "0"), 32, 16), 10, "0")
    )
    return F.array_join(hex_groups, "")
