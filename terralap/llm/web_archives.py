"""Store web pages as WARC archives, deduplicating payloads with revisit records.

Records are read and written through the data source in ``warc_source``. Spark identifies duplicates
by digest and shuffles each distinct payload once.
"""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.llm.frames import materialize
from terralap.llm.warc_source import DEFAULT_SCHEMA, FORMAT, WarcSource
from terralap.operators.groups import salted_join, union_all, with_group_aggregates

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REGISTERED_CONF_KEY = "spark.terralap.warc.registered"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = DEFAULT_SCHEMA,
    **options,
) -> DataFrame:
    """Read records matching ``where`` from an archive or directory, pushing down header filters.

    Spark retains only the last filters pushed down to a Python data source and applies them to
    every use of the DataFrame. Later filters are therefore blocked from pushdown and run in Spark.
    """
    records = (
        _register_data_source(spark)
        .read.format(FORMAT)
        .schema(schema)
        .load(path, **options)
    )
    return records.where(where).where(F.spark_partition_id() >= 0)


def index_warc(
    spark: SparkSession, path: str, index_dir: str, segment_bytes: int = 32 << 20
) -> None:
    """Scan the headers of external archives once and write their split offsets to a new directory.

    With that directory as its ``index``, ``read_warc`` splits large archives across tasks and
    prunes segments by record type. Searching for record boundaries would be unsafe, since a payload
    may itself be an archive. Files added or modified after indexing are not split, and neither are
    files compressed as a single gzip member.
    """
    schema = "file string, file_version string, offset bigint, record_type string"
    headers = read_warc(spark, path, schema=schema)
    # Wrap in a struct so that collect_set keeps null record types.
    record_types = F.collect_set(F.struct("record_type"))["record_type"].alias(
        "record_types"
    )
    segments = headers.groupBy(
        "file", "file_version", F.floor(F.col("offset") / segment_bytes)
    ).agg(F.struct(F.min("offset").alias("start"), record_types).alias("segment"))
    sorted_segments = F.sort_array(F.collect_list("segment")).alias("segments")
    segments.groupBy("file", "file_version").agg(sorted_segments).write.parquet(
        index_dir
    )


def write_warc(records: DataFrame, output_dir: str, **options) -> None:
    """Write one WARC record per row. Fails if the directory already has committed archives."""
    _register_data_source(records.sparkSession)
    records.write.format(FORMAT).mode("append").save(output_dir, **options)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row, with UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes the response record and the rest become revisit records. Null IDs sort last and ties
    go to the lowest URL; fully duplicate rows still yield only one response. Null HTML becomes an
    empty payload, a null URL becomes ``about:blank``, and long pages are not truncated. Empty input
    produces a directory with no records. Other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("target_uri"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    should_dedup = F.length("payload") >= min_revisit_bytes
    hashed = df.where(should_dedup).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    deduped = (
        hashed.groupBy("content")
        .agg(_first_page_agg("payload"))
        .select("content", "first.*")
    )
    record_dfs = [
        _build_response_records(deduped, F.col("content")),
        _build_revisit_records(hashed),
    ]
    if min_revisit_bytes > 0:
        unique_key = F.concat(
            F.sha2("payload", 256), F.monotonically_increasing_id().cast("string")
        )
        record_dfs.append(_build_response_records(df.where(~should_dedup), unique_key))

    http_head = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    records = union_all(record_dfs).withColumns(
        {
            "date": F.lit(captured_at or datetime.now(UTC)),
            "payload_digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
            "content_type": F.lit("application/http; msgtype=response"),
            "http_head": http_head.cast("binary"),
        }
    )
    write_warc(records.drop("size", "sha1"), output_dir, **options)


def read_pages(
    spark: SparkSession, archive_dir: str, **payload_exprs: Column
) -> DataFrame:
    """Read ``archive_pages`` output as ``page_id``, ``url``, ``record_type`` and ``payload``.

    Each revisit gets the payload of the response it references, with that page's ID in
    ``refers_to``. ``payload_exprs`` are columns derived from ``payload`` and returned in its place.
    They are evaluated once per response, which avoids shuffling the payloads.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    base_schema = "record_type string, page_id bigint, target_uri string"

    def read_by_type(
        record_type: str, extra_schema: str, *columns: Column
    ) -> DataFrame:
        records = read_warc(
            spark,
            archive_dir,
            F.col("record_type") == record_type,
            f"{base_schema}, {extra_schema}",
        )
        url_col = F.col("target_uri").alias("url")
        return materialize(records.select("page_id", url_col, "record_type", *columns))

    payload_cols = [expr.alias(name) for name, expr in payload_exprs.items()]
    responses = read_by_type(
        "response", "record_id string, payload binary", "record_id", *payload_cols
    )
    revisits = read_by_type(
        "revisit", "refers_to string", F.col("refers_to").alias("record_id")
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = salted_join(revisits, originals, ["record_id"], "left")
    return union_all([responses, resolved]).drop("record_id")


def base32_sha1(payload: Column | str) -> Column:
    """Return the WARC payload digest (Base32-encoded SHA-1) without the ``sha1:`` prefix."""
    return _hex_to_base32(F.sha1(payload))


def _register_data_source(spark: SparkSession) -> SparkSession:
    """Register the data source once per session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark.conf.get(_REGISTERED_CONF_KEY, None) is None:
        spark.dataSource.register(WarcSource)
        spark.conf.set(_REGISTERED_CONF_KEY, "true")
    return spark


def _hex_to_base32(sha1: Column | str) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")


def _first_page_agg(tiebreaker: str) -> Column:
    """Select each group's first page with an aggregate, so tasks deduplicate before the shuffle."""
    sort_keys = F.isnull("page_id").alias("no_id"), "page_id", "target_uri", tiebreaker
    return F.min(F.struct(*sort_keys)).alias("first")


def _page_metadata_columns() -> list[Column]:
    payload_metadata = F.length("payload").alias("size"), F.sha1("payload").alias(
        "sha1"
    )
    return [F.col("page_id"), F.col("target_uri"), *payload_metadata]


def _build_response_records(pages: DataFrame, unique_key: Column) -> DataFrame:
    return pages.select(
        F.lit("response").alias("record_type"),
        _record_id(F.col("page_id"), unique_key).alias("record_id"),
        *_page_metadata_columns(),
        "payload",
    )


def _build_revisit_records(hashed_pages: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("number")
    page_metadata = materialize(
        hashed_pages.select("content", row_id, *_page_metadata_columns())
    )
    with_first_page = with_group_aggregates(
        page_metadata, ["content"], _first_page_agg("number")
    )
    unique_key = F.concat("sha1", F.col("number").cast("string"))
    return with_first_page.where("number <> first.number").select(
        F.lit("revisit").alias("record_type"),
        _record_id(F.col("page_id"), unique_key).alias("record_id"),
        "page_id",
        "target_uri",
        "size",
        "sha1",
        F.lit(_REVISIT_PROFILE).alias("profile"),
        _record_id(F.col("first.page_id"), F.col("content")).alias("refers_to"),
        F.col("first.target_uri").alias("refers_to_target_uri"),
    )


def _record_id(page_id: Column, unique_key: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a join."""
    digest = F.sha1(F.concat_ws(":", page_id, F.hex(unique_key)))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")
