"""A compact binary format for the token ids of a corpus.

Token ids are replaced by their frequency rank, so that the most common ones take one byte. Ranks
are encoded as in Stream VByte (Lemire, Kurz and Rupp, 2018): each takes 1 to 4 bytes, and the
lengths are stored separately, four per control byte. An output folder contains:

- ``ranks/``: a Parquet table of each ``rank`` with its ``id`` and ``count``;
- ``manifest/``: a Parquet table of each ``file`` with its ``start``, ``n_documents``, ``n_tokens``,
  ``n_bytes`` and ``crc32``. It is written last, so a folder without it is incomplete;
- ``tokens/``: self-contained files of consecutive documents, named by starting token offset so that
  file names sort in document order. All values are little-endian:

  ========== ======================================================================================
  header     ``TLAPIDS2``, then int64: start offset, document count, token count, data size in bytes
  documents  per document: int64 ``doc_id``, int64 token count, and a byte that is 1 for a null id
  control    two bits per token, least significant first: its byte length minus one
  data       the variable-length encoded ranks
  ========== ======================================================================================
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.llm.arrays import lengths_to_offsets, pack, split_text_batches
from terralap.llm.frames import materialize, task_count, texts
from terralap.llm.vocabulary import TEXT_BATCH_BYTES, DocumentEncoder
from terralap.sources.folders import draft_folder, move_files, read_range, write_file

_MAGIC = b"TLAPIDS2"
_HEADER_FORMAT = "<8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])
_CHUNK_SIZE = 1 << 18
_FILES_SCHEMA = (
    "draft string, start bigint, n_documents bigint, n_tokens bigint, content binary"
)
_BYTES_PER_READER = 8 << 20
_TEXT_BYTES_PER_WRITER = 128 << 20

# For each control byte: the byte lengths of its four values, and which of the 16 bytes are stored.
_LENGTHS_BY_CONTROL = 1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)
_MASKS_BY_CONTROL = (np.arange(4) < _LENGTHS_BY_CONTROL[:, :, None]).reshape(256, 16)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write the ids to a new folder.

    Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by a hash of the
    text. A null or empty text yields only the end id. A new file is started once the current one
    reaches ``file_tokens`` tokens, and documents never span files. The folder may be on any file
    system Spark supports. Files are staged and then moved into place, so a retried task leaves no
    duplicate output.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder.load(spark, tokenizer_file, end_id)
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("tie")
    keyed_docs = texts(docs).withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    (text_bytes,) = docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()
    n_partitions = task_count(spark, text_bytes, _TEXT_BYTES_PER_WRITER)
    sorted_docs = keyed_docs.repartitionByRange(
        n_partitions, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    blocks = materialize(
        sorted_docs.mapInArrow(
            lambda batches: _encode_blocks(batches, encoder, file_tokens),
            """part int, offset bigint, n_tokens bigint, documents binary, ids binary,
            counts array<struct<id bigint, count bigint>>""",
        )
    )

    # Small enough to collect: one row per vocabulary id, and one per partition.
    token_counts = (
        blocks.select(F.inline("counts"))
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )
    ranks = token_counts.toArrow().sort_by(
        [("count", "descending"), ("id", "ascending")]
    )
    totals = sorted(blocks.groupBy("part").sum("n_tokens").collect())
    partition_offsets = dict(
        zip(
            [part for part, _ in totals],
            lengths_to_offsets([total for _, total in totals]),
        )
    )
    id_to_rank = np.zeros(encoder.id_count, "<u4")
    dtype = encoder.dtype
    id_to_rank[ranks["id"].to_numpy()] = np.arange(len(ranks))

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (block,) = batch[row : row + 1].to_pylist()
                control, data = encode_numbers(
                    id_to_rank[np.frombuffer(block["ids"], dtype)]
                )
                documents = block["documents"]
                start = partition_offsets[block["part"]] + block["offset"]
                n_documents = len(documents) // _DOCUMENT_DTYPE.itemsize
                header = struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    start,
                    n_documents,
                    block["n_tokens"],
                    len(data),
                )
                content = b"".join([header, documents, control, data])
                values = (
                    uuid.uuid4().hex,
                    start,
                    n_documents,
                    block["n_tokens"],
                    content,
                )
                yield pa.record_batch(
                    [[value] for value in values], _FILES_SCHEMA.split()[::2]
                )

    ranks = ranks.append_column("rank", pa.array(np.arange(len(ranks))))
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
    _commit_files(
        blocks.drop("counts").mapInArrow(serialize_blocks, _FILES_SCHEMA), folder
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one row per document. A missing, corrupt or unlisted file fails the read.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, and the
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["id"].to_numpy().astype("<u4")

    def parse_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield parse_file(content.as_py(), rank_to_id)

    manifest = spark.read.parquet(f"{folder}/manifest")
    _validate_contiguous(manifest, int(ranks["count"].to_numpy().sum()))
    (total_bytes,) = manifest.selectExpr("coalesce(sum(n_bytes), 0)").first()
    content = read_range(
        spark, _join_path(folder, "file"), F.lit(0).cast("long"), F.col("n_bytes")
    )
    files = manifest.repartition(1 + total_bytes // _BYTES_PER_READER).withColumn(
        "content", content
    )
    checksum_error = F.raise_error(F.concat(F.lit("Wrong checksum in "), "file"))
    verified = F.when(F.crc32("content") == F.col("crc32"), F.col("content")).otherwise(
        checksum_error
    )
    return files.select(verified.alias("content")).mapInArrow(
        parse_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def parse_file(content: bytes, rank_to_id: np.ndarray) -> pa.RecordBatch:
    """Decode one file using a rank-to-id lookup. Training jobs can call this without Spark."""
    magic, start, n_documents, n_tokens, data_bytes = struct.unpack_from(
        _HEADER_FORMAT, content
    )
    control_offset = _HEADER_BYTES + n_documents * _DOCUMENT_DTYPE.itemsize
    data_offset = control_offset + -(-n_tokens // 4)
    if magic != _MAGIC or len(content) != data_offset + data_bytes:
        raise ValueError("Not a complete token file")
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
    ranks = decode_numbers(
        content[control_offset:data_offset], content[data_offset:], n_tokens
    )
    doc_offsets = lengths_to_offsets(documents["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            ),
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": pack(rank_to_id[ranks], doc_offsets),
        }
    )


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode uint32 values as control and data bytes, zero-padding the last group of four."""
    control, data = [], []
    for start in range(0, len(numbers), _CHUNK_SIZE):
        chunk = numbers[start : start + _CHUNK_SIZE].astype("<u4")
        groups = np.pad(chunk, (0, -len(chunk) % 4)).reshape(-1, 4)
        extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
        codes = (
            extra_bytes[:, 0]
            | extra_bytes[:, 1] << 2
            | extra_bytes[:, 2] << 4
            | extra_bytes[:, 3] << 6
        )
        control.append(codes.tobytes())
        data.append(
            groups.view(np.uint8)
            .compress(_MASKS_BY_CONTROL.take(codes, 0).ravel())
            .tobytes()
        )
    return b"".join(control), b"".join(data)


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Invert ``encode_numbers``, scattering data bytes by the lookup mask of each control byte."""
    codes = np.frombuffer(control, np.uint8)
    stream = np.frombuffer(data, np.uint8)
    decoded = np.zeros(16 * len(codes), np.uint8)
    for start in range(0, len(codes), _CHUNK_SIZE // 4):
        positions = np.flatnonzero(
            _MASKS_BY_CONTROL.take(codes[start : start + _CHUNK_SIZE // 4], 0)
        )
        decoded[16 * start :][positions], stream = (
            stream[: len(positions)],
            stream[len(positions) :],
        )
    return decoded.view("<u4")[:count]


def _commit_files(files: DataFrame, folder: str) -> None:
    spark = files.sparkSession
    with draft_folder(spark, beside=f"{folder}/tokens") as staging_dir:
        manifest_columns = {
            "file": F.format_string("tokens/%020d.bin", "start"),
            "n_bytes": write_file(
                spark, _join_path(staging_dir, "draft"), F.col("content")
            ).cast("long"),
            "crc32": F.crc32("content"),
        }
        manifest = materialize(files.withColumns(manifest_columns).drop("content"))
        move_files(
            manifest, _join_path(staging_dir, "draft"), _join_path(folder, "file")
        )
    manifest.drop("draft").write.parquet(f"{folder}/manifest")


def _validate_contiguous(manifest: DataFrame, n_tokens: int) -> None:
    """Check that the files cover token offsets 0 to ``n_tokens`` without gaps or overlaps."""
    sentinels = manifest.sparkSession.range(1).selectExpr(
        f"stack(2, 0L, -1, {n_tokens}L, 1)"
    )
    boundaries = manifest.selectExpr(
        "stack(2, start, 1, start + n_tokens, -1) AS (at, opened)"
    )
    net_counts = (
        boundaries.union(sentinels).groupBy("at").agg(F.sum("opened").alias("opened"))
    )
    if mismatch := net_counts.where("opened <> 0").first():
        raise ValueError(f"The manifest has a gap or an overlap at id {mismatch['at']}")


def _join_path(folder: str, name: str) -> Column:
    return F.concat(F.lit(f"{folder}/"), name)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents and group them into one row per output file."""
    documents, ids, offset = [], [], 0
    for batch in split_text_batches(batches, min(TEXT_BATCH_BYTES, 4 * file_tokens)):
        encoded, doc_offsets = encoder.encode(batch["text"])
        fields = (
            batch["doc_id"].fill_null(0),
            np.diff(doc_offsets),
            batch["doc_id"].is_null(),
        )
        documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE).tobytes())
        ids.append(encoded)
        if (buffered_tokens := sum(map(len, ids))) >= file_tokens:
            yield _build_block(offset, documents, ids)
            documents = []
            ids = []
            offset = offset + buffered_tokens
    if ids:
        yield _build_block(offset, documents, ids)


def _build_block(
    offset: int, documents: list[bytes], parts: list[np.ndarray]
) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    counts = sum(np.bincount(part, minlength=int(ids.max()) + 1) for part in parts)
    distinct_ids = np.flatnonzero(counts)
    id_counts = pa.StructArray.from_arrays(
        [distinct_ids, counts[distinct_ids]], ["id", "count"]
    )
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [len(ids)],
            "documents": [b"".join(documents)],
            "ids": pack(ids, [0, len(ids)]),
            "counts": pa.ListArray.from_arrays([0, len(distinct_ids)], id_counts),
        }
    )
