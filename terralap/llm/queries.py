"""Queries that run each operator on a full table and reduce large output columns to digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.llm import bpe, web_archives
from terralap.llm.clustering import as_long, cluster_vectors
from terralap.llm.infilling import Infilling
from terralap.llm.jaccard import cluster_near_duplicates
from terralap.llm.multi_index import find_nearest_neighbours
from terralap.llm.packing import pack_documents
from terralap.llm.repeats import remove_repeats
from terralap.llm.secret_scan import PATTERN_KINDS, find_secrets
from terralap.llm.sharding import shard_documents
from terralap.llm.token_files import read_token_files, write_token_files
from terralap.llm.toxicity import THRESHOLD, fit_toxicity
from terralap.llm.vector_dedup import find_near_duplicate_components
from terralap.llm.vocabulary import find_tokenizer_file
from terralap.session import new_temp_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that are not held out."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    ranks_file = find_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents sharing 80% of their five-word shingles; return their clusters and edges."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by pattern, and list all of them as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte passages; return removal statistics for each document."""
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return remove_repeats(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    ).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into eight shards balanced by bytes, colocating identical texts."""
    return shard_documents(
        read_table(spark, data_dir, "documents"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences; return each piece's position and checksum."""
    tokenizer_file = find_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file, end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every vector whose id is divisible by 20."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0
    )


def vector_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each label's vectors at cosine similarity >= 0.98, keeping one per component."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Round-trip the documents through token files; return each one's position and checksum."""
    tokenizer_file = find_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    output_dir = output_dir or new_temp_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, end_id=2
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and invert line-level fill-in-the-middle; return the split points and both digests."""
    infilling = Infilling(seed=7, percent=100, spm_percent=50, unit="line")
    return infilling.round_trip(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the vectors to eight clusters; return each one's distance and cluster statistics."""
    result = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), 64, clusters=8, steps=10
    )

    def lookup_by_cluster(values: list, element_type: str) -> Column:
        return F.lit(values).cast(f"array<{element_type}>")[F.col("cluster")]

    inertias = [cluster.inertia for cluster in result.clusters]
    serialized = [
        ",".join(map(str, cluster.centroid)).encode() for cluster in result.clusters
    ]
    digests = [hashlib.sha256(centroid).hexdigest() for centroid in serialized]
    return result.members.select(
        "*",
        lookup_by_cluster(list(map(as_long, inertias)), "long").alias(
            "cluster_inertia"
        ),
        F.lit(as_long(sum(inertias))).cast("long").alias("inertia"),
        lookup_by_cluster(digests, "string").alias("centroid_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the pages through web archives; return each one's record metadata and digest."""
    output_dir = output_dir or new_temp_path(spark, "web-archives")
    web_archives.archive_pages(
        read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    pages_df = web_archives.read_pages(
        spark,
        output_dir,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=web_archives.base32_sha1("payload"),
    )
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
