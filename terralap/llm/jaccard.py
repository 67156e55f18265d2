"""Near-duplicate detection with a self-join on the Jaccard similarity of word n-grams.

Rows with identical n-gram sets are counted and collapsed into one node. An LSH ``forest`` generates
candidate pairs, and ``linking`` verifies them against the full texts, which are shuffled once for this.
When only cluster membership is needed, ``kinship`` skips comparisons within known clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.llm import arrays
from terralap.llm.forest import LSHForest, find_candidates, find_shared_subtrees
from terralap.llm.frames import DOCUMENT_KEY, document_key, materialize, sanitize_text
from terralap.llm.kinship import find_connected_components
from terralap.llm.linking import BLOCK_ROWS, cluster_linked_nodes
from terralap.operators.groups import salted_join

_BATCH_BYTES = 4 << 20
_SIGNATURE_SCHEMA = """doc bigint, tag bigint, doc_id bigint, size bigint, fingerprint binary, digits binary,
    second_bytes binary"""


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    forest: LSHForest | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows whose ``words``-gram sets have a Jaccard similarity of at least ``forest.threshold``.

    Returns, per row, ``doc_id``, ``class_id`` (the minimum id in its connected component, null if all
    are null) and ``n_links`` (the number of directly linked rows, including exact duplicates). The
    threshold defaults to 0.8. No link falls below it; n-grams are compared by 64-bit hash.

    Tokenization splits on whitespace and ignores case. A text with fewer than ``words`` words is a
    single n-gram. Null and blank texts match nothing. Very long texts are compared in full.
    Duplicate rows are linked to each other.
    """
    forest = forest or LSHForest()
    signatures, nodes, fetch_payloads = _build_signature_tables(docs, words, forest)
    candidates = find_candidates(nodes, forest, find_shared_subtrees(nodes, forest))
    comparator_factory = partial(
        _make_comparator, words=words, threshold=forest.threshold
    )
    clusters = cluster_linked_nodes(
        nodes, candidates, fetch_payloads, comparator_factory, block_rows
    )
    non_blank_docs = signatures.where("fingerprint IS NOT NULL")[
        "doc_id", "fingerprint"
    ]
    clustered_docs = salted_join(
        non_blank_docs, clusters["fingerprint", "class_id", "n_links"], ["fingerprint"]
    )
    blank_docs = signatures.where("fingerprint IS NULL").selectExpr(
        "doc_id", "doc_id", "0L"
    )
    return clustered_docs.select("doc_id", "class_id", "n_links").union(blank_docs)


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    forest: LSHForest | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster as defined by ``cluster_near_duplicates``.

    The row with the minimum id is kept, with ties broken by minimum hash. Null and blank texts are kept.
    """
    forest = forest or LSHForest()
    signatures, nodes, fetch_payloads = _build_signature_tables(docs, words, forest)
    comparator_factory = partial(
        _make_comparator, words=words, threshold=forest.threshold
    )
    clusters = find_connected_components(
        nodes, forest, fetch_payloads, comparator_factory, block_rows
    )
    representatives = clusters.groupBy("component").agg(F.min("first").alias("first"))
    blank_keys = (
        signatures.where("fingerprint IS NULL").select(*DOCUMENT_KEY).distinct()
    )
    duplicate_flags = signatures.groupBy(*DOCUMENT_KEY).agg(
        (F.count("fingerprint") > 1).alias("repeated")
    )
    keys_to_keep = materialize(
        representatives.select("first.*")
        .union(blank_keys)
        .join(duplicate_flags, DOCUMENT_KEY)
    )
    keyed_docs = docs.select(*document_key(), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        keys_to_keep.where("NOT repeated"), DOCUMENT_KEY, "left_semi"
    )
    if not keys_to_keep.where("repeated").isEmpty():
        duplicates = keyed_docs.join(
            keys_to_keep.where("repeated"), DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicates.groupBy(*DOCUMENT_KEY).agg(F.expr("min_by(row, string(row))"))
        )
    return deduplicated.select("row.*")


def _build_signature_tables(
    docs: DataFrame, words: int, forest: LSHForest
) -> tuple[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return per-row signatures, one node per distinct n-gram set, and a function to fetch node texts."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    keyed_docs = docs.select(*document_key(), doc_id, sanitize_text().alias("text"))
    signatures = materialize(
        keyed_docs.mapInArrow(
            partial(_compute_signatures, words=words, forest=forest), _SIGNATURE_SCHEMA
        )
    )
    by_fingerprint = signatures.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            *(F.max(name).alias(name) for name in ("size", "digits", "second_bytes")),
        ).withColumn("node", F.monotonically_increasing_id())
    )

    def fetch_payloads(requested_nodes: DataFrame) -> DataFrame:
        matched_docs = keyed_docs.join(
            requested_nodes.select("node", "first.*"), DOCUMENT_KEY
        )
        return matched_docs.dropDuplicates(DOCUMENT_KEY).selectExpr(
            "node", "text AS payload"
        )

    return signatures, nodes, fetch_payloads


def _hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    tokens = pc.utf8_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    hashes = arrays.hash_strings(pc.utf8_lower(encoded.dictionary))[
        encoded.indices.to_numpy()[is_word]
    ]
    offsets = arrays.lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    # Zero-pad each text so that short texts still produce one n-gram.
    padded = np.insert(hashes, np.repeat(offsets[1:], words), 0)
    shingles = padded[:-words].copy()
    for shift in range(1, words):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded[shift : shift - words]
    starts = offsets[:-1] + words * np.arange(len(texts))
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - words + 1, lengths > 0)
    shingles = np.concatenate(
        [np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)]
    )
    unique_indices = arrays.run_offsets(shingles, arrays.parent_indices(counts))[:-1]
    return shingles[unique_indices], np.searchsorted(
        unique_indices, arrays.lengths_to_offsets(counts)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], words)
        is_blank = np.diff(offsets) == 0
        offsets = np.append(offsets[:-1][~is_blank], len(shingles))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        signature_columns = pa.array(digests, pa.binary()), *map(
            arrays.pack_rows, forest.sign(shingles, offsets)
        )
        signature_indices = pa.array(np.cumsum(~is_blank) - 1, mask=is_blank)
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            [
                *batch.columns[:3],
                sizes,
                *(column.take(signature_indices) for column in signature_columns),
            ],
            [*DOCUMENT_KEY, "doc_id", "size", "fingerprint", "digits", "second_bytes"],
        )


def _make_comparator(
    texts: pa.Array, words: int, threshold: float
) -> Callable[[slice, slice], np.ndarray]:
    """Build a Jaccard comparator that multiplies incidence matrices of the n-grams found in multiple texts."""
    shingles, offsets = _hash_shingles(texts, words)
    set_sizes = np.diff(offsets)

    def are_linked(left: slice, right: slice) -> np.ndarray:
        tile_shingles = shingles[offsets[left.start] : offsets[right.stop]]
        order = np.argsort(tile_shingles)
        n_rows = right.stop - left.start
        counts = np.diff(arrays.run_offsets(tile_shingles[order]))
        shared_indices = order[np.repeat(counts > 1, counts)]
        row_indices = arrays.parent_indices(set_sizes[left.start : right.stop])[
            shared_indices
        ]
        counts = counts[counts > 1]
        size_sums = np.add.outer(set_sizes[left], set_sizes[right])
        starts = arrays.lengths_to_offsets(counts)
        intersection_sizes = np.zeros(size_sums.shape)
        for chunk in arrays.slice_by_size(np.full(len(counts), n_rows), 1 << 21):
            incidence = np.zeros((n_rows, chunk.stop - chunk.start), np.float32)
            incidence[
                row_indices[starts[chunk.start] : starts[chunk.stop]],
                arrays.parent_indices(counts[chunk]),
            ] = 1
            intersection_sizes += (
                incidence[: left.stop - left.start]
                @ incidence[right.start - left.start :].T
            )
        return intersection_sizes / (size_sums - intersection_sizes) >= threshold

    return are_linked
