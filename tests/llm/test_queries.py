"""End-to-end query tests against reference libraries, brute-force results and held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from terralap.llm import bpe, queries
from terralap.llm.vocabulary import find_tokenizer_file
from tests.llm import test_bpe, test_jaccard, test_repeats
from tests.llm.corpora import row_multiset, connected_components
from tests.llm.test_sharding import assert_balanced_shards
from tests.llm.test_vectors import recall_of
from tests.support.compare import schema_string, collect_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    return sorted(
        collect_rows(
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.fixture(scope="module")
def embeddings(folder):
    return pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id").to_pydict()


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_token_ids(docs, tokenizer_file, eos_id):
    tokenizer = Tokenizer.from_file(find_tokenizer_file(tokenizer_file))
    encodings = tokenizer.encode_batch_fast(
        [text for _, text in docs], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, eos_id]
        for (doc_id, _), encoding in zip(docs, encodings)
    }


def test_bpe_round_trip(spark, folder, docs):
    result = queries.bpe_round_trip(spark, folder)
    encode = test_bpe.reference_encoder(bpe.read_ranks(test_bpe.FILE))
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert row_multiset(result) == Counter(
        (doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text))
        for doc_id, text in docs
        for ids in [encode(text)]
    )


def test_similar_documents(spark, folder, docs):
    assert row_multiset(
        queries.similar_documents(spark, folder)
    ) == test_jaccard.brute_force(docs)


def test_toxicity_scores(spark, data_root):
    result = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    assert (
        schema_string(result)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    labelled = result.join(
        queries.read_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id"
    )
    rows = labelled.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 30 * confusion_matrix[0, 1]
    )


def test_repeated_passages(spark, folder, docs):
    result = queries.repeated_passages(spark, folder)
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert row_multiset(result) == Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha(retained_bytes),
        )
        for (_, text), (doc_id, retained_bytes, spans) in zip(
            docs, test_repeats.brute_force(docs, 200)
        )
    )


def test_document_shards(spark, folder, docs):
    result = queries.document_shards(spark, folder)
    assert schema_string(result).endswith(
        "law string, shard int, slot bigint, grown_shard int"
    )
    assert_balanced_shards(result.drop("law", "grown_shard").collect(), docs, 8)


def test_packed_sequences(spark, folder, docs):
    chunks = sorted(queries.packed_sequences(spark, folder).collect())
    ids_by_doc = reference_token_ids(docs, "word_bpe_49k.json", 1)
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(ids_by_doc[doc_id]),
        ) and offset + length <= 2048
        assert checksum == crc(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert len({chunk.sequence_id for chunk in chunks}) == -(
        -packed_counts.total() // 2048
    )


def test_nearest_vectors(spark, data_root):
    result = queries.nearest_vectors(spark, f"{data_root}/sf0.1")
    assert (
        schema_string(result)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    neighbors = result.collect()
    assert {row.query_id for row in neighbors} == set(range(0, len(table), 20))
    assert recall_of(neighbors, np.array(table["embedding"].to_pylist()), 20) >= 0.9


def test_vector_near_copies(spark, folder, embeddings):
    result = queries.vector_near_copies(spark, folder)
    assert (
        schema_string(result)
        == "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    vectors = np.array(embeddings["embedding"])
    labels = np.array(embeddings["label"])
    adjacency = (vectors @ vectors.T >= 0.98) & (labels == labels[:, None])
    expected = connected_components(embeddings["vec_id"], adjacency.item)
    assert row_multiset(result, "vec_id", "component_id", "n_links") == expected


def test_token_file_index(spark, folder, docs):
    result = queries.token_file_index(spark, folder)
    ids_by_doc = reference_token_ids(docs, "byte_bpe_50k.json", 2)
    assert (
        schema_string(result)
        == "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    start_offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(result.collect()) == [
        (doc_id, start, len(ids), crc(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), start_offsets)
    ]
