"""Tests for the chained corpus pipeline stages. The toxic text and secrets are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from terralap.llm.frames import materialize
from terralap.llm.vocabulary import find_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    labels = spark.createDataFrame(
        [(2, 1), (3, 0), (4, None)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, folder
):
    shared_passage = generate_text("shared", 60)
    toxic_row = (2, f"{generate_text(2, 40)}. You worthless idiot.")
    near_duplicate_row = (4, f"{generate_text(3, 20_000)} more")
    shared_passage_rows = (5, f"{generate_text(5, 90)}<{shared_passage}"), (
        6,
        f"{shared_passage}>{generate_text(6, 90)}",
    )
    secret_row = 7, "the password = hunter2hunter2 is here"
    rows = [
        (1, generate_text(1, 300)),
        toxic_row,
        (3, generate_text(3, 20_000)),
        near_duplicate_row,
        *shared_passage_rows,
        secret_row,
    ]
    stage_changes = [
        ([toxic_row], []),
        ([near_duplicate_row, EDGE_CASE_ROWS[7]], []),
        (
            shared_passage_rows,
            [(5, f"{generate_text(5, 90)}<"), (6, f">{generate_text(6, 90)}")],
        ),
        ([secret_row], [(7, "the password = [SECRET] is here")]),
    ]
    expected = Counter([*rows, *EDGE_CASE_ROWS])
    docs = raw_docs = corpus(spark, expected.elements()).selectExpr(
        "*", "bigint(len(text)) n_chars"
    )
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, stage_changes):
        docs = materialize(stage(spark, docs, folder))
        expected = expected - Counter(removed) + Counter(added)
        assert (
            docs.dtypes == raw_docs.dtypes
            and row_multiset(docs, "doc_id", "text") == expected
        )
        assert docs.where("n_chars <> length(text) OR score <> 'extra'").isEmpty()
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert row_multiset(chunks.where("start = 0"), "doc_id") == row_multiset(
        docs, "doc_id"
    )


def test_empty_input_returns_no_sequences(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_passage_deduplication_preserves_context_for_secret_redaction(spark, folder):
    template = f"{generate_text('template', 60)} password = "
    footer = f"0123abcd {generate_text('footer', 60)}"
    rows = [
        (1, f"{generate_text(1, 90)}<{template}hunter2hunter2 one"),
        (2, f"{generate_text(2, 90)}>{template}correct-horse-battery two"),
        (3, f"{generate_text(3, 90)} 11111111{footer}"),
        (4, f"{generate_text(4, 90)} 22222222{footer}"),
        (5, None),
    ]
    docs = corpus(spark, rows).selectExpr("*", "'no number' AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    chunks = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    suffixes = [
        "<password = [SECRET] one",
        ">password = [SECRET] two",
        " [SECRET]",
        " [SECRET]",
    ]
    expected_texts = [
        *(
            generate_text(doc_id, 90) + suffix
            for doc_id, suffix in enumerate(suffixes, 1)
        ),
        "",
    ]
    encode = Tokenizer.from_file(find_tokenizer_file("word_bpe_49k.json")).encode
    expected_ids = [
        token_id
        for text in expected_texts
        for token_id in [*encode(text, add_special_tokens=False).ids, 1]
    ]
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        == expected_ids
    )
