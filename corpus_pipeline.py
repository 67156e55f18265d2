"""Turns a table of raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input columns, including extra columns with any name.
All stages process texts of any length without truncation, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.llm.frames import materialize
from terralap.llm.jaccard import drop_near_duplicates
from terralap.llm.packing import pack_documents
from terralap.llm.queries import read_table, read_training_labels
from terralap.llm.repeats import remove_repeats, remove_spans
from terralap.llm.secret_scan import mask_secrets, trim_spans_around_secrets
from terralap.llm.toxicity import fit_toxicity
from terralap.llm.vocabulary import find_tokenizer_file
from terralap.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar fitted to the training labels.

    Scores depend only on the text, so duplicate rows get the same result and null ids are safe.
    Null and empty texts are kept. A score equal to the threshold counts as toxic.
    """
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).without_toxic(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    Each group keeps the document with the lowest id, with nulls last and ties broken by text hash.
    Duplicate rows collapse to one. Texts with no words, including null texts, are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte passages, and drop documents left empty as a result.

    Spans are trimmed to avoid splitting a secret, so the next stage can still detect it. Every
    occurrence is removed regardless of id, including all copies of a duplicate row. Null and short
    texts are kept.
    """
    return _refresh_n_chars(
        remove_spans(trim_spans_around_secrets(remove_repeats(docs)))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text.

    All rows are kept, including duplicates and rows with null ids. Null and empty texts are
    unchanged, and overlapping secrets are replaced by a single mask.
    """
    return _refresh_n_chars(mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks with positions in 2,048-token sequences.

    A null or empty text encodes to just the end token. Duplicate rows are packed independently,
    null ids are preserved, and other columns are dropped.
    """
    return pack_documents(docs, find_tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if it is an integer column. Rows with null text keep their value."""
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.data_dir).write.parquet(options.output)
