"""Tests that fill-in-the-middle matches a string-slicing reference and is always reversible."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from terralap.llm.infilling import Infilling
from terralap.llm.piece_table import PieceTable
from terralap.llm.queries import infilled_documents, read_table
from terralap.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text

SPLIT_COLUMNS = "doc_id", "n", "form", "prefix_chars", "middle_chars"
UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id, text, config):
    text, (p, m, s) = text or "", config.sentinels
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or h3 % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if h4 % 100 < config.spm_percent else "psm"
    context = s + suffix + p + prefix if form == "spm" else p + prefix + s + suffix
    return doc_id, len(units), form, len(prefix), len(middle), context + m + middle


def make_edge_case_rows():
    rng = random.Random(1)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "<",
        ">",
        "<P",
        "M>",
        "S",
        "é",
        "🙂",
        " ",
        "word ",
        "\x00",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(600)
    ]
    long_text = "\n".join(generate_text(line, 400) for line in range(50)) * 50
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (1000, long_text),
        (1001, "has\na <M> in it\n"),
        (1002, "\n\n\n"),
    ]


@pytest.mark.parametrize(
    "how",
    [Infilling(), Infilling(11, 60, 20, "character", ("[é1]", "[middle]", "[3]"))],
    ids=["lines", "characters"],
)
def test_transform_matches_reference_and_round_trips(spark, how):
    rows = make_edge_case_rows()
    expected = [reference_infill(*row, how) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    transformed = how.transform(corpus(spark, rows))
    assert row_multiset(transformed) == Counter(
        (*row, sha256(row[-1])) for row in expected
    )
    restored = how.restore(transformed.select("doc_id", "form", "output"))
    assert row_multiset(restored) == Counter(
        (doc_id, text or "", sha256(text or "")) for doc_id, text in rows
    )


def test_restore_leaves_malformed_outputs_unchanged(spark):
    rows = [
        (1, "psm", "<S>a<P>b<M>c"),
        (2, "spm", "x"),
        (3, None, "<P>"),
        (4, "psm", None),
    ]
    outputs = create_local_dataframe(
        spark, rows, "doc_id int, form string, output string"
    )
    restored = Infilling().restore(outputs)
    assert row_multiset(restored, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, _, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert Infilling().round_trip(corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    "sentinels", [("<a>", "<a>", "<b>"), ("ab", "bc", "x"), ("aa", "b", "c")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        Infilling(sentinels=sentinels)


def test_piece_table_edits_reuse_original_buffers():
    original = PieceTable.of(pa.array(["skipped", "abcd", "xy"])[1:], b"#")
    permutations = np.array([[1, 2, 0], [2, 0, 1]])
    split_table = original.cut(0, np.array([1, 2])).with_sentinels(
        np.array([0]), np.ones((2, 1), int)
    )
    permuted = split_table.permuted(permutations)
    assert permuted.buffers is original.buffers
    assert permuted.texts().to_pylist() == ["bcd#a", "#xy"]
    assert permuted.digests().to_pylist() == [sha256("bcd#a"), sha256("#xy")]
    assert permuted.unpermuted(permutations).first(2).texts().to_pylist() == [
        "abcd",
        "xy",
    ]


def test_infilled_documents_query_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = Counter()
    for doc_id, text in read_table(spark, data_dir, "documents")[
        "doc_id", "text"
    ].collect():
        *split_fields, output = reference_infill(doc_id, text, Infilling())
        expected[(*split_fields, sha256(output), sha256(text or ""))] += 1
    result = infilled_documents(spark, data_dir)
    assert result.columns == [*SPLIT_COLUMNS, "output_sha256", "restored_sha256"]
    assert row_multiset(result) == expected
