from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terralap.llm import token_files
from terralap.llm.vocabulary import find_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

FILE = find_tokenizer_file("byte_bpe_50k.json")


def test_round_trip_preserves_tokens_and_order(spark, tmp_path):
    rows = [
        *((seed, generate_text(seed, 60)) for seed in range(80)),
        *EDGE_CASE_ROWS,
        (500, generate_text(0, 120_000)),
    ]
    token_files.write_token_files(
        corpus(spark, rows), str(tmp_path), FILE, 2, file_tokens=1000
    )
    result_rows = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, (*tokenizer.encode(text or "").ids, 2)) for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in result_rows] == [*non_null_ids, None, None]
    assert [row.start for row in result_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in result_rows])[:-1],
    ]

    token_counts = Counter(token for _, ids in expected for token in ids)
    ids_by_rank = [
        row.id
        for row in spark.read.parquet(f"{tmp_path}/ranks").orderBy("rank").collect()
    ]
    assert ids_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    file_contents = [
        path.read_bytes() for path in sorted((tmp_path / "tokens").iterdir())
    ]
    assert (
        len(file_contents) > 4
        and sum(map(len, file_contents)) < 1.4 * token_counts.total()
    )
    start_offsets = [
        token_files.parse_file(content, np.array(ids_by_rank))["start"][0].as_py()
        for content in file_contents
    ]
    assert start_offsets == sorted(start_offsets)
    with pytest.raises(ValueError, match="complete"):
        token_files.parse_file(file_contents[0][:-3], np.array(ids_by_rank))


def test_read_fails_on_missing_empty_corrupt_or_unlisted_file(spark, tmp_path):
    rows = [(seed, generate_text(seed, 20 + seed % 7 * 90)) for seed in range(200)]
    output_dir = tmp_path / "ids"
    token_files.write_token_files(
        corpus(spark, rows), str(output_dir), FILE, 2, file_tokens=3000
    )
    files = sorted((output_dir / "tokens").iterdir())
    start_offsets = [
        int.from_bytes(file.read_bytes()[8:16], "little") for file in files
    ]
    assert start_offsets == [int(file.stem) for file in files]

    # Simulate failures by corrupting, emptying and then deleting the second file.
    original_bytes = files[1].read_bytes()
    for content, error in [
        (original_bytes[:-1] + b"\xff", "checksum"),
        (b"", "EOF"),
        (None, "NotFound"),
    ]:
        files[1].unlink() if content is None else files[1].write_bytes(content)
        with pytest.raises(Exception, match=error):
            token_files.read_token_files(spark, str(output_dir)).count()
    manifest_df = spark.read.parquet(
        str((output_dir / "manifest").rename(tmp_path / "listed"))
    )
    manifest_df.where(f"start < {start_offsets[-1]}").write.parquet(
        f"{output_dir}/manifest"
    )
    with pytest.raises(ValueError, match="gap"):
        token_files.read_token_files(spark, str(output_dir))


def test_write_parallelism_scales_with_input_size_regardless_of_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_TEXT_BYTES_PER_WRITER", 20)
    docs_df = corpus(spark, [(n, "two words") for n in range(24)])
    token_files.write_token_files(docs_df, str(tmp_path), FILE, 2)
    assert len(list((tmp_path / "tokens").iterdir())) == 12


def test_empty_input_round_trips(spark, tmp_path):
    token_files.write_token_files(corpus(spark, []), str(tmp_path), FILE, 2)
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


def test_encode_numbers_produces_expected_bytes():
    control, data = token_files.encode_numbers(
        np.array([1, 0x0302, 0x060504, 0x0A090807])
    )
    assert (control, data) == (bytes([0b11100100]), bytes(range(1, 11)))


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_number_encoding_round_trips(numbers):
    control, data = token_files.encode_numbers(np.array(numbers, np.uint32))
    assert token_files.decode_numbers(control, data, len(numbers)).tolist() == numbers
