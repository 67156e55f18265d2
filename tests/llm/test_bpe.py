import codecs
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from terralap.llm import bpe
from terralap.llm.vocabulary import find_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

FILE = find_tokenizer_file("byte_bpe_50k.tiktoken")
EDGE_CASE_TEXT = st.text(" \n\t\x1c\x85\u00a0\u3000'stlaé\u05581.,🙂東", max_size=30)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def ranks(request):
    return bpe.read_ranks(find_tokenizer_file(f"{request.param}.tiktoken"))


def reference_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 30_000)),
        (2, "a" * 20_001),
        (3, "🙂" * 3000),
    ]
    encode = reference_encoder(bpe.read_ranks(FILE))
    result = bpe.decode(
        bpe.encode(corpus(spark, rows), FILE), FILE, chunk_ids=7
    ).collect()
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in result) == Counter(
        (doc_id, tuple(encode(text or "")), text or "") for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(corpus(spark, []), FILE), FILE).count() == 0


def test_decode_handles_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, 99_999, -1])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert [row.text for row in bpe.decode(encoded, FILE).collect()] == [
        "",
        "a" + "\ufffd" * 3,
    ]


def test_encoding_matches_tiktoken_for_arbitrary_text(ranks):
    memo = bpe._make_transducer_memo(ranks, bpe._compile_split_pattern())
    encode = reference_encoder(ranks)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        st.lists(
            EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x52F)),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        ids, offsets = memo.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(encode, texts))

    check()


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Each byte merges with a preceding letter, digit or punctuation mark unless a split separates them.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *pairs])
    }
    encode = reference_encoder(ranks)
    split = bpe._compile_split_pattern().findall
    for block_start in {*range(0, 0x110000, 0x800)} - {0xD800}:
        text = "".join(
            f"\na{c}\n1{c}\n!{c}"
            for c in map(chr, range(block_start, block_start + 0x800))
        )
        tokens = re.findall(
            rb"[a1!]?[^\xff]", b"\xff".join(map(str.encode, split(text)))
        )
        assert list(map(ranks.get, tokens)) == encode(text)


def test_arc_eviction_preserves_output_and_lookahead_stays_bounded(ranks):
    transducer = bpe.Transducer(ranks, max_arcs=50)
    piece = generate_text(2, 1500).replace(" ", "") + "a" * 3000
    assert transducer.encode(piece.encode()) == reference_encoder(ranks)(piece)
    assert len(transducer._states) <= 51
    assert max(len(state.flush) for state in transducer._states.values()) < 8


def test_stream_decoder_matches_stdlib_decoder_after_each_token(ranks):
    decoder = bpe.StreamDecoder(ranks)
    tokens = {rank: token for token, rank in ranks.items()}
    non_ascii_ids = [rank for rank, token in tokens.items() if not token.isascii()][
        :600
    ]

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.lists(st.sampled_from([*non_ascii_ids, *range(60)]), max_size=12))
    def check(ids):
        stdlib_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        text = ""
        expected = ""
        for token_id in ids:
            text = text + decoder.feed([token_id])
            expected = expected + stdlib_decoder.decode(tokens[token_id])
            assert text.rstrip("\ufffd") == expected.rstrip("\ufffd")
        assert text + decoder.finish() == expected + stdlib_decoder.decode(
            b"", final=True
        )

    check()
