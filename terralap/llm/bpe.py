"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A
transducer can therefore read bytes, hypothesise token boundaries, and validate each token against
the previous one. The full deterministic transducer is far too large, so states are built lazily.
Encoding and decoding both work row by row, without a shuffle.
"""

from __future__ import annotations

import base64
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from terralap.llm.arrays import (
    lists,
    run_offsets,
    slice_by_size,
    split_text_batches,
    unpack,
)
from terralap.llm.frames import cache_per_worker, texts
from terralap.llm.vocabulary import ID_LIST_TYPE, TEXT_BATCH_BYTES, CachedWordEncoder

# Pre-tokenization pattern: each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_CHUNK_IDS = 8192
_REPLACEMENT = "\ufffd".encode()
# Valid UTF-8 continuation bytes, and the lead bytes that restrict the second byte's range.
_CONTINUATION = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}

Batches = Iterator[pa.RecordBatch]
# A candidate tokenization of the pending bytes: completed token ids and the next token's prefix.
Hypothesis = tuple[tuple[int, ...], bytes]


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode each full text using the ranks in a ``.tiktoken`` file, without special tokens.

    Returns ``doc_id`` and ``ids`` for every row. A null or empty text has no ids.
    """
    encoder = _make_encoder(docs.sparkSession, read_ranks(ranks_file))
    return texts(docs).mapInArrow(encoder, _ENCODED_SCHEMA)


def decode(
    encoded: DataFrame, ranks_file: str, chunk_ids: int = _CHUNK_IDS
) -> DataFrame:
    """Decode ``chunk_ids`` ids at a time and return ``doc_id``, ``ids`` and ``text``.

    A null array decodes to an empty string. Unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    decoder = _make_decoder(encoded.sparkSession, read_ranks(ranks_file), chunk_ids)
    typed = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return typed.mapInArrow(decoder, _DECODED_SCHEMA)


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode`` in one Python worker per task."""
    spark = docs.sparkSession
    ranks = read_ranks(ranks_file)
    encoder = _make_encoder(spark, ranks)
    decoder = _make_decoder(spark, ranks, _CHUNK_IDS)
    return texts(docs).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def _make_encoder(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[Batches], Batches]:
    get_encoder = cache_per_worker(
        spark, _make_transducer_memo, ranks, _compile_split_pattern()
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, TEXT_BATCH_BYTES):
            ids = lists(*get_encoder().encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def _make_decoder(
    spark: SparkSession, ranks: dict[bytes, int], chunk_ids: int
) -> Callable[[Batches], Batches]:
    get_decoder = cache_per_worker(spark, StreamDecoder, ranks)

    def decode_ids(ids: np.ndarray) -> str:
        decoder = get_decoder()
        chunks = [
            decoder.feed(ids[i : i + chunk_ids]) for i in range(0, len(ids), chunk_ids)
        ]
        return "".join([*chunks, decoder.finish()])

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in slice_by_size(lengths, TEXT_BATCH_BYTES // 4):
                ids = batch["ids"][rows].flatten().fill_null(-1).to_numpy()
                decoded = list(
                    map(decode_ids, np.split(ids, np.cumsum(lengths[rows])[:-1]))
                )
                yield batch[rows].append_column("text", pa.array(decoded, pa.string()))

    return decode_batches


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the mapping from token bytes to rank, which is both token id and merge priority."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Transducer:
    """A lazily determinised BPE transducer for one vocabulary.

    A state is the set of viable hypotheses. A token is emitted as soon as all hypotheses agree on
    it, so the lookahead depends only on the vocabulary and not on the text length.
    Once the transition cache exceeds ``max_arcs`` entries, it is cleared and rebuilt on demand.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 300_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._states: dict[tuple[Hypothesis, ...], _State] = {}
        self._arcs = 0
        self._start = _State((), ())

    def encode(self, piece: bytes) -> Sequence[int]:
        """Encode one pre-tokenized piece, skipping the merges if it is already a token."""
        if piece in self._ranks:
            return (self._ranks[piece],)
        state, ids = self._start, []
        for byte in piece:
            state, emitted = state.arcs.get(byte) or self._add_arc(state, byte)
            ids += emitted
        ids += state.flush
        return ids

    def _add_arc(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        self._arcs += 1
        if self._arcs > self._max_arcs:
            for cached_state in (self._start, *self._states.values()):
                cached_state.arcs.clear()
            self._states, self._arcs = {}, 0
        symbol = bytes([byte])
        hypotheses = [
            (ids, prefix + symbol)
            for ids, prefix in (*state.guesses, (state.flush, b""))
        ]
        hypotheses = [
            hypothesis for hypothesis in hypotheses if hypothesis[1] in self._prefixes
        ]
        emitted = commonprefix([ids for ids, _ in hypotheses])
        pending = tuple((ids[len(emitted) :], prefix) for ids, prefix in hypotheses)
        if pending not in self._states:
            self._states[pending] = _State(pending, self._flush(pending))
        state.arcs[byte] = self._states[pending], emitted
        return state.arcs[byte]

    def _flush(self, hypotheses: Sequence[Hypothesis]) -> tuple[int, ...]:
        """Return the token ids of the only hypothesis that is valid if the piece ends here."""
        for ids, prefix in hypotheses:
            if prefix in self._ranks:
                last_tokens = [*map(self._tokens.get, ids[-1:]), prefix]
                if self._merged(b"".join(last_tokens)) == last_tokens:
                    return (*ids, self._ranks[prefix])
        raise ValueError("The vocabulary must have a token for every byte")

    def _merged(self, token_bytes: bytes) -> list[bytes]:
        """Apply the BPE merges to the bytes of one or two tokens."""
        parts = [token_bytes[i : i + 1] for i in range(len(token_bytes))]
        while pair_ranks := [
            self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
        ]:
            if (min_rank := min(pair_ranks)) == math.inf:
                break
            i = pair_ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class _State:
    __slots__ = ("arcs", "flush", "guesses")

    def __init__(self, hypotheses: tuple[Hypothesis, ...], flush_ids: tuple[int, ...]):
        self.guesses = hypotheses
        self.flush = flush_ids
        self.arcs = {}


def _compile_split_pattern() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN`` using the letter and number classes of tokenizer libraries.

    The ``regex`` package uses a newer Unicode version and would otherwise split differently.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        category_chars = "".join(regex.findall(f"{category}+", all_chars))
        if new_chars := normalizers.Replace(Regex(f"{category}+"), "").normalize_str(
            category_chars
        ):
            code_points = np.fromiter(map(ord, new_chars), int)
            runs = pairwise(run_offsets(code_points - np.arange(len(code_points))))
            ranges = "".join(
                f"{new_chars[start]}-{new_chars[end - 1]}" for start, end in runs
            )
            pattern = pattern.replace(category, f"[{category}--[{ranges}]]")
    return regex.compile(pattern, regex.VERSION1)


def _make_transducer_memo(
    ranks: dict[bytes, int], pattern: regex.Pattern
) -> CachedWordEncoder:
    encode_piece = Transducer(ranks).encode
    ascii_pattern = regex.compile(SPLIT_PATTERN)

    def encode_word(word: str) -> list[int]:
        pieces = (ascii_pattern if word.isascii() else pattern).findall(word)
        return [token for piece in pieces for token in encode_piece(piece.encode())]

    return CachedWordEncoder(
        lambda words: pa.array(map(encode_word, words), ID_LIST_TYPE)
    )


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering incomplete UTF-8 characters.

    The state is the buffered bytes, the number still missing and the valid range of the next byte.
    Tokens made up of complete characters bypass the state machine and are copied in bulk.
    """

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [_REPLACEMENT] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._is_partial = np.array(
            [t.decode(errors="ignore").encode() != t for t in tokens]
        )
        self._held = bytearray()
        self._missing = 0
        self._expected = _CONTINUATION

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next chunk of ids and return the completed characters."""
        ids = np.asarray(ids, np.int64)
        unknown_id = len(self._tokens) - 1
        ids = np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        data, offsets = unpack(self._tokens.take(ids))
        data = data.tobytes()
        partial_indices = np.flatnonzero(self._is_partial[ids])
        output, consumed = bytearray(), 0
        for start, end in zip(
            offsets[partial_indices].tolist(), offsets[partial_indices + 1].tolist()
        ):
            if consumed < start:
                output += self._give_up() + data[consumed:start]
            for byte in data[start:end]:
                self._step(byte, output)
            consumed = end
        if consumed < len(data):
            output += self._give_up() + data[consumed:]
        return output.decode()

    def finish(self) -> str:
        """Reset the decoder for a new text, returning U+FFFD if a character was truncated."""
        return self._give_up().decode()

    def _step(self, byte: int, output: bytearray) -> None:
        if self._missing and byte not in self._expected:
            output += self._give_up()
        if self._missing:
            self._missing, self._expected = self._missing - 1, _CONTINUATION
        elif 0xC2 <= byte <= 0xF4:
            self._missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            self._expected = _SECOND_BYTE_RANGES.get(byte, _CONTINUATION)
        elif byte >= 0x80:
            output += _REPLACEMENT
            return
        self._held.append(byte)
        if not self._missing:
            output += self._held
            self._held.clear()

    def _give_up(self) -> bytes:
        num_missing, self._missing = self._missing, 0
        self._held.clear()
        return _REPLACEMENT if num_missing else b""
