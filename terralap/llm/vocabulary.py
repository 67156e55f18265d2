"""Tokenizer loading, and a cache that lets a worker encode each distinct word only once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from terralap.llm.arrays import lists, pack, slice_by_size, unpack
from terralap.llm.frames import cache_per_worker

TEXT_BATCH_BYTES = 4 << 20
ID_LIST_TYPE = pa.list_(pa.int32())

_MEMO_BYTES = 48 << 20
_CALL_BYTES = 64 << 10

# The leading UTF-8 bytes of all characters that may be whitespace.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_SEPARATOR = " |"
_PROBE_TEXT = "It's 12  o'clock,\n in New York.\nIt is, too.\n\nOf the U.S. é "


def find_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, caching up to 48 MB of words and their token ids.

    A word starts at each space or newline followed by non-whitespace, and at each full stop or
    comma after a letter. No byte-level or end-of-word BPE token crosses these boundaries, so the
    ids match those from encoding the whole text.
    """

    def __init__(self, encode_words: Callable[[np.ndarray], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        data, text_offsets = unpack(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pack(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        hits = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        uncached_words = misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        batch_slices = slice_by_size(pc.binary_length(misses).to_numpy(), _CALL_BYTES)
        encoded = [
            self._encode_words(uncached_words[batch_slice])
            for batch_slice in batch_slices
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(slots)
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = words, ids
        return ids


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents on workers using a ``tokenizers`` file, and appends ``end_id`` to each.

    No special tokens are added, and special-token strings in the input are treated as plain text.
    """

    memo: Callable[[], CachedWordEncoder]
    end_id: int
    id_count: int

    @classmethod
    def load(cls, spark: SparkSession, file: str, end_id: int) -> DocumentEncoder:
        """Load the tokenizer file on the driver. Its tokens must not cross word boundaries."""
        definition = Path(file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        probe_ids, _ = _build_cached_encoder(tokenizer).encode(pa.array([_PROBE_TEXT]))
        if (
            probe_ids.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{file} does not encode each word by itself")
        get_encoder = cache_per_worker(spark, _get_worker_encoder, definition)
        return cls(get_encoder, end_id, max(tokenizer.get_vocab_size(), end_id + 1))

    @property
    def dtype(self) -> str:
        """Return the narrowest dtype, uint16 or uint32, that fits every token id."""
        return "<u2" if self.id_count <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents, and the offsets of each document."""
        ids, offsets = self.memo().encode(texts)
        terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_word_start = np.zeros(len(data) + 1, bool)
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_word_start[whitespace] = ~_MAY_BE_WHITESPACE[data[whitespace + 1]]
    is_word_start[text_offsets - 1] = False
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_word_start[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_word_start[text_offsets] = True
    return np.flatnonzero(is_word_start)


def _get_worker_encoder(definition: str) -> CachedWordEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _build_cached_encoder(Tokenizer.from_str(definition))


def _build_cached_encoder(tokenizer: Tokenizer) -> CachedWordEncoder:
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_batch(texts: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    (separator_id,) = encode_batch([_SEPARATOR])[0].as_py()

    def encode_words(words: np.ndarray) -> pa.Array:
        """Encode words, concatenating alphabetic ones to amortize the per-text overhead."""
        is_alpha = np.array([word[0] == " " and word[1:].isalpha() for word in words])
        chunks = np.array_split(words[is_alpha] + _SEPARATOR, 1 + len(words) // 100)
        ids = encode_batch(list(map("".join, chunks))).values.to_numpy()
        word_ends = np.flatnonzero(ids == separator_id)
        alpha_ids = lists(
            ids[ids != separator_id],
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        all_ids = pa.concat_arrays([encode_batch(words[~is_alpha].tolist()), alpha_ids])
        return all_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    return CachedWordEncoder(encode_words)
