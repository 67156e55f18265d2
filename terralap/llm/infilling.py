"""Fill-in-the-middle (FIM): moves a span of each text to the end to train a model on infilling.

Each text is split into prefix, middle and suffix at two points chosen only by the seed and document
id (Bavarian et al., 2022). The result is therefore deterministic across partitionings and retries,
and no shuffle is needed. Each task edits its texts in a piece table.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.llm.arrays import lengths_to_offsets, split_text_batches, unpack
from terralap.llm.frames import texts, sanitize_text
from terralap.llm.piece_table import PieceTable

FORMS = ("plain", "psm", "spm")

# A split text has six piece descriptors: three segments followed by their sentinels.
_PREFIX, _MIDDLE, _SUFFIX, _P, _M, _S = range(6)
_SEGMENT_ORDERS = np.array(
    [
        [_P, _PREFIX, _M, _MIDDLE, _S, _SUFFIX],
        [_P, _PREFIX, _S, _SUFFIX, _M, _MIDDLE],
        [_S, _SUFFIX, _P, _PREFIX, _M, _MIDDLE],
    ]
)
_PLAIN, _PSM, _SPM = range(3)
_RANDOM_DRAWS = ("first_cut", "second_cut", "rate", "form")
_BATCH_BYTES = 4 << 20
_SPLITS_SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
)

Columns = dict[str, pa.Array]


@dataclass(frozen=True)
class Infilling:
    """A configurable fill-in-the-middle transform.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first.
    Splits fall on ``unit`` boundaries; a line includes its line feed. ``sentinels`` mark the start of
    the prefix, middle and suffix. They must not overlap, or the output would be ambiguous to parse.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: Literal["line", "character"] = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if self.unit not in ("line", "character"):
            raise ValueError(f"A unit is a line or a character, not {self.unit!r}")
        is_nested = any(a in b for a, b in itertools.permutations(self.sentinels, 2))
        suffixes = tuple(
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        )
        if is_nested or any(
            sentinel.startswith(suffixes) for sentinel in self.sentinels
        ):
            raise ValueError(f"The sentinels {self.sentinels} overlap")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return each document's FIM ``output``, ``output_sha256`` and split metadata.

        ``n`` is the unit count. ``form`` is 'psm' (prefix, suffix, middle), 'spm' or 'plain'. Plain
        texts are unchanged and have null ``prefix_chars`` and ``middle_chars``. Texts that are null,
        empty or contain a sentinel are always plain. Any of the three segments may be empty.

        A null id is hashed as an empty string, and rows with the same id get the same random draws.
        Long texts are not truncated, invalid UTF-8 becomes U+FFFD, and other columns are ignored.
        """
        schema = f"{_SPLITS_SCHEMA}, output string, output_sha256 string"
        return _map_texts(self._drawn(docs), self._arranged, schema)

    def restore(self, transformed: DataFrame) -> DataFrame:
        """Invert the transform using ``output`` and ``form``; return ``doc_id``, ``text``, ``restored_sha256``.

        An output with an unknown form, or without that form's sentinels, is treated as plain.
        """

        def restore_batch(batch: pa.RecordBatch) -> Columns:
            table = self._restored(batch["text"], batch["form"])
            return dict(
                doc_id=batch["doc_id"],
                text=table.texts(),
                restored_sha256=table.digests(),
            )

        outputs = transformed.select(
            F.col("doc_id").cast("long"), sanitize_text("output"), "form"
        )
        schema = "doc_id bigint, text string, restored_sha256 string"
        return _map_texts(outputs.toDF("doc_id", "text", "form"), restore_batch, schema)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Transform and restore in one pass, returning digests instead of the two texts."""

        def round_trip_batch(batch: pa.RecordBatch) -> Columns:
            columns = self._arranged(batch)
            restored = self._restored(columns.pop("output"), columns["form"])
            return columns | {"restored_sha256": restored.digests()}

        schema = f"{_SPLITS_SCHEMA}, output_sha256 string, restored_sha256 string"
        return _map_texts(self._drawn(docs), round_trip_batch, schema)

    def _drawn(self, docs: DataFrame) -> DataFrame:
        """Add four 32-bit random draws, taken from the start of the SHA-256 of ``<seed>:<doc_id>``."""
        digest = F.sha2(F.concat_ws("", F.lit(f"{self.seed}:"), "doc_id"), 256)
        hex_chunks = (
            F.substring(digest, 8 * i + 1, 8) for i in range(len(_RANDOM_DRAWS))
        )
        draws = (F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks)
        return texts(docs).withColumns(dict(zip(_RANDOM_DRAWS, draws)))

    def _arranged(self, batch: pa.RecordBatch) -> Columns:
        data, text_offsets = unpack(batch["text"])
        *split_draws, rate_draws, form_draws = (
            batch[name].to_numpy() for name in _RANDOM_DRAWS
        )
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        unit_offsets = self._unit_borders(data, text_offsets)
        first_units = np.searchsorted(unit_offsets, text_offsets)
        unit_counts = np.diff(first_units)
        split_offsets = unit_offsets[
            first_units[:-1] + np.sort(split_draws % (unit_counts + 1), axis=0)
        ]
        segment_starts = np.vstack([text_offsets[:-1], split_offsets])
        prefix_bytes, middle_bytes = np.diff(segment_starts, axis=0)
        prefix_chars, middle_chars = np.diff(
            segment_starts - continuation_offsets.searchsorted(segment_starts), axis=0
        )

        is_plain = (unit_counts == 0) | (rate_draws % 100 >= self.percent)
        is_plain |= (self._sentinel_places(batch["text"]) >= 0).any(axis=1)
        form_ids = np.select(
            [is_plain, form_draws % 100 < self.spm_percent], [_PLAIN, _SPM], _PSM
        )
        sizes = self._sentinel_sizes()
        table = (
            PieceTable.of(batch["text"], "".join(self.sentinels).encode())
            .cut(_PREFIX, prefix_bytes)
            .cut(_MIDDLE, middle_bytes)
            .with_sentinels(lengths_to_offsets(sizes)[:-1], np.outer(~is_plain, sizes))
            .permuted(_SEGMENT_ORDERS[form_ids])
        )
        return {
            "doc_id": batch["doc_id"],
            "n": pa.array(unit_counts),
            "form": pa.array(FORMS).take(form_ids),
            "prefix_chars": pa.array(prefix_chars, mask=is_plain),
            "middle_chars": pa.array(middle_chars, mask=is_plain),
            "output": table.texts(),
            "output_sha256": table.digests(),
        }

    def _restored(self, outputs: pa.Array, forms: pa.Array) -> PieceTable:
        """Split each output at its sentinels and restore the original segment order."""
        form_ids = pc.index_in(forms, pa.array(FORMS)).fill_null(_PLAIN).to_numpy()
        sentinel_ids = _SEGMENT_ORDERS[form_ids, ::2] - _P
        starts = np.take_along_axis(
            self._sentinel_places(outputs), sentinel_ids, axis=1
        )
        is_fim = (form_ids != _PLAIN) & (np.diff(starts, prepend=-1) > 0).all(axis=1)
        ends = starts + self._sentinel_sizes()[sentinel_ids]
        is_fim &= starts[:, 0] == 0
        piece_offsets = (
            np.stack([starts, ends], axis=2).reshape(-1, 6) * is_fim[:, None]
        )
        table = PieceTable.of(outputs)
        for column, sizes in enumerate(np.diff(piece_offsets).T):
            table = table.cut(column, sizes)
        return table.unpermuted(
            _SEGMENT_ORDERS[np.where(is_fim, form_ids, _PLAIN)]
        ).first(3)

    def _unit_borders(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each unit, followed by the end offset of the last text."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.unit == "line":
            is_boundary[1:] = data == ord("\n")
        else:
            is_boundary[:-1] = data & 0xC0 != 0x80
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _sentinel_places(self, values: pa.Array) -> np.ndarray:
        """Return the byte offset of each sentinel's first occurrence in each text, or -1 if absent."""
        return np.column_stack(
            [pc.find_substring(values, sentinel) for sentinel in self.sentinels]
        )

    def _sentinel_sizes(self) -> np.ndarray:
        return np.array([len(sentinel.encode()) for sentinel in self.sentinels])


def _map_texts(
    df: DataFrame, transform_batch: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(transform_batch(batch))

    return df.mapInArrow(map_partition, schema)
