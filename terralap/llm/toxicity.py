"""Scores text toxicity from the abusive clauses matched by ``grammar``.

Labels are used to learn additional insults, in any language, and to calibrate the score. Scoring
is row-wise, needs no shuffle, and depends only on the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.llm import arrays
from terralap.llm.frames import (
    cache_per_worker,
    sample_rows,
    materialize,
    texts,
    sanitize_text,
)
from terralap.llm.grammar import (
    TARGETED_WEIGHT,
    ENGLISH_CUES,
    THREAT_WEIGHT,
    WordClass,
    compile_grammar,
)

THRESHOLD = 0.7

_BATCH_BYTES = 4 << 20
# A word is learned as an insult if both the toxic share of its documents and its log-likelihood
# ratio against the base rate (in nats) are high enough. Fitting selects one of these threshold
# pairs, which are listed strictest first.
_EVIDENCE_THRESHOLDS = [
    (share, nats) for nats in (16.0, 8.0, 4.0, 2.0) for share in (0.75, 0.5)
]
# Prior coefficients: intercept, then total, length-normalized and maximum clause weight.
_PRIOR = (-3.5, 1.0, 1.0, 2.25)
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their strengths, calibration coefficients, and cue words by class.

    ``cues`` maps each class to space-separated lowercase words, in any language.
    """

    insults: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = _PRIOR
    cues: Mapping[WordClass, str] = field(default_factory=ENGLISH_CUES.copy)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row.

        A null or empty text gets the same score as a text with no matching clause. Long texts are
        not truncated.
        """
        return docs.select(
            "doc_id", self._scorer(docs.sparkSession)(sanitize_text()).alias("score")
        )

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score below ``threshold``, preserving all columns."""
        return docs.where(self._scorer(docs.sparkSession)(sanitize_text()) < threshold)

    def _scorer(self, spark: SparkSession) -> Callable[[Column], Column]:
        lexicon = list(self.insults), [list(self.insults.values())]
        get_matcher = cache_per_worker(
            spark, _Matcher, _build_cue_lookup(self.cues), *lexicon
        )
        coefficients = np.array(self.coefficients)

        def score_batch(batch: pa.Array) -> pa.Array:
            features = np.zeros((len(batch), len(coefficients)))
            for rows in arrays.slice_by_size(
                pc.binary_length(batch).to_numpy(), _BATCH_BYTES
            ):
                features[rows] = get_matcher().features(
                    batch[rows], [np.zeros(len(batch[rows]), int)]
                )
            # Calibration may discount an insult in a long text, but a threat must never score
            # lower than it would under the prior.
            has_threat = features[:, -1] >= np.log1p(THREAT_WEIGHT * TARGETED_WEIGHT)
            min_logits = np.where(has_threat, features @ _PRIOR, -np.inf)
            return pa.array(_logistic(np.maximum(features @ coefficients, min_logits)))

        return F.arrow_udf(score_batch, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 100_000,
    cues: Mapping[WordClass, str] = ENGLISH_CUES,
) -> ToxicityModel:
    """Fit a model on up to ``max_labelled_rows`` of the ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The model keeps every word that meets an evidence threshold, which is selected by leave-one-out
    validation on the same labels. Null labels are ignored, and an id with conflicting labels
    counts as toxic. Unless both classes are present, the model uses only the ``cues``.
    """
    deduplicated_labels = materialize(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = sample_rows(
        deduplicated_labels,
        deduplicated_labels.count(),
        max_labelled_rows,
        F.xxhash64("doc_id"),
    )
    examples = materialize(texts(docs).join(F.broadcast(sampled_labels), "doc_id"))
    n_examples, base_rate = examples.agg(F.count("*"), F.avg("toxic")).first()
    if base_rate in (None, 0, 1):
        return ToxicityModel(cues=cues)

    words, strengths = _learn_insults(examples, base_rate)
    leave_one_out_strengths = np.concatenate(strengths[:, 1:])
    get_matcher = cache_per_worker(
        docs.sparkSession,
        _Matcher,
        _build_cue_lookup(cues),
        words,
        leave_one_out_strengths,
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
            variants = [
                2 * threshold_idx + batch["toxic"].to_numpy()
                for threshold_idx in range(len(_EVIDENCE_THRESHOLDS))
            ]
            features = (
                get_matcher().features(batch["text"], variants).astype(np.float16)
            )
            yield batch.drop_columns("text").append_column(
                "features", arrays.pack_rows(features)
            )

    featurized = examples.mapInArrow(
        extract_features, "doc_id bigint, toxic int, features binary"
    )
    sample_hash = F.xxhash64("doc_id", "features")
    table = sample_rows(
        featurized, n_examples, max_labelled_rows, sample_hash
    ).toArrow()
    features = arrays.unpack(table["features"], np.float16)[0].reshape(len(table), -1)
    fits = [
        _fit_calibration(feature_set.astype(float), table["toxic"].to_numpy())
        for feature_set in np.hsplit(features, len(_EVIDENCE_THRESHOLDS))
    ]
    best_idx = int(np.argmin([loss for _, loss in fits]))
    word_strengths = zip(words, strengths[best_idx, 0].tolist())
    insults = {word: strength for word, strength in word_strengths if strength}
    return ToxicityModel(insults, fits[best_idx][0], cues)


def _build_cue_lookup(cues: Mapping[WordClass, str]) -> dict[str, int]:
    """Map each cue word to its class. A full stop ends a sentence in any language."""
    classes = {
        word: int(word_class)
        for word_class, words in cues.items()
        for word in words.split()
    }
    return classes | {".": int(WordClass.STOP)}


def _learn_insults(
    examples: DataFrame, base_rate: float
) -> tuple[list[str], np.ndarray]:
    """Return candidate insults and three rows of strengths per pair in ``_EVIDENCE_THRESHOLDS``.

    The rows are computed from all examples, with one clean example held out, and with one toxic
    example held out. Scoring an example with its leave-one-out strengths simulates unseen text.
    """
    partial_counts = examples.mapInArrow(
        _count_words, "word string, clean long, toxic long, after long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("clean").alias("clean"),
        F.sum("toxic").alias("toxic"),
        F.bit_count(F.bit_or("after")).alias("contexts"),
    )

    def compute_evidence(clean: Column, toxic: Column) -> Column:
        # Duplicates of one toxic text must not turn all of its rare words into insults.
        toxic = F.when(F.col("contexts") < 16, F.least(toxic, "contexts")).otherwise(
            toxic
        )
        log_likelihood_ratio = sum(
            F.when(count > 0, count * F.log(count / (clean + toxic) / rate)).otherwise(
                0.0
            )
            for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        toxic_share = (toxic + base_rate) / (clean + toxic + 1)
        return F.struct(toxic_share.alias("share"), log_likelihood_ratio.alias("nats"))

    clean, toxic = F.col("clean"), F.col("toxic")
    word_stats = word_counts.where("toxic > 1 AND toxic >= clean").select(
        "word",
        compute_evidence(clean, toxic).alias("with_all"),
        compute_evidence(F.greatest(clean - 1, F.lit(0)), toxic).alias("without_clean"),
        compute_evidence(clean, toxic - 1).alias("without_toxic"),
    )
    min_share, min_nats = np.array(_EVIDENCE_THRESHOLDS).T[:, :, None, None]
    # Even if most examples are toxic, a word must be more frequent in toxic than in clean ones.
    min_share = np.maximum(min_share, base_rate)
    candidates = word_stats.where(
        F.col("without_clean.share") >= float(min_share.min())
    ).where(F.col("without_clean.nats") >= float(min_nats.min()))
    words, *columns = candidates.toArrow().sort_by("word").flatten().columns
    shares = np.array(columns[::2])
    nats = np.array(columns[1::2])
    confidence = np.minimum(nats / (2 * min_nats), 1.0)
    is_insult = (nats >= min_nats) & (shares >= min_share)
    return words.to_pylist(), np.where(is_insult, shares * confidence, 0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-word document counts by label, and a bitmask of preceding words in toxic texts."""
    for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
        vocab, codes, offsets = _split(batch["text"])
        doc_indices = arrays.parent_indices(np.diff(offsets))
        labels = batch["toxic"].to_numpy()
        doc_word_keys = np.sort(doc_indices << 32 | codes)
        doc_word_keys = doc_word_keys[arrays.run_offsets(doc_word_keys)[:-1]]
        bins = 2 * doc_word_keys.astype(np.int32) + labels[doc_word_keys >> 32]
        clean, toxic = np.bincount(bins, minlength=2 * len(vocab)).reshape(-1, 2).T
        word_bits = np.uint64(1) << arrays.hash_strings(vocab) % np.uint64(64)
        context_masks = np.zeros(len(vocab), np.uint64)
        toxic_positions = np.flatnonzero(labels[doc_indices])
        np.bitwise_or.at(
            context_masks, codes[toxic_positions], word_bits[codes[toxic_positions - 1]]
        )
        yield pa.record_batch(
            {
                "word": vocab,
                "clean": clean,
                "toxic": toxic,
                "after": context_masks.view(np.int64),
            }
        )


def _split(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase words and punctuation, appending a full stop to each text.

    Returns the vocabulary, the dictionary-encoded tokens, and the offsets of each text.
    """
    chunks = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(batch.cast("string"), ".", " ")
    )
    encoded_chunks = chunks.values.dictionary_encode()
    normalized = pc.replace_substring(
        pc.utf8_lower(encoded_chunks.dictionary), "’", "'"
    )
    normalized = pc.replace_substring_regex(
        normalized, r"([.!?,;:])|[^\pL\pM\pN']|\B'|'\B", r" \1 "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    words = tokens.values.dictionary_encode()
    codes = pa.ListArray.from_arrays(tokens.offsets, words.indices).take(
        encoded_chunks.indices
    )
    return (
        words.dictionary,
        codes.values.to_numpy(),
        codes.offsets.take(chunks.offsets).to_numpy(),
    )


class _Matcher:
    """The grammar and its lexicon. ``strengths`` holds one or more variants of insult strengths."""

    def __init__(
        self,
        cue_lookup: dict[str, int],
        insults: list[str],
        strengths: Sequence[Sequence[float]],
    ):
        words = list(dict.fromkeys([*insults, *cue_lookup]))
        classes = np.array(
            [
                *(cue_lookup.get(word, WordClass.OTHER) for word in words),
                WordClass.OTHER,
            ],
            np.int8,
        )
        learned_strengths = np.zeros((len(strengths), len(classes)))
        learned_strengths[:, : len(insults)] = strengths
        is_learned_insult = (learned_strengths > 0) & np.isin(
            classes, [WordClass.OTHER, WordClass.SLIGHT]
        )
        self._words = pa.array(words)
        self._machine = compile_grammar()
        self._kinds = np.where(
            is_learned_insult, np.int8(WordClass.INSULT), classes
        ).ravel()
        self._strengths = np.where(is_learned_insult, learned_strengths, 1.0).ravel()

    def features(self, batch: pa.Array, variants: Sequence[np.ndarray]) -> np.ndarray:
        """Compute features for each text from its matching clauses.

        Each array in ``variants`` selects a strength variant per text and adds one set of columns.
        """
        vocab, codes, offsets = _split(batch)
        unknown_idx = len(self._words)
        lengths = np.diff(offsets)
        word_indices = (
            pc.index_in(vocab, value_set=self._words)
            .fill_null(unknown_idx)
            .to_numpy()[codes]
        )
        shifts = (
            np.repeat(variant * (unknown_idx + 1), lengths) for variant in variants
        )
        return np.hstack(
            [self._measures(word_indices + shift, offsets) for shift in shifts]
        )

    def _measures(self, word_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        match_ends, weights = self._machine.run(self._kinds[word_indices])
        weights *= self._strengths[word_indices[match_ends]]
        doc_indices = np.searchsorted(offsets, match_ends, "right") - 1
        max_weight = np.zeros(len(lengths))
        np.maximum.at(max_weight, doc_indices, weights)
        total_weight = np.bincount(doc_indices, weights, len(lengths))
        log_features = np.log1p(
            [total_weight, 100 * total_weight / (lengths + 20), max_weight]
        )
        return np.column_stack([np.ones(len(lengths)), *log_features])


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit a logistic regression regularized towards the prior; return its coefficients and loss."""
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (labels - probs) - _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(coefficients)), gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)).sum()
    loss += _PRIOR_STRENGTH / 2 * ((coefficients - _PRIOR) ** 2).sum()
    return tuple(coefficients.round(8).tolist()), round(loss, 6)
