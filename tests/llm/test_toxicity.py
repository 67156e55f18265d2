"""Tests for toxicity scoring. All abusive text here is synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terralap.llm.grammar import WordClass, compile_grammar
from terralap.llm.queries import read_table, read_training_labels
from terralap.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text

STATE_MACHINE = compile_grammar()
TOXIC = [
    "You are an idiot.",
    "YOU’RE so stupid",
    "I will kill you",
    "I did not sleep, but you are a moron!",
    "She said nothing. You worthless scum.",
    "Kill yourself.",
    "Nobody likes you idiot",
    "I said you are an idiot",
    f"{generate_text(1, 50_000)}. We are going to hurt you",
]
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you",
    "The witness said, 'you are an idiot'.",
    "Take out the trash.",
    "The Idiot is a novel.",
    "Kill the process.",
    "I don't think you are an idiot.",
    "The frost will kill weeds.",
    "Thank you. That was a stupid bug.",
]


def test_default_model_uses_clause_context(spark):
    texts = [*TOXIC, *HARMLESS]
    scored_rows = ToxicityModel().score(corpus(spark, list(enumerate(texts)))).collect()
    assert {texts[n] for n, score in scored_rows if score >= THRESHOLD} == set(TOXIC)


def test_fitted_model_uses_clause_context(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    texts = [*TOXIC, "Look at that idiot.", *HARMLESS]
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    scored_rows = model.score(corpus(spark, list(enumerate(texts)))).collect()
    assert {n for n, score in scored_rows if score >= THRESHOLD} == set(
        range(len(TOXIC) + 1)
    )


def test_supports_custom_cues_for_another_language(spark):
    cues = {
        WordClass.SLIGHT: "dumm",
        WordClass.TARGET: "du",
        WordClass.NEGATION: "nicht",
        WordClass.FILLER: "bist",
    }
    texts = ["Du bist dumm", "Du bist nicht dumm", "Das war dumm", TOXIC[0]]
    scored_rows = (
        ToxicityModel(cues=cues).score(corpus(spark, list(enumerate(texts)))).collect()
    )
    assert {n for n, score in scored_rows if score >= THRESHOLD} == {0}


def test_edge_case_rows_score_low_and_pass_filter_unchanged(spark):
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, (1, TOXIC[0])])
    filtered_df = ToxicityModel().without_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    assert all(
        0 < score < 0.1 for _, score in ToxicityModel().score(filtered_df).collect()
    )


def test_learns_insults_in_unknown_language_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    slurs = ["grakzul", "Möxvid", "zubkaq"]

    def make_text(n):
        words = generate_text(n, 80).split()
        for _ in range(3 * (n % 8 == 0)):
            words.insert(
                rng.randrange(80), rng.choice(slurs) + rng.choice(["", ",", "."])
            )
        return " ".join(words)

    rows = [(n, make_text(n)) for n in range(900)]
    rows += [(-8 * n, "a bystander zubkaq") for n in range(1, 9)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if n < 600] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    docs_df = corpus(spark, [*rows, *EDGE_CASE_ROWS])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert {slur.lower() for slur in slurs} <= set(model.insults)
    assert "bystander" not in model.insults
    held_out = model.score(docs_df).where("doc_id BETWEEN 600 AND 899").collect()
    assert {n for n, score in held_out if score >= THRESHOLD} == set(range(600, 900, 8))


def make_labelled_corpus(spark, labels, get_extra_words):
    """Return corpus and label DataFrames, inserting ``get_extra_words(doc_id)`` into each text."""
    rows = [
        (n, f"{generate_text(n, 20)} {get_extra_words(n)} {generate_text(-n - 1, 20)}")
        for n in range(len(labels))
    ]
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    return corpus(spark, rows), labels_df


def test_learns_rare_insults_that_predict_held_out_examples(spark):
    slurs = [f"grak{letter}" for letter in "abcdefghijklmnopqrst"]
    docs_df, labels_df = make_labelled_corpus(
        spark, [1] * 100 + [0] * 200, lambda n: slurs[n % 20] * (n < 100)
    )
    assert set(slurs) <= set(fit_toxicity(docs_df, labels_df).insults)


def test_benign_word_is_not_learned_as_insult_under_class_imbalance(spark):
    docs_df, labels_df = make_labelled_corpus(
        spark, [0] * 40 + [1] * 360, lambda n: "kindly" * (n < 120)
    )
    assert "kindly" not in fit_toxicity(docs_df, labels_df).insults


def test_uninformative_labels_add_no_insults(spark):
    labels_df = spark.createDataFrame([(900, 1), (901, 0)], "doc_id long, toxic int")
    assert fit_toxicity(corpus(spark, EDGE_CASE_ROWS), labels_df).insults == {}


def test_fit_on_empty_input_returns_default_model(spark):
    model = fit_toxicity(
        corpus(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model == ToxicityModel() and model.score(corpus(spark, [])).count() == 0


def reference_weight(words, position):
    """Compute the weight of the toxic phrase ending at ``position`` by lookback, without a state machine."""

    def get_words_since(cue, end, boundaries=(WordClass.BREAK, WordClass.STOP)):
        """Return the words between the last ``cue`` and ``end``, or None if the clause has no such cue."""
        start = max(
            (n for n in range(end) if words[n] in (cue, *boundaries)), default=-1
        )
        return words[start + 1 : end] if start >= 0 and words[start] == cue else None

    def is_within_window(span, window_size):
        return (
            span is not None
            and sum(w in (WordClass.OTHER, WordClass.SPEAKER) for w in span)
            < window_size
        )

    def get_previous_non_filler(index):
        return next(
            (word for word in words[:index][::-1] if word != WordClass.FILLER),
            WordClass.STOP,
        )

    word = words[position]
    previous_word = words[position - 1]
    is_command = word == WordClass.TARGET and get_previous_non_filler(position - 1) in (
        WordClass.BREAK,
        WordClass.STOP,
    )
    is_targeted = word == WordClass.TARGET or is_within_window(
        get_words_since(WordClass.TARGET, position), 4
    )
    if previous_word == WordClass.HARM and (
        is_command
        or is_within_window(get_words_since(WordClass.INTENT, position - 1), 3)
    ):
        weight = 1.5 * (2 if is_targeted else 0.1)
    elif word in (WordClass.INSULT, WordClass.SLIGHT):
        describes_thing = get_previous_non_filler(position) == WordClass.ARTICLE or (
            get_previous_non_filler(position),
            previous_word,
        ) == (WordClass.THING, WordClass.FILLER)
        weight = (
            2
            if is_targeted
            else 1 if word == WordClass.INSULT and not describes_thing else 0.15
        )
    else:
        return 0
    if is_within_window(
        negated_span := get_words_since(WordClass.NEGATION, position), 3
    ):
        target_positions = [
            n
            for n, word_class in enumerate(negated_span)
            if word_class == WordClass.TARGET
        ]
        weight *= (
            0.05
            if all(is_within_window(negated_span[:n], 1) for n in target_positions)
            else 1
        )
    report_positions = [
        n
        for n in range(position)
        if words[n] == WordClass.REPORT
        and get_previous_non_filler(n) != WordClass.SPEAKER
    ]
    is_reported_speech = any(
        WordClass.STOP not in words[n:position]
        and is_within_window(words[n:position], 8)
        for n in report_positions
    )
    return weight * (0.15 if is_reported_speech else 1)


@settings(max_examples=500, deadline=None)
@given(st.integers(), st.sampled_from([0, 3, 30]))
def test_state_machine_matches_reference_implementation(seed, extra_other_weight):
    words = [
        *random.Random(seed).choices(
            [*WordClass, *[WordClass.OTHER] * extra_other_weight], k=150
        ),
        WordClass.STOP,
    ]
    expected = {
        i: weight for i in range(len(words)) if (weight := reference_weight(words, i))
    }
    assert dict(zip(*STATE_MACHINE.run(np.array(words)))) == pytest.approx(expected)
