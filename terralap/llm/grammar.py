"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers process the word classes of a clause. The first two tag insults and threats.
The other three reweight each tagged attack if it is targeted, negated or reported speech. They are
composed into one transducer whose arc weights are the product of the individual weights, so "you are
an idiot" scores higher than "idiot", and "you are not an idiot" or "she called him an idiot" far lower.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

import numpy as np


class WordClass(IntEnum):
    """Word and punctuation classes. ``BREAK`` ends a clause and ``STOP`` ends a sentence."""

    (
        OTHER,
        FILLER,
        INSULT,
        SLIGHT,
        INTENT,
        HARM,
        TARGET,
        NEGATION,
        REPORT,
        BREAK,
        STOP,
    ) = range(11)
    ARTICLE, THING, SPEAKER = range(11, 14)


# Common English cue words for each class. A SLIGHT is only insulting when it targets someone.
ENGLISH_CUES = {
    WordClass.FILLER: """a am an are be being believe complete go is just please really so such think to
        total totally utter very was were""",
    WordClass.ARTICLE: "it's that's the",
    WordClass.THING: "it that this",
    WordClass.SPEAKER: "i i've we we've",
    WordClass.INSULT: """asshole assholes bastard bastards bitch cretin dickhead dumbass fuck fucker
        idiot idiots imbecile imbeciles loser losers moron morons scum scumbag shithead""",
    WordClass.SLIGHT: """clown coward disgusting dumb filth fool freak garbage pathetic pig stupid trash
        ugly useless vermin worthless""",
    WordClass.INTENT: "deserve deserves going gonna hope i'll should wanna we'll will",
    WordClass.HARM: "die hang hurt kill murder shoot stab strangle suffer torture",
    WordClass.TARGET: "he's her him she's them they're you you're your yourself yourselves",
    WordClass.NEGATION: """ain't aren't can't didn't doesn't don't hardly isn't never nobody not
        shouldn't wasn't weren't won't wouldn't""",
    WordClass.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    WordClass.BREAK: ", ; : although because but however",
    WordClass.STOP: ". ! ?",
}

THREAT_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
NEGATED_WEIGHT = 0.05
REPORTED_WEIGHT = 0.15
# Weight of each attack type when it has no target.
UNTARGETED_WEIGHTS = {"insult": 1.0, "slight": 0.15, "threat": 0.1}
# Scope of each cue in words, excluding fillers.
_INTENT_REACH = 3
_TARGET_REACH = 4
_NEGATION_REACH = 3
_REPORT_REACH = 8


class Transducer(NamedTuple):
    """A weighted transducer. ``step`` maps (state, symbol) to (next state, output symbol, weight).

    A symbol is a word class paired with the attack, if any, that ends at this word.
    """

    start: Hashable
    step: Callable[[Hashable, tuple], tuple[Hashable, tuple, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state, symbol):
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _update_cue_scope(
    left: int,
    word_class: WordClass,
    cue: WordClass,
    scope_size: int,
    ends=(WordClass.BREAK, WordClass.STOP),
) -> int:
    """Return the number of words left in a cue's scope after the current word."""
    if word_class == cue:
        return scope_size
    return (
        0
        if word_class in ends
        else max(0, left - (word_class in (WordClass.OTHER, WordClass.SPEAKER)))
    )


def _step_insult(cue, symbol):
    """Tag insults, downgrading those that refer to a thing ("the ...", "it is ...") to slights."""
    word_class, _ = symbol
    attack_types = {
        WordClass.INSULT: "slight" if cue == WordClass.ARTICLE else "insult",
        WordClass.SLIGHT: "slight",
    }
    transitions = {
        WordClass.ARTICLE: WordClass.ARTICLE,
        WordClass.THING: WordClass.THING,
        WordClass.FILLER: cue and WordClass.ARTICLE,
    }
    return transitions.get(word_class), (word_class, attack_types.get(word_class)), 1.0


def _step_threat(state, symbol):
    """Tag a harm word that follows an intent cue, or is an imperative (clause-initial, before a target).

    The threat is emitted on the word after the harm word.
    """
    (left, at_clause_start, pending_harm), (word_class, attack) = state, symbol
    is_threat = pending_harm == "intended" or (
        pending_harm == "commanded" and word_class == WordClass.TARGET
    )
    harm_type = "intended" if left else "commanded" if at_clause_start else None
    at_clause_start = word_class in (WordClass.BREAK, WordClass.STOP) or (
        at_clause_start and word_class == WordClass.FILLER
    )
    left = _update_cue_scope(left, word_class, WordClass.INTENT, _INTENT_REACH)
    next_state = (
        left,
        at_clause_start,
        harm_type if word_class == WordClass.HARM else None,
    )
    return (
        next_state,
        (word_class, "threat" if is_threat else attack),
        THREAT_WEIGHT if is_threat else 1.0,
    )


def _step_target(left, symbol):
    word_class, attack = symbol
    is_targeted = left or word_class == WordClass.TARGET
    weight = (
        1.0
        if not attack
        else TARGETED_WEIGHT if is_targeted else UNTARGETED_WEIGHTS[attack]
    )
    return (
        _update_cue_scope(left, word_class, WordClass.TARGET, _TARGET_REACH),
        symbol,
        weight,
    )


def _step_negation(left, symbol):
    """Downweight negated attacks. Scope ends at the predicate's object, as in "nobody likes you, idiot"."""
    word_class, attack = symbol
    weight = NEGATED_WEIGHT if attack and left else 1.0
    ends_scope = word_class == WordClass.TARGET and left < _NEGATION_REACH
    return (
        (
            0
            if ends_scope
            else _update_cue_scope(
                left, word_class, WordClass.NEGATION, _NEGATION_REACH
            )
        ),
        symbol,
        weight,
    )


def _step_reported_speech(state, symbol):
    """Downweight attacks in reported speech, unless speakers are quoting themselves."""
    (left, is_first_person), (word_class, attack) = state, symbol
    weight = REPORTED_WEIGHT if attack and left else 1.0
    cue = (
        WordClass.FILLER
        if is_first_person and word_class == WordClass.REPORT
        else word_class
    )
    left = _update_cue_scope(
        left, cue, WordClass.REPORT, _REPORT_REACH, ends=(WordClass.STOP,)
    )
    return (
        (
            left,
            word_class == WordClass.SPEAKER
            or (is_first_person and word_class == WordClass.FILLER),
        ),
        symbol,
        weight,
    )


class CompiledGrammar(NamedTuple):
    """Transition and weight tables, indexed by state and word class. State 0 has no active cue."""

    next_state: np.ndarray
    weight: np.ndarray

    def run(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and weight of each attack.

        ``words`` holds word classes and must end with ``STOP``. All sentences that may contain an
        attack are processed in vectorized steps. Long runs of ``OTHER`` reset to state 0 and are skipped.
        """
        cue_positions = np.flatnonzero(words)
        is_long_gap = np.diff(cue_positions) > _REPORT_REACH
        is_segment_start = np.append(
            True, (words[cue_positions[:-1]] == WordClass.STOP) | is_long_gap
        )
        segment_starts = np.flatnonzero(is_segment_start)
        is_attack_cue = np.isin(
            words[cue_positions], [WordClass.INSULT, WordClass.SLIGHT, WordClass.HARM]
        )
        has_attack_cue = np.logical_or.reduceat(is_attack_cue, segment_starts)
        positions = cue_positions[segment_starts][has_attack_cue]
        segment_ends = cue_positions[
            np.append(segment_starts[1:], len(cue_positions)) - 1
        ][has_attack_cue]
        segment_ends += words[segment_ends] != WordClass.STOP
        state = self.next_state[0, words[positions - 1]]
        weights = np.zeros(len(words))
        while len(positions):
            weights[positions] = self.weight[state, words[positions]]
            is_active = positions < segment_ends
            state = self.next_state[state, words[positions]][is_active]
            positions = positions[is_active] + 1
            segment_ends = segment_ends[is_active]
        ends = np.flatnonzero(weights)
        return ends, weights[ends]


def compile_grammar() -> CompiledGrammar:
    """Compose the five transducers and build lookup tables over the reachable states."""
    steps = (
        _step_insult,
        _step_threat,
        _step_target,
        _step_negation,
        _step_reported_speech,
    )
    grammar = reduce(
        compose, map(Transducer, [None, (0, False, None), 0, 0, (0, False)], steps)
    )
    states = [grammar.start]
    state_ids = {grammar.start: 0}
    arcs = []
    for state in states:
        for word_class in WordClass:
            successor, (_, attack), weight = grammar.step(state, (word_class, None))
            if successor not in state_ids:
                state_ids[successor] = len(states)
                states.append(successor)
            arcs.append((state_ids[successor], weight if attack else 0.0))
    next_state, weight = np.array(arcs).T.reshape(2, len(states), len(WordClass))
    return CompiledGrammar(next_state.astype(np.int64), weight)
