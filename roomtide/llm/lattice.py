"""Noisy channel model for obfuscated words, with Viterbi decoding over candidate spellings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import Protocol

NGRAM_ORDER = 4
WORD_BOUNDARY = " "
WORD_START = WORD_BOUNDARY * (NGRAM_ORDER - 1)
# Placeholder for the spaces in a run of single characters, which is decoded as one word.
GAP = "\u2063"
# Channel cost of whitespace inside a word, as a negative log probability.
JOIN_COST = 7.0

# Maps each leetspeak symbol to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "#": "h",
    "*": "aeiou",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = GAP + ".-_*~/\u00ad\u200b\u200c\u200d"
# Leading and trailing punctuation that does not indicate obfuscation.
OPENING = "\"'([{«“‘¿¡"
CLOSING = "\"')]}»”’.,;:!?…"

# Channel costs, as negative log probabilities.
_SUBSTITUTION_COST = 1.5
_SPACED_OUT_COST = 0.7
_WORD_SPLIT_COST = 5.0
_STRAY_SYMBOL_COST = 7.0
_WORD_BOUNDARY_COST = 2.5
_ELONGATION_COST = 1.0
_DOUBLED_LETTER_COST = 7.0
_KEEP_TRIPLE_COST = 2.0

_BACKOFF = 0.1
_STEP_CACHE_SIZE = 100_000
_BEAM_THRESHOLD = 12.0
_MAX_PATHS = 16

_OBFUSCATION_CHARS = re.escape("".join(LEET) + SEPARATORS)
_OBFUSCATION_PATTERN = re.compile(rf"[{_OBFUSCATION_CHARS}]|([^\W\d_])\1\1")
_DOUBLE_LETTER_PATTERN = re.compile(r"([^\W\d_])\1")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


class NgramCounts(Protocol):
    def get(self, ngram: str, default: int = 0, /) -> int: ...


class CharacterModel:
    """Within-word character n-gram model that interpolates each order with the next lower one."""

    def __init__(self, counts: Mapping[str, int]):
        self._counts = Counter()
        self._contexts = Counter()
        for ngram, count in counts.items():
            for start in range(NGRAM_ORDER):
                self._counts[ngram[start:]] += count
                self._contexts[ngram[start:-1]] += count
        self._unseen = 1 / (1 + sum(len(ngram) == 1 for ngram in self._counts))
        self._steps: dict[str, tuple[str, float]] = {}

    @classmethod
    def from_totals(
        cls, counts: NgramCounts, context_counts: NgramCounts, alphabet_size: int
    ) -> CharacterModel:
        """Build a model from precomputed n-gram and context counts for every order."""
        model = cls({})
        model._counts, model._contexts, model._unseen = (
            counts,
            context_counts,
            1 / (1 + alphabet_size),
        )
        return model

    def step(self, context: str, character: str) -> tuple[str, float]:
        """Return the next context and the cost of ``character``. Any non-letter ends the word."""
        transition = self._steps.get(context + character)
        if transition is None:
            if len(self._steps) >= _STEP_CACHE_SIZE:
                self._steps.clear()
            transition = self._steps[context + character] = self._new_step(
                context, character
            )
        return transition

    def _new_step(self, context: str, character: str) -> tuple[str, float]:
        if character.isalpha():
            return context[1:] + character, self._cost(context + character)
        return WORD_START, (
            0.0 if context == WORD_START else self._cost(context + WORD_BOUNDARY)
        )

    def _cost(self, ngram: str) -> float:
        probability = self._unseen
        for start in reversed(range(NGRAM_ORDER)):
            if not (total := self._contexts.get(ngram[start:-1])):
                break
            relative_frequency = self._counts.get(ngram[start:], 0) / total
            probability = (1 - _BACKOFF) * relative_frequency + _BACKOFF * probability
        return -math.log(probability)


def restore_word(word: str, model: CharacterModel) -> str:
    """Return the most likely intended spelling of a lowercase word.

    Alternatives are considered only if the word contains letters and also has an obfuscation
    symbol, a tripled letter or a double letter that is unlikely under the model.
    """
    core = word.lstrip(OPENING).rstrip(CLOSING)
    is_suspect = _OBFUSCATION_PATTERN.search(core) or _has_unlikely_double(core, model)
    if not is_suspect or not _LETTER_PATTERN.search(core):
        return word.replace(GAP, " ")
    return viterbi([*readings(word), [(WORD_BOUNDARY, 0.0)]], model)[:-1]


def restore_pieces(fragments: list[str], model: CharacterModel) -> str:
    """Return the most likely text for adjacent fragments, where any gap may be inside a word."""
    gap_options = [(WORD_BOUNDARY, 0.0), ("", JOIN_COST)]
    lattice = [
        options
        for fragment in fragments
        for options in (gap_options, *readings(fragment))
    ]
    return viterbi([*lattice[1:], [(WORD_BOUNDARY, 0.0)]], model)[:-1]


def _has_unlikely_double(word: str, model: CharacterModel) -> bool:
    """Return whether any repeated letter's model cost exceeds the channel cost of doubling it."""
    padded = WORD_START + word
    for match in _DOUBLE_LETTER_PATTERN.finditer(padded):
        position = match.end() - 1
        if (
            model.step(padded[position - NGRAM_ORDER + 1 : position], padded[position])[
                1
            ]
            > _DOUBLED_LETTER_COST
        ):
            return True
    return False


def readings(word: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the lattice: candidate ``(text, cost)`` pairs for each run of identical characters."""
    runs = ["".join(run) for _, run in groupby(word)]
    core_start = len(word) - len(word.lstrip(OPENING))
    core_end = len(word.rstrip(CLOSING))
    num_separators = sum(run[0] in SEPARATORS for run in runs[1:-1])
    is_spaced_out = num_separators >= 2 and 3 * num_separators >= len(runs)
    position = 0
    for run in runs:
        character = run[0]
        is_inside = core_start <= position < core_end
        position += len(run)
        if character.isalpha():
            yield _elongation_candidates(run, 0.0)
            continue
        if character == GAP:
            options = [(" ", _WORD_BOUNDARY_COST)]
        elif character in SEPARATORS and is_spaced_out:
            options = [(run, _WORD_BOUNDARY_COST * is_inside)]
        else:
            options = [
                (run, _STRAY_SYMBOL_COST if is_inside and character in LEET else 0.0)
            ]
        if character in SEPARATORS and is_inside:
            options.append(
                ("", _SPACED_OUT_COST if is_spaced_out else _WORD_SPLIT_COST)
            )
        for letter in LEET.get(character, ""):
            cost = (
                _SUBSTITUTION_COST
                + math.log(len(LEET[character]))
                + _STRAY_SYMBOL_COST * (not is_inside)
            )
            options += _elongation_candidates(letter * len(run), cost)
        yield options


def _elongation_candidates(run: str, cost: float) -> list[tuple[str, float]]:
    if len(run) == 1:
        return [(run, cost)]
    if len(run) == 2:
        return [(run, cost), (run[0], cost + _DOUBLED_LETTER_COST)]
    return [
        (run[:3], cost + _KEEP_TRIPLE_COST),
        *((run[:n], cost + _ELONGATION_COST) for n in (2, 1)),
    ]


def viterbi(lattice: list[list[tuple[str, float]]], model: CharacterModel) -> str:
    """Decode the path with the lowest combined channel and model cost, using beam pruning."""
    paths: dict[str, tuple[float, tuple]] = {WORD_START: (0.0, ())}
    for options in lattice:
        next_paths: dict[str, tuple[float, tuple]] = {}
        for previous_context, (path_cost, backpointer) in paths.items():
            for text, channel_cost in options:
                context = previous_context
                total_cost = path_cost + channel_cost
                for character in text:
                    context, cost = model.step(context, character)
                    total_cost += cost
                if context not in next_paths or total_cost < next_paths[context][0]:
                    next_paths[context] = total_cost, (backpointer, text)
        paths = next_paths if len(next_paths) == 1 else _prune_beam(next_paths)

    _, backpointer = next(iter(paths.values()))
    parts = []
    while backpointer:
        backpointer, text = backpointer
        parts.append(text)
    return "".join(reversed(parts))


def _prune_beam(
    paths: dict[str, tuple[float, tuple]],
) -> dict[str, tuple[float, tuple]]:
    """Keep up to ``_MAX_PATHS`` paths within the beam threshold, in ascending order of cost."""
    ranked = sorted(paths, key=lambda context: paths[context][0])[:_MAX_PATHS]
    max_cost = paths[ranked[0]][0] + _BEAM_THRESHOLD
    return {
        context: paths[context] for context in ranked if paths[context][0] <= max_cost
    }
