"""Score deobfuscated text for toxicity using word fragments learned from labelled documents.

The model is a noisy-OR: each feature independently makes a text toxic with some probability. An
insult therefore has the same weight regardless of text length, and non-toxic text cannot dilute
it. Each fragment (a word or character n-gram) yields two binary features: occurrence and nearby
repetition. The latter distinguishes sustained abuse from occasional use of an ambiguous word.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import RaggedArray, sizes_to_offsets, slice_batches
from roomtide.llm.deobfuscation import Deobfuscator
from roomtide.llm.frames import bounded_sample, deduplicate_by_key, select_texts
from roomtide.workspace import materialize

THRESHOLD = 0.5

_FRAGMENT_LENGTHS = (5, 6)
_MIN_TOXIC_SUPPORT = 2
# A fragment counts as repeated if it recurs within this many characters (about a paragraph).
_MAX_REPEAT_DISTANCE = 1000
# Smoothing pseudo-count of non-toxic examples added to every feature.
_NON_TOXIC_PRIOR = 1.0
_EM_ITERATIONS = 200
_MIN_PROBABILITY = 1e-3

_NOT_LETTERS = (string.punctuation + string.digits).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


class FeatureProbabilities(NamedTuple):
    """Noisy-OR probabilities for a fragment's occurrence and repetition features."""

    occurring: float
    repeated: float


class ToxicityModel:
    """Noisy-OR toxicity classifier trained on ``documents`` and ``labels (doc_id, toxic)``.

    The deobfuscator's character model is trained on all documents, without labels. The classifier
    trains on at most ``max_examples`` labelled ids and uses the ``max_fragments`` fragments most
    associated with toxic labels. Null ids and labels are ignored; duplicate ids resolve to their
    maximum label and text. Without toxic examples, no text reaches the threshold.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_fragments: int = 4096,
        seed: int = 0,
    ):
        self.deobfuscator = Deobfuscator(documents)
        examples = materialize(
            _sample_training_examples(documents, labels, max_examples, seed).select(
                "toxic", self.deobfuscator.restored(F.col("text")).alias("text")
            )
        )
        num_examples, num_toxic = examples.selectExpr(
            "count(*)", "count_if(toxic)"
        ).first()
        candidates = (
            _select_predictive_fragments(examples, num_examples, num_toxic)
            .limit(max_fragments)
            .toArrow()
        )
        fragments = candidates["fragment"].to_pylist()
        feature_probs, self.base_chance = _fit_noisy_or(
            *_extract_features(examples, fragments), num_examples
        )
        fragment_probs = zip(
            fragments,
            map(FeatureProbabilities._make, feature_probs.reshape(-1, 2).tolist()),
        )
        self.chances = {
            fragment: probs
            for fragment, probs in fragment_probs
            if max(probs) > _MIN_PROBABILITY
        }

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. Null or empty text scores ``base_chance``."""
        extractor = _FeatureExtractor(list(self.chances))
        non_toxic_probs = 1 - np.ravel(list(self.chances.values()))
        base_non_toxic_prob = 1 - self.base_chance

        @F.arrow_udf("double")
        def noisy_or(texts: pa.Array) -> pa.Array:
            scores = [
                1
                - base_non_toxic_prob
                * non_toxic_probs[extractor.find(text.as_py())].prod()
                for text in texts
            ]
            return pa.array(scores, pa.float64())

        return noisy_or(self.deobfuscator.restored(text))

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row, including duplicates and null ids."""
        return select_texts(documents).select(
            "doc_id", self.score(F.col("text")).alias("score")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold."""
        return documents.filter(self.score(F.col("text")) < threshold)


def _normalize_and_pad(text: str) -> str:
    """Replace digits and punctuation in deobfuscated text with spaces, and pad both ends."""
    return f" {text.encode().translate(_TO_SPACES).decode()} "


class _FeatureExtractor:
    """Extracts features in one pass: ``2n`` if fragment ``n`` occurs, ``2n + 1`` if repeated."""

    def __init__(self, fragments: Sequence[str]):
        self._fragments = fragments

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for fragment_id, fragment in enumerate(self._fragments):
            automaton.add_word(fragment, fragment_id)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[int]:
        matches = (
            self._automaton.iter(_normalize_and_pad(text)) if self._fragments else ()
        )
        features, repeat_window_ends = set(), {}
        for position, fragment_id in matches:
            features.add(
                2 * fragment_id + (position <= repeat_window_ends.get(fragment_id, -1))
            )
            repeat_window_ends[fragment_id] = position + _MAX_REPEAT_DISTANCE
        return sorted(features)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled_labels = materialize(
        bounded_sample(valid_labels, "doc_id", max_examples, seed)
    )
    return deduplicate_by_key(
        select_texts(documents).join(F.broadcast(sampled_labels), "doc_id"),
        "doc_id",
        "text",
    )


def _extract_fragments(text: str) -> set[str]:
    """Return each word and its character n-grams, with spaces marking word boundaries."""
    words = {f" {word} " for word in _normalize_and_pad(text).split(" ") if word}
    return words.union(
        word[start : start + length]
        for word in words
        for length in _FRAGMENT_LENGTHS
        for start in range(len(word) - length + 1)
    )


def _select_predictive_fragments(
    examples: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Select fragments that more than double the odds of toxicity, strongest evidence first."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=2 << 20):
            doc_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                doc_counts.update(fragments := _extract_fragments(text))
                toxic_counts.update(fragments if is_toxic else ())
            yield pa.record_batch(
                {
                    "fragment": pa.array(list(doc_counts), pa.string()),
                    "uses": pa.array(list(doc_counts.values()), pa.int64()),
                    "toxic_uses": pa.array(
                        [toxic_counts.get(f, 0) for f in doc_counts], pa.int64()
                    ),
                }
            )

    toxic_rate = F.col("toxic_uses") / (F.col("uses") + _NON_TOXIC_PRIOR)
    base_rate = max(num_toxic, 1) / (num_examples + 1)
    min_toxic_rate = 2 * base_rate / (1 + base_rate)
    return (
        examples.mapInArrow(
            count_partition, "fragment string, uses bigint, toxic_uses bigint"
        )
        .groupBy("fragment")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic_uses").alias("toxic_uses"))
        .filter(
            (F.col("toxic_uses") >= _MIN_TOXIC_SUPPORT) & (toxic_rate > min_toxic_rate)
        )
        .orderBy(
            F.desc(F.col("toxic_uses") * F.log(toxic_rate / base_rate)), "fragment"
        )
    )


def _extract_features(
    examples: DataFrame, fragments: list[str]
) -> tuple[RaggedArray, np.ndarray]:
    """Return each toxic example's features, and each feature's count across all examples."""
    extractor = _FeatureExtractor(fragments)

    @F.arrow_udf("array<int>")
    def find_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extractor.find(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    features_df = materialize(
        examples.select("toxic", find_features("text").alias("cues"))
    )
    counts = (
        features_df.select(F.explode("cues").alias("cue"))
        .groupBy("cue")
        .count()
        .toArrow()
    )
    doc_counts = np.zeros(2 * len(fragments))
    doc_counts[counts["cue"].to_numpy()] = counts["count"].to_numpy()
    toxic_features = features_df.filter("toxic").toArrow()["cues"].combine_chunks()
    return (
        RaggedArray(
            toxic_features.flatten().to_numpy(),
            sizes_to_offsets(toxic_features.value_lengths().to_numpy()),
        ),
        doc_counts,
    )


def _fit_noisy_or(
    toxic_features: RaggedArray, doc_counts: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Estimate feature probabilities and the leak probability by expectation maximisation.

    The leak probability is the score of a text with no features. ``toxic_features`` holds the
    features of each toxic example. Features compete for responsibility, so one that merely
    co-occurs with real insults is explained away by them.
    """
    example_ids = np.repeat(np.arange(len(toxic_features.sizes)), toxic_features.sizes)
    feature_probs = np.full(len(doc_counts), 0.01)
    leak_prob = 0.01
    for _ in range(_EM_ITERATIONS):
        log_non_toxic = np.bincount(
            example_ids,
            np.log1p(-feature_probs[toxic_features.values]),
            len(toxic_features.sizes),
        )
        toxic_probs = -np.expm1(log_non_toxic + np.log1p(-leak_prob))
        expected_counts = np.bincount(
            toxic_features.values,
            feature_probs[toxic_features.values] / toxic_probs[example_ids],
            len(doc_counts),
        )
        feature_probs = expected_counts / (doc_counts + _NON_TOXIC_PRIOR)
        leak_prob = ((leak_prob / toxic_probs).sum() + 0.1) / (num_examples + 1)
    return feature_probs, float(leak_prob)
