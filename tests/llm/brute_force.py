"""Brute-force reference implementations of the operators."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def load_reference_encoder(path):
    """Return a function that encodes a full text to token IDs with the tokenizer's own library."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_edit_distance(left: list, right: list, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance by dynamic programming.

    With ``anywhere``, return the distance to the closest contiguous span of ``right``.
    """
    row = [0 if anywhere else j for j in range(len(right) + 1)]
    for i, left_symbol in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_symbol != right_symbol),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def reference_groups(fingerprints):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance 4."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if ((left ^ right) % 2**64).bit_count() <= 4 and right not in groups[left]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups([fingerprint for _, fingerprint in doc_fingerprints])
    docs_with_ids = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (i for i, v in docs_with_ids if v in groups[fingerprint]), default=None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def find_repeated_word_positions(rows, length=50):
    """Return ``(doc_id, position)`` for each word in an n-gram shared with a lower-ID document."""
    first_doc_by_ngram, repeated_positions = {}, set()
    for doc_id, text in sorted(rows):
        words = (text or "").encode().lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + length]), doc_id
                )
                < doc_id
            ):
                repeated_positions.update(
                    (doc_id, position) for position in range(start, start + length)
                )
    return repeated_positions


def contains_passage(words, source, min_words=50):
    """Return whether a span of at least ``min_words`` words approximately matches a source span.

    The first and last words must match, and the edit distance must be at most 20% of its length.
    """
    match_matrix = np.array(words)[:, None] == np.array(source)
    offsets = np.arange(len(source))
    # One row per start position in words, and one column per end position in the source.
    distances = np.full((len(words), len(source)), np.inf)
    for end, is_match in enumerate(match_matrix):
        diagonal_costs = (
            np.pad(distances[:, :-1], ((0, 0), (1, 0)), constant_values=np.inf)
            + ~is_match
        )
        diagonal_costs[end] = np.where(is_match, 0, np.inf)
        lengths = end + 1 - np.arange(len(words))[:, None]
        if (is_match & (lengths >= min_words) & (5 * diagonal_costs <= lengths)).any():
            return True
        distances = (
            np.minimum.accumulate(
                np.minimum(diagonal_costs, distances + 1) - offsets, axis=1
            )
            + offsets
        )
    return False


def get_covered_word_positions(passages):
    return {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def compute_recall(results, matrix, query_ids, k=5):
    """Validate scores and ranking, then return recall@k. IDs are row indices into ``matrix``."""
    hits = 0
    for query_id in query_ids:
        similarities = l2_normalize(matrix) @ l2_normalize(matrix[query_id])
        similarities[query_id] = -np.inf
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert all(
            row.score == pytest.approx(similarities[row.vec_id], 1e-12) for row in rows
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in rows} & set(np.argsort(-similarities)[:k]))
    return hits / (k * len(query_ids))
