"""Vectorised scoring of the gaps between words, to find spaces that may split a single word."""

from __future__ import annotations

from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm.batches import WordCache, RaggedArray
from roomtide.llm.lattice import (
    WORD_BOUNDARY,
    JOIN_COST,
    NGRAM_ORDER,
    WORD_START,
    CharacterModel,
)

# Number of letters on each side of a gap that fall in an n-gram spanning it once it is removed.
_CONTEXT_LENGTH = NGRAM_ORDER - 1


class GapFilter:
    def __init__(self, model: CharacterModel):
        self._model = model
        self._memo = WordCache(pa.float64(), max_bytes=8 << 20)

    def doubtful(self, vocabulary: pa.StringArray, word_ids: RaggedArray) -> np.ndarray:
        """Return a mask of words where removing the preceding gap can outweigh the join cost.

        The gains on both sides of a very short fragment add up, so each gap needs only half.
        """
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -_CONTEXT_LENGTH
        ).dictionary_encode()
        prefixes = pc.utf8_slice_codeunits(
            vocabulary, 0, _CONTEXT_LENGTH
        ).dictionary_encode()
        tails = pa.array(
            [
                _pad_leading_letters(s[::-1])[::-1]
                for s in suffixes.dictionary.to_pylist()
            ],
            "string",
        )
        heads = pa.array(
            [_pad_leading_letters(p) for p in prefixes.dictionary.to_pylist()], "string"
        )
        left = suffixes.indices.to_numpy()[np.roll(word_ids.values, 1)]
        right = prefixes.indices.to_numpy()[word_ids.values]

        gain = self._costs(_concat_strings(tails, WORD_BOUNDARY))[left]
        word_start_costs = np.zeros(len(heads))
        for n in range(_CONTEXT_LENGTH):
            before = pc.utf8_slice_codeunits(tails, n).dictionary_encode()
            after = pc.utf8_slice_codeunits(heads, 0, n + 1).dictionary_encode()
            word_start_costs += self._costs(
                _concat_strings(WORD_START[n:], after.dictionary)
            )[after.indices]
            pairs = before.indices.to_numpy().astype(np.int64)[left] << 32
            pairs = pa.array(
                pairs | after.indices.to_numpy()[right]
            ).dictionary_encode()
            before_ids, after_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            ngrams = _concat_strings(
                before.dictionary.take(before_ids), after.dictionary.take(after_ids)
            )
            gain -= self._costs(ngrams)[pairs.indices.to_numpy()]

        is_short = (pc.utf8_length(vocabulary).to_numpy() < _CONTEXT_LENGTH)[
            word_ids.values
        ]
        threshold = np.where(is_short | np.roll(is_short, 1), JOIN_COST / 2, JOIN_COST)
        is_candidate = gain + word_start_costs[right] > threshold
        is_candidate &= np.asarray(pc.not_equal(tails, WORD_START))[left]
        is_candidate &= np.asarray(pc.not_equal(heads, WORD_START))[right]
        is_candidate[word_ids.bounds[:-1][word_ids.sizes > 0]] = False
        return is_candidate

    def _costs(self, ngrams: pa.StringArray) -> np.ndarray:
        def compute_costs(uncached: pa.StringArray) -> pa.Array:
            costs = [
                (
                    0.0
                    if ngram.endswith(2 * WORD_BOUNDARY)
                    else self._model.step(ngram[:-1], ngram[-1])[1]
                )
                for ngram in uncached.to_pylist()
            ]
            return pa.array(costs, pa.float64())

        encoded = ngrams.dictionary_encode()
        return self._memo.apply(compute_costs, encoded.dictionary).to_numpy()[
            encoded.indices.to_numpy()
        ]


def _pad_leading_letters(text: str) -> str:
    """Return the leading letters of ``text``, right-padded with word boundaries."""
    return "".join(takewhile(str.isalpha, text)).ljust(_CONTEXT_LENGTH, WORD_BOUNDARY)


def _concat_strings(left: pa.Array | str, right: pa.Array | str) -> pa.StringArray:
    return pc.binary_join_element_wise(left, right, "")
