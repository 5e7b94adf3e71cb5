"""The CGK embedding of edit distance into Hamming distance, with locality-sensitive hashing.

At each step, a random walk emits the current symbol and advances if a random bit for that step and
symbol is set. Two walks with the same random bits diverge at an edit, but tend to resynchronize
(Chakraborty, Goldenberg and Koucký, 2016). Similar strings therefore agree in many coordinates,
and are likely to agree in a few sampled ones (Zhang and Zhang, 2017).
"""

from __future__ import annotations

import numpy as np

from roomtide.llm.batches import hash_integers

MAX_WORDS = 64
_STEPS_PER_WORD = 2
_PADDING_SYMBOL = 0
_TRIALS = 400
_MAX_WALKS = 4096
# Edit types as (symbols removed, symbols added): a uniform mix, then each type alone.
_EDIT_MIXES = ([(1, 1), (1, 0), (0, 1)], [(1, 0)], [(0, 1)], [(1, 1)])
_COORDINATE_BATCH_SIZE = 1 << 21


class WalkHasher:
    """Computes ``walks * samplings`` signatures per string, each sampling one walk's coordinates."""

    def __init__(
        self, walks: int, samplings: int = 6, num_coordinates: int = 4, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self.walks = walks
        multipliers = rng.integers(
            1 << 32, size=(_STEPS_PER_WORD * MAX_WORDS, walks), dtype=np.uint32
        )
        self._coins = multipliers | 1
        self._sampled = rng.random((walks, samplings, num_coordinates))
        self._weights = rng.integers(1 << 64, size=self._sampled.shape, dtype=np.uint64)

    @classmethod
    def for_recall(
        cls, recall: float, max_edit_rate: float, seed: int = 0
    ) -> WalkHasher:
        """Build a hasher with enough walks to reach ``recall`` on random edits of each type.

        Trial strings have the maximum number of edits, at the shortest and longest lengths that
        allow that many. Deletions or insertions alone are harder than a mix, whose shifts cancel.
        """
        rng = np.random.default_rng(seed)
        max_edits = int(MAX_WORDS * max_edit_rate)
        lengths = {
            MAX_WORDS,
            round(max_edits / max_edit_rate) if max_edits else MAX_WORDS,
        }
        trials = [
            _generate_trials(n, max_edits, mix, rng)
            for mix in _EDIT_MIXES
            for n in sorted(lengths)
        ]
        walks = 2
        while walks <= _MAX_WALKS:
            hasher = cls(walks, seed=seed)
            if all(hasher._share_found(*trial) >= recall for trial in trials):
                return hasher
            walks += (walks + 1) // 2
        raise ValueError(
            f"A recall of {recall} is out of reach at {max_edit_rate} edits per word."
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of rows of 32-bit symbols, indexed by ``(step, walk, row)``."""
        num_windows, length = windows.shape
        # The padding symbol's random bit is always 0, so a walk never advances past it.
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=_PADDING_SYMBOL)
        pointers = np.tile(np.arange(num_windows) * (length + 1), (self.walks, 1))
        embedded = np.empty(
            (_STEPS_PER_WORD * length, self.walks, num_windows), np.uint32
        )
        for step_symbols, multipliers in zip(embedded, self._coins):
            padded.take(pointers, out=step_symbols, mode="clip")
            pointers += (step_symbols * multipliers[:, None]) >> 31
        return embedded

    def signatures(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a row of signatures per window, hashing duplicates (as in repetitive text) once."""
        result = np.empty((len(starts), self._weights[..., 0].size), np.uint64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            num_coordinates = len(indices) * _STEPS_PER_WORD * length * self.walks
            for batch in np.array_split(
                indices, 1 + num_coordinates // _COORDINATE_BATCH_SIZE
            ):
                windows = symbols.take(
                    starts[batch, None] + np.arange(length), mode="clip"
                )
                keys = windows.view(f"V{4 * length}").ravel()
                _, first_indices, inverse = np.unique(
                    keys, return_index=True, return_inverse=True
                )
                result[batch] = self._sign(windows[first_indices])[inverse]
        return result

    def _share_found(self, originals: np.ndarray, *windows: np.ndarray) -> float:
        expected = self._sign(originals)
        unmatched = np.arange(len(originals))
        for batch in windows:
            if len(unmatched):
                unmatched = unmatched[
                    (self._sign(batch[unmatched]) != expected[unmatched]).all(axis=1)
                ]
        return 1 - len(unmatched) / len(originals)

    def _sign(self, windows: np.ndarray) -> np.ndarray:
        """Compute signatures salted with the window length, so different lengths never match."""
        num_windows, length = windows.shape
        steps = (_STEPS_PER_WORD * length * self._sampled).astype(int)
        sampled = self.embed(windows)[steps, np.arange(self.walks)[:, None, None]]
        sums = ((sampled + np.uint64(length << 32)) * self._weights[..., None]).sum(
            axis=2
        )
        return hash_integers(sums).reshape(-1, num_windows).T


def _generate_trials(
    length: int, num_edits: int, mix: list[tuple[int, int]], rng: np.random.Generator
) -> np.ndarray:
    """Generate random strings, each with windows sliding from an edited copy's start to its end."""
    trials = []
    for text in rng.integers(1, 1 << 32, size=(_TRIALS, 3 * length)).tolist():
        original = text[length : 2 * length]
        for position in sorted(
            length + rng.choice(length, num_edits, replace=False), reverse=True
        ):
            removed, added = mix[rng.integers(len(mix))]
            text[position : position + removed] = [rng.integers(1, 1 << 32)] * added
        starts = np.linspace(length, len(text) - 2 * length, num_edits + 1, dtype=int)
        trials.append([original, *(text[start : start + length] for start in starts)])
    return np.array(trials, np.uint32).swapaxes(0, 1)
