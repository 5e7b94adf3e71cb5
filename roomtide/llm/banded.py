"""Exact banded alignment that extends outward from anchors, vectorized across anchors."""

from __future__ import annotations

import numpy as np

_ANCHOR_BATCH_SIZE = 2048
_MIN_ANCHORS_TO_PREFILTER = 512
_MIN_SOURCES_FOR_BANDING = 64
_EPSILON = 1e-9
# Edit and word limits for checking an extension. Extensions that exceed them are assumed feasible.
_BAND_SLACK = 4
_EXTENSION_ROWS = 32


def max_passage_edits(min_words: int, max_edit_rate: float) -> int:
    """Return the edit limit for passages under ``2 * min_words``. Longer passages contain one."""
    return int((2 * min_words - 1) * max_edit_rate)


def passages_through(
    words: np.ndarray, anchors: np.ndarray, min_words: int, max_edit_rate: float
) -> np.ndarray:
    """Return ``(anchor, start, end, source_start, source_end, edits)`` per anchor with a passage.

    An anchor is a row of indices into ``words``: ``(position, low, high)`` for a word and the
    passage's bounds, followed by the same for its source. It lies in an exact run shorter than
    ``min_words``. Of the passages containing that run's start, the one with the largest remaining
    edit budget is selected.
    """
    passages = [np.empty((0, 6), np.int64)]
    max_edits = max_passage_edits(min_words, max_edit_rate)
    max_rows = 3 * min_words
    for offset in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch = anchors[offset : offset + _ANCHOR_BATCH_SIZE]
        positions, low, high = batch.T.reshape(2, 3, -1).swapaxes(0, 1)
        positions = _find_run_starts(words, positions, low)
        left, left_shifts = _compute_prefix_edits(
            words, positions - 1, positions - low, -1, max_rows, max_edits
        )
        right, right_shifts = _compute_prefix_edits(
            words, positions, high - positions, 1, max_rows, max_edits
        )
        left_budget, right_budget = (
            _remaining_edit_budget(edits, max_edits, max_edit_rate)
            for edits in (left, right)
        )
        min_right_lengths = np.clip(min_words - np.arange(len(left)), 0, len(right) - 1)
        budget = (
            left_budget
            + np.maximum.accumulate(right_budget[::-1])[::-1][min_right_lengths]
        )
        matched = np.flatnonzero(budget.max(axis=0) > -_EPSILON)
        left_lengths = _last_argmax(budget[:, matched])
        meets_min_length = (
            np.arange(len(right))[:, None] >= min_right_lengths[left_lengths]
        )
        right_lengths = _last_argmax(
            np.where(meets_min_length, right_budget[:, matched], -np.inf)
        )
        starts = positions[:, matched] - left_lengths
        ends = positions[:, matched] + right_lengths
        starts[1] -= left_shifts[left_lengths, :, matched].argmin(axis=1) - max_edits
        ends[1] += right_shifts[right_lengths, :, matched].argmin(axis=1) - max_edits
        edits = left[left_lengths, matched] + right[right_lengths, matched]
        passages.append(
            np.column_stack(
                [offset + matched, starts[0], ends[0], starts[1], ends[1], edits]
            )
        )
    return np.concatenate(passages)


def _find_run_starts(
    words: np.ndarray, positions: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Find the start of each exact run, so that all seeds in a run give the same result."""
    starts = positions.copy()
    active = np.arange(positions.shape[1])
    while len(active):
        previous = starts[:, active] - 1
        active = active[
            (previous >= low[:, active]).all(axis=0) & np.equal(*words[previous])
        ]
        starts[:, active] -= 1
    return starts


def prefilter_anchors(
    words: np.ndarray, anchors: np.ndarray, min_words: int, max_edit_rate: float
) -> np.ndarray:
    """Filter the anchors of one query range to those whose source may contain a matching passage.

    Repetitive texts match on many diagonals, and one local alignment per source covers them all.
    At +9 per word and -10 per edit, the shortest passage with the most edits sets the minimum score.
    """
    _, first_indices, sources = np.unique(
        anchors[:, 4], return_index=True, return_inverse=True
    )
    if len(anchors) < max(_MIN_ANCHORS_TO_PREFILTER, 4 * len(first_indices)):
        return anchors
    (_, low, high), max_edits = anchors[0, :3], max_passage_edits(
        min_words, max_edit_rate
    )
    shifts = anchors[:, 3] - anchors[:, 0]
    np.minimum.at(min_shifts := shifts[first_indices], sources, shifts)
    np.maximum.at(
        widths := np.zeros_like(min_shifts),
        sources,
        shifts - min_shifts[sources] + 2 * max_edits,
    )
    query = words[low:high, None]
    width = int(widths.max())
    if (is_narrow := 2 * widths < width).sum() >= _MIN_SOURCES_FOR_BANDING:
        groups = anchors[is_narrow[sources]], anchors[~is_narrow[sources]]
        return np.vstack(
            [
                prefilter_anchors(words, group, min_words, max_edit_rate)
                for group in groups
            ]
        )
    size = len(query) + width
    reversed_sources = words.take(
        low + min_shifts - max_edits + np.arange(size)[::-1, None], mode="clip"
    )
    # Scores on the last two antidiagonals, indexed by 1-based query position.
    older, newer, best, zero = np.zeros(
        (4, len(query) + 1, len(first_indices)), np.int16
    )
    for antidiag in range(len(query) + size - 1):
        start = max((antidiag - width + 1) // 2, 0)
        stop = min(antidiag // 2 + 1, len(query))
        source_words = reversed_sources[
            size - 1 - antidiag + start : size - 1 - antidiag + stop
        ]
        scores = (query[start:stop] == source_words) * np.int16(10) + older[start:stop]
        np.maximum(scores, newer[start:stop], out=scores)
        np.maximum(scores - 1, newer[start + 1 : stop + 1] - 10, out=scores)
        np.maximum(scores, zero[start:stop], out=older[start + 1 : stop + 1])
        np.maximum(scores, best[start:stop], out=best[start:stop])
        older, newer = newer, older
    min_score = min(
        (9 - 10 * max_edit_rate) * min_words - _EPSILON, np.iinfo(best.dtype).max // 2
    )
    return anchors[(best.max(axis=0) >= min_score)[sources]]


def can_extend(
    words: np.ndarray,
    positions: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
    max_deficit: int,
    max_edit_rate: float,
) -> np.ndarray:
    """Check if a prefix may meet ``max_edit_rate`` while never over budget by more than ``max_deficit``.

    True if a prefix does so within a narrow band, or extends far enough to leave the band.
    """
    max_edits = max_deficit + _BAND_SLACK
    edits = _compute_prefix_edits(
        words, positions, max_lengths, step, _EXTENSION_ROWS, max_edits
    )[0]
    budget = _remaining_edit_budget(edits, max_edits, max_edit_rate)
    lengths = np.arange(len(edits))[:, None]
    leaves_band = (
        max_edit_rate * (lengths + max_edits - edits) + _EPSILON
        >= max_edits - max_deficit
    )
    leaves_band |= lengths + max_edits >= _EXTENSION_ROWS
    return (budget[1:] > -_EPSILON).any(axis=0) | (
        leaves_band & (edits <= max_edits)
    ).any(axis=0)


def can_stretch(
    words: np.ndarray,
    cores: np.ndarray,
    bounds: np.ndarray,
    min_words: int,
    max_edit_rate: float,
) -> np.ndarray:
    """Check whether each core may lie in a passage within the edit budget for ``2 * min_words``.

    A core is ``(start, end, source_start, source_end, edits)``; its bounds use the same order.
    """
    max_edits = int(2 * min_words * max_edit_rate)
    max_rows = 3 * min_words
    starts, ends = cores.T[0:4:2], cores.T[1:4:2]
    left_budget, right_budget = (
        _remaining_edit_budget(
            _compute_prefix_edits(
                words, positions, max_lengths, step, max_rows, max_edits
            )[0],
            max_edits,
            max_edit_rate,
        )
        for positions, max_lengths, step in (
            (starts - 1, starts - bounds.T[0:4:2], -1),
            (ends, bounds.T[1:4:2] - ends, 1),
        )
    )
    lengths = ends[0] - starts[0]
    min_right_lengths = np.clip(
        min_words - lengths - np.arange(len(left_budget))[:, None],
        0,
        len(right_budget) - 1,
    )
    budget = left_budget + np.take_along_axis(
        np.maximum.accumulate(right_budget[::-1])[::-1], min_right_lengths, axis=0
    )
    may_continue = np.isfinite(
        np.vstack(
            [left_budget[max_rows - max_edits :], right_budget[max_rows - max_edits :]]
        )
    ).any(axis=0)
    return may_continue | (
        budget.max(axis=0) + max_edit_rate * lengths - cores[:, 4] > -_EPSILON
    )


def _remaining_edit_budget(
    edits: np.ndarray, max_edits: int, max_edit_rate: float
) -> np.ndarray:
    return np.where(
        edits > max_edits,
        -np.inf,
        max_edit_rate * np.arange(len(edits))[:, None] - edits,
    )


def _last_argmax(values: np.ndarray) -> np.ndarray:
    return (
        len(values) - 1 - (values[::-1] > values.max(axis=0) - _EPSILON).argmax(axis=0)
    )


def _compute_prefix_edits(
    words: np.ndarray,
    positions: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
    max_rows: int,
    max_edits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the edit distances of prefixes that end in matching words.

    Return two arrays, indexed by ``(length, anchor)`` and by ``(length, shift, anchor)``.
    ``positions`` and ``max_lengths`` have one row per text. A shift is the number of extra source
    words, from ``-max_edits`` to ``max_edits``. Values above ``max_edits`` mean that no such prefix
    exists, as in the last row.
    """
    width = 2 * max_edits + 1
    dtype = np.min_scalar_type(4 * (max_edits + 1))
    sentinel = dtype.type(max_edits + 1)
    source = np.zeros((max_rows + width, positions.shape[1]), words.dtype)
    out_of_bounds = np.ones(source.shape, bool)

    def load_source_row(offset: int) -> None:
        source[max_edits + offset] = words.take(
            positions[1] + step * offset, mode="clip"
        )
        out_of_bounds[max_edits + offset] = offset >= max_lengths[1]

    for offset in range(max_edits):
        load_source_row(offset)
    sentinel_row = np.full((width, positions.shape[1]), sentinel)
    edits = sentinel_row.copy()
    dp_rows = [sentinel_row.copy()]
    edits[max_edits:], dp_rows[0][max_edits] = np.arange(max_edits + 1)[:, None], 0
    for row in range(max_rows):
        if not ((edits.min(axis=0) < sentinel) & (row < max_lengths[0])).any():
            break
        load_source_row(row + max_edits)
        mismatches = source[row : row + width] != words.take(
            positions[0] + step * row, mode="clip"
        )
        mismatches |= out_of_bounds[row : row + width] | (row >= max_lengths[0])
        previous_edits = edits
        edits = edits + mismatches.view(np.uint8)
        dp_rows.append(np.maximum(edits, mismatches.view(np.uint8) * sentinel))
        np.minimum(edits[:-1], previous_edits[1:] + 1, out=edits[:-1])
        for gap in (1 << bit for bit in range(max_edits.bit_length())):
            np.minimum(edits[gap:], edits[:-gap] + gap, out=edits[gap:])
        np.minimum(edits, sentinel_row, out=edits)
    edits_by_shift = np.array([*dp_rows, sentinel_row])
    return edits_by_shift.min(axis=1), edits_by_shift
