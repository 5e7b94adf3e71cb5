"""Chain the seed matches of two word sequences, and align a chain into fuzzy passages."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched, compress, product
from typing import NamedTuple

import numpy as np

from roomtide.llm.banded import can_extend, can_stretch
from roomtide.llm.batches import RaggedArray
from roomtide.llm.edit_distance import edit_distance

# Chain score penalty per skipped word in either text. A matched word scores 1.
GAP_COST = 0.1
# X-drop threshold: stop extending a passage once its score is this many edits below its best.
_EDITS_BEHIND = 6
# Maximum words to scan past an anchor for an exact run. Gap merging and extension cover the rest.
_EXACT_REACH = 64
_CORES_AT_ONCE = 2048
_CHAINS_AT_ONCE = 128


class Match(NamedTuple):
    """A word range in a document and the matching range in its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def diagonal(self) -> int:
        return self.start - self.source_start


class MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries over ``(value, item)`` entries."""

    def __init__(self, size: int):
        self._best = [(-np.inf, -1)] * (size + 1)

    def store(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self._best):
            self._best[place] = max(self._best[place], entry)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        best = self._best[0]
        while place:
            best = max(best, self._best[place])
            place &= place - 1
        return best


def merge_seeds(seeds: list[list[int]], max_gap: int) -> list[Match]:
    """Merge ``(start, source_start, length)`` seeds into anchors, sorted by start.

    Seeds on the same diagonal that overlap or are within ``max_gap`` become one anchor.
    """
    merged: list[list[int]] = []
    for diag, start, end in sorted(
        [(pos - src_pos, pos, pos + n) for pos, src_pos, n in seeds]
    ):
        if not merged or diag != merged[-1][0] or start > merged[-1][2] + max_gap:
            merged.append([diag, start, end])
        elif end > merged[-1][2]:
            merged[-1][2] = end
    return sorted(
        [Match(start, end, start - diag, end - diag) for diag, start, end in merged]
    )


def find_best_predecessors(anchors: list[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and each anchor's predecessor.

    Anchors must be sorted by start. The gap cost is a sum over both texts, so it separates into one
    term per anchor. Once the sweep passes an anchor's end, the anchor is inserted into the tree,
    keyed by its end in the source.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = MaxFenwickTree(len(source_ends))
    pending = sorted(range(len(anchors)), key=lambda i: anchors[i].end, reverse=True)
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            previous = anchors[index := pending.pop()]
            value = scores[index] + GAP_COST * (previous.end + previous.source_end)
            tree.store(bisect_right(source_ends, previous.source_end), (value, index))
        value, index = tree.up_to(bisect_right(source_ends, anchor.source_start))
        prefix_score = value - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.end - anchor.start + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def build_chains(anchors: list[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition anchors into collinear chains, best first, splitting at gaps over ``max_gap``."""
    if len(anchors) == 1:
        yield anchors
        return
    scores, predecessors = find_best_predecessors(anchors)
    unassigned = set(range(len(anchors)))
    for index in sorted(unassigned, key=lambda i: -scores[i]):
        chain: list[Match] = []
        while index in unassigned and not (
            chain and _gap(anchors[index], chain[-1]) > max_gap
        ):
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _gap(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def align(
    texts: RaggedArray,
    sources: RaggedArray,
    anchors: Sequence[list[list[int]]],
    min_words: int,
    max_edit_rate: float,
) -> Iterator[tuple[int, Match]]:
    """Yield ``(row, passage)`` for alignments of at least ``min_words`` within ``max_edit_rate``.

    Most match ends cannot be extended, so a vectorized check prunes them before extension.
    """
    words = np.concatenate([texts.values, sources.values])
    offsets = texts.bounds
    source_offsets = len(texts.values) + sources.bounds
    limits = np.column_stack(
        [offsets[:-1], offsets[1:], source_offsets[:-1], source_offsets[1:]]
    )
    pairs = [(words[a:b], words[c:d]) for a, b, c, d in limits.tolist()]
    cores = (
        (row, core)
        for row in _filter_by_word_overlap(texts, sources, min_words, max_edit_rate)
        for core in _merge_exact_runs(
            *pairs[row], [Match(*a) for a in anchors[row]], max_edit_rate
        )
    )
    for batch in batched(cores, _CORES_AT_ONCE):
        ranges = limits[[row for row, _ in batch]]
        absolute_cores = np.array([core for _, core in batch])
        absolute_cores[:, :4] += ranges[:, [0, 0, 2, 2]]
        starts = absolute_cores.T[0:4:2]
        ends = absolute_cores.T[1:4:2]
        sides = (starts - 1, starts - ranges.T[::2], -1), (
            ends,
            ranges.T[1::2] - ends,
            1,
        )
        passages = np.array([core for _, core in batch])
        for side, (origins, max_lens, step) in enumerate(sides):
            is_feasible = can_extend(
                words, origins, max_lens, step, _EDITS_BEHIND, max_edit_rate
            )
            if active := list(compress(range(len(batch)), is_feasible)):
                deltas = _reach(
                    words, origins[:, active], max_lens[:, active], step, max_edit_rate
                )
                passages[np.ix_(active, [side, side + 2, 4])] += deltas * [
                    step,
                    step,
                    1,
                ]
        too_short = []
        for i, passage in enumerate(map(Match._make, passages.tolist())):
            if passage.end - passage.start >= min_words:
                yield batch[i][0], passage
            else:
                too_short.append(i)
        is_feasible = can_stretch(
            words,
            absolute_cores[too_short],
            ranges[too_short],
            min_words,
            max_edit_rate,
        )
        for row, core in (
            batch[i] for i, feasible in zip(too_short, is_feasible) if feasible
        ):
            if passage := _stretch(*pairs[row], core, min_words, max_edit_rate):
                yield row, passage


def _filter_by_word_overlap(
    texts: RaggedArray, sources: RaggedArray, min_words: int, max_edit_rate: float
) -> Iterator[int]:
    """Yield rows that may contain a passage, counting words missing from the source as edits."""
    for first in range(0, len(texts.sizes), _CHAINS_AT_ONCE):
        offsets, src_offsets = (
            t.bounds[first : first + _CHAINS_AT_ONCE + 1] for t in (texts, sources)
        )
        rows, src_rows = (
            np.arange(len(b) - 1).repeat(np.diff(b)) for b in (offsets, src_offsets)
        )
        # Collisions in the low bits only cause false positives.
        in_source = np.zeros(len(offsets) << 15, bool)
        in_source[
            src_rows << 15 | sources.values[src_offsets[0] : src_offsets[-1]] & 0x7FFF
        ] = True
        is_missing = ~in_source[
            rows << 15 | texts.values[offsets[0] : offsets[-1]] & 0x7FFF
        ]
        # Offset each row's prefix sums so that no range benefits from starting in the previous row.
        prefix_sums = np.cumsum(max_edit_rate - is_missing) - rows * (2.0 * len(rows))
        prefix_mins = np.minimum.accumulate(prefix_sums - max_edit_rate + is_missing)
        ends = prefix_sums[min_words - 1 :]
        end_rows = rows[min_words - 1 :]
        is_candidate = (ends + 1e-3 >= prefix_mins[: len(ends)]) & (
            end_rows == rows[: len(ends)]
        )
        yield from (
            first + np.flatnonzero(np.bincount(end_rows[is_candidate]))
        ).tolist()


def _merge_exact_runs(
    words: np.ndarray, source: np.ndarray, chain: list[Match], max_edit_rate: float
) -> Iterator[Match]:
    """Merge consecutive exact runs while the gaps between them fit the edit budget."""
    passage = None
    for run in (
        run for anchor in chain for run in _find_exact_runs(words, source, anchor)
    ):
        if passage and passage.start <= run.start and run.end <= passage.end:
            continue
        merged = passage and _merge_across_gap(
            words, source, passage, run, max_edit_rate
        )
        if passage and not merged:
            yield passage
        passage = merged or run
    if passage:
        yield passage


def _find_exact_runs(
    words: np.ndarray, source: np.ndarray, anchor: Match
) -> Iterator[Match]:
    """Yield the runs of equal words on the anchor's diagonal that overlap the anchor."""
    diag = anchor.diagonal
    low = max(0, diag, anchor.start - _EXACT_REACH)
    high = min(len(words), len(source) + diag, anchor.end + _EXACT_REACH)
    match_mask = (words[low:high] == source[low - diag : high - diag]).tobytes() + b"\0"
    end = match_mask.rfind(0, 0, anchor.start - low + 1) + 1
    while (start := match_mask.find(1, end, anchor.end - low)) >= 0:
        end = match_mask.find(0, start)
        yield Match(low + start, low + end, low + start - diag, low + end - diag)


def _merge_across_gap(
    words: np.ndarray,
    source: np.ndarray,
    passage: Match,
    run: Match,
    max_edit_rate: float,
) -> Match | None:
    overlap = max(passage.end - run.start, passage.source_end - run.source_start, 0)
    if run.start < passage.start or overlap >= run.end - run.start:
        return None
    gap = words[passage.end : run.start + overlap].tolist()
    source_gap = source[passage.source_end : run.source_start + overlap].tolist()
    is_disjoint = set(gap).isdisjoint(source_gap)
    gap_edits = (
        max(len(gap), len(source_gap))
        if is_disjoint
        else edit_distance(gap, source_gap)
    )
    edits = passage.edits + gap_edits
    score_drop = gap_edits - max_edit_rate * (run.start + overlap - passage.end)
    if score_drop > 2 * _EDITS_BEHIND or edits > max_edit_rate * (
        run.end - passage.start
    ):
        return None
    return Match(passage.start, run.end, passage.source_start, run.source_end, edits)


def _reach(
    words: np.ndarray,
    origins: np.ndarray,
    max_lens: np.ndarray,
    step: int,
    max_edit_rate: float,
) -> np.ndarray:
    """Return ``(words, source words, edits)`` of each end's extension with the most budget left.

    A wavefront holds the furthest position on each diagonal for a given edit count (Landau and
    Vishkin, 1989). All wavefronts advance together. Each stops once even matching all remaining
    words could not offset its edits. ``origins`` and ``max_lens`` have one row for the text and one
    for the source.
    """
    ends, edits = np.arange(max_lens.shape[1]), 0
    best = np.zeros((len(ends), 3), np.int64)
    best_scores = np.zeros(len(ends))
    diags, pos = np.zeros((2, len(ends)), np.int64)
    while len(ends):
        remaining = np.minimum(max_lens[0, ends], max_lens[1, ends] + diags) - pos
        ends, diags, pos, remaining = (
            arr[remaining >= 0] for arr in (ends, diags, pos, remaining)
        )
        pos += _common_prefix_lengths(
            words,
            origins[:, ends] + step * np.array([pos, pos - diags]),
            remaining,
            step,
        )
        scores = pos * max_edit_rate - edits
        furthest = np.maximum.accumulate(ends << 32 | pos)
        running_max = np.maximum(
            best_scores[ends], (furthest & 0xFFFFFFFF) * max_edit_rate - edits
        )
        top = np.flatnonzero(scores >= running_max)
        top = top[np.diff(ends[top], append=-1) != 0]
        best[ends[top]] = np.column_stack(
            [pos[top], (pos - diags)[top], np.full_like(top, edits)]
        )
        best_scores[ends[top]], edits = scores[top], edits + 1
        can_improve = (
            np.minimum(max_lens[0], max_lens[1] + edits) * max_edit_rate - edits
            >= best_scores
        )
        active = np.flatnonzero(
            (scores >= running_max - _EDITS_BEHIND) & can_improve[ends]
        )
        ends, diags, pos = _advance_wavefronts(ends[active], diags[active], pos[active])
    return best


def _common_prefix_lengths(
    words: np.ndarray, positions: np.ndarray, max_lens: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length at each position pair. Most are short, so strides start small."""
    counts, stride = np.zeros_like(max_lens), 8
    active = np.flatnonzero(np.equal(*words.take(positions, mode="clip")))
    while len(active):
        offsets = step * (counts[active, None] + np.arange(stride))
        equal = np.equal(*words.take(positions[:, active, None] + offsets, mode="clip"))
        all_equal = equal.all(axis=1)
        counts[active] += np.where(all_equal, stride, equal.argmin(axis=1))
        active = active[all_equal & (counts[active] < max_lens[active])]
        stride = min(2 * stride, _EXACT_REACH)
    return np.minimum(counts, max_lens)


def _advance_wavefronts(
    ends: np.ndarray, diags: np.ndarray, pos: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Advance all wavefronts by one edit. Diagonals stay in first-seen order to break ties."""
    ends = ends.repeat(3)
    diags = (diags[:, None] + [0, 1, -1]).ravel()
    _, first_idx, inverse = np.unique(
        (ends << 32) + diags, return_index=True, return_inverse=True
    )
    furthest = np.zeros_like(ends)
    np.maximum.at(furthest, first_idx[inverse], (pos[:, None] + [1, 1, 0]).ravel())
    first_idx.sort()
    return ends[first_idx], diags[first_idx], furthest[first_idx]


def _edit_once(wavefront: dict[int, int], diag: int, pos: int) -> None:
    """Update the wavefront with a substitution, an insertion and a deletion at ``pos``."""
    if wavefront.get(diag, -1) <= pos:
        wavefront[diag] = pos + 1
    if wavefront.get(diag + 1, -1) <= pos:
        wavefront[diag + 1] = pos + 1
    if wavefront.get(diag - 1, -1) < pos:
        wavefront[diag - 1] = pos


def _stretch(
    words: np.ndarray,
    source: np.ndarray,
    core: Match,
    min_words: int,
    max_edit_rate: float,
) -> Match | None:
    """Return the best passage of at least ``min_words`` around a core match, if there is one.

    Used when the core's best extension is too short. Its unused edit budget can be spent on ends
    with a higher edit rate.
    """
    start, end, source_start, source_end, edits = core
    budget = int(2 * min_words * max_edit_rate) - edits
    left_extensions = _longest_prefixes_by_edits(
        words[:start][::-1].data, source[:source_start][::-1].data, budget
    )
    right_extensions = _longest_prefixes_by_edits(
        words[end:].data, source[source_end:].data, budget
    )
    best, best_score = None, 0.0
    for left, right in product(left_extensions, right_extensions):
        low = start - left[0]
        high = end + right[0]
        total_edits = edits + left[2] + right[2]
        score = (high - low) * max_edit_rate - total_edits
        if high - low >= min_words and score >= best_score:
            best = Match(
                low, high, source_start - left[1], source_end + right[1], total_edits
            )
            best_score = score
    return best


def _longest_prefixes_by_edits(
    words: memoryview, source: memoryview, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return the longest prefix ending in a matching word for each edit count.

    Each result is ``(words, source words, edits)``.
    """
    longest, wavefront = {0: (0, 0, 0)}, {0: 0}
    for edits in range(max_edits + 1):
        next_wavefront: dict[int, int] = {}
        for diag, start in wavefront.items():
            pos = start
            limit = min(len(words), len(source) + diag)
            while pos < limit and words[pos] == source[pos - diag]:
                pos += 1
            if pos > limit:
                continue
            if pos > start:
                longest[edits] = max(longest.get(edits, ()), (pos, pos - diag, edits))
            _edit_once(next_wavefront, diag, pos)
        wavefront = next_wavefront
    return list(longest.values())
