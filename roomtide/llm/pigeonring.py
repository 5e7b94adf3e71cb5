"""The pigeonring filter for Hamming distance on 64-bit values (Qin and Xiao, 2018).

Split the bits into a ring of ``m`` segments. If two values differ in at most ``d`` bits, there is a
start segment from which every chain of ``n`` consecutive segments has at most ``n * d / m``
differing bits. The first few segments of a chain provide grouping keys; longer chains prune
candidates within each group.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

BITS = 64
# Approximate cost of shuffling one row, measured in pair comparisons.
_PAIRS_PER_SHUFFLED_ROW = 200


class PigeonringFilter(NamedTuple):
    max_distance: int
    segments: int
    keyed_chain: int
    """Number of leading segments of each chain used to build its keys."""

    @classmethod
    def cheapest(cls, max_distance: int, values: int) -> PigeonringFilter:
        """Return the lowest-cost layout for this number of values. All layouts find the same pairs.

        Longer keyed chains need more keys per value but make them wider, which keeps the groups
        small as the corpus grows: at distance 4, from 5 keys of 13 bits up to 90 keys of 32 bits.
        """
        if not 0 <= max_distance < BITS:
            raise ValueError(f"The distance must be from 0 to {BITS - 1} bits.")
        layouts = (
            cls(max_distance, segments, chain_length)
            for segments in range(max_distance + 1, min(2 * max_distance + 2, BITS) + 1)
            for chain_length in range(1, min(segments, 7) + 1)
        )
        return min(layouts, key=lambda layout: layout._work_per_value(values))

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs that define the grouping keys.

        Two values whose chain from ``start`` is within budget are equal under at least one mask.
        Each mask excludes one combination of segments that the budgets allow to differ.
        """
        offsets = range(self.keyed_chain)
        return [
            (
                start,
                sum(
                    self._segment(start + offset)
                    for offset in offsets
                    if offset not in excluded
                ),
            )
            for excluded in combinations(offsets, self.budget(self.keyed_chain))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(excluded, 1)
            )
            for start in range(self.segments)
        ]

    def chain_limits(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, budget)`` for each budget below ``max_distance``.

        The masks select the longest chain with that budget, and are indexed by start segment.
        """
        starts = range(self.segments)
        return [
            (
                np.array([self._chain(s, length) for s in starts], np.uint64),
                self.budget(length),
            )
            for length in range(1, self.segments)
            if self.budget(length) < self.budget(length + 1)
        ]

    def _chain(self, start: int, length: int) -> int:
        return sum(self._segment(start + offset) for offset in range(length))

    def _segment(self, number: int) -> int:
        number %= self.segments
        return (1 << (number + 1) * BITS // self.segments) - (
            1 << number * BITS // self.segments
        )

    def _work_per_value(self, values: int) -> float:
        group_sizes = (values / 2 ** mask.bit_count() for _, mask in self.keys())
        return sum(_PAIRS_PER_SHUFFLED_ROW + size / 2 for size in group_sizes)
