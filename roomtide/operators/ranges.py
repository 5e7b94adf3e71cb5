"""Summarize a column's values as a few ranges so that scans can skip files and pages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
_MAX_COLLECTED = 4096
_COARSER_BITS = 4
_LONGS = (-(2**63), 2**63 - 1)


def combine_balanced[Test](
    exprs: Sequence[Test], combine: Callable[[Test, Test], Test]
) -> Test:
    """Combine one or more predicates into a balanced tree to limit expression depth."""
    if len(exprs) == 1:
        return exprs[0]
    mid = len(exprs) // 2
    return combine(
        combine_balanced(exprs[:mid], combine), combine_balanced(exprs[mid:], combine)
    )


def _any_of(exprs: Sequence[str]) -> str:
    return combine_balanced(exprs or ["false"], "({}) OR ({})".format)


@dataclass(frozen=True)
class SlotRanges:
    """Sorted, inclusive slot ranges."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, slot_col: Column | str) -> SlotRanges:
        """Cover all non-null slots with at most ``MAX_RANGES`` ranges, split at the widest gaps.

        High-cardinality slots are first grouped into coarser buckets to limit the number of
        values collected to the driver.
        """
        slots_df, bits = df.select(slot_col).toDF("slot").dropna(), 0
        while True:
            bucket_df = slots_df.select(
                F.shiftright(F.col("slot").cast("bigint"), bits)
            ).distinct()
            # Sorting lets the limit run as one job instead of scanning partitions incrementally.
            buckets = [
                value for (value,) in bucket_df.orderBy(1).take(_MAX_COLLECTED + 1)
            ]
            if len(buckets) <= _MAX_COLLECTED:
                break
            bits += _COARSER_BITS
        gaps = [i for i in range(1, len(buckets)) if buckets[i] - buckets[i - 1] > 1]
        splits = sorted(
            sorted(gaps, key=lambda i: buckets[i - 1] - buckets[i])[: MAX_RANGES - 1]
        )
        runs = zip([0, *splits], [*splits, len(buckets)]) if buckets else ()
        return cls(
            tuple(
                (buckets[i] << bits, (buckets[j - 1] + 1 << bits) - 1) for i, j in runs
            )
        )

    def widened(self, before: int, after: int) -> SlotRanges:
        merged: list[tuple[int, int]] = []
        for start, end in self.spans:
            should_merge = merged and start - before <= merged[-1][1] + 1
            merged.append(
                (merged.pop()[0] if should_merge else start - before, end + after)
            )
        return SlotRanges(tuple(merged))

    def hold(self, column: str, to_sql: Callable[[int], str] = "{}L".format) -> str:
        """Build a SQL predicate that checks whether ``column`` falls within any range.

        ``to_sql`` formats a slot as a SQL literal of the column's type.
        """
        return _any_of(
            [f"{column} BETWEEN {to_sql(lo)} AND {to_sql(hi)}" for lo, hi in self.spans]
        )

    def meet(self, start_col: str, end_col: str, slot_seconds: int) -> str:
        """Build a SQL predicate that checks whether a time interval overlaps any range.

        ``start_col`` and ``end_col`` are the timestamp columns that bound the interval.
        """
        slot_micros = slot_seconds * 1_000_000
        return _any_of(
            [
                f"{end_col} >= timestamp_micros({max(start * slot_micros, _LONGS[0])}) AND "
                f"{start_col} <= timestamp_micros({min((end + 1) * slot_micros - 1, _LONGS[1])})"
                for start, end in self.spans
            ]
        )
