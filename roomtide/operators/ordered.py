"""Skew-aware window functions: lag, lead and running aggregates per key.

A standard window sorts each key in a single task. This module samples the data to detect hot keys
and range-partitions them into slices of roughly equal size. Windows run per slice, and a summary
table with one row per slice propagates values across slice boundaries. The sample only determines
the boundaries; results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.skew import HOT_SAMPLES, sample_rows
from roomtide.workspace import typed_literal

_SAMPLES_PER_SLICE = 4

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into SQL fragments for per-slice evaluation.

    ``function`` over ``row_frame`` gives a row's result within its slice. The same function over
    ``slice_frame`` of the slice summaries gives the other slices' contribution, and ``combine``
    merges the two.
    """

    value: str
    function: str
    summary: str
    combine: Callable[[str, str], str]
    row_frame: str = ""
    slice_frame: str = ""


def _make_offset_function(
    value: str, function: str, summary: str
) -> SlicedWindowFunction:
    # The struct distinguishes a null value in the adjacent row from no adjacent row in the slice.
    return SlicedWindowFunction(
        f"named_struct('value', {value})",
        function,
        summary + "({value}, {position})",
        lambda local, carry: f"coalesce({local}, {carry}).value",
    )


def lag(value: str) -> SlicedWindowFunction:
    """Return the value from the key's previous row, or null for its first row."""
    return _make_offset_function(value, "lag", "max_by")


def lead(value: str) -> SlicedWindowFunction:
    """Return the value from the key's next row, or null for its last row."""
    return _make_offset_function(value, "lead", "min_by")


def running_sum(value: str) -> SlicedWindowFunction:
    """Return the key's cumulative sum, including the current row. The value must not be null."""
    return SlicedWindowFunction(
        value,
        "sum",
        "sum({value})",
        lambda local, carry: f"{local} + coalesce({carry}, 0)",
        row_frame=_CUMULATIVE_FRAME,
        slice_frame=_PRECEDING_FRAME,
    )


def preceding_max(value: str) -> SlicedWindowFunction:
    """Return the maximum over the key's preceding rows, or null for its first row."""
    return SlicedWindowFunction(
        value,
        "max",
        "max({value})",
        lambda local, carry: f"greatest({local}, {carry})",
        row_frame=_PRECEDING_FRAME,
        slice_frame=_PRECEDING_FRAME,
    )


class SkewAwareWindow:
    """An ordered per-key window that splits hot keys into slices.

    The ``order`` columns must be non-null integers or timestamps that uniquely identify a row
    within its key. ``df`` is only sampled, with duplicates counted once, so DataFrames passed to
    ``scan`` only need a similar distribution. Without keys, all rows are treated as one hot key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        dtypes = dict(df.dtypes)
        self._coordinates = [f"xxhash64({', '.join(keys) or 0})"] + [
            f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
            for name in order
        ]
        sample = sample_rows(df, self._coordinates, identity=[*keys, *order])
        self._cuts = _compute_slice_boundaries(sample.values)
        self._has_hot_copies = sample.has_hot_copies

    def scan(
        self, df: DataFrame, drop_copies: bool = False, **measures: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per measure. If ``drop_copies`` is set, deduplicate the rows first."""
        sliced = self.with_slices(df) if self._cuts else df
        partition_cols = [*self._keys, "_slice"] if self._cuts else self._keys
        window_input = self._distinct(sliced, partition_cols) if drop_copies else sliced
        windowed = self._within_slices(window_input, partition_cols, measures).alias(
            "own"
        )
        carry_exprs = dict.fromkeys(measures, "NULL")
        if self._cuts:
            duplicate_sensitive = any(
                measure.function == "sum" for measure in measures.values()
            )
            # Safe to broadcast: one row per hot-key slice, so smaller than the sample.
            slices = self._across_slices(
                window_input if duplicate_sensitive else sliced, measures
            )
            join_condition = F.expr(
                " AND ".join(f"own.{c} <=> slices.{c}" for c in partition_cols)
            )
            windowed = windowed.join(
                F.broadcast(slices).alias("slices"), join_condition, "left"
            )
            carry_exprs = {name: f"_carried_{name}" for name in measures}
        return windowed.selectExpr(
            *(f"own.{column}" for column in df.columns),
            *(
                f"{m.combine(f'_own_{n}', carry_exprs[n])} AS {n}"
                for n, m in measures.items()
            ),
        )

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before a hot key's row, otherwise null.

        Uses a binary search unrolled into one column per step, which Spark can compile. Each step
        determines one bit of the slice index and holds only the boundaries it may compare against.
        """
        sort_key_type = f"struct<{', '.join(f'c{i} bigint' for i in range(len(self._coordinates)))}>"
        boundaries = [
            {f"c{i}": value for i, value in enumerate(boundary)}
            for boundary in self._cuts
        ]
        depth = len(boundaries).bit_length()
        search_input = df.select(
            "*",
            F.expr(
                f"cast(struct({', '.join(self._coordinates)}) AS {sort_key_type}) AS _place"
            ),
            F.expr(f"if({self._is_hot()}, 0, NULL) AS _at{depth}"),
            *(
                typed_literal(
                    boundaries[2**bit - 1 :: 2 * 2**bit], f"array<{sort_key_type}>"
                ).alias(f"_cuts{bit}")
                for bit in range(depth)
            ),
        )
        search_steps = [
            f"2 * _at{bit + 1} + if(get(_cuts{bit}, _at{bit + 1}) <= _place, 1, 0) AS _at{bit}"
            for bit in reversed(range(depth))
        ]
        return search_input.selectExpr("*", *search_steps).selectExpr(
            *df.columns, "_at0 AS _slice"
        )

    def _is_hot(self) -> str:
        key_hashes = sorted({f"{boundary[0]}L" for boundary in self._cuts})
        return f"{self._coordinates[0]} IN ({', '.join(key_hashes) or 'NULL'})"

    def _distinct(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Deduplicate in the window's shuffle, unless heavy duplication needs pre-aggregation."""
        if self._has_hot_copies or not partition_cols:
            return df.distinct()
        return df.repartition(*partition_cols).distinct()

    def _within_slices(
        self,
        df: DataFrame,
        partition_cols: list[str],
        measures: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = _window_spec_sql(partition_cols, self._order)
        return df.selectExpr(
            "*",
            *(
                f"{m.function}({m.value}) OVER ({window} {m.row_frame}) AS _own_{name}"
                for name, m in measures.items()
            ),
        )

    def _across_slices(
        self, sliced: DataFrame, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        position = f"struct({', '.join(self._order)})"
        summaries = [
            F.expr(m.summary.format(value=m.value, position=position)).alias(
                f"_sum_{name}"
            )
            for name, m in measures.items()
        ]
        window = _window_spec_sql(self._keys, ["_slice"])
        carry_exprs = [
            f"{m.function}(_sum_{name}) OVER ({window} {m.slice_frame}) AS _carried_{name}"
            for name, m in measures.items()
        ]
        return (
            sliced.filter(self._is_hot())
            .groupBy(*self._keys, "_slice")
            .agg(*summaries)
            .selectExpr(*self._keys, "_slice", *carry_exprs)
        )


def _compute_slice_boundaries(sample: list[tuple]) -> list[tuple]:
    """Pick sorted, evenly spaced boundaries from each hot key's ``(key_hash, *order)`` samples."""
    boundaries = []
    for _, group in groupby(sorted(sample), lambda sort_key: sort_key[0]):
        sort_keys = list(group)
        if len(sort_keys) >= HOT_SAMPLES:
            boundaries += sort_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    return boundaries


def _window_spec_sql(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def sessionize(
    order: SkewAwareWindow, intervals: DataFrame, start: str, end: str, gap: int
) -> DataFrame:
    """Add a session number, ``run``, that increments when intervals are more than ``gap`` apart.

    ``start`` and ``end`` are numeric SQL expressions. A key's intervals must not overlap. Duplicate
    rows are removed.
    """
    new_session_flag = f"if(try_subtract({start}, _previous_end) <= {gap}, 0, 1)"
    intervals = order.scan(intervals, drop_copies=True, _previous_end=lag(end))
    return order.scan(intervals, run=running_sum(new_session_flag)).drop(
        "_previous_end"
    )
