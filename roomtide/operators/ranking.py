"""Top-k rankings: per group, per sliding window, and cumulative over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import time_bucket_index
from roomtide.operators.skew import repartition_by

WINDOW_SECONDS = 60
SLIDE_SECONDS = 5
_BLOCK_STEPS = 64


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], limit: int | None
) -> DataFrame:
    """Add a 1-based ``rank`` per group using the SQL ``order_by``, and keep the top ``limit`` rows.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    Pass ``limit=None`` only for groups of bounded size.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS rank")
    return ranked if limit is None else ranked.filter(f"rank <= {limit}")


def top_counts(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, limit: int | None
) -> DataFrame:
    """Rank by ``cnt`` descending, breaking ties deterministically by lowest item, nulls first."""
    return top_per_group(counts, group_cols, ["cnt DESC", item_col], limit)


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key, as ``cnt``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS cnt"))


def sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial counts per key."""
    return counts.groupBy(*keys).agg(F.expr("sum(cnt) AS cnt"))


def most_frequent(item_col: str) -> Column:
    """Aggregate to the non-null item with the highest ``cnt`` (lowest on ties), or null if none."""
    return F.expr(
        f"min(if({item_col} IS NULL, NULL, struct(-cnt AS minus_cnt, {item_col} AS item))).item"
    )


def pane_index(time_col: str, slide: int = SLIDE_SECONDS) -> Column:
    """Return the index of the row's pane, a time bucket of ``slide`` seconds."""
    return time_bucket_index(time_col, slide).alias("pane")


def pane_end(pane: str, slide: int = SLIDE_SECONDS) -> Column:
    """Return the end timestamp of a pane, and of the window that ends with it."""
    return F.expr(f"timestamp_seconds(({pane} + 1) * {slide})")


def panes_per_window(size: int, slide: int) -> int:
    if slide <= 0 or size <= 0 or size % slide:
        raise ValueError(
            f"A window of {size} s is not a whole number of {slide} s slides."
        )
    return size // slide


def sliding_top(
    pane_counts: DataFrame,
    limit: int,
    size: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Rank the top items in every non-empty sliding window.

    Takes ``(pane, item, cnt)`` and returns ``(window_end, rank, item, cnt)``.

    An item's count only changes when one of its panes enters or leaves the window, and is constant
    over the interval in between. Intervals with the same start and length cover the same windows,
    so only their top ``limit`` items are exploded into those windows. Even a hot item has at most
    two rows per pane.
    """
    num_panes = panes_per_window(size, slide)
    deltas = repartition_by(pane_counts, "item").selectExpr(
        "item",
        f"inline(array(struct(pane, cnt), struct(pane + {num_panes} AS pane, -cnt AS cnt)))",
    )
    item_window = "PARTITION BY item ORDER BY pane"
    intervals = (
        sum_counts(deltas, "item", "pane")
        .selectExpr(
            "item",
            "pane",
            f"sum(cnt) OVER ({item_window} ROWS UNBOUNDED PRECEDING) AS cnt",
            f"lead(pane) OVER ({item_window}) - pane AS length",
        )
        .filter("cnt > 0")
    )
    candidates = top_counts(intervals, [f"pane * {num_panes} + length"], "item", limit)
    windows = repartition_by(candidates, "pane").selectExpr(
        "item", "cnt", "explode(sequence(pane, pane + length - 1)) AS last_pane"
    )
    return top_counts(windows, ["last_pane"], "item", limit).select(
        pane_end("last_pane", slide).alias("window_end"), "rank", "item", "cnt"
    )


def running_top(
    pane_counts: DataFrame,
    limit: int,
    pane_range: tuple[int, int],
    slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Rank the top items by cumulative count at the end of every non-empty pane.

    Takes ``(pane, item, cnt)`` and returns ``(as_of, rank, item, cnt)``. ``pane_range`` holds the
    first and last pane.

    Totals never decrease, so the top-k after a pane comes from the previous top-k and the items
    updated in that pane. That merge is associative, which allows a parallel prefix scan over lists
    of ``limit`` entries instead of a cross join of all panes and items.
    """
    first_pane, last_pane = pane_range
    totals = repartition_by(pane_counts, "item").withColumn(
        "cnt", F.sum("cnt").over(Window.partitionBy("item").orderBy("pane"))
    )
    top_updates = (
        top_counts(totals, ["pane"], "item", limit)
        .groupBy("pane")
        .agg(F.expr("collect_list(struct(-cnt AS minus_cnt, item)) AS movers"))
        .selectExpr(f"pane - ({first_pane}) AS step", "movers")
    )
    return (
        _with_preceding_top_items(top_updates, last_pane - first_pane, limit)
        .select(
            pane_end(f"step + ({first_pane})", slide).alias("as_of"),
            F.posexplode(_best("concat(before, movers)", limit)).alias(
                "place", "leader"
            ),
        )
        .selectExpr(
            "as_of", "place + 1 AS rank", "leader.item", "-leader.minus_cnt AS cnt"
        )
    )


def _with_preceding_top_items(
    steps: DataFrame, last_step: int, limit: int
) -> DataFrame:
    """Add ``before``, the top items of all earlier steps, by scanning within then across blocks."""
    steps = repartition_by(
        steps.selectExpr("*", f"step div {_BLOCK_STEPS} AS block"), "block"
    )
    preceding = (
        Window.partitionBy("block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = steps.withColumn(
        "before", F.flatten(F.collect_list("movers").over(preceding))
    )
    if last_step >= _BLOCK_STEPS:
        blocks = steps.groupBy(F.col("block").alias("step")).agg(
            _best("flatten(collect_list(movers))", limit).alias("movers")
        )
        block_prefixes = _with_preceding_top_items(
            blocks, last_step // _BLOCK_STEPS, limit
        )
        scanned = scanned.join(
            block_prefixes.selectExpr("step AS block", "before AS carried"), "block"
        ).withColumn("before", F.concat("before", "carried"))
    return scanned.select("step", "movers", _best("before", limit).alias("before"))


def _best(entries: str, limit: int) -> Column:
    """Return the top ``limit`` distinct items of an array, each with its highest count."""
    return F.expr(f"""aggregate(
            sort_array({entries}),
            slice({entries}, 1, 0),
            (best, entry) -> if(
                size(best) = {limit} OR exists(best, held -> held.item <=> entry.item),
                best,
                concat(best, array(entry))
            )
        )""")
