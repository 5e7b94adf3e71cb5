"""A Misra-Gries summary that tracks a stream's frequent items in a fixed number of counters.

A summary is a DataFrame of at most ``capacity + 1`` ``(item, cnt)`` rows. The row with a null item
holds the exact total N. Every other count, including the implicit 0 of an absent item, is
underestimated by at most N / (capacity + 1) (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.ranking import sum_counts

SUMMARY_SCHEMA = "item string, cnt bigint"


def update_summary(summary: DataFrame, items: DataFrame, capacity: int) -> DataFrame:
    """Merge a batch of non-null ``item`` rows into the summary.

    The batch is counted exactly across the cluster; only the top counters go to a single task.
    """
    occurrences = items.selectExpr("explode(array(item, NULL)) AS item", "1L AS cnt")
    counters = sum_counts(summary.unionByName(occurrences), "item")
    decrement_expr = f"coalesce(-get(top, {capacity + 1}).minus_cnt, 0) AS decrement"
    return (
        counters.orderBy(F.desc("cnt"), "item")
        .limit(capacity + 2)
        .agg(F.expr("sort_array(collect_list(struct(-cnt AS minus_cnt, item))) AS top"))
        .selectExpr("top", decrement_expr)
        .selectExpr("inline(top)", "decrement")
        .selectExpr("item", "-minus_cnt - if(item IS NULL, 0, decrement) AS cnt")
        .filter("cnt > 0")
    )


def get_frequent_items(summary: DataFrame, support: float, capacity: int) -> DataFrame:
    """Return ``(item, cnt, total)`` for items whose relative frequency may exceed ``support``."""
    total = summary.filter("item IS NULL").agg(F.sum("cnt")).scalar()
    return (
        summary.filter("item IS NOT NULL")
        .withColumn("total", total)
        .filter(f"cnt + total / {capacity + 1} > {support}D * total")
    )
