"""Detect hot keys and join skewed data without sending all rows of a hot key to one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
MAX_SAMPLES = 1 << 16
SAMPLES_PER_TASK = 32
# A key is hot if its rows alone would fill half of an average shuffle partition.
HOT_SAMPLES = SAMPLES_PER_TASK // 2


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to the full shuffle partition count, for small but compute-heavy inputs."""
    return df.repartition(get_shuffle_partitions(df), *columns)


class Sample(NamedTuple):
    values: list[tuple]
    has_hot_copies: bool
    """Whether enough rows share one identity to cause as much skew as a hot key."""


def sample_rows(
    df: DataFrame, value_exprs: Sequence[str], identity: Sequence[str]
) -> Sample:
    """Collect numeric ``value_exprs`` from a uniform sample of at most ``MAX_SAMPLES`` rows.

    Rows are hashed by ``identity`` into buckets, and each bucket keeps its minimum-hash row.
    This takes one pass, needs no row count, and shuffles only the per-bucket aggregates.
    """
    num_buckets = min(get_shuffle_partitions(df) * SAMPLES_PER_TASK, MAX_SAMPLES)
    value_cols = [f"value{i}" for i in range(len(value_exprs))]
    sample = (
        df.selectExpr(f"xxhash64({', '.join(identity)})", *value_exprs)
        .toDF("draw", *value_cols)
        .groupBy(F.expr(f"pmod(draw, {num_buckets})"))
        .agg(F.expr("count(*)"), *(F.min_by(name, "draw") for name in value_cols))
        .collect()
    )
    bucket_sizes = [row[1] for row in sample]
    has_hot_copies = (
        max(bucket_sizes, default=0) * num_buckets > sum(bucket_sizes) * HOT_SAMPLES
    )
    return Sample([row[2:] for row in sample], has_hot_copies)


def broadcast_if_few(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, count: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    This avoids shuffling the other side when the planner cannot estimate the size, e.g. after an
    aggregation. Larger inputs use a shuffle join, where adaptive execution handles hot keys.
    Counting evaluates the DataFrame an extra time; pass a known ``count`` to avoid that.
    """
    count = df.count() if count is None else count
    return F.broadcast(df) if count <= max_rows else df


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Inner or left join skewed data to a ``lookup_df`` of any size with only a few rows per key.

    Rows with hot keys, which can include null, are broadcast-joined to their matching lookup rows.
    Only the remaining rows may be shuffled. ``join_key`` must have the same type on both sides.
    """
    hash_expr = f"xxhash64({join_key})"
    sample = sample_rows(df, [hash_expr], identity=["monotonically_increasing_id()"])
    hot_hashes = [
        value
        for (value,), freq in Counter(sample.values).items()
        if freq >= HOT_SAMPLES
    ]
    if not hot_hashes:
        return df.join(lookup_df, join_key, how)
    is_hot = F.expr(hash_expr).isin(hot_hashes)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), join_key, how
    )
    return hot_joined_df.union(df.filter(~is_hot).join(lookup_df, join_key, how))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a narrow ``lookup_df``, using a broadcast if it is small, else a skew join."""
    if lookup_df.count() <= max_rows:
        return df.join(F.broadcast(lookup_df), join_key)
    return skew_join(df, lookup_df, join_key, "inner")
