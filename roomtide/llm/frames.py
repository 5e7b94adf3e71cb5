"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.batches import SLICE_BYTES
from roomtide.operators.skew import broadcast_if_few
from roomtide.workspace import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles to the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    By default a batch holds 10,000 texts, and both the JVM and Python keep several off-heap copies
    of it. The setting is not restored, since a DataFrame may be evaluated long after it is built.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES * 3 // 4))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_texts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the id and text for Python tasks, replacing null text with an empty string."""
    limit_arrow_batches(documents.sparkSession)
    return documents.select(F.col(key).cast("bigint"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def deterministic_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a number in [0, 1), so retried tasks produce the same value."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.col(key).cast("bigint"), F.lit(seed)), 11)
        / 2.0**53
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes, prefiltering to limit shuffling."""
    uniform = deterministic_uniform(key, seed)
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(uniform < fraction).orderBy(uniform, key).limit(max_rows)


def keep_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep rows whose key is in ``ids``. Shuffles only if ``ids`` is too large to broadcast."""
    return _filter_by_ids(df, ids, key, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows whose key is in ``ids``, using a null-safe anti join."""
    return _filter_by_ids(df, ids, key, "left_anti")


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    join_key = unique_column_name(df, "listed_id")
    ids = broadcast_if_few(ids.select(F.col(key).alias(join_key)))
    return df.join(ids, F.col(key).eqNullSafe(F.col(join_key)), how)


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keep one row with the greatest ``value`` per key. Only duplicate-key rows are shuffled."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys)
    deduplicated = (
        keep_ids(df, duplicate_keys, key)
        .select(key, F.struct("*").alias("row"), F.struct(value).alias("order"))
        .groupBy(key)
        .agg(F.max_by("row", "order").alias("row"))
    )
    return exclude_ids(df, duplicate_keys, key).union(deduplicated.select("row.*"))
