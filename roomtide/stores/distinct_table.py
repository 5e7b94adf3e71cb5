"""A date-partitioned Parquet table that deduplicates records on insert."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.functions.clock import time_bucket_index, utc_date
from roomtide.operators.ranges import SlotRanges
from roomtide.operators.skew import broadcast_if_few
from roomtide.schemas import column_names
from roomtide.workspace import (
    TIMESTAMP_STATISTICS_SETTINGS,
    create_append_writer,
    cached,
    create_literal_df,
    default_settings,
)

_SLOT_SECONDS = 10
# Spark's directory name for a null partition value.
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


class DeduplicatedTable:
    """A table that skips records it already contains, making inserts idempotent.

    Duplicates are identified by null-safe equality on all columns in the ``record`` schema. These
    include ``time``, whose UTC date is the partition column ``day``. Duplicates therefore share a
    partition and timestamp, so an insert scans only that range, however old the original is. No
    state is kept on executors. ``labels`` are extra string columns set when a record is first
    inserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        record: str,
        time: str,
        day: str,
        labels: Sequence[str] = (),
    ):
        self._spark = spark
        self._location = FileSystemPath(spark, path)
        self._schema = ", ".join(
            [record, *(f"{label} string" for label in labels), f"{day} date"]
        )
        self._identity = [*column_names(record), day]
        self._time = time
        self._day = day

    def read(self) -> DataFrame:
        if not self._location.exists():
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._location.uri)

    def insert(
        self, records: DataFrame, many_days: bool = False, **labels: str
    ) -> None:
        """Insert new records. ``many_days`` adds a shuffle to write fewer files per partition."""
        table_exists = self._location.exists()
        records = records.withColumn(self._day, utc_date(self._time))
        with cached(records) if table_exists else nullcontext():
            combined_df = records.selectExpr(*self._identity, "false AS is_held")
            if table_exists:
                existing_df = self._held_around(records)
                combined_df = combined_df.union(
                    existing_df.selectExpr(*self._identity, "true")
                )
            new_df = (
                combined_df.groupBy(*self._identity)
                .agg(F.expr("bool_or(is_held) AS is_held"))
                .filter("NOT is_held")
                .select(
                    *self._identity,
                    *(F.lit(v).alias(name) for name, v in labels.items()),
                )
            )
            self._append(new_df.hint("rebalance", self._day) if many_days else new_df)

    def _append(self, df: DataFrame) -> None:
        with default_settings(df.sparkSession, TIMESTAMP_STATISTICS_SETTINGS):
            create_append_writer(df).parquet(self._location.uri, partitionBy=self._day)

    def _held_around(self, records: DataFrame) -> DataFrame:
        """Return the existing rows that are potential duplicates of ``records``.

        Lists only the matching date partitions, reads only the Parquet pages that overlap the
        records' time buckets, and passes only rows with a matching hash on to the shuffle.
        """
        root, time_col = self._location, self._time
        name_expr = (
            f"'{self._day}=' || coalesce(string({self._day}), '{_NULL_DAY}') AS name"
        )
        dir_rows = [
            {"name": dir_name} for dir_name in root.names(f"{self._day}=[^,/}}]+")
        ]
        dirs_df = create_literal_df(self._spark, dir_rows, "name string")
        # Unlike the date, its hash is never null and can be collected into Python for any year.
        row_hash = F.xxhash64(*self._identity)
        day_hash = F.xxhash64(self._day)
        # Estimate distinct row hashes in the same pass; this only affects the join strategy.
        day_stats = records.groupBy(self._day).agg(
            day_hash.alias("hash"), F.approx_count_distinct(row_hash).alias("digests")
        )
        partitions = (
            day_stats.selectExpr(name_expr, "hash", "digests")
            .join(dirs_df, "name")
            .collect()
        )
        if not partitions:
            return create_literal_df(self._spark, [], self._schema)

        records = records.filter(day_hash.isin([day.hash for day in partitions]))
        slots = SlotRanges.covering(records, time_bucket_index(time_col, _SLOT_SECONDS))
        reader = self._spark.read.schema(self._schema).option("basePath", root.uri)
        existing_df = reader.parquet(*(f"{root.uri}/{day.name}" for day in partitions))
        existing_df = existing_df.filter(
            f"{time_col} IS NULL OR {slots.meet(time_col, time_col, _SLOT_SECONDS)}"
        )
        hashes_df = records.select(row_hash.alias("digest")).distinct()
        hashes_df = broadcast_if_few(
            hashes_df, count=sum(day.digests for day in partitions)
        )
        return existing_df.join(hashes_df, row_hash == F.col("digest"), "left_semi")
