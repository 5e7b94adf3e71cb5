"""Storage for committed consumer group offsets."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.stores.batch_table import KeyedTable

OFFSETS_SCHEMA = "group_id string, topic string, partition_id bigint, next_offset bigint, committed_at timestamp"


class OffsetStore(KeyedTable):
    """Stores the next offset per topic partition, with one directory per group under ``root``.

    Jobs resume from their own checkpoints. These offsets are used to monitor consumer lag and to
    start a new job where an earlier job in the same group left off.
    """

    def __init__(self, spark: SparkSession, root: str, group: str):
        path = f"{root}/group-{quote(group, safe='')}"
        super().__init__(
            spark, path, OFFSETS_SCHEMA, keys=["group_id", "topic", "partition_id"]
        )
        self.group = group

    def commit(self, ranges: DataFrame) -> None:
        """Commit ``until_offset`` as the next offset to read for each ``(topic, partition_id)``."""
        self.upsert(
            ranges.withColumns(
                {
                    "group_id": F.lit(self.group),
                    "next_offset": F.col("until_offset"),
                    "committed_at": F.current_timestamp(),
                }
            )
        )

    def advance(self, processed_ranges: DataFrame) -> None:
        """Commit each partition's highest ``until_offset``, never moving an offset backward."""
        key_cols = ["topic", "partition_id"]
        offsets = processed_ranges.select(*key_cols, "until_offset")
        offsets = offsets.union(self.read().select(*key_cols, "next_offset"))
        self.commit(
            offsets.groupBy(*key_cols).agg(F.max("until_offset").alias("until_offset"))
        )

    def copy_from(self, offsets: DataFrame) -> None:
        """Seed the store with this group's rows from external ``offsets``, only if it is empty."""
        if self.is_empty():
            self.upsert(offsets.filter(F.col("group_id") == self.group))
