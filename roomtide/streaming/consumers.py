"""Jobs that monitor and replay the raw message log without decoding payloads."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roomtide.analytics.log_health import (
    PARTITION_KEY,
    offset_ranges,
    resolve_start_offsets,
)
from roomtide.functions.clock import time_bucket_start
from roomtide.schemas import CHAT_TOPIC
from roomtide.sources.message_log import MessageLog
from roomtide.stores.batch_table import KeyedTable
from roomtide.stores.offsets import OffsetStore
from roomtide.streaming.job import PartialAggregationJob, StatefulJob, StreamJob
from roomtide.workspace import create_literal_df

log = logging.getLogger(__name__)

INTERVAL_SECONDS = 5
FOLLOW_TOPIC_SQL = "SELECT * FROM message_log WHERE topic = :topic"

_OFFSET_RANGES_SCHEMA = "topic string, partition_id bigint, from_offset bigint, until_offset bigint, records bigint"
_PREVIEW_WIDTH = 120


class MessageTail(StreamJob):
    """Prints each record as an untruncated JSON line, with its partition and offset as strings.

    Records are fetched to the driver one partition at a time. ``shown`` limits how many are printed
    per batch. If ``keep`` is true, all records are also persisted for ``result``.
    """

    batch_interval = "2 seconds"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        shown: int | None = None,
        keep: bool = True,
    ):
        super().__init__(spark, checkpoint)
        self._shown, self._keep = shown, keep
        self._records = self._table(
            "records",
            "msg_key string, msg_value string, topic string, "
            "partition_text string, offset_text string",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "msg_key",
            "msg_value",
            "topic",
            "string(partition_id) AS partition_text",
            "string(msg_offset) AS offset_text",
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in (
            lines.toLocalIterator() if self._shown is None else lines.take(self._shown)
        ):
            print(line)
        if self._keep:
            self._records.add(batch_id, batch)

    def result(self) -> DataFrame:
        return self._records.read()


class ProgressMonitor(StreamJob):
    """Logs each batch's offset ranges and row count, previews its records, then commits offsets."""

    def __init__(self, spark: SparkSession, checkpoint: str, offsets: OffsetStore):
        super().__init__(spark, checkpoint)
        self._offsets = offsets
        self._ranges = self._table("ranges", _OFFSET_RANGES_SCHEMA, self._merge_ranges)

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch. This hook must complete before the batch's offsets are committed."""
        batch.select("msg_key", "msg_value").show(5, _PREVIEW_WIDTH)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        ranges = [row.asDict() for row in sorted(offset_ranges(batch).collect())]
        for offset_range in ranges:
            log.info(
                "batch %d: %s/%d offsets %d until %d, %d records",
                batch_id,
                *offset_range.values(),
            )
        log.info("batch %d: %d records", batch_id, sum(r["records"] for r in ranges))
        self.deliver(batch, batch_id)
        self._ranges.add(
            batch_id, create_literal_df(self.spark, ranges, _OFFSET_RANGES_SCHEMA)
        )
        self._offsets.commit(self.progress())

    def progress(self) -> DataFrame:
        """Return ``(topic, partition_id, from_offset, until_offset, records)`` over all batches."""
        return self._ranges.read()

    def result(self) -> DataFrame:
        return self.progress()

    @staticmethod
    def _merge_ranges(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy(*PARTITION_KEY).agg(
            F.expr("min(from_offset) AS from_offset"),
            F.expr("max(until_offset) AS until_offset"),
            F.expr("sum(records) AS records"),
        )


class ChatReplay(ProgressMonitor):
    """Previews and stores raw chats from a replayed log while tracking offsets for all topics."""

    batch_interval = "20 seconds"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        offsets: OffsetStore,
        chat_topic: str = CHAT_TOPIC,
    ):
        super().__init__(spark, checkpoint, offsets)
        self._chat_topic = chat_topic
        self._chats = self._table(
            "chats",
            "partition_id bigint, msg_offset bigint, msg_key string, msg_value string",
        )

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        chats = batch.filter(F.col("topic") == self._chat_topic)
        chats.select("msg_key", "msg_value").show(10, _PREVIEW_WIDTH)
        self._chats.add(batch_id, chats)

    def result(self) -> DataFrame:
        return self._chats.read()


class ResumedConsumer(ProgressMonitor):
    """Resumes a consumer group from its committed offsets, validated against the log's bounds."""

    def __init__(self, spark: SparkSession, checkpoint: str, offsets: OffsetStore):
        super().__init__(spark, checkpoint, offsets)
        self._starts = self._table(
            "starts",
            "topic string, partition_id bigint, stored_offset bigint, "
            "start_offset bigint, reason string, until_offset bigint",
        )

    def subscribe(self, source: MessageLog, topics: Sequence[str]) -> DataFrame:
        """Return the input stream. Starting offsets are resolved once and reused on restart."""
        if self._starts.last_batch() < 0:
            bounds = source.bounds(self.spark, topics)
            self._starts.add(0, resolve_start_offsets(bounds, self._offsets.read()))
        start_offsets: dict[str, dict[int, int]] = {}
        for row in self._starts.read().collect():
            start_offsets.setdefault(row.topic, {})[row.partition_id] = row.start_offset
        return source.stream(self.spark, topics, start_offsets)

    def transform(self, records: DataFrame) -> DataFrame:
        return records.select(*PARTITION_KEY, "msg_offset")

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        """Do nothing; this job only advances the consumer group's offsets."""

    def result(self) -> DataFrame:
        """Return each partition's start offset, the reason for it, end offset and record count."""
        consumed = self.progress().selectExpr(
            *PARTITION_KEY, "until_offset AS reached", "records"
        )
        return (
            self._starts.read()
            .join(consumed, PARTITION_KEY, "left")
            .selectExpr(
                *PARTITION_KEY,
                "stored_offset",
                "start_offset",
                "reason",
                "greatest(until_offset, reached) AS until_offset",
                "coalesce(records, 0) AS records",
            )
        )


class IntervalCounts(PartialAggregationJob):
    """Counts records per topic and event-time interval to show throughput and outages."""

    schema = "topic string, interval_start timestamp, records bigint"

    def __init__(
        self, spark: SparkSession, checkpoint: str, seconds: int = INTERVAL_SECONDS
    ):
        super().__init__(spark, checkpoint)
        self._seconds = seconds

    def transform(self, records: DataFrame) -> DataFrame:
        interval = time_bucket_start("ts", self._seconds).alias("interval_start")
        return records.select("topic", interval, F.expr("1L AS records"))

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("topic", "interval_start").agg(
            F.expr("sum(records) AS records")
        )


class KeyRegistry(StatefulJob):
    """Tracks every distinct message key and the timestamp of its earliest record."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        super().__init__(spark, checkpoint)
        self._keys = KeyedTable(
            spark,
            f"{self.checkpoint}/keys",
            "msg_key string, first_seen timestamp",
            ["msg_key"],
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return records.groupBy("msg_key").agg(F.expr("min(ts) AS first_seen"))

    def store(self, changes: DataFrame, batch_id: int) -> bool:
        return self._keys.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self._keys.read()


class ContinuousSql(StreamJob):
    """Registers the stream as a temp view, queries it with SQL and appends the results to Parquet.

    ``parameters`` are bound to the statement's ``:name`` markers, so values need no quoting.
    """

    batch_interval = "2 seconds"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        statement: str = FOLLOW_TOPIC_SQL,
        parameters: Mapping[str, object] | None = None,
        view: str = "message_log",
        output: str | None = None,
    ):
        super().__init__(spark, checkpoint)
        self._statement = statement
        self._parameters = dict(parameters or {})
        self._view = view
        self._output = output or f"{self.checkpoint}/output"
        self._reader = spark.read

    def transform(self, records: DataFrame) -> DataFrame:
        records.createOrReplaceTempView(self._view)
        result_df = self.spark.sql(self._statement, self._parameters)
        self._reader = self.spark.read.schema(result_df.schema)
        return result_df

    def result(self) -> DataFrame:
        return self._reader.parquet(self._output)

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self._output)
