"""Message log sources backed by Kafka or a Parquet directory. Both return the same schema."""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.ranges import combine_balanced
from roomtide.schemas import MESSAGES_SCHEMA, STATION_READINGS_SCHEMA, column_names
from roomtide.sources.tables import stream_parquet
from roomtide.workspace import create_literal_df

KAFKA_SCHEME = "kafka://"
# The Kafka connector's sentinel for a partition's earliest available offset.
_EARLIEST_OFFSET = -2
_OFFSET_BOUNDS_SCHEMA = (
    "topic string, partition_id bigint, from_offset bigint, until_offset bigint"
)

Offsets = Mapping[str, Mapping[int, int]]
"""Offsets keyed by topic and partition."""


def filter_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter messages to the given topics, or keep all if ``topics`` is None."""
    return (
        messages
        if topics is None
        else messages.filter(F.col("topic").isin(list(topics)))
    )


def filter_from_offsets(messages: DataFrame, start: Offsets) -> DataFrame:
    """Keep messages at or after their partition's start offset. Unlisted partitions are unfiltered."""
    # Simple comparisons allow Parquet pushdown. Partitions with the same start share a predicate.
    partitions_by_start = defaultdict(list)
    for topic, offsets in start.items():
        for partition, offset in offsets.items():
            partitions_by_start[topic, offset].append(partition)
    predicates = [
        (F.col("topic") != topic)
        | ~F.col("partition_id").isin(partitions)
        | (F.col("msg_offset") >= offset)
        for (topic, offset), partitions in partitions_by_start.items()
    ]
    return (
        messages.filter(combine_balanced(predicates, operator.and_))
        if predicates
        else messages
    )


@dataclass(frozen=True)
class FileLog:
    """A log backed by Parquet files, such as a topic archive. Files are read in write order."""

    path: str
    files_per_batch: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the log as a batch DataFrame. Defaults to all topics."""
        raw_df = (
            spark.read.schema(MESSAGES_SCHEMA)
            .options(**self.extra_options)
            .parquet(self.path)
        )
        return filter_topics(raw_df.selectExpr(*column_names(MESSAGES_SCHEMA)), topics)

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        """Stream the log from the ``start`` offsets, defaulting to the earliest."""
        raw_df = self._follow(spark, MESSAGES_SCHEMA)
        messages = filter_topics(
            raw_df.selectExpr(*column_names(MESSAGES_SCHEMA)), topics
        )
        return filter_from_offsets(messages, start) if start else messages

    def bounds(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Return each partition's offset range (end exclusive) without reading keys or payloads."""
        by_partition = self.read(spark, topics).groupBy("topic", "partition_id")
        return by_partition.agg(
            F.expr("min(msg_offset) AS from_offset"),
            F.expr("max(msg_offset) + 1 AS until_offset"),
        )

    def station_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream a directory of station readings as partition 0 of the first topic."""
        readings = self._follow(spark, STATION_READINGS_SCHEMA)
        return readings.select(
            F.lit(topics[0]).alias("topic"), F.expr("0L AS partition_id"), "*"
        )

    def _follow(self, spark: SparkSession, schema: str) -> DataFrame:
        return stream_parquet(
            spark, self.path, schema, self.files_per_batch, **self.extra_options
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by Kafka topics. Requires the spark-sql-kafka connector on the classpath."""

    brokers: str
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(
        self, topics: Sequence[str] | None = None, start: Offsets | None = None
    ) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            **subscription,
            "startingOffsets": json.dumps(start) if start else "earliest",
            **self.extra_options,
        }

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the log as a batch DataFrame. Defaults to all topics."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.options(topics))
        )

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        """Stream the log from the ``start`` offsets, defaulting to the earliest."""
        options = self.options(
            topics, start and self.complete_start(spark, topics, start)
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def station_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream station readings with their topic and partition."""
        records = spark.readStream.load(
            format="kafka", includeHeaders=True, **self.options(topics)
        )
        return from_station_records(records)

    def complete_start(
        self, spark: SparkSession, topics: Sequence[str], start: Offsets
    ) -> Offsets:
        """Resolve a starting offset for every partition, as the connector requires.

        Missing or expired offsets default to the earliest available.
        """
        resolved: dict[str, dict[int, int]] = defaultdict(dict)
        for topic, partition, earliest, _ in self.bounds(spark, topics).collect():
            requested = start.get(topic, {}).get(partition, _EARLIEST_OFFSET)
            resolved[topic][partition] = (
                requested if requested >= earliest else _EARLIEST_OFFSET
            )
        return resolved

    def bounds(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Fetch each partition's offset range (end exclusive) from the brokers."""
        jvm = spark._jvm
        kafka = spark._jvm.org.apache.kafka
        options = self.options(topics).items()
        config = {
            k.removeprefix("kafka."): v for k, v in options if k.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            partitions = jvm.java.util.ArrayList()
            for topic in topics or list(consumer.listTopics().keySet()):
                for partition_info in consumer.partitionsFor(topic):
                    partitions.add(
                        kafka.common.TopicPartition(topic, partition_info.partition())
                    )
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            rows = [
                (p.topic(), p.partition(), start_offsets[p], end_offsets[p])
                for p in partitions
            ]
        return create_literal_df(
            spark,
            [dict(zip(column_names(_OFFSET_BOUNDS_SCHEMA), r)) for r in rows],
            _OFFSET_BOUNDS_SCHEMA,
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Decode binary Kafka records into messages, replacing invalid UTF-8 with U+FFFD."""
    return records.selectExpr(
        "`offset` AS msg_offset",
        "topic",
        "bigint(`partition`) AS partition_id",
        "`timestamp` AS ts",
        "make_valid_utf8(string(key)) AS msg_key",
        "make_valid_utf8(string(value)) AS msg_value",
    )


def from_station_records(records: DataFrame) -> DataFrame:
    """Decode station records: distance from the key, time from the value, ``vehicle`` from a header."""
    vehicle_expr = (
        "try_element_at(filter(headers, header -> header.key = 'vehicle'), -1).value"
    )
    return records.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS reading_id",
        f"make_valid_utf8(string({vehicle_expr})) AS vehicle",
        "make_valid_utf8(string(key)) AS distance_text",
        "make_valid_utf8(string(value)) AS reached_text",
    )


MessageLog = FileLog | KafkaLog


def open_log(
    address: str,
    batch_size: int | None = None,
    group_id: str | None = None,
    options: Mapping[str, str] | None = None,
) -> MessageLog:
    """Open the message log at ``kafka://host:port,...`` or a file system path.

    ``batch_size`` limits the Kafka records or files per micro-batch. ``options``, such as
    ``kafka.security.protocol``, are passed through to Spark's reader. File logs ignore the
    consumer ``group_id``.
    """
    if not address.startswith(KAFKA_SCHEME):
        return FileLog(address, batch_size, dict(options or {}))
    option_values = {"maxOffsetsPerTrigger": batch_size, "kafka.group.id": group_id}
    kafka_options = {name: str(value) for name, value in option_values.items() if value}
    return KafkaLog(
        address.removeprefix(KAFKA_SCHEME), kafka_options | dict(options or {})
    )
