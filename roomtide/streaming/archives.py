"""Jobs that ingest the message log into raw, cleaned, enriched and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import utc_date, utc_hour
from roomtide.operators.decoding import (
    get_rejected_messages,
    decode_valid_chats,
    decode_valid_gifts,
)
from roomtide.schemas import CHATS_SCHEMA, MESSAGES_SCHEMA, column_names
from roomtide.sources.gift_dictionary import GiftDictionary
from roomtide.stores.distinct_table import DeduplicatedTable
from roomtide.streaming.job import AppendJob, StreamJob

# Every micro-batch adds files, so archive jobs use a longer trigger interval than ranking jobs.
ARCHIVE_INTERVAL = "1 minute"


class TopicArchive(AppendJob):
    """Archives raw messages for later replay, partitioned by topic, UTC date and hour."""

    batch_interval = ARCHIVE_INTERVAL
    schema = f"{MESSAGES_SCHEMA}, log_day date, log_hour int"
    partition_by = ("topic", "log_day", "log_hour")

    def transform(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"log_day": utc_date("ts"), "log_hour": utc_hour("ts")}
        )

    def result(self) -> DataFrame:
        # Empty partition values are read back as null. Topics are never null, so restore "".
        return super().result().fillna({"topic": ""})


def archive_summary(archive: DataFrame) -> DataFrame:
    """Count records, null payloads and payload bytes for each partition of a topic archive."""
    return archive.groupBy(*TopicArchive.partition_by).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(msg_value IS NULL) AS null_values"),
        F.expr("sum(coalesce(octet_length(msg_value), 0)) AS value_bytes"),
    )


class PayloadQuarantine(AppendJob):
    """Quarantines chat and gift messages that fail strict decoding, with the rejection reason."""

    schema = "topic string, partition_id bigint, msg_offset bigint, msg_value string, reason string"

    def transform(self, records: DataFrame) -> DataFrame:
        return get_rejected_messages(records).selectExpr(*column_names(self.schema))


class GiftNameEnricher(AppendJob):
    """Enriches valid gifts with names from a dictionary loaded before the job starts."""

    schema = (
        "partition_id bigint, msg_offset bigint, uid bigint, nick_name string, "
        "rid bigint, gid bigint, gift_name string, gift_type int"
    )

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        dictionary: GiftDictionary,
        output: str | None = None,
    ):
        super().__init__(spark, checkpoint, output)
        self._dictionary = dictionary

    def transform(self, records: DataFrame) -> DataFrame:
        enriched_df = self._dictionary.with_names(decode_valid_gifts(records))
        return enriched_df.selectExpr(*column_names(self.schema))


class MessageDeduplicator(StreamJob):
    """Deduplicates messages, whether they were redelivered or resent at a different offset."""

    batch_interval = ARCHIVE_INTERVAL
    _RECORD = "topic string, ts timestamp, msg_key string, msg_value string"

    def __init__(self, spark: SparkSession, checkpoint: str, output: str | None = None):
        super().__init__(spark, checkpoint)
        self._columns = column_names(self._RECORD)
        path = output or f"{self.checkpoint}/output"
        self._records = DeduplicatedTable(spark, path, self._RECORD, "ts", "log_day")

    def transform(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(*self._columns)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._records.insert(batch)

    def result(self) -> DataFrame:
        return self._records.read().selectExpr(*self._columns)


class ChatArchive(StreamJob):
    """Appends valid chats to the date-partitioned archive, skipping duplicates."""

    batch_interval = ARCHIVE_INTERVAL

    def __init__(self, spark: SparkSession, checkpoint: str, output: str | None = None):
        super().__init__(spark, checkpoint)
        self._columns = column_names(CHATS_SCHEMA)
        path = output or f"{self.checkpoint}/output"
        self._archive = DeduplicatedTable(
            spark, path, CHATS_SCHEMA, "sent_at", "sent_day", ["origin"]
        )

    def load_history(self, history: DataFrame) -> None:
        """Idempotently backfill typed chat records that predate the stream."""
        self._archive.insert(history, many_days=True, origin="history")

    def transform(self, records: DataFrame) -> DataFrame:
        return decode_valid_chats(records).selectExpr(*self._columns)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._archive.insert(batch, origin="stream")

    def result(self) -> DataFrame:
        return self._archive.read().selectExpr(*self._columns, "sent_day", "origin")
