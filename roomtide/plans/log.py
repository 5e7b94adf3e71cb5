"""Queries that tail, replay, archive and audit the raw message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import log_health
from roomtide.plans.shared_sql import SHARED_CTES, floor_time_sql
from roomtide.schemas import CHAT_TOPIC, GIFT_TOPIC
from roomtide.sources.message_log import FileLog, Offsets
from roomtide.sources.tables import DataFolder
from roomtide.stores.offsets import OffsetStore
from roomtide.streaming import archives, consumers
from roomtide.workspace import new_scratch_path

_TOPICS = (CHAT_TOPIC, GIFT_TOPIC)
REPLAY_START = {topic: {0: 1, 1: 1, 2: 1} for topic in _TOPICS}

_RANGES = """
    SELECT topic, partition_id, min(msg_offset) AS from_offset,
           max(msg_offset) + 1 AS until_offset, count(*) AS records
    FROM messages GROUP BY ALL"""
_LATEST_COMMITS = """
    SELECT group_id, topic, partition_id, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, commit_id DESC
    ) = 1"""


def message_tail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail all topics, print a preview and return each record with partition and offset as text."""
    job = consumers.MessageTail(spark, new_scratch_path(spark, "tail"), shown=20)
    return job.drain(DataFolder(spark, data_dir).stream("messages"))


MESSAGE_TAIL_STREAM_SQL = """
    SELECT msg_key, msg_value, topic, partition_id::VARCHAR AS partition_text,
           msg_offset::VARCHAR AS offset_text
    FROM messages"""


def stream_progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all topics and report each partition's offset range and row count."""
    work_dir = new_scratch_path(spark, "monitor")
    offset_store = OffsetStore(spark, f"{work_dir}/offsets", "monitor")
    job = consumers.ProgressMonitor(spark, f"{work_dir}/checkpoint", offset_store)
    return job.drain(DataFolder(spark, data_dir).stream("messages"))


STREAM_PROGRESS_MONITOR_SQL = _RANGES


def replay_from_offsets(
    spark: SparkSession, data_dir: str, start: Offsets = REPLAY_START
) -> DataFrame:
    """Replay the chat and gift topics from the given offsets, and return the chat records."""
    work_dir = new_scratch_path(spark, "replay")
    offset_store = OffsetStore(spark, f"{work_dir}/offsets", "replay")
    message_log = FileLog(DataFolder(spark, data_dir).path("messages"))
    job = consumers.ChatReplay(spark, f"{work_dir}/checkpoint", offset_store)
    return job.drain(message_log.stream(spark, _TOPICS, start))


REPLAY_FROM_OFFSETS_SQL = """
    SELECT partition_id, msg_offset, msg_key, msg_value FROM messages
    WHERE topic = 'chat' AND (partition_id NOT IN (0, 1, 2) OR msg_offset >= 1)"""


def resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = "rankings"
) -> DataFrame:
    """Resume a consumer group from its commits; report each partition's start offset and reason."""
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "resume")
    offset_store = OffsetStore(spark, f"{work_dir}/offsets", group)
    offset_store.copy_from(log_health.get_latest_commits(data.read("offset_commits")))
    job = consumers.ResumedConsumer(spark, f"{work_dir}/checkpoint", offset_store)
    return job.drain(job.subscribe(FileLog(data.path("messages")), _TOPICS))


RESUME_FROM_COMMITS_SQL = f"""
    WITH starts AS (
        SELECT topic, partition_id, next_offset AS stored_offset, until_offset,
               CASE WHEN next_offset IS NULL THEN 'none'
                    WHEN next_offset BETWEEN from_offset AND until_offset THEN 'stored'
                    ELSE 'out_of_range' END AS reason,
               if(reason = 'stored', next_offset, from_offset) AS start_offset
        FROM ({_RANGES})
        LEFT JOIN (FROM ({_LATEST_COMMITS}) WHERE group_id = 'rankings') USING (topic, partition_id)
        WHERE topic IN ('chat', 'gift')
    )
    SELECT topic, partition_id, stored_offset, start_offset, reason, until_offset,
           count(*) FILTER (msg_offset >= start_offset) AS records
    FROM starts JOIN messages USING (topic, partition_id) GROUP BY ALL"""


def stream_sql_view(
    spark: SparkSession,
    data_dir: str,
    statement: str = consumers.FOLLOW_TOPIC_SQL,
    topic: str = GIFT_TOPIC,
) -> DataFrame:
    """Run a streaming SQL query on the ``message_log`` view; by default, tail one topic."""
    job = consumers.ContinuousSql(
        spark, new_scratch_path(spark, "sql"), statement, {"topic": topic}
    )
    return job.drain(DataFolder(spark, data_dir).stream("messages"))


STREAM_SQL_VIEW_SQL = f"{SHARED_CTES} SELECT * FROM log WHERE topic = 'gift'"


def interval_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per topic in 5-second windows to monitor throughput and outages."""
    job = consumers.IntervalCounts(spark, new_scratch_path(spark, "intervals"))
    return job.drain(DataFolder(spark, data_dir).stream("messages"))


INTERVAL_ROW_COUNTS_SQL = f"""{SHARED_CTES}
    SELECT topic, {floor_time_sql("ts", 5)} AS interval_start, count(*) AS records FROM log GROUP BY ALL"""


def keys_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message key with its earliest timestamp."""
    job = consumers.KeyRegistry(spark, new_scratch_path(spark, "keys"))
    return job.drain(DataFolder(spark, data_dir).stream("messages"))


KEYS_FIRST_SEEN_SQL = (
    f"{SHARED_CTES} SELECT msg_key, min(ts) AS first_seen FROM log GROUP BY ALL"
)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log partitioned by topic, day and hour, and summarize each partition."""
    job = archives.TopicArchive(spark, new_scratch_path(spark, "archive"))
    return archives.archive_summary(
        job.drain(DataFolder(spark, data_dir).stream("messages"))
    )


TOPIC_ARCHIVE_SQL = f"""{SHARED_CTES}
    SELECT topic, ts::DATE AS log_day, hour(ts)::INTEGER AS log_hour, count(*) AS records,
           count(*) - count(msg_value) AS null_values,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
    FROM log GROUP BY ALL"""


def message_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, dropping redeliveries and duplicate sends."""
    job = archives.MessageDeduplicator(spark, new_scratch_path(spark, "distinct"))
    return job.drain(DataFolder(spark, data_dir).stream("messages"))


MESSAGE_DEDUP_STREAM_SQL = (
    f"{SHARED_CTES} SELECT DISTINCT topic, ts, msg_key, msg_value FROM log"
)


def chat_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream into the chat archive and return the deduplicated result."""
    data = DataFolder(spark, data_dir)
    job = archives.ChatArchive(spark, new_scratch_path(spark, "chat-archive"))
    job.load_history(data.read("chat_history"))
    return job.drain(data.stream("messages", spread=True))


CHAT_ARCHIVE_MERGE_SQL = f"""{SHARED_CTES}
    SELECT uid, snick, chat_text, sent_at, rid, sent_at::DATE AS sent_day, min(origin) AS origin
    FROM (
        SELECT *, 'history' AS origin FROM history
        UNION ALL BY NAME SELECT *, 'stream' AS origin FROM chats
    )
    GROUP BY ALL"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late records, more than a minute older than their partition's running max timestamp."""
    return log_health.late_messages(DataFolder(spark, data_dir).read("messages"))


LATE_MESSAGES_SQL = f"""{SHARED_CTES}
    SELECT *, (epoch_us(newest_before) - epoch_us(ts)) // 1000 AS late_ms
    FROM (
        SELECT *, max(ts) OVER (
            PARTITION BY topic, partition_id ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
        FROM (SELECT DISTINCT topic, partition_id, msg_offset, ts FROM log)
    )
    WHERE ts < newest_before - INTERVAL 60 SECOND"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges of offsets that are missing from the log, which point to lost data."""
    return log_health.offset_gaps(DataFolder(spark, data_dir).read("messages"))


OFFSET_GAPS_SQL = """
    SELECT topic, partition_id,
           lag(msg_offset + 1) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
               AS from_offset,
           msg_offset AS until_offset, until_offset - from_offset AS missing
    FROM messages QUALIFY missing > 0"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on every partition where it has a committed offset."""
    data = DataFolder(spark, data_dir)
    return log_health.consumer_lag(data.read("messages"), data.read("offset_commits"))


CONSUMER_LAG_SQL = f"""{SHARED_CTES}
    SELECT group_id, topic, partition_id, next_offset, max(msg_offset) + 1 AS until_offset,
           count(DISTINCT msg_offset) FILTER (msg_offset >= next_offset) AS backlog,
           min(ts) FILTER (msg_offset >= next_offset) AS oldest_waiting
    FROM ({_LATEST_COMMITS}) LEFT JOIN log USING (topic, partition_id) GROUP BY ALL"""


def room_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chats per room that fail decoding or whose room ID does not match the message key."""
    return log_health.room_key_audit(
        DataFolder(spark, data_dir).read("messages", spread=True)
    )


ROOM_KEY_AUDIT_SQL = f"""{SHARED_CTES}
    SELECT msg_key AS room, count(*) AS records, count(reason) AS invalid,
           count(*) FILTER (reason IS NULL AND coalesce(rid, 0)::VARCHAR = msg_key) AS matching,
           records - invalid - matching AS mismatched
    FROM checked_chats GROUP BY msg_key"""


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chat and gift delivery latency quantiles per topic and 10-minute window."""
    return log_health.delivery_delays(
        DataFolder(spark, data_dir).read("messages", spread=True)
    )
