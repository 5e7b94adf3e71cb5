"""Queries that decode and publish message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.payloads import CHAT, GIFT
from roomtide.operators import decoding
from roomtide.plans.shared_sql import (
    CHAT_FIELDS,
    SHARED_CTES,
    validate_payload_sql,
    leading_json_sql,
)
from roomtide.schemas import CHAT_TOPIC
from roomtide.sources.tables import DataFolder
from roomtide.stores.topics import publish, read_published
from roomtide.streaming.archives import PayloadQuarantine
from roomtide.workspace import new_scratch_path

_POSITION = ("partition_id", "msg_offset")


def chat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode chat messages into typed rows, dropping invalid payloads."""
    df = decoding.decode_valid_chats(
        DataFolder(spark, data_dir).read("messages", spread=True)
    )
    return df.select(*_POSITION, "ts", "msg_key", *CHAT.columns)


CHAT_DECODE_SQL = f"""{SHARED_CTES}
    SELECT partition_id, msg_offset, ts, msg_key, uid, snick, chat_text, sent_at, rid FROM chats"""


def gift_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode gift messages into typed rows, dropping invalid payloads."""
    df = decoding.decode_valid_gifts(
        DataFolder(spark, data_dir).read("messages", spread=True)
    )
    return df.select(*_POSITION, "ts", *GIFT.columns)


GIFT_DECODE_SQL = f"""{SHARED_CTES}
    SELECT partition_id, msg_offset, ts, uid, gid, nick_name, gift_label, rid, bid, sid, sent_ms,
           gift_type
    FROM gifts"""


def chat_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode chat payloads permissively, tolerating unknown or malformed fields."""
    df = decoding.decode_chats_permissive(
        DataFolder(spark, data_dir).read("messages", spread=True)
    )
    return df.select(*_POSITION, *CHAT.columns, "strict_ok")


CHAT_DECODE_LENIENT_SQL = f"""{SHARED_CTES}
    SELECT partition_id, msg_offset, uid, snick, chat_text, sent_at, rid,
           reason IS NULL AS strict_ok
    FROM checked_chats WHERE starts_with(body, '{{')"""


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine chat and gift messages that fail strict decoding, with their rejection reasons."""
    job = PayloadQuarantine(spark, new_scratch_path(spark, "rejects"))
    return job.drain(DataFolder(spark, data_dir).stream("messages", spread=True))


PAYLOAD_REJECTS_SQL = f"""{SHARED_CTES}
    SELECT topic, partition_id, msg_offset, msg_value, reason
    FROM (FROM checked_chats UNION ALL BY NAME FROM checked_gifts) WHERE reason IS NOT NULL"""


def chat_bulk_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the chat arrays in bulk messages into one typed row per chat."""
    df = decoding.explode_chat_lists(DataFolder(spark, data_dir).read("messages"))
    return df.select(*_POSITION, "pos", *CHAT.columns)


CHAT_BULK_UNPACK_SQL = f"""{SHARED_CTES},
    lists AS MATERIALIZED (
        SELECT *, {leading_json_sql("msg_value")} AS list FROM log WHERE topic = 'bulk'
    ),
    elements AS (
        SELECT partition_id, msg_offset, msg_value, key::INTEGER AS pos, value::VARCHAR AS body
        FROM lists, json_each(if(starts_with(list, '['), list, '[]'))
    )
    SELECT partition_id, msg_offset, pos, coalesce(uid, 0) AS uid, snick, chat_text, sent_at,
           coalesce(rid, 0) AS rid
    FROM ({validate_payload_sql("elements", CHAT_FIELDS)})
    QUALIFY count(reason) OVER (PARTITION BY partition_id, msg_offset) = 0"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived chats as keyed JSON messages, then read them back and parse their values."""
    output_dir = new_scratch_path(spark, "topics")
    df = DataFolder(spark, data_dir).read("chat_history", spread=True)
    publish(decoding.encode_chats(df), output_dir, CHAT_TOPIC)
    payload_schema = "uid bigint, snick string, content string, date bigint, rid bigint"
    return read_published(spark, output_dir, CHAT_TOPIC).selectExpr(
        "*",
        f"inline(array(from_json(msg_value, '{payload_schema}'))) AS (uid, snick, chat_text, sent_ms, rid)",
    )
