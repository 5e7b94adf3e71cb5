"""Turn raw messages into typed chats and gifts, and chats back into messages.

All of it runs in the JVM without a shuffle, on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.payloads import CHAT, GIFT, PayloadFormat
from roomtide.schemas import BULK_TOPIC, CHAT_TOPIC, GIFT_TOPIC


def with_payload(
    messages: DataFrame, payload_format: PayloadFormat, topic: str
) -> DataFrame:
    """Add the payload's fields and ``reason`` to every message, dropping none.

    A field is null if it is missing or not of its type. ``reason`` is null for a valid payload,
    else the first that applies of 'empty', 'not_object', 'unknown_field' and 'bad_value'. Messages
    of other topics are not looked at and count as empty.
    """
    own_payload = F.when(F.col("topic") == topic, F.col("msg_value"))
    unusual = f"if({payload_format.is_plain('_payload')}, NULL, _payload) AS _unusual"
    parsed = (
        f"if(_unusual IS NULL, NULL, array({payload_format.parse_object('_unusual')}))"
    )
    fields = [
        f"if(_record IS NULL, {payload_format.plain_value('_payload', field)}, "
        f"_record.fields.{field.column}) AS {field.column}"
        for field in payload_format.fields
    ]
    reason = "if(coalesce(_payload, '') = '', 'empty', _record.reason) AS reason"
    # Behind a generator the payload is parsed once, not again in every filter that uses a field.
    return (
        messages.withColumn("_payload", own_payload)
        .selectExpr("*", unusual)
        .selectExpr("*", f"explode_outer({parsed}) AS _record")
        .selectExpr("* EXCEPT (_payload, _unusual, _record)", *fields, reason)
    )


def decode(messages: DataFrame, payload_format: PayloadFormat, topic: str) -> DataFrame:
    """The topic's valid messages with their payloads' fields; a missing integer is 0."""
    rows = with_payload(messages.filter(F.col("topic") == topic), payload_format, topic)
    return rows.filter("reason IS NULL").selectExpr(
        *messages.columns, *_fill_default_exprs(payload_format)
    )


def decode_valid_chats(messages: DataFrame, topic: str = CHAT_TOPIC) -> DataFrame:
    """Strictly decoded chats, with the columns of their messages."""
    return decode(messages, CHAT, topic)


def decode_valid_gifts(messages: DataFrame, topic: str = GIFT_TOPIC) -> DataFrame:
    """Strictly decoded gifts, with the columns of their messages."""
    return decode(messages, GIFT, topic)


def decode_valid_events(messages: DataFrame) -> DataFrame:
    """Valid chats and gifts in one frame. ``gid`` and ``gift_type`` are null for chats."""
    return (
        _with_chat_or_gift_payload(messages)
        .filter("reason IS NULL")
        .drop("msg_key", "msg_value")
    )


def decode_chats_permissive(messages: DataFrame, topic: str = CHAT_TOPIC) -> DataFrame:
    """What can be read from any chat payload that is an object; ``strict_ok`` marks valid ones."""
    return (
        with_payload(messages.filter(F.col("topic") == topic), CHAT, topic)
        .filter("reason IS NULL OR reason IN ('unknown_field', 'bad_value')")
        .selectExpr("* EXCEPT (reason)", "reason IS NULL AS strict_ok")
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """The chat and gift messages that strict decoding drops, each with its ``reason``."""
    rejected = _with_chat_or_gift_payload(messages).filter("reason IS NOT NULL")
    return rejected.selectExpr(*messages.columns, "reason")


def _with_chat_or_gift_payload(messages: DataFrame) -> DataFrame:
    """Chat and gift messages with ``reason`` and the fields that both have, in one pass."""
    both_topics = messages.filter(F.col("topic").isin(CHAT_TOPIC, GIFT_TOPIC))
    chats = with_payload(both_topics, CHAT, CHAT_TOPIC).selectExpr(
        *messages.columns,
        *(f"{c} AS chat_{c}" for c in ("uid", "rid", "sent_at", "reason")),
    )
    return with_payload(chats, GIFT, GIFT_TOPIC).selectExpr(
        *messages.columns,
        f"topic = '{CHAT_TOPIC}' AS is_chat",
        "coalesce(chat_uid, uid, 0) AS uid",
        "coalesce(chat_rid, rid, 0) AS rid",
        "coalesce(unix_millis(chat_sent_at), sent_ms) AS sent_ms",
        "if(is_chat, NULL, coalesce(gid, 0)) AS gid",
        "if(is_chat, NULL, coalesce(gift_type, 0)) AS gift_type",
        "if(is_chat, chat_reason, reason) AS reason",
    )


def explode_chat_lists(messages: DataFrame, topic: str = BULK_TOPIC) -> DataFrame:
    """One row per chat of each JSON list, numbered by ``pos``. One bad element spoils its list."""
    return (
        messages.filter(F.col("topic") == topic)
        .selectExpr("*", f"explode(array({CHAT.parse_list('msg_value')})) AS records")
        .filter("forall(records, record -> record.reason IS NULL)")
        .selectExpr("*", "posexplode(records.fields) AS (pos, chat)")
        .selectExpr(*messages.columns, "pos", *_fill_default_exprs(CHAT, "chat."))
    )


def encode_chats(chats: DataFrame) -> DataFrame:
    """Typed chats as ``msg_key`` (the room) and ``msg_value`` (the payload)."""
    payload = """named_struct(
        'uid', uid, 'snick', snick, 'content', chat_text, 'date', unix_millis(sent_at), 'rid', rid
    )"""
    return chats.selectExpr(
        "string(rid) AS msg_key",
        f"to_json({payload}, map('ignoreNullFields', 'false')) AS msg_value",
    )


def _fill_default_exprs(payload_format: PayloadFormat, prefix: str = "") -> list[str]:
    return [
        f"coalesce({prefix}{field.column}, {field.type.when_missing}) AS {field.column}"
        for field in payload_format.fields
    ]
