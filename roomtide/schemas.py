"""Explicit schemas for all inputs. Schema inference is never used."""

CHAT_TOPIC = "chat"
GIFT_TOPIC = "gift"
BULK_TOPIC = "bulk"
STATION_TOPIC = "station"

MESSAGES_SCHEMA = (
    "msg_offset bigint, topic string, partition_id bigint, ts timestamp, "
    "msg_key string, msg_value string"
)
CHATS_SCHEMA = (
    "uid bigint, snick string, chat_text string, sent_at timestamp, rid bigint"
)
GIFTS_SCHEMA = (
    "uid bigint, gid bigint, nick_name string, gift_name string, rid bigint, "
    "bid string, sid bigint, sent_ms bigint, gift_type int"
)
OFFSET_COMMITS_SCHEMA = (
    "commit_id bigint, group_id string, topic string, partition_id bigint, "
    "next_offset bigint, committed_at timestamp"
)
SCHOOLS_SCHEMA = (
    "school_id bigint, headcount bigint, school_name string, province string, "
    "school_level string, school_nature string, website string"
)
MEMBERS_SCHEMA = "member_id bigint, member_name string"
STATION_READINGS_SCHEMA = (
    "reading_id bigint, vehicle string, distance_text string, reached_text string"
)
KEY_VALUE_SCHEMA = "entry_name string, entry_value string"
LEXICON_SCHEMA = "word string, word_list string"
USER_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

TABLE_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "kv_store": KEY_VALUE_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "chat_history": CHATS_SCHEMA,
    "gift_history": GIFTS_SCHEMA,
    "schools": SCHOOLS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "user_lines": USER_LINES_SCHEMA,
    "station_readings": STATION_READINGS_SCHEMA,
    "received_messages": f"{MESSAGES_SCHEMA}, arrived_at timestamp",
    "quantity_chats": CHATS_SCHEMA,
    "measure_words": "word string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as ``"uid bigint, snick string"``."""
    return [column.split()[0] for column in schema.split(",")]
