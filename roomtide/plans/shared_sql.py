"""Shared DuckDB SQL for the reference queries, written for readability rather than performance.

``SHARED_CTES`` starts a statement with these CTEs. All timestamps are naive UTC:

* ``log``, ``history``: messages and archived chats.
* ``checked_chats``, ``checked_gifts``: each payload's parsed fields and rejection reason.
* ``chats``, ``gifts``: valid records; ``named_gifts`` and ``named_history`` add gift names.
* ``log_words``, ``history_words``: one row per token of a valid or an archived chat.
"""

from __future__ import annotations

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_HAN_PATTERN = r"[\x{4e00}-\x{9fff}]"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def leading_json_sql(text_expr: str, max_depth: int = 4) -> str:
    """Build SQL that extracts a string's leading JSON object or array, or null if there is none."""
    pattern = ""
    for _ in range(max_depth):
        pattern = rf'|[\[{{](?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}]{pattern})*[\]}}]'
    json_expr = rf"regexp_extract({text_expr}, '^[ \t\r\n]*({pattern[1:]})', 1)"
    return f"CASE WHEN json_valid({json_expr}) THEN {json_expr} END"


_INTEGER_CAST_TEMPLATE = r"""CASE
    WHEN regexp_full_match(@, '-?\d+|"-?\d+"') THEN try_cast(trim(@, '"') AS {0})
    WHEN regexp_matches(@, '^-?\d') THEN try_cast(trunc(try_cast(@ AS DOUBLE)) AS {0})
END"""
_INTEGER = _INTEGER_CAST_TEMPLATE.format("INTEGER")
_LONG = _INTEGER_CAST_TEMPLATE.format("BIGINT")
_PARSE_ID_SQL = f"({_INTEGER})::BIGINT"
_PARSE_TEXT_SQL = (
    "CASE WHEN left(@, 1) NOT IN ('{', '[') THEN json_extract_string(@, '$') END"
)
_PARSE_TIMESTAMP_SQL = rf"""CASE
    WHEN regexp_full_match(@, '-?\d+')
        AND try_cast(@ AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
        THEN epoch_ms(@::BIGINT)
    WHEN regexp_full_match(@, '"\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY_PATTERN}\.\d{{3}}Z"')
        THEN try_cast(trim(@, '"Z') AS TIMESTAMP)
END"""

CHAT_FIELDS = {
    "uid": ("uid", _PARSE_ID_SQL),
    "snick": ("snick", _PARSE_TEXT_SQL),
    "content": ("chat_text", _PARSE_TEXT_SQL),
    "date": ("sent_at", _PARSE_TIMESTAMP_SQL),
    "rid": ("rid", _PARSE_ID_SQL),
}
GIFT_FIELDS = {
    "uid": ("uid", _PARSE_ID_SQL),
    "gid": ("gid", _PARSE_ID_SQL),
    "nickName": ("nick_name", _PARSE_TEXT_SQL),
    "giftName": ("gift_label", _PARSE_TEXT_SQL),
    "rid": ("rid", _PARSE_ID_SQL),
    "bid": ("bid", _PARSE_TEXT_SQL),
    "sid": ("sid", _PARSE_ID_SQL),
    "time": ("sent_ms", _LONG),
    "giftType": ("gift_type", _INTEGER),
}


def validate_payload_sql(source: str, fields: dict[str, tuple[str, str]]) -> str:
    """Build SQL that adds the parsed fields and a rejection ``reason`` to ``source``.

    ``source`` must provide ``msg_value`` and its extracted JSON as ``body``.
    """
    last_value = "list_reverse(json_extract(body, '$.*'))[list_position(list_reverse(names), '{}')]"
    raw_columns = ", ".join(
        f"nullif({last_value.format(name)}::VARCHAR, 'null') AS raw_{column}"
        for name, (column, _) in fields.items()
    )
    typed_columns = ", ".join(
        f"{sql.replace('@', f'raw_{column}')} AS {column}"
        for column, sql in fields.values()
    )
    cast_failed = " OR ".join(
        f"(raw_{c} IS NOT NULL AND {c} IS NULL)" for c, _ in fields.values()
    )
    return f"""
        SELECT *, CASE
            WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN body IS NULL OR NOT starts_with(body, '{{') THEN 'not_object'
            WHEN NOT list_has_all({list(fields)}, names) THEN 'unknown_field'
            WHEN {cast_failed} THEN 'bad_value'
        END AS reason
        FROM (
            SELECT *, {typed_columns}
            FROM (SELECT *, {raw_columns} FROM (SELECT *, json_keys(body) AS names FROM {source}))
        )"""


def _words(prefix: str, source: str) -> str:
    return f"""
    {prefix}_runs AS (
        SELECT chat_text, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no
        FROM (
            SELECT chat_text, regexp_extract_all(chat_text, '[0-9A-Za-z]+|{_HAN_PATTERN}+') AS runs
            FROM (SELECT DISTINCT chat_text FROM {source})
        )
    ),
    {prefix}_steps AS MATERIALIZED (
        SELECT run, i, is_han, if(is_han, coalesce(max(length(word)), 1), length(run)) AS n
        FROM (
            SELECT run, regexp_matches(run, '^{_HAN_PATTERN}') AS is_han,
                   unnest(range(1, length(run) + 1)) AS i
            FROM (SELECT DISTINCT run FROM {prefix}_runs)
        )
        LEFT JOIN lexicon
            ON substr(run, i, 2) = substr(word, 1, 2) AND substr(run, i, length(word)) = word
        GROUP BY run, i, is_han
    ),
    {prefix}_walk AS (
        SELECT * FROM {prefix}_steps WHERE i = 1
        UNION ALL
        SELECT s.* FROM {prefix}_walk w JOIN {prefix}_steps s ON s.run = w.run AND s.i = w.i + w.n
    ),
    {prefix}_pieces AS (
        SELECT chat_text, run_no, i, is_han, lower(substr(run, i, n)) AS word,
               row_number() OVER (PARTITION BY chat_text ORDER BY run_no, i)::INTEGER AS pos
        FROM {prefix}_runs JOIN {prefix}_walk USING (run)
    ),
    {prefix}_words AS (SELECT c.*, word, pos FROM {source} c JOIN {prefix}_pieces USING (chat_text))"""


def _dictionary_version_sql(entry_name: str) -> str:
    return f"""
        SELECT key AS gid_text, arg_max_null(json_extract_string(value, '$'), id) AS listed_name
        FROM (
            SELECT {leading_json_sql("entry_value")} AS body FROM kv_store WHERE entry_name = '{entry_name}'
        ), json_each(if(starts_with(body, '{{'), body, '{{}}'))
        GROUP BY key"""


def _payloads_sql(topic: str) -> str:
    return f"(SELECT *, {leading_json_sql('msg_value')} AS body FROM log WHERE topic = '{topic}')"


def valid_readings_sql(source: str) -> str:
    """Build SQL for the distinct valid readings with a vehicle, typed and assigned to a period."""
    return rf"""
        SELECT DISTINCT reading_id, vehicle, try_cast(distance_text AS DOUBLE) AS distance_m,
               try_cast(reached_text AS TIMESTAMP) AS reached_at,
               (reached_at - INTERVAL '11 hours 32 minutes')::DATE AS period_date
        FROM {source}
        WHERE vehicle IS NOT NULL AND regexp_full_match(distance_text, '-?\d+(\.\d+)?')
          AND regexp_full_match(reached_text, '\d{{4}}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}')
          AND reached_at IS NOT NULL"""


def _coalesce_zero_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


SHARED_CTES = rf"""WITH RECURSIVE
    log AS (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM messages),
    history AS (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM chat_history),
    checked_chats AS MATERIALIZED ({validate_payload_sql(_payloads_sql("chat"), CHAT_FIELDS)}),
    checked_gifts AS MATERIALIZED ({validate_payload_sql(_payloads_sql("gift"), GIFT_FIELDS)}),
    chats AS (SELECT * REPLACE ({_coalesce_zero_sql("uid", "rid")}) FROM checked_chats WHERE reason IS NULL),
    gifts AS (
        SELECT * REPLACE ({_coalesce_zero_sql("uid", "gid", "rid", "sid", "gift_type")})
        FROM checked_gifts WHERE reason IS NULL
    ),
    edition AS ({_dictionary_version_sql("gift_names")}),
    next_edition AS ({_dictionary_version_sql("gift_names_next")}),
    named_gifts AS (
        SELECT gifts.*, coalesce(listed_name, '未知') AS gift_name
        FROM gifts LEFT JOIN edition ON gid_text = gid::VARCHAR
    ),
    named_history AS (
        SELECT g.* REPLACE (coalesce(listed_name, '未知') AS gift_name)
        FROM gift_history g LEFT JOIN edition ON gid_text = gid::VARCHAR
    ),
    {_words("log", "chats")},
    {_words("history", "history")},
    good_lines AS (
        SELECT line_id, try_cast(fields[1] AS INTEGER)::BIGINT AS user_id,
               fields[2] AS username, fields[3] AS date_text
        FROM (SELECT line_id, string_split(line_text, ',') AS fields FROM user_lines)
        WHERE len(fields) >= 3 AND regexp_full_match(fields[1], '[-+]?\d+') AND user_id IS NOT NULL
    ),
    readings AS ({valid_readings_sql("station_readings")})
"""


def floor_time_sql(timestamp_expr: str, seconds: int) -> str:
    """Build SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {timestamp_expr})"


def top_items_sql(
    source: str, item_col: str, limit: int | None, group_cols: str = ""
) -> str:
    """Build SQL that ranks items by frequency, returning ``(group_cols..., rank, item_col, cnt)``."""
    group_prefix = f"{group_cols}, " if group_cols else ""
    window = f"{f'PARTITION BY {group_cols}' if group_cols else ''} ORDER BY cnt DESC, {item_col} NULLS FIRST"
    return f"""
        SELECT {group_prefix}row_number() OVER ({window})::INTEGER AS rank, {item_col}, cnt
        FROM (SELECT {group_prefix}{item_col}, count(*) AS cnt FROM {source} GROUP BY ALL)
        {f"QUALIFY rank <= {limit}" if limit else ""}"""
