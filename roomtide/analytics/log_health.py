"""Message log health checks: offsets, gaps, late data, consumer lag, keys and delivery latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import SECOND_MICROS, time_bucket_start
from roomtide.functions.payloads import CHAT
from roomtide.operators.decoding import decode_valid_events, with_payload
from roomtide.operators.ordered import SkewAwareWindow, preceding_max, lag
from roomtide.operators.skew import broadcast_if_few
from roomtide.schemas import CHAT_TOPIC

PARTITION_KEY = ["topic", "partition_id"]
LATE_THRESHOLD_SECONDS = 60
DELAY_WINDOW_SECONDS = 600
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's start offset (inclusive), end offset (exclusive) and row count."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.expr("min(msg_offset) AS from_offset"),
        F.expr("max(msg_offset) + 1 AS until_offset"),
        F.expr("count(*) AS records"),
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.expr("max_by(next_offset, struct(committed_at, commit_id)) AS next_offset"),
        F.expr("max(committed_at) AS committed_at"),
    )


def resolve_start_offsets(ranges: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return one consumer group's start offset and its ``reason`` for each partition in ``ranges``.

    Use the committed offset if it is still in range, otherwise fall back to the earliest offset.
    """
    stored_offsets = committed_offsets.selectExpr(
        *PARTITION_KEY, "next_offset AS stored_offset"
    )
    is_in_range = "stored_offset BETWEEN from_offset AND until_offset"
    return ranges.join(stored_offsets, PARTITION_KEY, "left").selectExpr(
        *PARTITION_KEY,
        "stored_offset",
        f"if({is_in_range}, stored_offset, from_offset) AS start_offset",
        f"""CASE WHEN stored_offset IS NULL THEN 'none'
            WHEN {is_in_range} THEN 'stored' ELSE 'out_of_range' END AS reason""",
        "until_offset",
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the distinct pending offset count and oldest timestamp per consumer group and partition.

    The log is first aggregated into one bitmap per 64 offsets, which also deduplicates it.
    Row-level timestamps are needed only for the bitmap that contains a group's committed offset.
    """
    committed_offsets = broadcast_if_few(
        get_latest_commits(commits).drop("committed_at")
    )
    lag_per_bitmap = (
        _build_offset_bitmaps(messages)
        .join(committed_offsets, PARTITION_KEY)
        .selectExpr(
            "group_id",
            *PARTITION_KEY,
            "last_offset + 1 AS until_offset",
            """CASE WHEN word > next_offset >> 6 THEN bit_count(bits)
                WHEN word = next_offset >> 6 THEN bit_count(bits >>> int(next_offset & 63))
            END AS waiting""",
            "if(word > next_offset >> 6, first_ts, NULL) AS ts",
        )
    )
    boundary_records = (
        messages.join(committed_offsets, PARTITION_KEY)
        .filter("msg_offset >= next_offset AND msg_offset >> 6 = next_offset >> 6")
        .select("group_id", *PARTITION_KEY, "ts")
    )
    return (
        get_latest_commits(commits)
        .unionByName(lag_per_bitmap, allowMissingColumns=True)
        .unionByName(boundary_records, allowMissingColumns=True)
        .groupBy("group_id", *PARTITION_KEY)
        .agg(
            F.expr("max(next_offset) AS next_offset"),
            F.expr("max(until_offset) AS until_offset"),
            F.expr("coalesce(sum(waiting), 0) AS backlog"),
            F.expr("min(ts) AS oldest_waiting"),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """The ranges of offsets that are missing between two present ones."""
    set_bits_template = "filter(sequence(0, 63), place -> bit_get({}, place) = 1)"
    run_starts = set_bits_template.format("bits & ~shiftleft(bits, 1)")
    run_ends = set_bits_template.format("bits & ~shiftrightunsigned(bits, 1)")
    full_bitmap_run = "arrays_zip(array(0), array(63))"
    run_bounds = f"inline(if(bits = -1, {full_bitmap_run}, arrays_zip({run_starts}, {run_ends}))) AS (a, z)"
    offset_runs = (
        _build_offset_bitmaps(messages)
        .selectExpr(*PARTITION_KEY, "word", run_bounds)
        .selectExpr(
            *PARTITION_KEY,
            "(word << 6) + a AS msg_offset",
            "(word << 6) + z AS run_end",
        )
    )
    return (
        SkewAwareWindow(messages, PARTITION_KEY, ["msg_offset"])
        .scan(offset_runs, from_offset=lag("run_end + 1"))
        .filter("from_offset < msg_offset")
        .selectExpr(
            *PARTITION_KEY,
            "from_offset",
            "msg_offset AS until_offset",
            "msg_offset - from_offset AS missing",
        )
    )


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build one bitmap row per 64 consecutive offsets, with a bit set for each offset present."""
    return messages.groupBy(*PARTITION_KEY, F.expr("msg_offset >> 6 AS word")).agg(
        F.expr("bit_or(1L << int(msg_offset & 63)) AS bits"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("min(ts) AS first_ts"),
    )


def late_messages(
    messages: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Return records over ``threshold_seconds`` behind their partition's max preceding timestamp."""
    records = messages.select(*PARTITION_KEY, "msg_offset", "ts")
    lateness_micros = "(unix_micros(newest_before) - unix_micros(ts))"
    return (
        SkewAwareWindow(records, PARTITION_KEY, ["msg_offset"])
        .scan(records, drop_copies=True, newest_before=preceding_max("ts"))
        .filter(f"{lateness_micros} > {threshold_seconds * SECOND_MICROS}")
        .selectExpr("*", f"{lateness_micros} div 1000 AS late_ms")
    )


def room_key_audit(messages: DataFrame) -> DataFrame:
    """Per message key, count invalid chats and those whose room id matches or differs from the key."""
    chats = with_payload(
        messages.filter(F.col("topic") == CHAT_TOPIC), CHAT, CHAT_TOPIC
    )
    key_checks = chats.selectExpr(
        "msg_key AS room",
        "reason IS NULL AS is_valid",
        "string(coalesce(rid, 0)) <=> msg_key AS agrees",
    )
    return key_checks.groupBy("room").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(NOT is_valid) AS invalid"),
        F.expr("count_if(is_valid AND agrees) AS matching"),
        F.expr("count_if(is_valid AND NOT agrees) AS mismatched"),
    )


def delivery_delays(
    messages: DataFrame, bucket_seconds: int = DELAY_WINDOW_SECONDS
) -> DataFrame:
    """Return percentiles of the delay from event time to log time, per topic and time bucket."""
    delay_ms = "try_subtract(unix_millis(ts), sent_ms)"
    return (
        decode_valid_events(messages)
        .filter("sent_ms IS NOT NULL")
        .groupBy("topic", time_bucket_start("ts", bucket_seconds).alias("slot_start"))
        .agg(
            F.expr("count(*) AS records"),
            F.percentile_approx(
                F.expr(delay_ms), [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
            ).alias("q"),
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
        )
    )
