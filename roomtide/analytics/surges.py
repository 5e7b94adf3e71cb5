"""Chat spike detection: activity bursts in a room and message flooding by a single user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import SECOND_MICROS, time_bucket_index
from roomtide.operators.ordered import SkewAwareWindow, running_sum
from roomtide.operators.ranking import count_by, most_frequent
from roomtide.operators.skew import skew_join
from roomtide.workspace import default_settings, materialize

# Hot key threshold: below this many chats per room and minute, a single task can handle the key.
_CROWDED_CHATS = 100_000
# Counts use so few shuffle bytes that size-based coalescing would give each task too many rows.
_UNMERGED_TASKS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def chat_bursts(
    chats: DataFrame,
    min_chats: int = 10,
    burst_factor: int = 5,
    lookback_minutes: int = 10,
) -> DataFrame:
    """Find minutes in which a room's chat rate is at least ``burst_factor`` times its trailing rate.

    The first pass runs eagerly and detects bursts without reading chat text. The second counts only
    the texts in those bursts to find the most frequent one in each. The number of bursts is
    unbounded, so the planner chooses the join strategy from their actual size.
    """
    bucketed = chats.filter("sent_at IS NOT NULL").withColumn(
        "minute", time_bucket_index("sent_at", 60)
    )
    room_minute = F.struct("rid", "minute").alias("room_minute")
    # Even a hot room has only one row per minute in this window.
    lookback_window = (
        Window.partitionBy("rid").orderBy("minute").rangeBetween(-lookback_minutes, -1)
    )
    minute_counts = (
        count_by(bucketed, "rid", "minute")
        .withColumn(
            "chats_before", F.coalesce(F.sum("cnt").over(lookback_window), F.lit(0))
        )
        .select(room_minute, F.col("cnt").alias("chats"), "chats_before")
    )
    is_burst = f"chats >= {min_chats} AND chats * {lookback_minutes} >= chats_before * {burst_factor}"
    is_hot_key = f"chats >= {_CROWDED_CHATS}"
    with default_settings(chats.sparkSession, _UNMERGED_TASKS):
        flagged_minutes = materialize(
            minute_counts.filter(f"({is_burst}) OR {is_hot_key}")
        )

    texts = bucketed.select(room_minute, "chat_text")
    bursts = flagged_minutes.filter(is_burst)
    if flagged_minutes.filter(is_hot_key).isEmpty():
        texts = texts.join(bursts, "room_minute")
    else:
        # Duplicate texts compress too well for adaptive query execution to detect the skew.
        texts = skew_join(texts, bursts, "room_minute", "inner")
    texts = texts.selectExpr(
        "*",
        "room_minute.rid",
        "timestamp_seconds(room_minute.minute * 60) AS minute_start",
    )
    burst_cols = ["rid", "minute_start", "chats", "chats_before"]
    text_counts = count_by(texts, *burst_cols, "chat_text")
    return text_counts.groupBy(*burst_cols).agg(
        most_frequent("chat_text").alias("top_text")
    )


def flood_senders(
    chats: DataFrame, seconds: int = 60, min_repeats: int = 5
) -> DataFrame:
    """Find users who sent the same text to a room at least ``min_repeats`` times within ``seconds``.

    Each chat contributes +1 when sent and -1 when it expires, so a running sum gives the windowed
    count. A sliding window frame would recount every chat in range for each row of a flood.
    """
    partition_cols = ["uid", "rid", "chat_text"]
    chat_events = chats.filter(
        "uid <> 0 AND chat_text IS NOT NULL AND sent_at IS NOT NULL"
    ).selectExpr(*partition_cols, "unix_micros(sent_at) AS sent")
    deltas_expr = (
        f"stack(2, sent, 1, sent + {seconds * SECOND_MICROS}, -1) AS (moment, step)"
    )
    window = SkewAwareWindow(
        chat_events.selectExpr(*partition_cols, deltas_expr),
        partition_cols,
        ["moment", "step"],
    )
    return (
        window.scan(
            chat_events.distinct().selectExpr(*partition_cols, deltas_expr),
            load=running_sum("step"),
        )
        .filter(f"step = 1 AND load >= {min_repeats}")
        .groupBy(*partition_cols)
        .agg(
            F.expr("max(load) AS peak"),
            F.expr("timestamp_micros(min(moment)) AS flagged_at"),
        )
    )
