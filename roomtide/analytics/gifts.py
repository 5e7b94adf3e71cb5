"""Analytics on the gift archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.boards import (
    LEADERBOARD_KEY,
    GIFTS_BY_ROOM,
    SENDERS_BY_GIFT,
    LeaderboardSet,
    to_documents,
)
from roomtide.operators.ordered import SkewAwareWindow, sessionize
from roomtide.operators.ranking import count_by, most_frequent
from roomtide.sources.gift_dictionary import GiftDictionary

COMBO_GAP_MILLIS = 10_000
COMBO_GIFTS = 3


def gift_documents(gifts: DataFrame, dictionary: GiftDictionary) -> DataFrame:
    """Build the dashboard JSON documents for gifts per room and top senders per gift."""
    boards = LeaderboardSet([GIFTS_BY_ROOM, SENDERS_BY_GIFT], dictionary=dictionary)
    return to_documents(
        boards.leaders(count_by(boards.gift_entries(gifts), *LEADERBOARD_KEY))
    )


def unknown_gifts(gifts: DataFrame, dictionary: GiftDictionary) -> DataFrame:
    """Return usage stats and the most frequent label for gift ids with no dictionary name."""
    labelled = gifts.withColumn("label", F.expr("nullif(gift_name, '')"))
    unmatched = dictionary.with_names(labelled, default=None).filter(
        "gift_name IS NULL"
    )
    usage_stats = unmatched.groupBy("gid").agg(
        F.expr("count(*) AS cnt"),
        F.expr("count(DISTINCT rid) AS rooms"),
        F.expr("min(sent_ms) AS first_ms"),
        F.expr("max(sent_ms) AS last_ms"),
    )
    label_counts = count_by(unmatched, "gid", "label").groupBy("gid")
    return usage_stats.join(
        label_counts.agg(most_frequent("label").alias("suggested_name")), "gid"
    )


def gift_combos(
    gifts: DataFrame,
    dictionary: GiftDictionary,
    gap_millis: int = COMBO_GAP_MILLIS,
    min_gifts: int = COMBO_GIFTS,
) -> DataFrame:
    """Find sessions in which a known user sends a room the same gift at least ``min_gifts`` times."""
    partition_cols = ["uid", "rid", "gid"]
    gift_events = gifts.filter("uid <> 0 AND sent_ms IS NOT NULL").select(
        *partition_cols, "sent_ms"
    )
    window = SkewAwareWindow(gift_events, partition_cols, ["sent_ms"])
    sessions = (
        sessionize(window, gift_events, "sent_ms", "sent_ms", gap_millis)
        .groupBy(*partition_cols, "run")
        .agg(
            F.expr("min(sent_ms) AS first_ms"),
            F.expr("max(sent_ms) AS last_ms"),
            F.expr("count(*) AS gifts"),
        )
    )
    return dictionary.with_names(sessions.filter(f"gifts >= {min_gifts}").drop("run"))
