"""Viewer analytics. A user or room id of 0 means unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import from_millis_sql, utc_date
from roomtide.operators.ordered import SkewAwareWindow, lead, lag, running_sum
from roomtide.operators.ranking import most_frequent, top_per_group

TOP_FANS = 20


def build_user_events(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """Return one ``(uid, rid, sent_at, chats, gifts)`` row per chat or gift from a known user."""
    chat_events = chats.selectExpr("uid", "rid", "sent_at", "1 AS chats", "0 AS gifts")
    gift_events = gifts.selectExpr("uid", "rid", from_millis_sql("sent_ms"), "0", "1")
    return chat_events.union(gift_events).filter("uid <> 0")


def room_top_fans(
    chats: DataFrame, gifts: DataFrame, limit: int = TOP_FANS
) -> DataFrame:
    """Return each room's top users, ranked by gift count and then by chat count."""
    totals = (
        build_user_events(chats, gifts)
        .filter("rid <> 0")
        .groupBy("rid", "uid")
        .agg(F.expr("sum(gifts) AS gifts"), F.expr("sum(chats) AS chats"))
    )
    top_fans = top_per_group(
        totals, ["rid"], ["gifts DESC", "chats DESC", "uid"], limit
    )
    return top_fans.select("rid", "rank", "uid", "gifts", "chats")


def viewer_profiles(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """Return each user's activity counts, most active room, and first and last seen times."""
    events = build_user_events(chats, gifts)
    room_counts = events.groupBy("uid", F.expr("nullif(rid, 0) AS room")).agg(
        F.expr("count(*) AS cnt"), F.expr("sum(chats) AS chats")
    )
    activity_stats = room_counts.groupBy("uid").agg(
        F.expr("sum(chats) AS chats"),
        F.expr("sum(cnt - chats) AS gifts"),
        F.expr("count(room) AS rooms"),
        most_frequent("room").alias("home_rid"),
    )
    time_stats = events.groupBy("uid").agg(
        F.count_distinct(utc_date("sent_at")).alias("active_days"),
        F.expr("min(sent_at) AS first_seen"),
        F.expr("max(sent_at) AS last_seen"),
    )
    return activity_stats.join(time_stats, "uid")


def nickname_history(chats: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's chat nicknames, numbered by ``version``."""
    valid_chats = chats.filter("uid <> 0 AND sent_at IS NOT NULL AND snick <> ''")
    window = SkewAwareWindow(valid_chats, ["uid"], ["sent_at"])
    deduplicated = valid_chats.groupBy("uid", "sent_at").agg(
        F.expr("min(snick) AS snick")
    )
    changes = window.scan(deduplicated, before=lag("snick")).filter(
        "snick IS DISTINCT FROM before"
    )
    versions = window.scan(changes, version=running_sum("1"), valid_to=lead("sent_at"))
    return versions.selectExpr(
        "uid", "int(version) AS version", "snick", "sent_at AS valid_from", "valid_to"
    )


def chatter_retention(chats: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by the day of their first chat."""
    # Both windows below have at most one row per day in each partition.
    active_days = (
        chats.filter("uid <> 0 AND sent_at IS NOT NULL")
        .select("uid", utc_date("sent_at").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("uid")))
    )
    return (
        active_days.groupBy(
            "cohort_day", F.expr("datediff(day, cohort_day) AS days_later")
        )
        .agg(F.expr("count(*) AS active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .selectExpr("*", "active_users / cohort_users AS share")
    )
