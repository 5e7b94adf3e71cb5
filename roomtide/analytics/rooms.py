"""Room and audience analytics. A user or room id of 0 means unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.boards import TOP_ITEMS
from roomtide.analytics.viewers import build_user_events
from roomtide.functions.clock import (
    DAY_SECONDS,
    SECOND_MICROS,
    time_bucket_index,
    utc_date,
)
from roomtide.operators.graph import connected_components, page_rank
from roomtide.operators.ordered import SkewAwareWindow, lag, running_sum
from roomtide.operators.overlap import find_similar_rooms
from roomtide.operators.ranking import sum_counts, count_by, top_counts
from roomtide.operators.skew import skew_join
from roomtide.workspace import materialize

UNKNOWN_ROOM = 0
PRESENCE_SECONDS = 300
# 2 ** 13 registers: at most about 8 KB per room and day, with a standard error of about 1%.
_HLL_PRECISION = 13


def get_distinct_room_visits(chats: DataFrame) -> DataFrame:
    """Materialize and return the distinct ``(uid, rid)`` pairs of known users and rooms."""
    return materialize(
        chats.filter("uid <> 0 AND rid <> 0").select("uid", "rid").distinct()
    )


def audience_overlap(chats: DataFrame, limit: int = 5) -> DataFrame:
    """Return each room's most similar rooms, among those that share at least two users with it."""
    return find_similar_rooms(get_distinct_room_visits(chats), limit)


def room_communities(chats: DataFrame, edges_per_room: int = 2) -> DataFrame:
    """Find the connected components of the graph linking each room to its most similar rooms."""
    visits = get_distinct_room_visits(chats)
    edges = find_similar_rooms(visits, edges_per_room)
    components = connected_components(
        edges.selectExpr("rid AS source", "other_rid AS target")
    )
    rooms = materialize(
        visits.select("rid")
        .distinct()
        .join(components.withColumnRenamed("node", "rid"), "rid", "left")
        .selectExpr("rid", "coalesce(root, rid) AS community_id")
    )
    community_sizes = rooms.groupBy("community_id").agg(
        F.expr("count(*) AS community_rooms")
    )
    with_community_size = skew_join(rooms, community_sizes, "community_id", "inner")
    return with_community_size.select("rid", "community_id", "community_rooms")


def room_flow_rank(chats: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute room PageRank, using room transitions between a user's consecutive chats as edges."""
    chat_events = chats.filter("uid <> 0 AND rid <> 0 AND sent_at IS NOT NULL").select(
        "uid", "sent_at", "rid"
    )
    window = SkewAwareWindow(chat_events, ["uid"], ["sent_at", "rid"])
    # Include self-transitions and each user's first chat so that every room appears as a target.
    transition_counts = materialize(
        count_by(
            window.scan(chat_events, drop_copies=True, source=lag("rid")),
            "source",
            "rid",
        )
    )
    rooms = (
        transition_counts.selectExpr("*", "if(source <> rid, cnt, 0) AS moves")
        .selectExpr(
            "stack(2, rid, moves, 0L, source, 0L, moves) AS (node, moves_in, moves_out)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("sum(moves_in) AS moves_in"), F.expr("sum(moves_out) AS moves_out"))
    )
    edges = transition_counts.filter("source <> rid").selectExpr(
        "source", "rid AS target", "cnt AS weight"
    )
    scores = page_rank(rooms.select("node"), edges, UNKNOWN_ROOM, iterations)
    return rooms.join(scores, "node").withColumnRenamed("node", "rid")


def peak_audience(
    chats: DataFrame, gifts: DataFrame, presence_seconds: int = PRESENCE_SECONDS
) -> DataFrame:
    """Return peak concurrent users, first peak time and total user-seconds per room and UTC day.

    A chat or gift marks its user as present for ``presence_seconds`` (at most half a day). Each
    user's events are converted to non-overlapping intervals, and a running sum over the interval
    starts and ends gives the concurrent user count.
    """
    day_micros = DAY_SECONDS * SECOND_MICROS
    presence_micros = presence_seconds * SECOND_MICROS
    expiry_expr = f"coalesce(try_add(last, {presence_micros}), {2**63 - 1})"
    next_start_expr = "lead(first) OVER (PARTITION BY uid, rid ORDER BY first)"
    # Split intervals that cross midnight at the day boundary.
    deltas_expr = f"""stack(4, day, since, 1L, day, least(until, {day_micros}), -1L,
        day + 1, 0L, bigint(until > {day_micros}), day + 1, until - {day_micros}, -bigint(until > {day_micros})
    ) AS (day, moment, change)"""
    audience_deltas = materialize(
        build_user_events(chats, gifts)
        .filter("rid <> 0 AND sent_at IS NOT NULL")
        .groupBy("uid", "rid", time_bucket_index("sent_at", presence_seconds))
        .agg(
            F.expr("unix_micros(min(sent_at)) first"),
            F.expr("unix_micros(max(sent_at)) last"),
        )
        .selectExpr(
            "rid", "first", f"least({expiry_expr}, {next_start_expr}) - first AS length"
        )
        .withColumn("day", F.unix_date(utc_date("timestamp_micros(first)")))
        .selectExpr(
            "rid",
            "day",
            f"pmod(first, {day_micros}) AS since",
            "since + length AS until",
        )
        .selectExpr("rid", deltas_expr)
        .filter("change <> 0")
        .groupBy("rid", "day", "moment")
        .agg(F.sum("change").alias("change"))
    )
    window = SkewAwareWindow(audience_deltas, ["rid", "day"], ["moment"])
    return (
        window.scan(audience_deltas, present=running_sum("change"))
        .groupBy("rid", "day")
        .agg(
            F.expr("min(struct(-present AS minus_users, moment)) AS peak"),
            F.expr(
                f"sum(-change * cast(moment AS decimal(12))) div {SECOND_MICROS} user_seconds"
            ),
        )
        .selectExpr(
            "rid",
            "date_from_unix_date(day) AS audience_day",
            "-peak.minus_users AS peak_users",
            f"timestamp_micros(bigint(day * {day_micros}BD + peak.moment)) AS peak_at",
            "user_seconds",
        )
    )


def province_top_rooms(
    chats: DataFrame, members: DataFrame, schools: DataFrame, limit: int = TOP_ITEMS
) -> DataFrame:
    """Return the top rooms by chat count per province of the sender's school.

    Chats with no matching province are grouped under null.
    """
    provinces = (
        schools.filter("school_id <> 0 AND province <> ''")
        .join(
            members.select("member_id").distinct(),
            F.expr("school_id = member_id"),
            "left_semi",
        )
        .selectExpr("school_id AS uid", "province")
    )
    counts_with_province = count_by(chats, "uid", "rid").join(provinces, "uid", "left")
    ranking = top_counts(
        sum_counts(counts_with_province, "province", "rid"), ["province"], "rid", limit
    )
    return ranking.select("province", "rank", "rid", "cnt")


def chatter_sketches(chats: DataFrame) -> DataFrame:
    """Return the chat count and a HyperLogLog sketch of user ids per room and UTC day."""
    by_room_day = chats.filter("uid <> 0 AND sent_at IS NOT NULL").groupBy(
        "rid", utc_date("sent_at").alias("chat_day")
    )
    return by_room_day.agg(
        F.expr("count(*) AS chats"),
        F.hll_sketch_agg("uid", _HLL_PRECISION).alias("chatters"),
    )


def estimate_chatters(sketches: DataFrame) -> DataFrame:
    """Return chat counts and estimated distinct users per room and day (null day = room total)."""
    return sketches.groupingSets([["rid", "chat_day"], ["rid"]], "rid", "chat_day").agg(
        F.expr("sum(chats) AS chats"),
        F.expr("hll_sketch_estimate(hll_union_agg(chatters)) AS est_chatters"),
    )
