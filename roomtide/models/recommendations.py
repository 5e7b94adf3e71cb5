"""Recommend rooms similar to those in which a user has chatted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.rooms import get_distinct_room_visits
from roomtide.operators.ordered import SkewAwareWindow, running_sum
from roomtide.operators.overlap import find_similar_rooms
from roomtide.operators.ranking import top_per_group
from roomtide.operators.skew import join_lookup
from roomtide.workspace import materialize

NEIGHBOURS = 10
POPULARITY_WEIGHT = 0.3


def recommend_rooms(
    chats: DataFrame, cutoff: int, limit: int = 5, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Recommend unvisited rooms to each user, as ``(uid, rank, rid, score)``.

    Uses an item-based nearest-neighbour model on chats before ``cutoff`` (epoch seconds). Each
    visited room casts a similarity-weighted vote for its ``neighbours`` most similar rooms. A
    room's score is its mean vote plus a popularity bonus proportional to its share of all users.
    Popular rooms also serve as a fallback for users whose rooms have few neighbours.
    """
    visits = get_distinct_room_visits(
        chats.filter(f"sent_at < timestamp_seconds({cutoff})")
    )
    users = visits.groupBy("uid").agg(F.expr("count(*) AS visited"))
    user_count = max(users.count(), 1)
    rooms = _rank_by_popularity(visits)

    similar_rooms = materialize(find_similar_rooms(visits, neighbours, min_shared=1))
    votes = join_lookup(visits, similar_rooms, "rid").selectExpr(
        "uid", "other_rid AS rid", "similarity"
    )
    # A room without votes can only qualify if fewer than `limit` unvisited rooms are more popular.
    ranks = users.selectExpr("uid", f"explode(sequence(1, visited + {limit})) AS place")
    popular_rooms = join_lookup(ranks, rooms, "place").selectExpr(
        "uid", "rid", "0D AS similarity"
    )
    candidates = (
        votes.unionByName(popular_rooms)
        .unionByName(
            visits.selectExpr("*", "true AS is_visited"), allowMissingColumns=True
        )
        .groupBy("uid", "rid")
        .agg(
            F.expr("sum(similarity) AS votes"),
            F.expr("count(is_visited) = 0 AS is_new"),
        )
        .filter("is_new")
    )
    score_expr = f"votes / visited + {POPULARITY_WEIGHT}D * audience / {user_count}"
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = (
        join_lookup(candidates, rooms, "rid")
        .join(users, "uid")
        .selectExpr("uid", "rid", f"rint(({score_expr}) * 1e12) / 1e12 AS score")
    )
    top_rooms = top_per_group(scored, ["uid"], ["score DESC", "rid"], limit)
    return top_rooms.select("uid", "rank", "rid", "score")


def _rank_by_popularity(visits: DataFrame) -> DataFrame:
    """Rank rooms by descending audience size, as ``(rid, audience, place)``."""
    rooms = visits.groupBy("rid").agg(F.expr("-count(*) AS minus_audience"))
    ranked = SkewAwareWindow(rooms, [], ["minus_audience", "rid"]).scan(
        rooms, place=running_sum("1")
    )
    return materialize(ranked.selectExpr("rid", "-minus_audience AS audience", "place"))
