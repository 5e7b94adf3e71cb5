"""Batch recomputation of leaderboards from the stored message log and the archives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.analytics.boards import (
    LEADERBOARD_KEY,
    CHAT_LEADERBOARDS,
    GIFT_LEADERBOARDS,
    GIFTS,
    ROOMS,
    TOP_ITEMS,
    LeaderboardSet,
    to_documents,
)
from roomtide.functions.clock import DAY_SECONDS, utc_date
from roomtide.operators.ordered import SkewAwareWindow, lag
from roomtide.operators.ranking import (
    count_by,
    pane_end,
    pane_index,
    running_top,
    sliding_top,
    top_counts,
)
from roomtide.sources.gift_dictionary import GiftDictionary
from roomtide.sources.lexicon import Lexicon
from roomtide.workspace import materialize


def all_time_documents(
    messages: DataFrame, lexicon: Lexicon, dictionary: GiftDictionary
) -> DataFrame:
    """Build the JSON documents for the six all-time snapshots in one pass over a stored log."""
    boards = LeaderboardSet(
        [*CHAT_LEADERBOARDS, *GIFT_LEADERBOARDS], lexicon, dictionary
    )
    return to_documents(
        boards.leaders(count_by(boards.log_entries(messages), *LEADERBOARD_KEY))
    )


def _extract_room_panes(messages: DataFrame) -> DataFrame:
    return (
        LeaderboardSet([ROOMS]).log_entries(messages).select(pane_index("ts"), "item")
    )


def running_room_leaderboard(messages: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return the cumulative room ranking after each update as ``(as_of, rank, room, cnt)``."""
    room_panes = _extract_room_panes(messages)
    first_pane, last_pane = room_panes.selectExpr(
        "coalesce(min(pane), 0)", "coalesce(max(pane), 0)"
    ).first()
    ranking = running_top(
        count_by(room_panes, "pane", "item"), limit, (first_pane, last_pane)
    )
    return ranking.withColumnRenamed("item", "room")


def room_ranking_changes(messages: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return ``(window_end, room, old_rank, new_rank)`` for each change in a room's rank.

    Each non-empty one-minute sliding window is compared with the previous non-empty one. A null
    rank means the room is not on the leaderboard.
    """
    room_panes = _extract_room_panes(messages)
    rankings = (
        sliding_top(count_by(room_panes, "pane", "item"), limit)
        .groupBy("window_end")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, struct(item) AS room))).room AS new"
            )
        )
    )
    window = SkewAwareWindow(
        room_panes.select(pane_end("pane").alias("window_end")), [], ["window_end"]
    )
    return (
        window.scan(rankings, old=lag("new"))
        .selectExpr("*", "explode(array_union(new, coalesce(old, new))) AS entry")
        .selectExpr(
            "window_end",
            "entry.item AS room",
            "int(nullif(array_position(old, entry), 0)) AS old_rank",
            "int(nullif(array_position(new, entry), 0)) AS new_rank",
        )
        .filter("old_rank IS DISTINCT FROM new_rank")
    )


def rankings_by_arrival(
    deliveries: DataFrame, lexicon: Lexicon, limit: int = TOP_ITEMS
) -> DataFrame:
    """Return ``(board, window_end, rank, item, cnt)`` per one-minute sliding window of arrival time.

    Every delivery, including redeliveries, is counted at its ``arrived_at``, so the rankings
    reflect the backlogs and outages of the consuming job.
    """
    with_arrival_ts = deliveries.withColumn("ts", F.col("arrived_at"))
    entries = LeaderboardSet(CHAT_LEADERBOARDS, lexicon).log_entries(with_arrival_ts)
    pane_counts = materialize(count_by(entries, "board", pane_index("ts"), "item"))
    rankings = (
        sliding_top(pane_counts.filter(F.col("board") == name), limit).selectExpr(
            f"'{name}' board", "*"
        )
        for name in (board.name for board in CHAT_LEADERBOARDS)
    )
    return reduce(DataFrame.union, rankings)


def daily_rankings(
    chats: DataFrame,
    gifts: DataFrame,
    lexicon: Lexicon,
    dictionary: GiftDictionary,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Return the top words, rooms, users and gifts per UTC day, optionally only for ``days``."""
    if days is not None:
        # Use simple range predicates on stored columns so that predicate pushdown can skip files.
        day_millis = DAY_SECONDS * 1000
        day_starts_ms = [(day - date(1970, 1, 1)).days * day_millis for day in days]

        def build_day_filter(template: str) -> str:
            return (
                " OR ".join(
                    template.format(ms, ms + day_millis) for ms in day_starts_ms
                )
                or "false"
            )

        chats = chats.filter(
            build_day_filter(
                "sent_at >= timestamp_millis({}) AND sent_at < timestamp_millis({})"
            )
        )
        gifts = gifts.filter(build_day_filter("sent_ms >= {} AND sent_ms < {}"))
    boards = LeaderboardSet([*CHAT_LEADERBOARDS, GIFTS], lexicon, dictionary)
    entries = boards.chat_entries(chats).unionByName(boards.gift_entries(gifts))
    counts = count_by(
        entries.filter("ts IS NOT NULL"),
        utc_date("ts").alias("rank_day"),
        "board",
        "item",
    )
    rankings = top_counts(counts, ["rank_day", "board"], "item", TOP_ITEMS)
    return rankings.select("rank_day", "board", "rank", "item", "cnt")
