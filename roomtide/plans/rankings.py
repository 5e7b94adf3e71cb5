"""Word, room and user ranking queries: live, all-time, windowed and daily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import leaderboards
from roomtide.analytics.boards import (
    ROOMS,
    USERS,
    WORDS,
    LeaderboardSet,
    from_documents,
)
from roomtide.plans.shared_sql import SHARED_CTES, floor_time_sql, top_items_sql
from roomtide.schemas import CHAT_TOPIC, GIFT_TOPIC
from roomtide.sources.message_log import filter_topics
from roomtide.sources.tables import DataFolder
from roomtide.stores.daily_table import overwrite_day_partitions
from roomtide.stores.offsets import OffsetStore
from roomtide.stores.snapshots import SnapshotStore
from roomtide.streaming.live import ArrivalRankings, LiveRankings
from roomtide.streaming.totals import AllTimeRankings, NicknameCounts, SeededRankings
from roomtide.streaming.windows import SlidingRanking
from roomtide.workspace import new_scratch_path

_WORDS = "(SELECT ts, word FROM log_words WHERE length(word) >= 3)"
_ROOMS = "(SELECT ts, msg_key AS room FROM log WHERE topic = 'chat')"
_USERS = "(SELECT ts, snick FROM chats)"


def _ranked_windows_sql(source_sql: str, item_col: str) -> str:
    windows_sql = f"""(
        SELECT {item_col}, {floor_time_sql("ts", 5)} + to_seconds(5 * n) AS window_end
        FROM {source_sql}, range(1, 13) AS later(n))"""
    return top_items_sql(windows_sql, item_col, 10, "window_end")


def _publish_snapshots(spark: SparkSession, data_dir: str) -> SnapshotStore:
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "live")
    snapshot_store = SnapshotStore(spark, f"{work_dir}/snapshots")
    offset_store = OffsetStore(spark, f"{work_dir}/offsets", "rankings")
    dictionaries = data.lexicon(), data.gift_dictionary()
    job = LiveRankings(
        spark, f"{work_dir}/checkpoint", *dictionaries, snapshot_store, offset_store
    )
    job.drain(
        filter_topics(data.stream("messages", spread=True), [CHAT_TOPIC, GIFT_TOPIC])
    )
    return snapshot_store


def live_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live rankings job over the log and return the entries of its nine final snapshots."""
    return from_documents(_publish_snapshots(spark, data_dir).read())


def _chat_snapshots_sql(name: str, source_sql: str, item_col: str) -> str:
    return f"""
        SELECT '{name}' AS snapshot, '' AS grp, rank, {item_col} AS item, cnt
        FROM ({top_items_sql(source_sql, item_col, 10)})
        UNION ALL
        SELECT '{name}Window', '', rank, {item_col}, cnt FROM ({_ranked_windows_sql(source_sql, item_col)})
        WHERE window_end <= (SELECT max(ts) + INTERVAL 5 SECOND FROM log WHERE topic = 'chat')
        QUALIFY window_end = max(window_end) OVER ()"""


LIVE_RANKINGS_SQL = f"""{SHARED_CTES}
    {_chat_snapshots_sql("words", _WORDS, "word")}
    UNION ALL {_chat_snapshots_sql("room", _ROOMS, "room")}
    UNION ALL {_chat_snapshots_sql("liveUser", _USERS, "snick")}
    UNION ALL SELECT 'giftByRoom', rid::VARCHAR, rank, gift_name, cnt
        FROM ({top_items_sql("named_gifts", "gift_name", None, "rid")})
    UNION ALL SELECT 'giftByGift', * FROM ({top_items_sql("named_gifts", "nick_name", 20, "gift_name")})
    UNION ALL SELECT 'giftall', '', * FROM ({top_items_sql("named_gifts", "gift_name", None)})"""


def snapshot_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six all-time JSON ranking snapshots with a batch job over the log."""
    data = DataFolder(spark, data_dir)
    snapshot_store = SnapshotStore(spark, new_scratch_path(spark, "store"))
    messages = data.read("messages", spread=True)
    snapshot_store.upsert(
        leaderboards.all_time_documents(
            messages, data.lexicon(), data.gift_dictionary()
        )
    )
    return snapshot_store.read()


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all snapshots from the live rankings job to JSON text files, and read them back."""
    return _publish_snapshots(spark, data_dir).export(new_scratch_path(spark, "export"))


SNAPSHOT_EXPORT_SQL = f"""
    SELECT snapshot, grp, if(
        starts_with(snapshot, 'giftBy'),
        to_json({{'rid': grp, 'gifts': list({{'giftName': item, 'number': cnt}} ORDER BY rank)}}),
        to_json(list({{'_1': item, '_2': cnt}} ORDER BY rank))
    )::VARCHAR AS payload
    FROM ({LIVE_RANKINGS_SQL}) GROUP BY snapshot, grp"""
SNAPSHOT_REBUILD_SQL = f"{SNAPSHOT_EXPORT_SQL} HAVING NOT ends_with(snapshot, 'Window')"


def arrival_time_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words, rooms and users over the last minute of processing time."""
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "arrivals")
    snapshot_store = SnapshotStore(spark, f"{work_dir}/snapshots")
    job = ArrivalRankings(
        spark, f"{work_dir}/checkpoint", data.lexicon(), snapshot_store
    )
    return job.drain(data.stream("messages", spread=True))


def arrival_window_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the rankings of every 1-minute processing-time window from recorded arrival times."""
    data = DataFolder(spark, data_dir)
    received_df = data.read("received_messages", spread=True)
    return leaderboards.rankings_by_arrival(received_df, data.lexicon())


ARRIVAL_WINDOW_RANKINGS_SQL = f"""
    WITH messages AS (SELECT * REPLACE (arrived_at AS ts) FROM received_messages)
    FROM ({SHARED_CTES}
        SELECT 'words' AS board, * RENAME (word AS item) FROM ({_ranked_windows_sql(_WORDS, "word")})
        UNION ALL SELECT 'room', * FROM ({_ranked_windows_sql(_ROOMS, "room")})
        UNION ALL SELECT 'liveUser', * FROM ({_ranked_windows_sql(_USERS, "snick")}))"""


def _run_all_time_ranking(
    messages: DataFrame, board: LeaderboardSet, item_col: str
) -> DataFrame:
    spark = messages.sparkSession
    job = AllTimeRankings(spark, new_scratch_path(spark, "all-time"), board)
    return job.drain(messages).selectExpr("rank", f"item AS {item_col}", "cnt")


def word_rank_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 10 chat words by frequency."""
    data = DataFolder(spark, data_dir)
    return _run_all_time_ranking(
        data.stream("messages", spread=True),
        LeaderboardSet([WORDS], data.lexicon()),
        "word",
    )


WORD_RANK_TOTAL_SQL = SHARED_CTES + top_items_sql(_WORDS, "word", 10)


def room_rank_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 10 rooms by chat count, including invalid messages."""
    return _run_all_time_ranking(
        DataFolder(spark, data_dir).stream("messages"), LeaderboardSet([ROOMS]), "room"
    )


ROOM_RANK_TOTAL_SQL = SHARED_CTES + top_items_sql(_ROOMS, "room", 10)


def user_rank_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 10 nicknames by chat count."""
    messages = DataFolder(spark, data_dir).stream("messages", spread=True)
    return _run_all_time_ranking(messages, LeaderboardSet([USERS]), "snick")


USER_RANK_TOTAL_SQL = SHARED_CTES + top_items_sql(_USERS, "snick", 10)


def _run_sliding_ranking(
    messages: DataFrame, board: LeaderboardSet, item_col: str
) -> DataFrame:
    spark = messages.sparkSession
    job = SlidingRanking(spark, new_scratch_path(spark, "sliding"), board)
    return job.drain(messages).withColumnRenamed("item", item_col)


def word_rank_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words by frequency per 1-minute window, sliding every 5 seconds."""
    data = DataFolder(spark, data_dir)
    return _run_sliding_ranking(
        data.stream("messages", spread=True),
        LeaderboardSet([WORDS], data.lexicon()),
        "word",
    )


WORD_RANK_WINDOW_SQL = SHARED_CTES + _ranked_windows_sql(_WORDS, "word")


def room_rank_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 rooms by chat count per 1-minute window, sliding every 5 seconds."""
    return _run_sliding_ranking(
        DataFolder(spark, data_dir).stream("messages"), LeaderboardSet([ROOMS]), "room"
    )


ROOM_RANK_WINDOW_SQL = SHARED_CTES + _ranked_windows_sql(_ROOMS, "room")


def user_rank_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nicknames by chat count per 1-minute window, sliding every 5 seconds."""
    messages = DataFolder(spark, data_dir).stream("messages", spread=True)
    return _run_sliding_ranking(messages, LeaderboardSet([USERS]), "snick")


USER_RANK_WINDOW_SQL = SHARED_CTES + _ranked_windows_sql(_USERS, "snick")


def running_room_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative room ranking as of each 5-second update."""
    return leaderboards.running_room_leaderboard(
        DataFolder(spark, data_dir).read("messages")
    )


RUNNING_ROOM_LEADERBOARD_SQL = f"""{SHARED_CTES},
    marks AS (SELECT DISTINCT {floor_time_sql("ts", 5)} + INTERVAL 5 SECOND AS as_of FROM {_ROOMS})
    {top_items_sql(f"marks JOIN {_ROOMS} ON ts < as_of", "room", 10, "as_of")}"""


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return room rank changes between consecutive 1-minute windows, for pushing to dashboards."""
    return leaderboards.room_ranking_changes(
        DataFolder(spark, data_dir).read("messages")
    )


LEADERBOARD_CHANGES_SQL = f"""{SHARED_CTES},
    places AS (
        SELECT *, dense_rank() OVER (ORDER BY window_end) AS n
        FROM ({_ranked_windows_sql(_ROOMS, "room")})
    ),
    moves AS (
        SELECT coalesce(b.n, a.n + 1) AS n, coalesce(b.room, a.room) AS room,
               a.rank AS old_rank, b.rank AS new_rank
        FROM places a FULL JOIN places b ON b.n = a.n + 1 AND a.room IS NOT DISTINCT FROM b.room
    )
    SELECT window_end, room, old_rank, new_rank
    FROM moves JOIN (SELECT DISTINCT n, window_end FROM places) USING (n)
    WHERE old_rank IS DISTINCT FROM new_rank"""


def running_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running chat counts per room and nickname, upserted on each micro-batch."""
    job = NicknameCounts(spark, new_scratch_path(spark, "nicknames"))
    return job.drain(DataFolder(spark, data_dir).stream("messages", spread=True))


RUNNING_COUNTS_UPSERT_SQL = f"""{SHARED_CTES}
    SELECT rid, snick, count(*) AS cnt, max(ts) AS last_ts FROM chats GROUP BY ALL"""


def rankings_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the all-time word and user rankings from the archive, then update them from the log."""
    data = DataFolder(spark, data_dir)
    job = SeededRankings(spark, new_scratch_path(spark, "seeded"), data.lexicon())
    job.seed(data.read("chat_history", spread=True), data.read("messages"))
    return job.drain(data.stream("messages", spread=True))


_BEFORE_LOG = (
    "sent_at < (SELECT coalesce(min(ts), 'infinity') FROM log WHERE topic = 'chat')"
)
RANKINGS_FROM_HISTORY_SQL = f"""{SHARED_CTES},
    entries AS (
        SELECT 'liveUser' AS board, snick AS item FROM chats
        UNION ALL SELECT 'liveUser', snick FROM history WHERE {_BEFORE_LOG}
        UNION ALL SELECT 'words', word FROM {_WORDS}
        UNION ALL SELECT 'words', word FROM history_words WHERE length(word) >= 3 AND {_BEFORE_LOG}
    )
    {top_items_sql("entries", "item", 10, "board")}"""


def daily_rankings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 10 words, rooms, users and gifts per archived day, partitioned by day."""
    data = DataFolder(spark, data_dir)
    rankings_df = leaderboards.daily_rankings(
        data.read("chat_history", spread=True),
        data.read("gift_history"),
        data.lexicon(),
        data.gift_dictionary(),
    )
    return overwrite_day_partitions(
        rankings_df, new_scratch_path(spark, "daily"), "rank_day"
    )


DAILY_RANKINGS_BACKFILL_SQL = f"""{SHARED_CTES},
    entries AS (
        SELECT sent_at::DATE AS rank_day, 'room' AS board, rid::VARCHAR AS item FROM history
        UNION ALL SELECT sent_at::DATE, 'liveUser', snick FROM history
        UNION ALL SELECT sent_at::DATE, 'words', word FROM history_words WHERE length(word) >= 3
        UNION ALL SELECT epoch_ms(sent_ms)::DATE, 'giftall', gift_name FROM named_history
    )
    {top_items_sql("entries WHERE rank_day IS NOT NULL", "item", 10, "rank_day, board")}"""
