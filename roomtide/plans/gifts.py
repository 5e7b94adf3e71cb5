"""Gift queries: name enrichment, totals, top senders and combos."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import gifts
from roomtide.analytics.boards import (
    GIFTS,
    GIFTS_BY_ROOM,
    SENDERS_BY_GIFT,
    Leaderboard,
    LeaderboardSet,
    collect_ranked_entries,
)
from roomtide.plans.shared_sql import SHARED_CTES, top_items_sql
from roomtide.sources.gift_dictionary import load_dictionary_rows
from roomtide.sources.tables import DataFolder
from roomtide.stores.snapshots import SnapshotStore
from roomtide.streaming.archives import GiftNameEnricher
from roomtide.streaming.totals import AllTimeRankings, VersionedGiftTotals
from roomtide.workspace import new_scratch_path

DICTIONARY_SWITCH = datetime(2025, 3, 15, tzinfo=timezone.utc)


def gift_dictionary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gift dictionary as a lookup table."""
    return load_dictionary_rows(DataFolder(spark, data_dir).read("kv_store"))


GIFT_DICTIONARY_ROWS_SQL = (
    f"{SHARED_CTES} SELECT gid_text, listed_name AS gift_name FROM edition"
)


def gift_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid gift in the stream with its name from the gift dictionary."""
    data = DataFolder(spark, data_dir)
    job = GiftNameEnricher(
        spark, new_scratch_path(spark, "named-gifts"), data.gift_dictionary()
    )
    return job.drain(data.stream("messages", spread=True))


GIFT_ENRICH_SQL = f"""{SHARED_CTES}
    SELECT partition_id, msg_offset, uid, nick_name, rid, gid, gift_name, gift_type
    FROM named_gifts"""


def _run_all_time_ranking(
    spark: SparkSession, data_dir: str, board: Leaderboard
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    boards = LeaderboardSet([board], dictionary=data.gift_dictionary())
    job = AllTimeRankings(spark, new_scratch_path(spark, "all-time"), boards)
    return job.drain(data.stream("messages", spread=True))


def gift_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all gifts received by each room, ordered by count descending."""
    return collect_ranked_entries(
        _run_all_time_ranking(spark, data_dir, GIFTS_BY_ROOM)
    ).selectExpr(
        "bigint(grp) AS rid",
        "cast(entries AS array<struct<gift_name:string,cnt:bigint>>) AS gifts",
    )


GIFT_BY_ROOM_SQL = f"""{SHARED_CTES}
    SELECT rid, list(struct_pack(gift_name, cnt) ORDER BY rank) AS gifts
    FROM ({top_items_sql("named_gifts", "gift_name", None, "rid")}) GROUP BY rid"""


def gift_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sender nicknames for each gift, by send count."""
    senders_df = _run_all_time_ranking(spark, data_dir, SENDERS_BY_GIFT)
    return senders_df.selectExpr("grp AS gift_name", "rank", "item AS nick_name", "cnt")


GIFT_TOP_USERS_SQL = SHARED_CTES + top_items_sql(
    "named_gifts", "nick_name", 20, "gift_name"
)


def gift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time send count for each gift."""
    return _run_all_time_ranking(spark, data_dir, GIFTS).selectExpr(
        "item AS gift_name", "cnt"
    )


GIFT_TOTALS_SQL = (
    f"{SHARED_CTES} SELECT gift_name, count(*) AS cnt FROM named_gifts GROUP BY ALL"
)


def gift_dictionary_swap(
    spark: SparkSession, data_dir: str, switch_at: datetime = DICTIONARY_SWITCH
) -> DataFrame:
    """Count gifts, switching from the current dictionary version to the next at ``switch_at``."""
    data = DataFolder(spark, data_dir)
    job = VersionedGiftTotals(
        spark,
        new_scratch_path(spark, "editions"),
        lambda: data.read("kv_store"),
        switch_at,
    )
    return job.drain(data.stream("messages", spread=True))


GIFT_DICTIONARY_SWAP_SQL = f"""{SHARED_CTES}
    SELECT coalesce(if(is_before, a.listed_name, b.listed_name), '未知') AS gift_name,
           count(*) FILTER (is_before) AS cnt_before,
           count(*) FILTER (NOT is_before) AS cnt_after, count(*) AS cnt
    FROM (SELECT gid::VARCHAR AS gid_text, ts < TIMESTAMP '2025-03-15' AS is_before FROM gifts)
    LEFT JOIN edition a USING (gid_text) LEFT JOIN next_edition b USING (gid_text)
    GROUP BY 1"""


def gift_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard gift documents from the archive and upsert them as snapshots."""
    data = DataFolder(spark, data_dir)
    snapshot_store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    snapshot_store.upsert(
        gifts.gift_documents(data.read("gift_history"), data.gift_dictionary())
    )
    return snapshot_store.read()


GIFT_PAYLOADS_SQL = f"""{SHARED_CTES},
    entries AS (
        SELECT 'giftByRoom' AS snapshot, rid::VARCHAR AS grp, rank, gift_name AS item, cnt
        FROM ({top_items_sql("named_history", "gift_name", None, "rid")})
        UNION ALL
        SELECT 'giftByGift', * FROM ({top_items_sql("named_history", "nick_name", 20, "gift_name")})
    )
    SELECT snapshot, grp, to_json(
        {{'rid': grp, 'gifts': list({{'giftName': item, 'number': cnt}} ORDER BY rank)}}
    )::VARCHAR AS payload
    FROM entries GROUP BY snapshot, grp"""


def unknown_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gift IDs with no dictionary name, with usage statistics and a suggested name."""
    data = DataFolder(spark, data_dir)
    return gifts.unknown_gifts(data.read("gift_history"), data.gift_dictionary())


UNKNOWN_GIFTS_SQL = f"""{SHARED_CTES},
    labels AS ({top_items_sql("gift_history WHERE gift_name <> ''", "gift_name", 1, "gid")})
    SELECT gid, count(*) AS cnt, count(DISTINCT rid) AS rooms, min(sent_ms) AS first_ms,
           max(sent_ms) AS last_ms, any_value(labels.gift_name) AS suggested_name
    FROM gift_history LEFT JOIN labels USING (gid) LEFT JOIN edition ON gid_text = gid::VARCHAR
    WHERE listed_name IS NULL GROUP BY gid"""


def gift_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of 3 or more sends per user, room and gift, with gaps of at most 10 seconds."""
    data = DataFolder(spark, data_dir)
    return gifts.gift_combos(data.read("gift_history"), data.gift_dictionary())


GIFT_COMBOS_SQL = f"""{SHARED_CTES},
    sends AS (
        SELECT *, sent_ms - lag(sent_ms) OVER (PARTITION BY uid, rid, gid ORDER BY sent_ms) AS pause
        FROM (
            SELECT DISTINCT uid, rid, gid, sent_ms, gift_name FROM named_history
            WHERE uid <> 0 AND sent_ms IS NOT NULL
        )
    ),
    runs AS (
        SELECT *, count(*) FILTER (pause > 10000)
            OVER (PARTITION BY uid, rid, gid ORDER BY sent_ms) AS run
        FROM sends
    )
    SELECT uid, rid, gid, min(sent_ms) AS first_ms, max(sent_ms) AS last_ms, count(*) AS gifts,
           gift_name
    FROM runs GROUP BY uid, rid, gid, gift_name, run HAVING count(*) >= 3"""
