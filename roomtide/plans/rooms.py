"""Room queries: activity metrics, audience similarity and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import rooms, surges
from roomtide.models.topics import cluster_rooms_by_topic
from roomtide.plans.shared_sql import SHARED_CTES, floor_time_sql, top_items_sql
from roomtide.sources.tables import DataFolder
from roomtide.stores.daily_table import overwrite_day_partitions
from roomtide.streaming.activity import GiftReactions, RoomActivity
from roomtide.workspace import new_scratch_path

_SIMILAR_ROOMS = """
    visits AS (
        SELECT *, count(*) OVER (PARTITION BY rid) AS audience
        FROM (SELECT DISTINCT uid, rid FROM chat_history WHERE uid <> 0 AND rid <> 0)
    ),
    pairs AS (
        SELECT a.rid, b.rid AS other_rid, count(*) AS shared_users,
               count(*) / (any_value(a.audience + b.audience) - count(*)) AS similarity
        FROM visits a JOIN visits b ON a.uid = b.uid AND a.rid <> b.rid
        GROUP BY a.rid, b.rid HAVING count(*) >= 2
    ),
    similar_rooms AS (
        SELECT rid,
               (row_number() OVER best)::INTEGER AS rank, other_rid, shared_users, similarity
        FROM pairs WINDOW best AS (PARTITION BY rid ORDER BY similarity DESC, other_rid)
    )"""


def room_minute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chats, distinct chatters and gifts per room and minute across both topics."""
    job = RoomActivity(spark, new_scratch_path(spark, "activity"))
    return job.drain(DataFolder(spark, data_dir).stream("messages", spread=True))


ROOM_MINUTE_ACTIVITY_SQL = f"""{SHARED_CTES}
    SELECT rid, {floor_time_sql("ts", 60)} AS minute_start, count(*) FILTER (topic = 'chat') AS chats,
           count(DISTINCT uid) FILTER (topic = 'chat' AND uid <> 0) AS chatters,
           count(*) FILTER (topic = 'gift') AS gifts,
           count(*) FILTER (gift_type = 1) AS broadcast_gifts
    FROM (FROM chats UNION ALL BY NAME FROM gifts) GROUP BY ALL"""


def chat_after_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a room's chats in the 30 seconds before and after each site-wide broadcast gift."""
    job = GiftReactions(spark, new_scratch_path(spark, "reactions"))
    return job.drain(DataFolder(spark, data_dir).stream("messages", spread=True))


CHAT_AFTER_GIFT_SQL = f"""{SHARED_CTES}
    SELECT g.*, count(*) FILTER (c.ts < g.ts) AS chats_before,
           count(*) FILTER (c.ts >= g.ts) AS chats_after
    FROM (SELECT DISTINCT partition_id, msg_offset, rid, gid, ts FROM gifts WHERE gift_type = 1) g
    LEFT JOIN (SELECT DISTINCT partition_id, msg_offset, rid, ts FROM chats) c
        ON c.rid = g.rid AND c.ts >= g.ts - INTERVAL 30 SECOND AND c.ts < g.ts + INTERVAL 30 SECOND
    GROUP BY ALL"""


def chat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute chat spikes (room highlights), each with its most frequent message."""
    return surges.chat_bursts(DataFolder(spark, data_dir).read("chat_history"))


CHAT_BURSTS_SQL = f"""{SHARED_CTES},
    dated AS (
        SELECT *, {floor_time_sql("sent_at", 60)} AS minute_start FROM history WHERE sent_at IS NOT NULL
    ),
    minutes AS (SELECT rid, minute_start, count(*) AS chats FROM dated GROUP BY ALL),
    texts AS ({top_items_sql("dated WHERE chat_text IS NOT NULL", "chat_text", 1, "rid, minute_start")})
    SELECT * FROM (
        SELECT m.*, (
            SELECT count(*) FROM dated d WHERE d.rid = m.rid
                AND sent_at >= m.minute_start - INTERVAL 10 MINUTE AND sent_at < m.minute_start
        ) AS chats_before, chat_text AS top_text
        FROM minutes m LEFT JOIN texts USING (rid, minute_start) WHERE chats >= 10
    )
    WHERE 2 * chats >= chats_before"""


def province_top_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 rooms by chat count for the users of each province."""
    data = DataFolder(spark, data_dir)
    return rooms.province_top_rooms(
        *map(data.read, ("chat_history", "members", "schools"))
    )


PROVINCE_TOP_ROOMS_SQL = f"""
    WITH located AS (
        SELECT rid, CASE
            WHEN uid <> 0 AND uid IN (SELECT member_id FROM members) THEN nullif(province, '')
        END AS province
        FROM chat_history LEFT JOIN schools ON uid = school_id
    )
    {top_items_sql("located", "rid", 10, "province")}"""


def unique_chatters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's distinct chatters per day and overall from stored daily sketches."""
    sketches_df = rooms.chatter_sketches(
        DataFolder(spark, data_dir).read("chat_history")
    )
    stored_df = overwrite_day_partitions(
        sketches_df, new_scratch_path(spark, "sketches"), "chat_day"
    )
    return rooms.estimate_chatters(stored_df)


def room_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 most similar rooms for each room, by Jaccard similarity of their audiences."""
    return rooms.audience_overlap(DataFolder(spark, data_dir).read("chat_history"))


ROOM_AUDIENCE_OVERLAP_SQL = (
    f"WITH {_SIMILAR_ROOMS} SELECT * FROM similar_rooms WHERE rank <= 5"
)


def room_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find room communities as connected components of the audience similarity graph."""
    return rooms.room_communities(DataFolder(spark, data_dir).read("chat_history"))


ROOM_COMMUNITIES_SQL = f"""WITH RECURSIVE {_SIMILAR_ROOMS},
    links AS MATERIALIZED (
        SELECT unnest([rid, other_rid]) AS a, unnest([other_rid, rid]) AS b
        FROM similar_rooms WHERE rank <= 2
    ),
    reached AS (
        SELECT rid, rid AS origin FROM visits
        UNION
        SELECT b, origin FROM reached JOIN links ON a = rid WHERE origin < b
    )
    SELECT rid, min(origin) AS community_id,
           count(*) OVER (PARTITION BY min(origin)) AS community_rooms
    FROM reached GROUP BY rid"""


def room_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each room based on user transitions between rooms."""
    return rooms.room_flow_rank(DataFolder(spark, data_dir).read("chat_history"))


def room_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rooms into 8 topics based on the words used in their chats."""
    data = DataFolder(spark, data_dir)
    return cluster_rooms_by_topic(
        data.read("chat_history", spread=True), data.lexicon()
    )


def room_peak_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent users, peak time and total user-seconds per room and day."""
    data = DataFolder(spark, data_dir)
    return rooms.peak_audience(data.read("chat_history"), data.read("gift_history"))


ROOM_PEAK_AUDIENCE_SQL = """WITH
    seen AS (
        SELECT uid, rid, epoch_us(sent_at) AS since FROM chat_history
        UNION SELECT uid, rid, sent_ms * 1000 FROM gift_history
    ),
    stays AS (
        SELECT *, least(since + 300e6::BIGINT, lead(since) OVER visitor) AS until
        FROM seen WHERE uid <> 0 AND rid <> 0 AND since IS NOT NULL
        WINDOW visitor AS (PARTITION BY uid, rid ORDER BY since)
    ),
    pieces AS (
        SELECT uid, rid, audience_day, greatest(since, epoch_us(audience_day)) AS since,
               least(until, epoch_us(audience_day + 1)) AS until
        FROM stays, unnest(list_distinct(
            [make_timestamp(since)::DATE, make_timestamp(until - 1)::DATE])) AS days(audience_day)
    ),
    audiences AS (
        SELECT a.rid, a.audience_day, a.since, count(DISTINCT b.uid) AS peak_users
        FROM pieces a JOIN pieces b ON a.rid = b.rid AND b.since <= a.since AND a.since < b.until
        GROUP BY ALL
    )
    SELECT rid, audience_day, peak_users, make_timestamp(since) AS peak_at, user_seconds
    FROM audiences JOIN (
        SELECT rid, audience_day, (sum(until - since) // 1000000)::BIGINT AS user_seconds
        FROM pieces GROUP BY ALL
    ) USING (rid, audience_day)
    QUALIFY rank() OVER (PARTITION BY rid, audience_day ORDER BY peak_users DESC, since) = 1"""
