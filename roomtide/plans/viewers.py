"""User behavior queries: sessions, nicknames, flooding, profiles, retention and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import surges, viewers
from roomtide.models import propensity
from roomtide.models.holdout import last_week_start
from roomtide.models.recommendations import recommend_rooms
from roomtide.plans.shared_sql import SHARED_CTES, top_items_sql
from roomtide.sources.tables import DataFolder
from roomtide.streaming.activity import ViewerSessions
from roomtide.workspace import new_scratch_path

_USER_EVENTS = """user_events AS (
    SELECT uid, rid, sent_at, true AS is_chat FROM history WHERE uid <> 0
    UNION ALL SELECT uid, rid, epoch_ms(sent_ms), false FROM gift_history WHERE uid <> 0)"""


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize chats and gifts per user and room, splitting on gaps of over five minutes."""
    job = ViewerSessions(spark, new_scratch_path(spark, "sessions"))
    return job.drain(DataFolder(spark, data_dir).stream("messages", spread=True))


VIEWER_SESSIONS_SQL = f"""{SHARED_CTES},
    steps AS (
        SELECT uid, rid, ts, topic, lag(ts) OVER (PARTITION BY uid, rid ORDER BY ts) AS before
        FROM (FROM chats UNION ALL BY NAME FROM gifts) WHERE uid <> 0
    ),
    numbered AS (
        SELECT *, count(*) FILTER (ts > before + INTERVAL 5 MINUTE)
            OVER (PARTITION BY uid, rid ORDER BY ts) AS visit
        FROM steps
    )
    SELECT uid, rid, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (topic = 'chat') AS chats, count(*) FILTER (topic = 'gift') AS gifts
    FROM numbered GROUP BY uid, rid, visit"""


def room_top_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users per room, ranked by gift count and then chat count."""
    tables = DataFolder(spark, data_dir)
    return viewers.room_top_fans(
        tables.read("chat_history"), tables.read("gift_history")
    )


ROOM_TOP_FANS_SQL = f"""{SHARED_CTES}, {_USER_EVENTS}
    SELECT rid,
           row_number() OVER (PARTITION BY rid ORDER BY gifts DESC, chats DESC, uid)::INT AS rank,
           uid, gifts, chats
    FROM (
        SELECT rid, uid, count(*) FILTER (NOT is_chat) AS gifts, count(*) FILTER (is_chat) AS chats
        FROM user_events WHERE rid <> 0 GROUP BY ALL
    )
    QUALIFY rank <= 20"""


def viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per user from the chat and gift archives."""
    tables = DataFolder(spark, data_dir)
    return viewers.viewer_profiles(
        tables.read("chat_history"), tables.read("gift_history")
    )


VIEWER_PROFILES_SQL = f"""{SHARED_CTES}, {_USER_EVENTS},
    homes AS ({top_items_sql("user_events WHERE rid <> 0", "rid", 1, "uid")})
    SELECT uid, count(*) FILTER (is_chat) AS chats, count(*) FILTER (NOT is_chat) AS gifts,
           count(DISTINCT nullif(e.rid, 0)) AS rooms, any_value(homes.rid) AS home_rid,
           count(DISTINCT sent_at::DATE) AS active_days,
           min(sent_at) AS first_seen, max(sent_at) AS last_seen
    FROM user_events e LEFT JOIN homes USING (uid) GROUP BY uid"""


def nickname_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's nickname history (SCD Type 2), since rankings count nicknames, not users."""
    return viewers.nickname_history(DataFolder(spark, data_dir).read("chat_history"))


NICKNAME_HISTORY_SQL = f"""{SHARED_CTES},
    changes AS (
        SELECT * FROM (
            SELECT uid, sent_at, min(snick) AS snick FROM history
            WHERE uid <> 0 AND sent_at IS NOT NULL AND snick <> '' GROUP BY ALL
        )
        QUALIFY snick IS DISTINCT FROM lag(snick) OVER (PARTITION BY uid ORDER BY sent_at)
    )
    SELECT uid, (row_number() OVER own)::INTEGER AS version, snick, sent_at AS valid_from,
           lead(sent_at) OVER own AS valid_to
    FROM changes WINDOW own AS (PARTITION BY uid ORDER BY sent_at)"""


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily chat retention for user cohorts defined by first-seen date."""
    return viewers.chatter_retention(DataFolder(spark, data_dir).read("chat_history"))


CHATTER_RETENTION_SQL = f"""{SHARED_CTES},
    days AS (SELECT uid, sent_at::DATE AS day FROM history WHERE uid <> 0 AND sent_at IS NOT NULL),
    cohorts AS (
        SELECT uid, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_users
        FROM days GROUP BY uid
    )
    SELECT cohort_day, (day - cohort_day)::INTEGER AS days_later,
           count(DISTINCT uid) AS active_users, cohort_users, active_users / cohort_users AS share
    FROM days JOIN cohorts USING (uid) GROUP BY cohort_day, days_later, cohort_users"""


def flood_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who inflate rankings by sending the same text to a room 5+ times in a minute."""
    return surges.flood_senders(DataFolder(spark, data_dir).read("chat_history"))


FLOOD_SENDERS_SQL = f"""{SHARED_CTES},
    sends AS (SELECT DISTINCT uid, rid, chat_text, sent_at FROM history WHERE uid <> 0),
    loads AS (
        SELECT a.*, count(*) AS chats FROM sends a JOIN sends b USING (uid, rid, chat_text)
        WHERE b.sent_at > a.sent_at - INTERVAL 60 SECOND AND b.sent_at <= a.sent_at GROUP BY ALL
    )
    SELECT uid, rid, chat_text, max(chats) AS peak, min(sent_at) AS flagged_at
    FROM loads WHERE chats >= 5 GROUP BY ALL"""


def room_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new rooms per user, holding out the archive's last week from training."""
    chats = DataFolder(spark, data_dir).read("chat_history")
    return recommend_rooms(chats, last_week_start(chats))


def gifter_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chatter's gifting probability and actual outcome for the archive's last week."""
    tables = DataFolder(spark, data_dir)
    chats = tables.read("chat_history")
    return propensity.predict_gifter_propensity(
        chats, tables.read("gift_history"), last_week_start(chats)
    )
