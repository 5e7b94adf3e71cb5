"""Streaming jobs that combine the chat and gift topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import SECOND_MICROS, time_bucket_index
from roomtide.operators.decoding import decode_valid_events
from roomtide.operators.ordered import SkewAwareWindow, running_sum
from roomtide.operators.ranges import SlotRanges
from roomtide.operators.skew import broadcast_if_few
from roomtide.schemas import column_names
from roomtide.streaming.job import PartialAggregationJob, PublishingJob
from roomtide.workspace import cached

BROADCAST_GIFT_TYPE = 1
SESSION_GAP_SECONDS = 300
REACTION_SECONDS = 30

_SESSION_KEYS = ["uid", "rid"]
_IS_BROADCAST = f"gift_type <=> {BROADCAST_GIFT_TYPE}"
_EVENT_COUNT_EXPRS = ("bigint(is_chat) AS chats", "bigint(NOT is_chat) AS gifts")


def _sum_exprs(*columns: str) -> list:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


class RoomActivity(PublishingJob):
    """Counts chats, distinct chatters and gifts per room and minute.

    Partial aggregates are stored per chatter so the distinct count stays exact across batches.
    """

    schema = (
        "rid bigint, slot bigint, chatter bigint, "
        "chats bigint, gifts bigint, broadcast_gifts bigint"
    )
    result_schema = (
        "rid bigint, minute_start timestamp, chats bigint, chatters bigint, "
        "gifts bigint, broadcast_gifts bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        events = decode_valid_events(records).withColumn(
            "slot", time_bucket_index("ts", 60)
        )
        return events.selectExpr(
            "rid",
            "slot",
            "if(is_chat AND uid <> 0, uid, NULL) AS chatter",
            *_EVENT_COUNT_EXPRS,
            f"bigint({_IS_BROADCAST}) AS broadcast_gifts",
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("rid", "slot", "chatter").agg(
            *_sum_exprs("chats", "gifts", "broadcast_gifts")
        )

    def finish(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("rid", "slot").agg(
            F.expr("timestamp_seconds(slot * 60) AS minute_start"),
            F.expr("count(chatter) AS chatters"),
            *_sum_exprs("chats", "gifts", "broadcast_gifts"),
        )


class ViewerSessions(PartialAggregationJob):
    """Sessionizes chats and gifts by user and room, splitting on inactivity longer than ``gap``.

    The table reflects all sessions as of the latest batch, including open ones. Each batch loads
    only the sessions that match its users and rooms and are close in time to its events. It
    retracts them by writing negated counts, then writes the updated sessions. A late event can
    therefore merge two sessions.
    """

    schema = "uid bigint, rid bigint, first_ts timestamp, last_ts timestamp, chats bigint, gifts bigint"
    order = "last_ts"

    def __init__(
        self, spark: SparkSession, checkpoint: str, gap: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, checkpoint)
        self._gap = gap

    def transform(self, records: DataFrame) -> DataFrame:
        events = decode_valid_events(records).filter("uid <> 0")
        return events.withColumn("slot", time_bucket_index("ts", self._gap)).selectExpr(
            "uid", "rid", "slot", "ts AS first_ts", "ts AS last_ts", *_EVENT_COUNT_EXPRS
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        sessions = partials.groupBy(*_SESSION_KEYS, "first_ts", "last_ts").agg(
            *_sum_exprs("chats", "gifts")
        )
        return sessions.filter("chats <> 0 OR gifts <> 0")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Slots are one gap wide, so a key's events in the same slot always share a session.
        new_intervals = self._spans(batch, "slot")
        if batch_id == 0:
            self.partials.add(batch_id, self._visits(new_intervals))
            return
        with cached(new_intervals):
            slots = SlotRanges.covering(new_intervals, "slot").widened(1, 1)
            candidates = self.partials.read(
                slots.meet("first_ts", "last_ts", self._gap)
            )
            affected = candidates.join(
                new_intervals.select(*_SESSION_KEYS).distinct(),
                _SESSION_KEYS,
                "left_semi",
            )
            sessions = self._visits(
                self.merge(new_intervals.drop("slot").unionByName(affected))
            )
            retractions = affected.withColumns(
                {"chats": -F.col("chats"), "gifts": -F.col("gifts")}
            )
            self.partials.add(batch_id, self.merge(sessions.unionByName(retractions)))

    def _visits(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most one session gap apart.

        Each user and room has at most two intervals per slot.
        """
        window = "PARTITION BY uid, rid ORDER BY first_ts, last_ts ROWS"
        prev_end = (
            f"max(last_ts) OVER ({window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        gap_micros = f"unix_micros(first_ts) - unix_micros({prev_end})"
        sessionized = intervals.selectExpr(
            "*", f"if({gap_micros} <= {self._gap * SECOND_MICROS}, 0, 1) AS opens"
        ).selectExpr("*", f"sum(opens) OVER ({window} UNBOUNDED PRECEDING) AS run")
        return self._spans(sessionized, "run").drop("run")

    @staticmethod
    def _spans(intervals: DataFrame, group_col: str) -> DataFrame:
        return intervals.groupBy(*_SESSION_KEYS, group_col).agg(
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            *_sum_exprs("chats", "gifts"),
        )


class GiftReactions(PublishingJob):
    """Counts a room's chats in the windows before and after each site-wide broadcast gift."""

    schema = (
        "slot bigint, is_chat boolean, partition_id bigint, msg_offset bigint, "
        "rid bigint, gid bigint, ts timestamp"
    )
    result_schema = (
        "partition_id bigint, msg_offset bigint, rid bigint, gid bigint, ts timestamp, "
        "chats_before bigint, chats_after bigint"
    )
    slots_before = slots_after = 1

    def __init__(
        self, spark: SparkSession, checkpoint: str, seconds: int = REACTION_SECONDS
    ):
        super().__init__(spark, checkpoint)
        self._seconds = seconds

    def transform(self, records: DataFrame) -> DataFrame:
        events = decode_valid_events(records).filter(f"is_chat OR {_IS_BROADCAST}")
        bucketed = events.withColumn("slot", time_bucket_index("ts", self._seconds))
        return bucketed.select(*column_names(self.schema))

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.distinct()

    def finish(self, partials: DataFrame) -> DataFrame:
        """Count the chats before and after each gift without a range join.

        Samples the room's running chat count at the window start, the gift time and the window end,
        then takes the differences. Each sample excludes chats at that exact timestamp. Only chats
        in a gift's room and in the same or an adjacent slot are sorted.
        """
        gifts = partials.filter("NOT is_chat")
        gift_slots = gifts.selectExpr(
            "rid", "explode(sequence(slot - 1, slot + 1)) slot"
        ).distinct()
        timeline = (
            partials.join(broadcast_if_few(gift_slots), ["rid", "slot"], "left_semi")
            .selectExpr(
                "*", "explode(if(is_chat, array(0L), array(-1L, 0L, 1L))) AS side"
            )
            .selectExpr(
                "*",
                f"unix_micros(ts) + side * {self._seconds * SECOND_MICROS} AS moment",
            )
        )
        window = SkewAwareWindow(
            timeline, ["rid"], ["moment", "is_chat", "partition_id", "msg_offset"]
        )
        return (
            window.scan(timeline, seen=running_sum("bigint(is_chat)"))
            .filter("NOT is_chat")
            .groupBy("slot", "partition_id", "msg_offset", "rid", "gid", "ts")
            .agg(
                F.expr("max(if(side = 0, seen, NULL)) - min(seen) AS chats_before"),
                F.expr("max(seen) - max(if(side = 0, seen, NULL)) AS chats_after"),
            )
        )
