"""The main streaming job: publish live dashboard rankings from the chat and gift topics."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.analytics.boards import (
    LEADERBOARD_COUNTS_SCHEMA,
    LEADERBOARD_KEY,
    CHAT_LEADERBOARDS,
    GIFT_LEADERBOARDS,
    TOP_ITEMS,
    Leaderboard,
    LeaderboardSet,
    from_documents,
    to_documents,
)
from roomtide.operators.ranges import SlotRanges
from roomtide.operators.ranking import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    sum_counts,
    pane_index,
    panes_per_window,
    top_counts,
)
from roomtide.schemas import CHAT_TOPIC, GIFT_TOPIC
from roomtide.sources.gift_dictionary import GiftDictionary
from roomtide.sources.lexicon import Lexicon
from roomtide.sources.message_log import filter_topics
from roomtide.stores.batch_table import BatchTable, KeyedTable
from roomtide.stores.offsets import OffsetStore
from roomtide.stores.snapshots import DOCUMENTS_SCHEMA, SnapshotStore
from roomtide.streaming.job import StreamJob
from roomtide.workspace import cached, materialize_as_literal_df, run_concurrently

# Model topic partitions as a leaderboard so that each batch also emits their highest offsets.
_PARTITIONS_BOARD = Leaderboard(
    "partitions", "true", "array(string(partition_id))", None, group="topic"
)
_PANE_COUNTS_SCHEMA = f"{LEADERBOARD_COUNTS_SCHEMA}, pane bigint"
# Number of panes in a window that precede its last pane.
_LOOKBACK_PANES = panes_per_window(WINDOW_SECONDS, SLIDE_SECONDS) - 1


def _group_slot(board_col: str) -> Column:
    """Return the group's hash bucket, the sort key that lets a batch skip other groups on read."""
    return F.shiftrightunsigned(F.xxhash64(board_col, "grp"), 52)


class LatestWindowRankings:
    """Maintains each chat leaderboard over its latest non-empty window.

    The window only moves forward, so older panes can be evicted and only one window of counts is
    retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._panes = BatchTable(spark, path, _PANE_COUNTS_SCHEMA)

    def advance(
        self, counts: DataFrame, batch_id: int, current_pane: int | None = None
    ) -> None:
        """Merge a batch of ``(board, grp, item, cnt, pane)`` rows. ``counts`` is read twice.

        The window advances to the latest pane, or to ``current_pane`` if that is later.
        """
        incoming = counts.filter(
            F.col("board").isin([board.name for board in CHAT_LEADERBOARDS])
        )
        incoming = incoming.selectExpr(
            "board || 'Window' AS board", "grp", "item", "cnt", "pane"
        )
        panes = self._panes.read().unionByName(incoming)
        last_panes = dict(panes.groupBy("board").agg(F.max("pane")).collect())
        if not last_panes:
            return
        start = (
            max(p for p in (current_pane, *last_panes.values()) if p is not None)
            - _LOOKBACK_PANES
        )
        # Stop advancing a leaderboard's window before it becomes empty.
        filters = [
            f"(board = '{b}' AND pane >= {min(start, last)})"
            for b, last in last_panes.items()
        ]
        active_panes = panes.filter(" OR ".join(filters))
        self._panes.replace(
            batch_id, sum_counts(active_panes, *LEADERBOARD_KEY, "pane")
        )

    def leaders(self) -> DataFrame:
        counts = sum_counts(self._panes.read(), *LEADERBOARD_KEY)
        return top_counts(counts, ["board", "grp"], "item", TOP_ITEMS).drop("rank")


def count_by_pane(entries: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch to ``(board, grp, item, cnt, pane, last_offset)``.

    Unlike a streaming aggregation, this is stateless, yet still reduces a hot key to a few rows
    before any shuffle. Panes more than a window behind their leaderboard's latest affect only the
    totals, so they are collapsed into one null pane, which also reduces the size of a backlog.
    """
    keys = [*LEADERBOARD_KEY, "pane"]

    def nullify_expired_panes(table: pa.Table) -> pa.Table:
        by_board = table.group_by("board", use_threads=False).aggregate(
            [("pane", "max")]
        )
        latest_pane = by_board["pane_max"].take(
            pc.index_in(table["board"], by_board["board"])
        )
        is_recent = pc.less_equal(
            pc.subtract(latest_pane, table["pane"]), _LOOKBACK_PANES
        )
        recent_panes = pc.if_else(is_recent, table["pane"], None)
        return table.drop_columns("pane").append_column("pane", recent_panes)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = nullify_expired_panes(pa.table(batch)).group_by(
                keys, use_threads=False
            )
            counts = groups.aggregate([([], "count_all"), ("msg_offset", "max")])
            yield from counts.rename_columns([*keys, "cnt", "last_offset"]).to_batches()

    schema = "board string, grp string, item string, pane bigint, cnt bigint, last_offset bigint"
    return entries.select(*LEADERBOARD_KEY, pane_index("ts"), "msg_offset").mapInArrow(
        aggregate_batches, schema
    )


class LiveRankings(StreamJob):
    """Publishes nine ranking snapshots, replacing those that changed after every batch.

    They cover words, rooms and users (all-time and last minute), gifts per room, senders per gift,
    and gift totals. All-time counts are kept in the state store. A batch re-ranks only affected
    groups, using their previous top items and the updated counts. Offsets are committed last and
    all earlier steps are idempotent, so a restart causes no data loss or double counting.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        lexicon: Lexicon,
        dictionary: GiftDictionary,
        snapshots: SnapshotStore,
        offsets: OffsetStore,
        chat_topic: str = CHAT_TOPIC,
        gift_topic: str = GIFT_TOPIC,
    ):
        super().__init__(spark, checkpoint)
        boards = (*CHAT_LEADERBOARDS, *GIFT_LEADERBOARDS, _PARTITIONS_BOARD)
        self._boards = LeaderboardSet(
            boards, lexicon, dictionary, chat_topic, gift_topic
        )
        self._last_minute = LatestWindowRankings(spark, f"{self.checkpoint}/panes")
        self._leaders = KeyedTable(
            spark,
            f"{self.checkpoint}/group-leaders",
            f"slot bigint, {DOCUMENTS_SCHEMA}",
            keys=["slot", "snapshot", "grp"],
        )
        self._snapshots = snapshots
        self._offsets = offsets

    def transform(self, records: DataFrame) -> DataFrame:
        # Both branches reuse this shuffle, so each message is read, decoded and tokenized once.
        # Exchange reuse requires identical columns, which is why the totals keep their latest pane.
        panes = count_by_pane(self._boards.log_entries(records)).repartition(
            *LEADERBOARD_KEY
        )
        totals = panes.groupBy(*LEADERBOARD_KEY).agg(
            F.expr("max(pane) AS pane"),
            F.expr("sum(cnt) AS cnt"),
            F.expr("max(last_offset) AS last_offset"),
        )
        # Panes bypass the state store, which could only evict old panes by dropping late rows.
        return totals.withColumn("is_total", F.lit(True)).unionByName(
            panes.withColumn("is_total", F.lit(False))
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        is_partition = F.col("board") == _PARTITIONS_BOARD.name
        with cached(batch.filter("is_total OR pane IS NOT NULL")) as counts:
            totals = counts.filter("is_total")
            updates = totals.filter(~is_partition).select(*LEADERBOARD_KEY, "cnt")
            end_offsets = totals.filter(is_partition).selectExpr(
                "grp AS topic",
                "bigint(item) AS partition_id",
                "last_offset + 1 AS until_offset",
            )
            # One row per partition. This populates the cache, so state is updated only once.
            end_offsets = materialize_as_literal_df(end_offsets)
            window_documents, all_time_documents = run_concurrently(
                self.spark,
                lambda: self._advance_windows(counts.filter("NOT is_total"), batch_id),
                lambda: self._advance_leaders(updates, batch_id),
            )
        self._snapshots.upsert(all_time_documents.union(window_documents))
        self._offsets.commit(end_offsets)

    def result(self) -> DataFrame:
        """Parse the published documents into ``(snapshot, grp, rank, item, cnt)`` rows."""
        return from_documents(self._snapshots.read())

    def _advance_windows(self, panes: DataFrame, batch_id: int) -> DataFrame:
        """Update the last-minute rankings and return their documents (at most three)."""
        self._last_minute.advance(panes, batch_id)
        return materialize_as_literal_df(to_documents(self._last_minute.leaders()))

    def _advance_leaders(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Re-rank the updated groups, then upsert and return their documents.

        Counts only increase, so a group's top items come from its previous top items and its top
        updates. Both sets are small enough to merge in a single task.
        """
        top_items = self._boards.leaders(updates)
        if not self._leaders.is_empty():
            candidates = top_items.union(self._earlier_leaders(updates)).repartition(
                "board", "grp"
            )
            latest_counts = candidates.groupBy(*LEADERBOARD_KEY).agg(
                F.expr("max(cnt) AS cnt")
            )
            top_items = self._boards.leaders(latest_counts)
        documents = to_documents(top_items).withColumn("slot", _group_slot("snapshot"))
        self._leaders.upsert(documents, batch_id)
        return self._leaders.written_by(batch_id).drop("slot")

    def _earlier_leaders(self, updates: DataFrame) -> DataFrame:
        slots = SlotRanges.covering(updates, _group_slot("board"))
        groups = updates.selectExpr("board AS snapshot", "grp").distinct()
        existing = self._leaders.read(slots.hold("slot")).join(
            groups, groups.columns, "left_semi"
        )
        return from_documents(existing).selectExpr(
            "snapshot AS board", "grp", "item", "cnt"
        )


class ArrivalRankings(StreamJob):
    """Publishes the top words, rooms and users over the last minute of processing time.

    Each record is assigned its batch's start time, regardless of its ``ts``. Spark checkpoints that
    timestamp, so a replayed batch is assigned to the same window.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        lexicon: Lexicon,
        snapshots: SnapshotStore,
        chat_topic: str = CHAT_TOPIC,
    ):
        super().__init__(spark, checkpoint)
        self._boards = LeaderboardSet(CHAT_LEADERBOARDS, lexicon, chat_topic=chat_topic)
        self._last_minute = LatestWindowRankings(spark, f"{self.checkpoint}/panes")
        self._snapshots = snapshots
        self._chat_topic = chat_topic

    def transform(self, records: DataFrame) -> DataFrame:
        # A heartbeat row forces a batch on every trigger, so the window advances even when idle.
        heartbeats = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        ).select()
        chats = filter_topics(records, [self._chat_topic]).unionByName(
            heartbeats, allowMissingColumns=True
        )
        return chats.withColumn("ts", F.current_timestamp())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        (current_pane,) = batch.select(pane_index("ts")).first() or (None,)
        with cached(count_by_pane(self._boards.log_entries(batch))) as counts:
            self._last_minute.advance(counts, batch_id, current_pane)
        self._snapshots.upsert(to_documents(self._last_minute.leaders()))

    def result(self) -> DataFrame:
        """Parse the published documents into ``(snapshot, rank, item, cnt)`` rows."""
        return from_documents(self._snapshots.read()).drop("grp")
