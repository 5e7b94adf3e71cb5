"""All-time counts and rankings over the stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.analytics.boards import (
    LEADERBOARD_COUNTS_SCHEMA,
    LEADERBOARD_KEY,
    TOP_ITEMS,
    USERS,
    WORDS,
    LeaderboardSet,
)
from roomtide.operators import heavy_hitters
from roomtide.operators.decoding import decode_valid_chats, decode_valid_gifts
from roomtide.operators.ranking import sum_counts, count_by, top_counts
from roomtide.schemas import CHAT_TOPIC
from roomtide.sources.gift_dictionary import (
    CURRENT_VERSION,
    NEXT_VERSION,
    GiftDictionary,
)
from roomtide.sources.lexicon import Lexicon
from roomtide.stores.batch_table import KeyedTable
from roomtide.streaming.job import PartialAggregationJob, StatefulJob, StreamJob


class AllTimeRankings(StatefulJob):
    """Maintains all-time rankings for the given leaderboards.

    Counts only increase, so the top items always come from the previous top items and the updated
    counts. The cost of a batch therefore scales with its own size, not with the size of the state.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, boards: LeaderboardSet):
        super().__init__(spark, checkpoint)
        self._boards = boards
        self._leaders = self._table("leaders", LEADERBOARD_COUNTS_SCHEMA, self._merge)

    def transform(self, records: DataFrame) -> DataFrame:
        return count_by(self._boards.log_entries(records), *LEADERBOARD_KEY)

    def store(self, updates: DataFrame, batch_id: int) -> bool:
        return self._leaders.add(batch_id, self._boards.leaders(updates))

    def result(self) -> DataFrame:
        """Return ``(board, grp, item, cnt, rank)`` rows, up to each leaderboard's limit."""
        return top_counts(self._leaders.read(), ["board", "grp"], "item", limit=None)

    def _merge(self, counts: DataFrame) -> DataFrame:
        return self._boards.leaders(
            counts.groupBy(*LEADERBOARD_KEY).agg(F.max("cnt").alias("cnt"))
        )


class NicknameCounts(StatefulJob):
    """Maintains a table with the chat count and latest timestamp per room and nickname."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        super().__init__(spark, checkpoint)
        self._counts = KeyedTable(
            spark,
            f"{self.checkpoint}/counts",
            "rid bigint, snick string, cnt bigint, last_ts timestamp",
            keys=["rid", "snick"],
        )

    def transform(self, records: DataFrame) -> DataFrame:
        chats = decode_valid_chats(records).groupBy("rid", "snick")
        return chats.agg(F.expr("count(*) AS cnt"), F.expr("max(ts) AS last_ts"))

    def store(self, updates: DataFrame, batch_id: int) -> bool:
        return self._counts.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class SeededRankings(PartialAggregationJob):
    """Word and user rankings seeded with historical counts from the chat archive."""

    schema = LEADERBOARD_COUNTS_SCHEMA

    def __init__(self, spark: SparkSession, checkpoint: str, lexicon: Lexicon):
        super().__init__(spark, checkpoint)
        self._boards = LeaderboardSet([WORDS, USERS], lexicon)
        self._seed = self._table("seed", LEADERBOARD_COUNTS_SCHEMA)

    def seed(self, history: DataFrame, message_log: DataFrame) -> None:
        """Backfill counts from the archive once, up to the log's first chat, as the two overlap."""
        if self._seed.last_batch() >= 0:
            return
        chats = message_log.filter(F.col("topic") == CHAT_TOPIC)
        cutoff_us = chats.selectExpr("unix_micros(min(ts))").first()[0]
        condition = (
            "IS NOT NULL" if cutoff_us is None else f"< timestamp_micros({cutoff_us})"
        )
        entries = self._boards.chat_entries(history.filter(f"sent_at {condition}"))
        self._seed.add(0, count_by(entries, *LEADERBOARD_KEY))

    def transform(self, records: DataFrame) -> DataFrame:
        return self._boards.decode(records)

    def tally(self, batch: DataFrame) -> DataFrame:
        return self._boards.decoded_entries(batch).selectExpr(
            *LEADERBOARD_KEY, "1L AS cnt"
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return sum_counts(partials, *LEADERBOARD_KEY)

    def result(self) -> DataFrame:
        counts = self.merge(self._seed.read().unionByName(self.partials.read()))
        return top_counts(counts, ["board"], "item", TOP_ITEMS).select(
            "board", "rank", "item", "cnt"
        )


class VersionedGiftTotals(PartialAggregationJob):
    """Gift totals that switch to the next dictionary version at ``switch_at``.

    ``read_kv_store`` is called for every batch, so the next version only has to exist by the time
    its first gift arrives. A naive ``switch_at`` is interpreted as UTC.
    """

    schema = "gift_name string, cnt_before bigint, cnt_after bigint"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        read_kv_store: Callable[[], DataFrame],
        switch_at: datetime,
    ):
        super().__init__(spark, checkpoint)
        self._read_kv_store = read_kv_store
        self._switch_at = (
            switch_at if switch_at.tzinfo else switch_at.replace(tzinfo=timezone.utc)
        )

    def transform(self, records: DataFrame) -> DataFrame:
        is_before = F.col("ts") < F.lit(self._switch_at)
        return decode_valid_gifts(records).select("gid", is_before.alias("is_before"))

    def tally(self, batch: DataFrame) -> DataFrame:
        kv_store = self._read_kv_store()
        counts = count_by(batch, "gid", "is_before")
        for version, name_col in (
            (CURRENT_VERSION, "old_name"),
            (NEXT_VERSION, "new_name"),
        ):
            enriched = GiftDictionary(kv_store, version).with_names(counts)
            counts = enriched.withColumnRenamed("gift_name", name_col)
        return counts.selectExpr(
            "if(is_before, old_name, new_name) AS gift_name",
            "if(is_before, cnt, 0) AS cnt_before",
            "if(is_before, 0, cnt) AS cnt_after",
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("gift_name").agg(
            F.expr("sum(cnt_before) AS cnt_before"),
            F.expr("sum(cnt_after) AS cnt_after"),
        )

    def result(self) -> DataFrame:
        return self.partials.read().selectExpr("*", "cnt_before + cnt_after AS cnt")


class FrequentWords(StreamJob):
    """Finds heavy hitters (words above ``share`` of all occurrences) using fixed-size state.

    Counts are underestimated by at most ``share / 4`` of the total, and no word with a relative
    frequency below ``0.75 * share`` is reported.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        lexicon: Lexicon,
        share: float = 0.001,
    ):
        super().__init__(spark, checkpoint)
        self._boards = LeaderboardSet([WORDS], lexicon)
        self._share = share
        self._capacity = int(4 / share)
        self.summary = self._table("summary", heavy_hitters.SUMMARY_SCHEMA)

    def transform(self, records: DataFrame) -> DataFrame:
        return self._boards.decode(records)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        words = self._boards.decoded_entries(batch)
        self.summary.replace(
            batch_id,
            heavy_hitters.update_summary(self.summary.read(), words, self._capacity),
        )

    def result(self) -> DataFrame:
        frequent = heavy_hitters.get_frequent_items(
            self.summary.read(), self._share, self._capacity
        )
        return frequent.toDF("word", "est_cnt", "total_words")
