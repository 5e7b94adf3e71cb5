"""Rankings over event-time windows. Late rows are always counted in their original windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.analytics.boards import TOP_ITEMS, WORDS, LeaderboardSet
from roomtide.functions.clock import time_bucket_index
from roomtide.operators.ranking import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    sum_counts,
    panes_per_window,
    sliding_top,
    top_counts,
)
from roomtide.sources.lexicon import Lexicon
from roomtide.streaming.job import PublishingJob

TREND_SECONDS = 600


class PaneCounts(PublishingJob):
    """Counts one leaderboard's items per pane, a time bucket of ``pane_seconds`` seconds."""

    schema = "slot bigint, item string, cnt bigint"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        board: LeaderboardSet,
        pane_seconds: int,
    ):
        if len(board.members) != 1:
            raise ValueError("Panes are counted for one board at a time.")
        super().__init__(spark, checkpoint)
        self._board = board
        self._pane_seconds = pane_seconds

    def transform(self, records: DataFrame) -> DataFrame:
        return self._board.decode(records)

    def tally(self, batch: DataFrame) -> DataFrame:
        return self._board.decoded_entries(batch).select(
            time_bucket_index("ts", self._pane_seconds).alias("slot"),
            "item",
            F.expr("1L AS cnt"),
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return sum_counts(partials, "slot", "item")


class SlidingRanking(PaneCounts):
    """Ranks one leaderboard's top items in ``size``-second windows, every ``slide`` seconds."""

    result_schema = "window_end timestamp, rank int, item string, cnt bigint"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        board: LeaderboardSet,
        size: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
    ):
        super().__init__(spark, checkpoint, board, slide)
        self._size = size
        self.slots_before = panes_per_window(size, slide) - 1

    def finish(self, partials: DataFrame) -> DataFrame:
        panes = partials.withColumnRenamed("slot", "pane")
        windows = sliding_top(panes, TOP_ITEMS, self._size, self._pane_seconds)
        return windows.withColumn(
            "slot", time_bucket_index("window_end", self._pane_seconds) - 1
        )


class TrendingWords(PaneCounts):
    """Finds the words in each time slot with the largest count increase over the previous slot."""

    result_schema = (
        "slot_start timestamp, rank int, word string, cnt bigint, prev_cnt bigint"
    )
    slots_before = 1

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        lexicon: Lexicon,
        seconds: int = TREND_SECONDS,
    ):
        super().__init__(spark, checkpoint, LeaderboardSet([WORDS], lexicon), seconds)

    def finish(self, partials: DataFrame) -> DataFrame:
        previous_slot = Window.partitionBy("item").orderBy("slot").rangeBetween(-1, -1)
        increases = (
            partials.withColumn(
                "prev_cnt", F.coalesce(F.sum("cnt").over(previous_slot), F.lit(0))
            )
            .selectExpr("slot", "item", "cnt - prev_cnt AS cnt", "prev_cnt")
            .filter("cnt > 0")
        )
        return top_counts(increases, ["slot"], "item", TOP_ITEMS).selectExpr(
            "slot",
            f"timestamp_seconds(slot * {self._pane_seconds}) AS slot_start",
            "rank",
            "item AS word",
            "cnt + prev_cnt AS cnt",
            "prev_cnt",
        )
