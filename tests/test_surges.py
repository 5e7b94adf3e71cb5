"""Tests for chat burst shuffle volume and edge cases across join strategies, using synthetic chats."""

from collections import Counter

import pytest

from roomtide.analytics import surges
from roomtide.schemas import CHATS_SCHEMA
from roomtide.workspace import settings
from tests.comparison import collect_row_counts
from tests.made_up import append_stream_file, at

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def bursts_of(spark, tmp_path):
    def detect_bursts(chats):
        chats_df = spark.read.schema(CHATS_SCHEMA).parquet(
            append_stream_file(tmp_path / "chats", chats, CHATS_SCHEMA)
        )
        return surges.chat_bursts(chats_df)

    return detect_bursts


def make_chat_rows(seconds, room_id, texts):
    return [
        (1, "amy", text, None if seconds is None else at(seconds), room_id)
        for text in texts
    ]


def make_baseline_chats(minutes):
    return [
        chat
        for minute in range(minutes)
        for chat in make_chat_rows(minute * 60, 2, [f"hi {minute}"])
    ]


def count_shuffled_text_rows(df):
    """Run the query and count rows written by shuffles with a string column. AQE must be disabled."""

    def count_shuffle_records(node):
        children = node.children()
        row_count = sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() == "Exchange" and "string" in node.schema().catalogString():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("limit, most", [("10m", 10), ("-1", 1020)])
def test_non_burst_texts_are_shuffled_at_most_once(spark, bursts_of, limit, most):
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: limit, "spark.sql.adaptive.enabled": "false"}
    ):
        bursts_df = bursts_of(
            make_chat_rows(0, 1, "ab" * 5) + make_baseline_chats(1000)
        )
        assert count_shuffled_text_rows(bursts_df) <= most
        assert collect_row_counts(bursts_df) == Counter([(1, at(0), 10, 0, "a")])


def test_duplicates_in_high_volume_minutes_are_aggregated_before_shuffle(
    spark, bursts_of, monkeypatch
):
    monkeypatch.setattr(surges, "_CROWDED_CHATS", 1000)
    burst_chats = make_chat_rows(0, 1, "a" * 5000)
    post_burst_chats = make_chat_rows(60, 1, "b" * 2400)
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.adaptive.enabled": "false"}
    ):
        bursts_df = bursts_of(burst_chats + post_burst_chats + make_baseline_chats(100))
        assert count_shuffled_text_rows(bursts_df) <= 110
        assert collect_row_counts(bursts_df) == Counter([(1, at(0), 5000, 0, "a")])


@pytest.mark.parametrize("limit, crowded", [("10m", 1000), ("-1", 1000), ("-1", 20)])
def test_nulls_duplicates_and_ties_yield_same_bursts_across_join_strategies(
    spark, bursts_of, monkeypatch, limit, crowded
):
    monkeypatch.setattr(surges, "_CROWDED_CHATS", crowded)
    chats = (
        make_chat_rows(-60, None, "xy")
        + make_chat_rows(0, None, [None] * 99 + ["z"])
        + make_chat_rows(60, None, "y" * 50)
    )
    chats += (
        make_chat_rows(0, 0, [None] * 10)
        + make_chat_rows(0, 1, "😂￥" * 5)
        + make_chat_rows(0, 2, ["", " "] * 5)
    )
    chats += make_chat_rows(0, 3, "a" * 9) + make_chat_rows(None, 3, "a" * 10)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert collect_row_counts(bursts_of(chats)) == Counter(
            [
                (None, at(0), 100, 2, "z"),
                (0, at(0), 10, 0, None),
                (1, at(0), 10, 0, "￥"),
                (2, at(0), 10, 0, ""),
            ]
        )
