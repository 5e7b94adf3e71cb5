"""Tests for the catalog queries against their reference SQL and on empty tables."""

import re
from datetime import date
from pathlib import Path

import pytest

from roomtide.analytics.leaderboards import daily_rankings
from roomtide.plans.catalog import QUERIES
from roomtide.sources.tables import DataFolder
from roomtide.stores.daily_table import overwrite_day_partitions
from tests.comparison import assert_matches_sql, data_dir, collect_row_counts

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
# These queries inspect their input before building a plan, so empty tables take another code path.
DATA_DEPENDENT_QUERIES = [
    "live_rankings",
    "running_room_leaderboard",
    "leaderboard_changes",
    "rankings_from_history",
    "daily_rankings_backfill",
    "resume_from_commits",
    "chat_archive_merge",
    "chat_bursts",
    "topic_archive",
    "room_communities",
    "station_speed_stream",
    "room_rank_window",
    "viewer_sessions",
    "snapshot_export",
    "station_topic_tracker",
    "room_peak_audience",
]


def _assert_schema_matches_docs(name, result_df):
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    documented_schema = re.search(rf"\*\*{name}\*\*: .*\n.*\n  - Returns `(.*)`", docs)[
        1
    ]
    assert documented_schema == ", ".join(
        f"{column} {dtype}" for column, dtype in result_df.dtypes
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    result_df = QUERIES[name].run(spark, awkward_dir)
    assert assert_matches_sql(result_df, QUERIES[name].sql, awkward_dir) > 0
    _assert_schema_matches_docs(name, result_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name", ["live_rankings", "chat_decode_lenient", "payload_rejects", "chat_tokens"]
)
def test_query_matches_reference_sql_on_sample_data(spark, name):
    folder = data_dir("sf0.01")
    assert (
        assert_matches_sql(QUERIES[name].run(spark, folder), QUERIES[name].sql, folder)
        > 0
    )


@pytest.mark.parametrize("name", WITHOUT_SQL + DATA_DEPENDENT_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name].run(spark, empty_dir)
    assert result_df.collect() == []
    _assert_schema_matches_docs(name, result_df)


def test_backfill_overwrites_only_target_day_partition(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    day = date(2025, 3, 13)
    chats_df = data.read("chat_history")
    gifts_df = data.read("gift_history")
    dictionaries = data.lexicon(), data.gift_dictionary()
    all_days_df = daily_rankings(chats_df, gifts_df, *dictionaries)
    before = collect_row_counts(
        overwrite_day_partitions(all_days_df, str(tmp_path), "rank_day")
    )
    without_gifts_df = daily_rankings(
        chats_df, gifts_df.limit(0), *dictionaries, days=[day]
    )
    after = collect_row_counts(
        overwrite_day_partitions(without_gifts_df, str(tmp_path), "rank_day")
    )
    assert after < before and {row[:2] for row in before - after} == {(day, "giftall")}
    remaining = collect_row_counts(
        overwrite_day_partitions(
            all_days_df.limit(0), str(tmp_path), "rank_day", [day, date.max]
        )
    )
    assert set(remaining) == {row for row in after if row[0] != day}


@pytest.mark.parametrize(
    "name", ["room_top_words", "room_top_fans", "leaderboard_changes"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, name):
    plan = (
        QUERIES[name]
        .run(spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"WindowGroupLimit .*, Partial", plan)


def test_every_query_documents_its_purpose():
    assert all(query.purpose for query in QUERIES.values())
