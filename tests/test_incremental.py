"""Tests that each batch reads and rewrites only the data it affects, using synthetic messages."""

from collections import Counter
from pathlib import Path

import pytest

from roomtide.analytics.boards import ROOMS, WORDS, LeaderboardSet
from roomtide.operators import ranges
from roomtide.operators.ranges import SlotRanges
from roomtide.operators.skew import broadcast_if_few
from roomtide.plans.catalog import QUERIES
from roomtide.schemas import STATION_READINGS_SCHEMA
from roomtide.sources.lexicon import Lexicon
from roomtide.sources.message_log import FileLog
from roomtide.sources.tables import DataFolder
from roomtide.stores import distinct_table
from roomtide.stores.batch_table import SlotOverwriteTable
from roomtide.stores.distinct_table import DeduplicatedTable
from roomtide.stores.offsets import OffsetStore
from roomtide.stores.snapshots import SnapshotStore
from roomtide.streaming import activity, live, totals, windows
from roomtide.streaming.vehicles import StationSpeeds, VehicleTracker
from roomtide.workspace import settings
from tests.comparison import to_sorted_tuples, collect_row_counts, run_sql
from tests.made_up import (
    append_stream_file,
    at,
    chat,
    delete_checkpoint_commit,
    create_df,
    gift,
    make_message,
    unreadable,
)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def _create_live_rankings_job(data, work_dir, lexicon):
    snapshots = SnapshotStore(data.spark, f"{work_dir}/snapshots")
    offsets = OffsetStore(data.spark, f"{work_dir}/offsets", "rankings")
    return live.LiveRankings(
        data.spark, work_dir, lexicon, data.gift_dictionary(), snapshots, offsets
    )


def test_slot_ranges_exclude_largest_gaps(spark, monkeypatch):
    slots_df = create_df(
        spark, [(n,) for n in (None, -9, 1, 2, 2, 4, 50, 2**62)], "slot bigint"
    )
    exact_ranges = SlotRanges.covering(slots_df, "slot")
    assert exact_ranges.spans == ((-9, -9), (1, 2), (4, 4), (50, 50), (2**62, 2**62))
    assert exact_ranges.widened(1, 0).spans[:3] == ((-10, -9), (0, 4), (49, 50))
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    assert SlotRanges.covering(slots_df, "slot").spans == (
        (-9, 4),
        (50, 50),
        (2**62, 2**62),
    )
    monkeypatch.setattr(ranges, "_MAX_COLLECTED", 4)
    assert SlotRanges.covering(slots_df, "slot").spans == (
        (-16, 15),
        (48, 63),
        (2**62, 2**62 + 15),
    )
    assert slots_df.filter(
        SlotRanges.covering(slots_df.limit(0), "slot").hold("slot")
    ).isEmpty()


def test_replace_slots_overwrites_or_clears_entire_slots(spark, tmp_path):
    table = SlotOverwriteTable(spark, str(tmp_path), "item string")
    schema = "slot bigint, item string"
    initial_df = create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], schema)
    table.replace_slots(initial_df, initial_df, 0)
    table.replace_slots(
        initial_df.filter("slot < 3"), create_df(spark, [(1, None)], schema), 1
    )
    assert collect_row_counts(table.read()) == Counter([(None,), ("d",)])


def test_new_gift_is_read_once_and_republishes_only_affected_groups(
    data, awkward_tables, tmp_path
):
    work_dir = str(tmp_path / "work")
    log = FileLog(append_stream_file(tmp_path / "log", awkward_tables["messages"]))
    _create_live_rankings_job(data, work_dir, data.lexicon()).drain(
        log.stream(data.spark)
    )
    append_stream_file(
        tmp_path / "log", [make_message(10**6, gift(gid=1, rid=7), "gift")]
    )
    query = _create_live_rankings_job(data, work_dir, data.lexicon()).start(
        log.stream(data.spark), until_drained=True
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 1
    written_df = SnapshotStore(data.spark, f"{work_dir}/snapshots").written_by(1)
    assert set(
        collect_row_counts(
            written_df.filter("snapshot NOT LIKE '%Window'").drop("payload")
        )
    ) == {
        ("giftByRoom", "7"),
        ("giftByGift", "rocket"),
        ("giftall", ""),
    }


@pytest.mark.parametrize("name", ["live_rankings", "word_rank_total"])
def test_rankings_with_oversized_lexicon_match_sql_after_replay(
    data, awkward_dir, awkward_tables, tmp_path, name
):
    lexicon = Lexicon(data.read("lexicon"), max_shipped_characters=0)
    work_dir = tmp_path / "work"

    def run_batches(*batch_ids):
        for batch_id in batch_ids:
            log = FileLog(
                append_stream_file(
                    tmp_path / "log", awkward_tables["messages"][batch_id::3]
                ),
                1,
            )
        if name == "live_rankings":
            return _create_live_rankings_job(data, str(work_dir), lexicon).drain(
                log.stream(data.spark)
            )
        job = totals.AllTimeRankings(
            data.spark, str(work_dir), LeaderboardSet([WORDS], lexicon)
        )
        return job.drain(log.stream(data.spark)).select("rank", "item", "cnt")

    run_batches(0, 1)
    delete_checkpoint_commit(work_dir, 1)
    assert to_sorted_tuples(run_batches(2).toArrow()) == to_sorted_tuples(
        run_sql(QUERIES[name].sql, awkward_dir)
    )


def test_running_job_publishes_windows_and_late_row_updates_only_affected_windows(
    spark, tmp_path
):
    work_dir = tmp_path / "work"
    job = windows.SlidingRanking(spark, str(work_dir), LeaderboardSet([ROOMS]))
    job.batch_interval = "100 milliseconds"
    append_stream_file(tmp_path / "log", [make_message(0, "", key="a", seconds=0)])
    log = FileLog(
        append_stream_file(
            tmp_path / "log", [make_message(1, "", key="a", seconds=9000)]
        ),
        1,
    )
    query = job.start(log.stream(spark))
    try:
        query.processAllAvailable()
        initial_rows = collect_row_counts(
            windows.SlidingRanking(
                spark, str(work_dir), LeaderboardSet([ROOMS])
            ).results.read()
        )
    finally:
        query.stop()
    assert initial_rows.total() == 24

    append_stream_file(tmp_path / "log", [make_message(2, "", key="a", seconds=30)])
    with unreadable(work_dir.glob("*/batches-1-1-*/*.parquet")):
        job.drain(log.stream(spark))
    assert job.results.written_by(2).filter("is_empty IS NULL").count() == 12
    expected_updates = Counter(
        (at(end), 1, "a", 2 if end <= 60 else 1) for end in range(35, 95, 5)
    )
    assert collect_row_counts(job.result()) - initial_rows == expected_updates


def test_late_row_merges_two_sessions_without_reading_other_sessions(spark, tmp_path):
    job = activity.ViewerSessions(spark, str(tmp_path / "work"))
    for event_times in ([0, 600], [90_000]):
        log = FileLog(
            append_stream_file(
                tmp_path / "log",
                [make_message(s, chat(), seconds=s) for s in event_times],
            ),
            1,
        )
    assert job.drain(log.stream(spark)).count() == 3
    append_stream_file(tmp_path / "log", [make_message(1, gift(), "gift", seconds=300)])
    with unreadable(tmp_path.glob("work/partials/batches-1-1-*/*.parquet")):
        job.drain(log.stream(spark))
    assert collect_row_counts(job.result()) == Counter(
        [(1, 1, at(0), at(600), 2, 1), (1, 1, at(90_000), at(90_000), 1, 0)]
    )


def test_multi_day_insert_prunes_unrelated_partitions_and_time_ranges(spark, tmp_path):
    schema = "name string, ts timestamp"
    table = DeduplicatedTable(spark, str(tmp_path / "table"), schema, "ts", "day")
    unrelated_rows = [
        ("another day", at(86400)),
        ("between two rows of one day", at(-3600)),
    ]
    table.insert(create_df(spark, unrelated_rows, schema))
    files = list(tmp_path.glob("table/*/*.parquet"))
    rows = [
        ("late", at(-7200)),
        *(("early", at(2 * day * 86400)) for day in range(150)),
    ]
    with unreadable(files):
        table.insert(create_df(spark, rows[:3], schema))
    with unreadable(file for file in files if "2025-03-15" in str(file)):
        table.insert(create_df(spark, rows, schema))
    assert collect_row_counts(table.read().drop("day")) == Counter(
        unrelated_rows + rows
    )


@pytest.mark.parametrize("max_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_insert_uses_precomputed_digest_count_for_existing_partitions(
    spark, tmp_path, monkeypatch, max_rows
):
    schema = "name string, ts timestamp"
    digest_counts = []

    def broadcast_spy(digests_df, count=None):
        digest_counts.append((count, digests_df.count()))
        return broadcast_if_few(digests_df, max_rows, count)

    monkeypatch.setattr(distinct_table, "broadcast_if_few", broadcast_spy)
    table = DeduplicatedTable(
        spark, str(tmp_path / "table"), schema, "ts", "day", ["origin"]
    )
    existing_rows = [("a", at(0)), (None, at(0)), (None, None)]
    new_rows = [("", at(0)), ("", None), ("on a day that is not stored", at(86400))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for origin, rows in {
            "first": existing_rows,
            "second": (existing_rows + new_rows) * 50,
            "empty": [],
        }.items():
            table.insert(create_df(spark, rows, schema), origin=origin)
    assert digest_counts == [(5, 5)]
    expected = [(*row, "first") for row in existing_rows] + [
        (*row, "second") for row in new_rows
    ]
    assert collect_row_counts(table.read().drop("day")) == Counter(expected)


def test_redelivered_reading_scans_only_its_time_range(spark, tmp_path):
    old_reading = (1, "bus", "0", "2025-03-01 12:00:00")
    new_reading = (2, "bus", "5", "2025-03-10 12:00:00")
    for reading in (old_reading, new_reading):
        log = FileLog(
            append_stream_file(tmp_path / "log", [reading], STATION_READINGS_SCHEMA), 1
        )
    job = StationSpeeds(spark, str(tmp_path / "work"))
    job.drain(log.station_stream(spark, ["station"]))
    append_stream_file(
        tmp_path / "log",
        [new_reading, (3, "bus", "9", "2025-03-10 13:00:00")],
        STATION_READINGS_SCHEMA,
    )
    with unreadable(tmp_path.glob("work/*/batches-0-0-*/*.parquet")):
        job.drain(log.station_stream(spark, ["station"]))
    assert dict(job.result().select("reading_id", "delta_m").collect()) == {
        1: None,
        2: None,
        3: 4,
    }


def test_tracker_quarantines_and_counts_exactly_once_after_crash_between_writes(
    spark, tmp_path
):
    invalid_reading = (7, None, "5 m", "")
    offsets = OffsetStore(spark, str(tmp_path / "offsets"), "tracker")
    batches = [
        [
            (5, None, "1000", "2025-03-10 12:00:00"),
            (9, "1", "0", "2025-03-09 12:00:00"),
            invalid_reading,
        ],
        [(6, "1", "7000", "2025-03-10 14:00:00"), invalid_reading],
    ]
    for batch in batches:
        log = FileLog(
            append_stream_file(tmp_path / "log", batch, STATION_READINGS_SCHEMA), 1
        )

    def run_tracker():
        job = VehicleTracker(
            spark, str(tmp_path / "work"), offsets, str(tmp_path / "bad")
        )
        vehicles_df = job.drain(log.station_stream(spark, ["station"]))
        return collect_row_counts(vehicles_df), collect_row_counts(
            job.quarantine.read()
        )

    vehicles, quarantined = run_tracker()
    assert [row[:3] + row[5:] for row in vehicles] == [("1", 3, 1, 7000, 6000, 3)]
    assert quarantined == Counter([("station", 0, *invalid_reading)])
    assert offsets.read().first().next_offset == 10
    delete_checkpoint_commit(tmp_path / "work", 1)
    Path.unlink(*tmp_path.glob("work/seen/batches-1-1-*/_SUCCESS"))
    assert run_tracker() == (vehicles, quarantined)
