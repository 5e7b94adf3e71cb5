"""Tests for streaming jobs across micro-batches, restarts and replays, using synthetic messages."""

import json
import logging
import time
from collections import Counter
from datetime import datetime
from datetime import time as clock_time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roomtide.analytics.boards import (
    CHAT_LEADERBOARDS,
    SENDERS_BY_GIFT,
    ROOMS,
    WORDS,
    LeaderboardSet,
)
from roomtide.analytics.log_health import get_latest_commits
from roomtide.plans.catalog import QUERIES
from roomtide.plans.gifts import DICTIONARY_SWITCH
from roomtide.schemas import (
    KEY_VALUE_SCHEMA,
    MESSAGES_SCHEMA,
    STATION_READINGS_SCHEMA,
    TABLE_SCHEMAS,
)
from roomtide.sources.message_log import FileLog
from roomtide.sources.tables import DataFolder, stream_parquet
from roomtide.stores.offsets import OffsetStore
from roomtide.stores.snapshots import SnapshotStore
from roomtide.streaming import activity, archives, consumers, live, totals, windows
from roomtide.streaming.vehicles import StationSpeeds, VehicleTracker
from tests.comparison import (
    to_sorted_tuples,
    assert_matches_sql,
    assert_same_rows,
    collect_row_counts,
    run_sql,
)
from tests.made_up import (
    append_stream_file,
    at,
    chat,
    delete_checkpoint_commit,
    create_df,
    gift,
    make_message,
)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def _create_live_rankings_job(data, work, snapshots=None):
    return live.LiveRankings(
        data.spark,
        work,
        data.lexicon(),
        data.gift_dictionary(),
        snapshots or SnapshotStore(data.spark, f"{work}/snapshots"),
        OffsetStore(data.spark, f"{work}/offsets", "rankings"),
    )


def _create_seeded_job(data, work):
    job = totals.SeededRankings(data.spark, work, data.lexicon())
    job.seed(data.read("chat_history"), data.read("messages"))
    return job


def _create_chat_archive_job(data, work):
    job = archives.ChatArchive(data.spark, work)
    job.load_history(data.read("chat_history"))
    return job


def _make_job_factory(job_class):
    return lambda data, work: job_class(data.spark, work)


# Job factories keyed by query name, for queries whose SQL defines the expected result.
JOBS = {
    "live_rankings": _create_live_rankings_job,
    "word_rank_total": lambda data, work: totals.AllTimeRankings(
        data.spark, work, LeaderboardSet([WORDS], data.lexicon())
    ),
    "gift_top_users": lambda data, work: totals.AllTimeRankings(
        data.spark,
        work,
        LeaderboardSet([SENDERS_BY_GIFT], dictionary=data.gift_dictionary()),
    ),
    "room_rank_window": lambda data, work: windows.SlidingRanking(
        data.spark, work, LeaderboardSet([ROOMS])
    ),
    "trending_words": lambda data, work: windows.TrendingWords(
        data.spark, work, data.lexicon()
    ),
    "running_counts_upsert": _make_job_factory(totals.NicknameCounts),
    "rankings_from_history": _create_seeded_job,
    "gift_dictionary_swap": lambda data, work: totals.VersionedGiftTotals(
        data.spark, work, lambda: data.read("kv_store"), DICTIONARY_SWITCH
    ),
    "room_minute_activity": _make_job_factory(activity.RoomActivity),
    "viewer_sessions": _make_job_factory(activity.ViewerSessions),
    "chat_after_gift": _make_job_factory(activity.GiftReactions),
    "topic_archive": _make_job_factory(archives.TopicArchive),
    "payload_rejects": _make_job_factory(archives.PayloadQuarantine),
    "message_dedup_stream": _make_job_factory(archives.MessageDeduplicator),
    "chat_archive_merge": _create_chat_archive_job,
    "interval_row_counts": _make_job_factory(consumers.IntervalCounts),
    "keys_first_seen": _make_job_factory(consumers.KeyRegistry),
    "stream_progress_monitor": lambda data, work: consumers.ProgressMonitor(
        data.spark, work, OffsetStore(data.spark, f"{work}/offsets", "monitor")
    ),
    "station_speed_stream": _make_job_factory(StationSpeeds),
    "station_topic_tracker": lambda data, work: VehicleTracker(
        data.spark, work, OffsetStore(data.spark, f"{work}/offsets", "tracker")
    ),
}
RESULT_TRANSFORMS = {
    "word_rank_total": lambda df: df.select("rank", "item", "cnt"),
    "gift_top_users": lambda df: df.select("grp", "rank", "item", "cnt"),
    "topic_archive": archives.archive_summary,
}


@pytest.mark.parametrize("name", JOBS)
def test_multi_batch_result_matches_sql_after_crash_and_replay(
    data, awkward_dir, awkward_tables, tmp_path, name
):
    table = "station_readings" if name.startswith("station") else "messages"
    rows = awkward_tables[table]
    schema = TABLE_SCHEMAS[table]
    work = tmp_path / "work"

    def run_job(*batches):
        for batch in batches:
            log_dir = append_stream_file(tmp_path / "log", batch, schema)
        log = FileLog(log_dir, files_per_batch=1)
        read_stream = (
            log.stream
            if table == "messages"
            else partial(log.station_stream, topics=["t"])
        )
        return JOBS[name](data, str(work)).drain(read_stream(data.spark))

    run_job(rows[0::3], rows[1::3])
    delete_checkpoint_commit(work, 1)
    result_df = RESULT_TRANSFORMS.get(name, lambda df: df)(run_job(rows[2::3]))
    expected = run_sql(QUERIES[name].sql, awkward_dir)
    assert_same_rows(to_sorted_tuples(result_df.toArrow()), to_sorted_tuples(expected))


def test_offsets_are_committed_only_after_snapshots_are_written(spark, data, tmp_path):
    class FailingSnapshotStore(SnapshotStore):
        def upsert(self, df, batch_id=None):
            raise OSError("made-up outage")

    work = str(tmp_path / "work")
    log = FileLog(
        append_stream_file(
            tmp_path / "log", [make_message(4, chat()), make_message(7, gift(), "gift")]
        )
    )
    offset_store = OffsetStore(spark, f"{work}/offsets", "rankings")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        _create_live_rankings_job(
            data, work, FailingSnapshotStore(spark, f"{work}/snapshots")
        ).drain(log.stream(spark))
    assert offset_store.is_empty()

    _create_live_rankings_job(data, work).drain(log.stream(spark))
    offsets_df = offset_store.read().select("topic", "next_offset")
    assert collect_row_counts(offsets_df) == Counter([("chat", 5), ("gift", 8)])
    snapshots = SnapshotStore(spark, f"{work}/snapshots")
    assert snapshots.read().count() == 9
    assert snapshots.get("words") == '[{"_1":"hello","_2":1}]'
    assert json.loads(snapshots.get("giftByGift", "rocket")) == {
        "rid": "rocket",
        "gifts": [{"giftName": "amy", "number": 1}],
    }


def test_idle_leaderboard_retains_last_window_and_accepts_late_rows(
    spark, data, tmp_path
):
    rankings = live.LatestWindowRankings(spark, str(tmp_path))
    leaderboards = LeaderboardSet(CHAT_LEADERBOARDS, data.lexicon())
    batches = [
        [
            make_message(0, chat("early"), seconds=0),
            make_message(1, chat("later"), seconds=10),
        ],
        [make_message(2, "not json", key="9", seconds=500)],
        [
            make_message(3, chat("tardy"), seconds=14),
            make_message(4, chat("stale"), seconds=9),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        rankings.advance(
            live.count_by_pane(
                leaderboards.log_entries(create_df(spark, rows, MESSAGES_SCHEMA))
            ),
            batch_id,
        )
    assert collect_row_counts(rankings.leaders().drop("grp")) == Counter(
        [
            ("wordsWindow", "later", 1),
            ("wordsWindow", "tardy", 1),
            ("liveUserWindow", "amy", 2),
            ("roomWindow", "9", 1),
        ]
    )


def test_arrival_timestamps_use_processing_time_and_are_stable_on_replay(
    spark, data, tmp_path
):
    timestamps, work = [], tmp_path / "work"

    class ArrivalRankingsSpy(live.ArrivalRankings):
        def handle(self, batch_df, batch_id):
            timestamps.extend(
                row[0]
                for row in collect_row_counts(
                    batch_df.filter("topic = 'chat'").select("ts")
                )
            )

    log = FileLog(
        append_stream_file(tmp_path / "log", [make_message(0, chat(), seconds=-1e8)])
    )
    job = ArrivalRankingsSpy(
        spark, str(work), data.lexicon(), SnapshotStore(spark, str(work / "snapshots"))
    )
    start_time = time.time()
    job.drain(log.stream(spark))
    assert start_time <= timestamps[0].timestamp() <= time.time()
    delete_checkpoint_commit(work, 0)
    job.drain(log.stream(spark))
    assert timestamps == [timestamps[0]] * 2


def test_arrival_rankings_advance_with_processing_time_without_new_data(
    spark, data, tmp_path
):
    def run_job_at(clock_seconds, *texts):
        class FixedClockRankings(live.ArrivalRankings):
            def transform(self, records_df):
                return (
                    super()
                    .transform(records_df)
                    .withColumn("ts", F.lit(at(clock_seconds)))
                )

        for text in texts:
            append_stream_file(
                tmp_path / "log",
                [make_message(clock_seconds, chat(text), seconds=-1e6 * clock_seconds)],
            )
        snapshots = SnapshotStore(spark, str(tmp_path / "snapshots"))
        job = FixedClockRankings(
            spark, str(tmp_path / "work"), data.lexicon(), snapshots
        )
        result_df = job.drain(FileLog(str(tmp_path / "log")).stream(spark))
        return dict(
            result_df.filter("snapshot = 'wordsWindow'").select("item", "cnt").collect()
        )

    assert run_job_at(0, "old") == {"old": 1}
    assert run_job_at(55, "old new") == {"old": 2, "new": 1}
    assert run_job_at(60) == {"old": 1, "new": 1}
    assert run_job_at(500) == {"old": 1, "new": 1}
    assert run_job_at(505, "new") == {"new": 1}


def test_single_batch_arrival_rankings_match_all_time_rankings(spark, awkward_dir):
    all_time_sql = f"""
        SELECT snapshot || 'Window' AS snapshot, rank, item, cnt
        FROM ({QUERIES["live_rankings"].sql}) WHERE snapshot IN ('words', 'room', 'liveUser')"""
    result_df = QUERIES["arrival_time_rankings"].run(spark, awkward_dir)
    assert_matches_sql(result_df, all_time_sql, awkward_dir)


def test_running_job_picks_up_new_dictionary_version(spark, tmp_path):
    kv_entries = [("gift_names", '{"1":"old"}')]
    job = totals.VersionedGiftTotals(
        spark,
        str(tmp_path / "work"),
        lambda: create_df(spark, kv_entries, KEY_VALUE_SCHEMA),
        datetime(2025, 3, 15),
    )
    job.batch_interval = "100 milliseconds"
    log_dir = append_stream_file(tmp_path / "log", [make_message(0, gift(), "gift")])
    query = job.start(FileLog(log_dir).stream(spark))
    try:
        query.processAllAvailable()
        kv_entries.append(("gift_names_next", '{"1":"new"}'))
        messages_around_cutover = [
            make_message(offset, gift(), "gift", seconds=seconds)
            for offset, seconds in ((1, 600), (2, 599.999))
        ]
        append_stream_file(tmp_path / "log", messages_around_cutover)
        deadline = time.monotonic() + 60
        while job.partials.last_batch() < 1 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(job.result()) == Counter(
        [("old", 2, 0, 2), ("new", 0, 1, 1)]
    )


def test_resumed_consumer_retains_starting_offsets_and_advances_commits(
    data, awkward_dir, tmp_path
):
    offset_store = OffsetStore(data.spark, str(tmp_path / "offsets"), "rankings")

    def run_job(work):
        offset_store.copy_from(get_latest_commits(data.read("offset_commits")))
        job = consumers.ResumedConsumer(data.spark, str(tmp_path / work), offset_store)
        return job.drain(
            job.subscribe(FileLog(data.path("messages")), ["chat", "gift"])
        )

    run_job("first")
    assert_matches_sql(
        run_job("first"), QUERIES["resume_from_commits"].sql, awkward_dir
    )
    assert set(collect_row_counts(run_job("second").select("reason", "records"))) == {
        ("stored", 0)
    }


def test_monitor_logs_offset_ranges_and_prints_five_records(
    spark, tmp_path, caplog, capsys
):
    log = FileLog(
        append_stream_file(
            tmp_path / "log", [make_message(n * 2, "sample") for n in range(1, 9)]
        )
    )
    offset_store = OffsetStore(spark, str(tmp_path / "offsets"), "monitor")
    with caplog.at_level(logging.INFO, "roomtide"):
        consumers.ProgressMonitor(spark, str(tmp_path / "work"), offset_store).drain(
            log.stream(spark)
        )
    assert "batch 0: chat/0 offsets 2 until 17, 8 records" in caplog.messages
    assert capsys.readouterr().out.count("sample") == 5


def test_redelivered_record_does_not_rewind_committed_offset(spark, tmp_path):
    for offsets_in_file in ([1, 2, 3], [1]):
        log_dir = append_stream_file(
            tmp_path / "log", [make_message(offset, "") for offset in offsets_in_file]
        )
    offset_store = OffsetStore(spark, str(tmp_path / "offsets"), "monitor")
    job = consumers.ProgressMonitor(spark, str(tmp_path / "work"), offset_store)
    job.drain(FileLog(log_dir, files_per_batch=1).stream(spark))
    assert [row.next_offset for row in offset_store.read().collect()] == [4]


def test_last_reading_state_persists_across_batches_until_reset(spark, tmp_path):
    readings = [
        (1, "bus", "0", "2025-03-10 03:00:00"),
        (2, "bus", "5000", "2025-03-10 05:59:59"),
        (3, "bus", "6000", "2025-03-10 06:00:00"),
        (4, "bus", "4000", "2025-03-10 04:30:00"),
    ]
    for reading in readings:
        readings_dir = append_stream_file(
            tmp_path / "readings", [reading], STATION_READINGS_SCHEMA
        )
    job = StationSpeeds(spark, str(tmp_path / "work"), reset_at=clock_time(6))
    speeds_df = job.drain(
        stream_parquet(spark, readings_dir, STATION_READINGS_SCHEMA, 1)
    )
    assert collect_row_counts(
        speeds_df.select("reading_id", "delta_m", "gap_hours", "speed_kmh")
    ) == Counter(
        [
            (1, None, None, None),
            (2, 5000, 2, 2.5),
            (3, None, None, None),
            (4, -1000, -1, None),
        ]
    )


def test_topic_archive_can_be_replayed_as_log(spark, data, tmp_path):
    archive = FileLog(str(tmp_path / "archive"))
    writer = archives.TopicArchive(spark, str(tmp_path / "write"), archive.path)
    writer.drain(data.stream("messages"))
    job = consumers.ContinuousSql(
        spark, str(tmp_path / "read"), parameters={"topic": "gift"}
    )
    expected_gifts = collect_row_counts(data.read("messages").filter("topic = 'gift'"))
    assert collect_row_counts(job.drain(archive.stream(spark))) == expected_gifts
    assert collect_row_counts(archive.read(spark, ["gift"])) == expected_gifts


def test_sql_parameters_are_bound_not_interpolated(spark, tmp_path):
    topic = "x' OR '1'='1"
    log = FileLog(
        append_stream_file(
            tmp_path / "log", [make_message(0, "a"), make_message(1, "b", topic)]
        )
    )
    job = consumers.ContinuousSql(
        spark, str(tmp_path / "work"), parameters={"topic": topic}
    )
    assert [row.msg_value for row in job.drain(log.stream(spark)).collect()] == ["b"]


def test_expired_panes_are_merged_per_leaderboard(spark):
    entries_df = spark.sql(
        """SELECT board, '' AS grp, 'x' AS item, timestamp_seconds(at) AS ts, 1L AS msg_offset
        FROM VALUES ('a', 0), ('a', 44), ('a', 45), ('a', 104), ('b', 0) AS entries(board, at)"""
    )
    counts_df = live.count_by_pane(entries_df.coalesce(1)).select(
        "board", "pane", "cnt"
    )
    assert collect_row_counts(counts_df) == Counter(
        [("a", None, 2), ("a", 9, 1), ("a", 20, 1), ("b", 0, 1)]
    )
