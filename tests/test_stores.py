"""Tests for store behavior under replays, crashes and task failures."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from roomtide.filesystem import FileSystemPath
from roomtide.operators.ranking import sum_counts
from roomtide.stores.batch_table import BatchTable
from roomtide.stores.distinct_table import DeduplicatedTable
from roomtide.stores.key_value import KeyValueServer
from roomtide.stores.offsets import OffsetStore
from roomtide.stores.snapshots import DOCUMENTS_SCHEMA, SnapshotStore
from roomtide.workspace import (
    default_settings,
    materialize,
    releasing_materialized,
    get_shared_root,
)
from tests.comparison import collect_row_counts
from tests.made_up import append_stream_file, at, create_df

COUNTS_SCHEMA = "item string, cnt bigint"
RECORDS_SCHEMA = "name string, ts timestamp"


def _create_counts_table(spark, path, **options):
    return BatchTable(
        spark, str(path), COUNTS_SCHEMA, lambda df: sum_counts(df, "item"), **options
    )


def _create_distinct_table(spark, path):
    return DeduplicatedTable(spark, str(path), RECORDS_SCHEMA, "ts", "day")


def test_batch_writes_are_idempotent(spark, tmp_path):
    df = create_df(spark, [("a", 1), (None, 2)], COUNTS_SCHEMA)
    write_results = [
        _create_counts_table(spark, tmp_path).add(batch_id, df)
        for batch_id in (0, 0, 1, 1, 0)
    ]
    assert write_results == [True, False, True, False, False]
    assert collect_row_counts(_create_counts_table(spark, tmp_path).read()) == Counter(
        [("a", 2), (None, 4)]
    )


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = _create_counts_table(spark, tmp_path)
    failing_df = spark.range(4).selectExpr(
        "'a' AS item", "if(id < 3, 1L, raise_error('x')) AS cnt"
    )
    with pytest.raises(PySparkException):
        table.add(0, failing_df)
    append_stream_file(tmp_path / "batches-0-0-unfinished", [("a", 100)], COUNTS_SCHEMA)
    assert table.read().isEmpty()
    assert table.add(0, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    assert collect_row_counts(table.read()) == Counter([("a", 1)])


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(40).selectExpr("string(id) AS item", "1L AS cnt")
    table = _create_counts_table(spark, tmp_path)
    table.add(0, df.mapInArrow(fail_first_attempt, COUNTS_SCHEMA))
    assert collect_row_counts(table.read()) == collect_row_counts(df)


def test_compaction_preserves_totals_and_deletes_only_own_folders(spark, tmp_path):
    single_row_df = create_df(spark, [("a", 1)], COUNTS_SCHEMA)
    _create_counts_table(spark, tmp_path).add(0, single_row_df)
    table = _create_counts_table(spark, tmp_path, grace_seconds=0)
    for batch_id in range(1, 18):
        table.add(batch_id, single_row_df)
    assert collect_row_counts(table.read()) == Counter([("a", 18)])
    assert len(table.read().inputFiles()) == 4
    batch_ranges = {
        tuple(map(int, folder.name.split("-")[1:3])) for folder in tmp_path.iterdir()
    }
    assert {batch_range for batch_range in batch_ranges if batch_range[1] < 8} == {
        (0, 0),
        (0, 7),
    }
    assert [folder.split("-")[-3:-1] for folder in table.unused_folders()] == [
        ["0", "0"]
    ]


def test_read_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = _create_counts_table(spark, tmp_path)
    table.replace(0, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    snapshot_df = table.read()
    table.replace(1, create_df(spark, [("b", 2)], COUNTS_SCHEMA))
    assert (collect_row_counts(snapshot_df), collect_row_counts(table.read())) == (
        Counter([("a", 1)]),
        Counter([("b", 2)]),
    )


def test_upsert_replaces_only_matching_documents(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert store.get("words") is None
    store.upsert(
        create_df(
            spark, [("words", "", "[1]"), ("giftByRoom", "7", "{}")], DOCUMENTS_SCHEMA
        )
    )
    store.upsert(create_df(spark, [("words", "", "[2]")], DOCUMENTS_SCHEMA))
    store.upsert(create_df(spark, [], DOCUMENTS_SCHEMA))
    assert (store.get("words"), store.get("giftByRoom", "7")) == ("[2]", "{}")


def test_documents_round_trip_through_key_value_server(spark, tmp_path):
    class FakeKeyValueClient:
        """Fake key-value client that stores one file per key."""

        def get(self, key):
            return (tmp_path / key).read_text() if (tmp_path / key).exists() else None

        def mset(self, values):
            for key, value in values.items():
                (tmp_path / key).write_text(value)

        def close(self):
            pass

    server = KeyValueServer(FakeKeyValueClient, prefix="site_")
    store = SnapshotStore(spark, str(tmp_path / "store"), server)
    store.upsert(
        create_df(
            spark, [("words", "", "[1]"), ("giftByRoom", "7", "{}")], DOCUMENTS_SCHEMA
        )
    )
    assert store.get("words") == (tmp_path / "site_words").read_text() == "[1]"
    entries_df = server.read_entries(spark, "giftByRoom:7", "missing")
    assert collect_row_counts(entries_df) == Counter([("giftByRoom:7", "{}")])


def test_offset_store_keeps_latest_commit_and_isolates_consumer_groups(spark, tmp_path):
    schema = "topic string, partition_id bigint, until_offset bigint"
    store, other_group_store = (
        OffsetStore(spark, str(tmp_path), group_id) for group_id in ("a/b", "a")
    )
    store.commit(create_df(spark, [("chat", 0, 9), ("chat", 1, 4)], schema))
    store.commit(create_df(spark, [("chat", 0, 2)], schema))
    offsets_df = store.read().select("group_id", "partition_id", "next_offset")
    assert collect_row_counts(offsets_df) == Counter([("a/b", 0, 2), ("a/b", 1, 4)])
    assert other_group_store.is_empty()


@pytest.mark.parametrize("days", [2, 102])
def test_insert_deduplicates_records(spark, tmp_path, days):
    first_batch = [
        ("a", None),
        (None, None),
        *((None, at(day * 86400)) for day in range(days)),
    ]
    second_batch = [*first_batch, ("", None), ("", at(0)), ("", at(0))]
    table = _create_distinct_table(spark, tmp_path / "table")
    for rows in (first_batch, second_batch, []):
        table.insert(create_df(spark, rows, RECORDS_SCHEMA))
    assert collect_row_counts(table.read().drop("day")) == Counter(set(second_batch))


def test_insert_does_not_list_unrelated_partitions(spark, tmp_path):
    table = _create_distinct_table(spark, tmp_path / "table")
    table.insert(create_df(spark, [("a", at(0))], RECORDS_SCHEMA))
    # Add a conflicting partition directory so that partition discovery on the whole table fails.
    append_stream_file(tmp_path / "table/other=1", [("b", at(0))], RECORDS_SCHEMA)
    table.insert(create_df(spark, [("a", at(0)), ("b", at(0))], RECORDS_SCHEMA))
    stored_df = spark.read.parquet(str(tmp_path / "table/day=2025-03-14"))
    assert collect_row_counts(stored_df) == Counter([("a", at(0)), ("b", at(0))])


def test_insert_does_not_commit_files_left_by_crashed_insert(spark, tmp_path):
    stale_task_dir = tmp_path / "_temporary/0/task_202503140000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    append_stream_file(
        stale_task_dir / "day=2025-03-14", [("a", at(0))], RECORDS_SCHEMA
    )
    table = _create_distinct_table(spark, tmp_path)
    table.insert(create_df(spark, [("a", at(0))], RECORDS_SCHEMA))
    assert table.read().count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_releasing_materialized_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with releasing_materialized(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3 and not any(
        FileSystemPath(spark, file).exists() for file in files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("4", "5")
    assert spark.conf.get(unset_key, None) is None
