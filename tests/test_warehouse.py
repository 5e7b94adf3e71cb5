"""Tests for warehouse job output and idempotency, using synthetic names."""

from collections import Counter
from datetime import date

import pytest
from roomtide.schemas import (
    CHATS_SCHEMA,
    MEMBERS_SCHEMA,
    SCHOOLS_SCHEMA,
    USER_LINES_SCHEMA,
)
from roomtide.sources.tables import DataFolder
from roomtide.warehouse import erasure, members
from roomtide.workspace import create_scratch_database
from tests.comparison import collect_row_counts
from tests.made_up import at, create_df


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def catalog(spark):
    return create_scratch_database(spark)


def _create_user_lines_df(spark, *numbered_lines):
    return create_df(
        spark,
        [(line_number, "users.txt", text) for line_number, text in numbered_lines],
        USER_LINES_SCHEMA,
    )


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_files_split_into_typed_rows_and_raw_invalid_lines(spark, tmp_path):
    invalid_lines = [
        "userId,username,date",
        "",
        " 7,a,b",
        "7.0,a,b",
        "7,a",
        "2147483648,a,b",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.txt").write_text("\n".join([*invalid_lines, '+7,"a,b",c']))
    (tmp_path / "in/two.txt").write_bytes(b"007,,\r\n007,,\r\n")
    users_df = members.load_user_files(
        spark, *(str(tmp_path / name) for name in ("in", "out", "bad"))
    )
    assert collect_row_counts(users_df) == Counter(
        [(7, '"a', 'b"'), (7, "", ""), (7, "", "")]
    )
    assert collect_row_counts(spark.read.text(str(tmp_path / "bad"))) == Counter(
        (line,) for line in invalid_lines
    )


def test_user_load_is_retryable_and_does_not_overwrite_other_loads(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "one.txt").write_text("7,amy,x\nbad\n")
    (tmp_path / "two.txt").write_text("worse\n")

    def load_and_count(*names):
        return members.load_user_files(
            spark, *(str(tmp_path / name) for name in names)
        ).count()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(members, "good_lines", None)
        load_and_count("one.txt", "out", "bad")
    assert (
        load_and_count("one.txt", "out", "bad")
        == spark.read.text(str(tmp_path / "bad")).count()
        == 1
    )
    for output_dirs in (("out", "new"), ("new", "bad")):
        with pytest.raises(FileExistsError):
            load_and_count("two.txt", *output_dirs)
    assert not (tmp_path / "new").exists()


def test_erasure_purges_files_skips_unaffected_partitions_and_recovers_from_failure(
    spark, catalog, monkeypatch
):
    table, seconds_per_day = f"{catalog}.chats", 86400
    retained_rows = [(2, None, "a", at(0), 1)] * 2 + [
        (2, None, "b", at(2 * seconds_per_day), 1)
    ]
    rows_to_erase = [
        (1, None, "c", sent_at, 1)
        for sent_at in (at(0), at(seconds_per_day), at(seconds_per_day), None)
    ]
    archive = erasure.DayArchive(spark, table)
    users_df = create_df(spark, [(1,), (1,), (None,)], "uid bigint")
    archive.create(
        create_df(spark, retained_rows + rows_to_erase, CHATS_SCHEMA),
        erasure.chat_day(),
    )
    original_files = spark.table(table).inputFiles()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(erasure, "empty_partition", None)
        archive.erase(users_df)
    # Simulate a failure between truncating a daily partition and rewriting it.
    spark.sql(f"TRUNCATE TABLE {table} PARTITION (archive_day = '2025-03-14')")
    assert {str(row[0]): row[1:] for row in archive.erase(users_df).collect()} == {
        "2025-03-14": (1, 2, 1),
        "2025-03-15": (2, 0, 0),
        "2025-03-16": (0, 1, 1),
        "None": (1, 0, 0),
    }
    all_files_df = spark.read.parquet(
        original_files[0].partition("/chats/")[0], recursiveFileLookup=True
    )
    assert collect_row_counts(all_files_df) == Counter(retained_rows)
    assert {f for f in original_files if "2025-03-16" in f} == set(
        original_files
    ) & set(all_files_df.inputFiles())
    assert archive.erase(users_df).filter("rows_erased > 0").isEmpty()


def test_member_table_reload_is_idempotent(spark, catalog):
    members_df = create_df(spark, [(1, "amy"), (None, None)], MEMBERS_SCHEMA)
    for _ in range(2):
        stored_df = members.reload_member_table(
            f"{catalog}.m", members_df, _create_user_lines_df(spark, (1, "1,,x"))
        )
    assert collect_row_counts(stored_df) == Counter([(1, "amy"), (None, None), (1, "")])
    assert all(file.endswith(".orc") for file in stored_df.inputFiles())


def test_stale_or_replayed_export_does_not_overwrite_newer_name(spark, tmp_path):
    name_table = members.CurrentNameTable(spark, str(tmp_path))
    name_table.add_members(
        create_df(spark, [(1, "amy"), (2, "bo"), (2, "Bo"), (2, None)], MEMBERS_SCHEMA)
    )
    newer_df = _create_user_lines_df(
        spark, (5, "1,,2025-02-16"), (6, "3,cy,2025-02-16"), (7, "2,x,2025-02-30")
    )
    older_df = _create_user_lines_df(
        spark, (9, "1,old,2025-02-15"), (4, "3,di,2025-02-16")
    )
    for export_df in (newer_df, older_df, newer_df, older_df):
        name_table.merge_export(export_df)
        assert collect_row_counts(name_table.read()) == Counter(
            [
                (1, "", date(2025, 2, 16), "updated"),
                (2, "Bo", None, "kept"),
                (3, "cy", date(2025, 2, 16), "inserted"),
            ]
        )
