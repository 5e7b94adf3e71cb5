"""CLI tests that run commands in the shared test SparkSession."""

import json
import re
import shlex

import pytest

from roomtide.cli import main, streams
from roomtide.workspace import create_scratch_database
from tests.made_up import append_stream_file, make_message

LOG_ARGS = "{data}/messages.parquet chat,gift"
LEXICON_ARGS = "--lexicon {data}/lexicon.parquet"
KV_STORE_ARGS = "--kv-store {data}/kv_store.parquet"
HISTORY_ARGS = "--history {data}/chat_history.parquet"


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    def run_command(line):
        main(
            shlex.split(
                line.replace("{data}", awkward_dir).replace("{work}", str(tmp_path))
            )
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "",
        f"live-rankings {LOG_ARGS} group {LEXICON_ARGS} {KV_STORE_ARGS}",
        f"live-rankings {LOG_ARGS} group {{work}}",
        f"all-time {LOG_ARGS} {{work}} words",
        "tail folder ,",
        f"""replay {LOG_ARGS} group {{work}} '{{"chat": 5}}'""",
        "query no_such_query {data}",
        "snapshot {work} giftByRoom",
        "track-vehicles {data}/station_readings.parquet station group",
    ],
)
def test_missing_or_invalid_arguments_exit_with_usage_error(run, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2 and "usage: roomtide" in capsys.readouterr().err


def test_live_ranking_snapshots_can_be_printed_and_exported(run, tmp_path):
    run(
        f"live-rankings {LOG_ARGS} rankings {{work}} {LEXICON_ARGS} {KV_STORE_ARGS} --once"
    )
    assert run("snapshot {work}/snapshots giftByRoom --of 1").startswith(
        '{"rid":"1","gifts":[{'
    )
    with pytest.raises(SystemExit, match="No such snapshot"):
        run("snapshot {work}/snapshots nothing")
    for _ in range(2):
        assert "giftByRoom" in run(
            "export-snapshots {work}/snapshots {work}/out --name giftByRoom"
        )
    lines = [
        line
        for f in tmp_path.glob("out/*/*.txt")
        for line in f.read_text().splitlines()
    ]
    assert len({json.loads(line)["rid"] for line in lines}) == len(lines) > 20


def test_tail_prints_all_records_without_truncation(run, tmp_path):
    append_stream_file(
        tmp_path / "log", [make_message(n, f"{n}" * 200) for n in range(21)]
    )
    append_stream_file(
        tmp_path / "log", [make_message(21, "in a file that the option leaves out")]
    )
    output_lines = run(
        "tail {work}/log chat --once --source-option pathGlobFilter=0.*"
    ).splitlines()
    assert {json.loads(line)["msg_value"] for line in output_lines} == {
        f"{n}" * 200 for n in range(21)
    }
    assert len(run("tail {work}/log chat --once --head 3").splitlines()) == 3


def test_monitor_resumes_and_requires_persistent_directory(run, caplog, monkeypatch):
    for _ in range(2):
        run(f"monitor {LOG_ARGS} twice --once")
    assert len(re.findall(r"batch \d+: \d+ records", caplog.text)) == 1
    monkeypatch.setattr(streams, "SHARED_FOLDER_SETTING", "a.setting.that.is.not.set")
    with pytest.raises(SystemExit):
        run(f"monitor {LOG_ARGS} twice --once")


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        (f"arrival-rankings {LOG_ARGS} {{work}} {LEXICON_ARGS}", "Window"),
        (f"all-time {LOG_ARGS} {{work}} giftall {KV_STORE_ARGS}", "rocket"),
        (f"sliding {LOG_ARGS} {{work}} room", "window_end"),
        (f"seeded-rankings {LOG_ARGS} {{work}} {LEXICON_ARGS} {HISTORY_ARGS}", "gogo"),
        (f"gift-editions {LOG_ARGS} {{work}} 2025-03-15T00:00 {KV_STORE_ARGS}", "five"),
        (f"name-gifts {LOG_ARGS} {{work}} {KV_STORE_ARGS}", "rocket"),
        (f"archive-chats {LOG_ARGS} {{work}} {HISTORY_ARGS}", "sent_day"),
        (f"quarantine {LOG_ARGS} {{work}} --output {{work}}/rejects", "not_object"),
        (f"frequent-words {LOG_ARGS} {{work}} {LEXICON_ARGS}", "total_words"),
        (f"tail {LOG_ARGS}", "offset_text"),
        (f"monitor {LOG_ARGS} watchers", "until_offset"),
        (
            f"""replay {LOG_ARGS} group {{work}} '{{"chat": {{"0": 5}}}}'""",
            "msg_offset",
        ),
        (
            f"resume {LOG_ARGS} rankings {{work}} --commits {{data}}/offset_commits.parquet",
            " stored|",
        ),
        (
            f"stream-sql {LOG_ARGS} {{work}} 'SELECT :a AS a FROM message_log' --parameter a=b=c",
            "b=c",
        ),
        (
            "station-speeds {data}/station_readings.parquet {work} --reset-at 04:00",
            "speed_kmh",
        ),
        (
            "track-vehicles {data}/station_readings.parquet station group {work}",
            "rejected",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_streaming_commands(run, line, shown):
    assert shown in run(f"{line} --once")


def test_warehouse_commands(spark, run):
    database = create_scratch_database(spark)
    assert "amy" in run(f"refill-members {{data}} {database}.members")
    assert "updated" in run("merge-users {data} {work}/names")
    assert "website" in run(
        f"export-user-schools {{data}} {database}.a {{work}}/out {database}.b"
    )
    assert "degree" in run(
        f"bucket-schools {{data}}/schools.parquet {database}.bucketed"
    )


def test_member_jobs_ingest_text_exports(spark, run, tmp_path, caplog):
    database = create_scratch_database(spark)
    exports_dir = tmp_path / "exports"
    sync_command = f"sync-users {exports_dir} {{data}}/members.parquet {database}.u {database}.r {{work}}/bad"
    exports_dir.mkdir()
    (exports_dir / "users 1+.txt").write_text(
        "-1,old,2025-02-15\n-1,new,2025-02-15\nbad\n"
    )
    run(sync_command)
    (exports_dir / "users 2.txt").write_text("-1,new,2025-02-15\n-2,Zed,2025-02-15\n")
    run(sync_command)
    assert [
        row[:-1] for row in spark.table(f"{database}.r").drop("run").sort(1).collect()
    ] == [
        ("users 1+.txt", 3, 1, 1, 1, 0, 0, 0),
        ("users 2.txt", 2, 0, 0, 1, 0, 0, 1),
    ]
    run(f"refill-members {{data}} {database}.members --exports {exports_dir}")
    assert spark.table(f"{database}.members").filter("member_id < 0").count() == 4
    assert "forgets its tables" in caplog.text


def test_erasure_commands(spark, run, tmp_path):
    tables = "{0}.chats {0}.gifts".format(create_scratch_database(spark))
    run(f"store-archives {{data}} {tables}")
    append_stream_file(tmp_path / "users", [(1,)], "uid bigint")
    assert "rows_erased" in run(f"erase-users {tables} {{work}}/users")
    assert all(
        spark.table(table).filter("uid = 1").isEmpty() for table in tables.split()
    )


def test_backfill_and_rebuild_commands(run, tmp_path):
    run("backfill {data} {work}/daily --day 2025-03-13 --day 2025-03-12")
    partitions = sorted(path.name for path in (tmp_path / "daily").glob("rank_day=*"))
    assert partitions == ["rank_day=2025-03-12", "rank_day=2025-03-13"]
    run("rebuild-snapshots {data} {work}/snapshots")
    assert run("snapshot {work}/snapshots words").startswith('[{"_1":"gogo","_2":')


def test_file_commands(spark, run, tmp_path):
    (tmp_path / "users.txt").write_text("7,amy,2025-02-15\n")
    assert "amy" in run("load-users {work}/users.txt {work}/users {work}/bad")
    run("publish {data}/chat_history.parquet {work}/topics chat")
    assert (
        spark.read.parquet(str(tmp_path / "topics")).filter("topic = 'chat'").count()
        > 900
    )


def test_lists_queries_and_writes_query_output(spark, run, tmp_path):
    assert "offset_gaps: The ranges of offsets" in run("queries")
    assert run("query gift_dictionary_rows {data} --output {work}/names") == ""
    assert spark.read.parquet(str(tmp_path / "names")).count() == 6
