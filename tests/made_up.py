"""Test data generators and helpers. All chats, names and malformed payloads are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roomtide.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 14, 23, 50, tzinfo=timezone.utc)
LEXICON = "主播,主播加油,加油,油菜花,火箭,超级火箭,好厉害,好,abc,厉害 ,".split(",")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PHRASES = [*LEXICON, "GoGo", "gg", "666", "加油菜花", "绝绝子", *'é😂"\\\n ，']
_NICKNAMES = ["amy", "Amy", "amy ", "a,b", "", None, "阿花", "😂", "￥"]
_NICKNAMES += [f"u{i}" for i in range(25)]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "not json",
    '{"uid":1',
    '{"uid":1,"x":2}',
    '{"uid":"x"}',
]
_EDGE_CASE_PAYLOADS = [
    "{}",
    ' {"rid":"3","uid":2.9} tail',
    '{"uid":"x","uid":4}',
    '{"uid":null,"rid":-1}',
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        milliseconds=1
    )


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_data_dir(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet and return the directory. Tables not in ``tables`` are empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def append_stream_file(
    directory: Path, rows: list[tuple], schema: str = TABLE_SCHEMAS["messages"]
) -> str:
    """Add a Parquet file to a streaming source directory, with a later mtime than existing files."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.iterdir()))
    temp_file = directory / f".{file_index}.parquet"
    pq.write_table(create_arrow_table(rows, schema), temp_file)
    os.utime(temp_file, (START.timestamp() + file_index,) * 2)
    temp_file.rename(directory / f"{file_index}.parquet")
    return str(directory)


def delete_checkpoint_commit(work_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash after writing output but before Spark commits."""
    for file in (work_dir / "stream/commits").iterdir():
        if file.name.strip(".").split(".")[0] == str(batch_id):
            file.unlink()


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt Parquet row data, preserving the footers so scans can still skip the files."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, data in original_contents.items():
        footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(
            data[:4] + b"\xff" * (footer_offset - 4) + data[footer_offset:]
        )
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)


def to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def chat(text="hello", snick="amy", uid=1, rid=1, sent=START) -> str:
    return to_compact_json(
        {
            "uid": uid,
            "snick": snick,
            "content": text,
            "date": to_epoch_millis(sent),
            "rid": rid,
        }
    )


def gift(gid=1, nick="amy", uid=1, rid=1, sent=START, kind=3) -> str:
    fields = {"uid": uid, "gid": gid, "nickName": nick, "giftName": "stale", "rid": rid}
    return to_compact_json(
        fields
        | {"bid": None, "sid": 9, "time": to_epoch_millis(sent), "giftType": kind}
    )


def make_message(
    offset, value, topic="chat", key="1", seconds=0.0, partition=0
) -> tuple:
    return (offset, topic, partition, at(seconds), key, value)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with shuffled rows, duplicates and skew (a third of the rows on one hot key)."""
    generator = _TestDataGenerator(seed)
    messages, chats_in_log = generator.messages()
    gift_names_json = '{"1":"x","1":"rocket","2":"rocket","3":"a,\\"b\\"","4":null,"05":"five","6":"Rocket"}'
    return {
        "messages": generator.with_copies(messages),
        "offset_commits": generator.commits(),
        "kv_store": [
            ("gift_names", gift_names_json),
            ("gift_names_next", '{"1":"火箭","5":"five"}'),
        ],
        "lexicon": [(word, kind) for word in LEXICON for kind in ("main", "custom")],
        "chat_history": generator.with_copies(generator.chats() + chats_in_log[:20]),
        "gift_history": generator.with_copies(generator.gifts()),
        "schools": generator.schools(),
        "members": generator.with_copies(generator.members()),
        "user_lines": generator.user_lines(),
        "station_readings": generator.with_copies(generator.readings()),
        "received_messages": [
            (*row, at(i // 3 * 2.5)) for i, row in enumerate(messages)
        ],
    }


class _TestDataGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[3]] * 40
        self.shuffle(rows)
        return rows

    def user_and_room(self):
        if self.random() < 0.4:
            return 1, self.choice([1, 1, 1, self.randrange(30)])
        uid = self.randrange(60)
        return uid, self.choice([0, 1, *range(uid // 10 * 5, uid // 10 * 5 + 4)])

    def text(self):
        words = "".join(self.choices(_PHRASES, k=self.randrange(7)))
        return self.choice(
            [None, "GoGo", "GoGo", f"w{self.randrange(30):02}", words, words, words]
        )

    def past(self):
        """Return a nullable past timestamp, clustered in short windows on a few days with frequent ties."""
        seconds = (
            self.choice([0, 0, 0, -1, -3, -9, -16]) * 86400
            + self.randrange(30) * 5
            - 90000
        )
        return (
            at(seconds + self.choice([0, 0, 0.001, 600, 4100]))
            if self.random() < 0.97
            else None
        )

    def messages(self):
        rows, chats, offsets = [], [], {}
        topics = ["chat", "gift", "bulk", "Chat", "", "007"]
        for i in range(700):
            topic = self.choices(topics, [60, 30, 4, 1, 1, 1])[0]
            partition = self.choice([0, 0, 1, 3])
            offset = (
                offsets.get((topic, partition), -1)
                + self.choices([1, 2, 70], [40, 2, 1])[0]
            )
            offsets[topic, partition] = offset
            seconds = i // 4 * 5 + i // 350 * 400 + self.choice([0, 0, 0.0005, 4.999])
            seconds -= self.choices([0, 60, 300, 900], [30, 1, 1, 1])[0]
            (uid, rid), nick, text = (
                self.user_and_room(),
                self.choice(_NICKNAMES),
                self.text(),
            )
            sent_at = at(int(seconds) - self.randrange(-1, 9))
            value = chat(text, nick, uid, rid, sent_at)
            if self.random() < 0.12:
                value = self.choice(_MALFORMED_PAYLOADS + _EDGE_CASE_PAYLOADS)
            elif topic == "gift":
                gid = self.choice([1, 1, *range(8)])
                value = gift(gid, nick, uid, rid, sent_at, self.randrange(4))
            elif topic == "bulk":
                value = f"[{value},{self.choice([value, value, '{}', 'null', '5', _MALFORMED_PAYLOADS[-1]])}]"
            elif topic == "chat":
                chats.append((uid, nick, text, sent_at, rid))
            key = self.choices([str(rid), None, "", f"0{rid}"], [12, 2, 1, 1])[0]
            rows.append(make_message(offset, value, topic, key, seconds, partition))
        return rows, chats

    def commits(self):
        return [
            (
                commit_id,
                self.choice(["rankings", "monitor"]),
                self.choice(["chat", "gift", "gone"]),
                self.choice([0, 1, 2]),
                self.choice([-3, 0, 1, 30, 63, 64, 65, 130, 9000]),
                at(self.randrange(3)),
            )
            for commit_id in range(60)
        ]

    def chats(self):
        user_room_pairs = [self.user_and_room() for _ in range(900)]
        return [
            (uid, self.choice(_NICKNAMES[:8]), self.text(), self.past(), rid)
            for uid, rid in user_room_pairs
        ]

    def gifts(self):
        rows = []
        for _ in range(500):
            (uid, rid), sent_at = self.user_and_room(), self.past()
            gid = self.choice([1] * 8 + [*range(8)])
            label = self.choice([None, "", "old", "Old"])
            nick = self.choice(_NICKNAMES)
            rows.append(
                (
                    uid,
                    gid,
                    nick,
                    label,
                    rid,
                    None,
                    9,
                    sent_at and to_epoch_millis(sent_at),
                    3,
                )
            )
        return rows

    def schools(self):
        provinces = ["It's a/b=c"] * 4 + ["North", "007", " x%20:", "", None]
        return [
            (
                school_id,
                self.choice([None, -1, 0, 120, 4000]),
                self.choice(["First", "first", "", None, "😂" * 50, "n" * 51]),
                self.choice(provinces),
                self.choice(["degree", "", None]),
                self.choice(["public", None]),
                self.choice(["https://school.example/", None]),
            )
            for school_id in range(45)
        ]

    def members(self):
        return [
            (
                self.choice([1, None, self.randrange(60), self.randrange(60)]),
                self.choice(_NICKNAMES),
            )
            for _ in range(150)
        ]

    def user_lines(self):
        malformed_lines = [
            "userId,username,date",
            "",
            "7,amy",
            " 7,a,b",
            "7.0,a,b",
            "2147483648,a,b",
            "７,a,b",
        ]
        dates = [
            "2025-02-15",
            "2025-02-16",
            "2025-02-30",
            "2025-2-17",
            "",
            "2025-02-16,more",
        ]
        rows = []
        for i in range(300):
            user_id = self.choice(
                ["1", "+1", "001", "-2147483648", *self.sample(range(70), 4)]
            )
            valid_line = f"{user_id},{self.choice(['amy', '', ' Bo', '阿花'])},{self.choice(dates)}"
            rows.append(
                (
                    i,
                    f"users-{i % 3}.txt",
                    self.choice([valid_line] * 30 + malformed_lines),
                )
            )
        self.shuffle(rows)
        return rows

    def readings(self):
        edge_case_distances = [None, "", "NaN", "1e3", "5 m", ".5", "5.", "7\n"]
        edge_case_times = [
            None,
            "2025-02-30 01:00:00",
            "2025-03-10 24:00:00",
            "2025-03-10 11:32",
        ]
        rows = []
        for i in range(500):
            arrival_time = datetime(2025, 3, 10, 11, 32) + timedelta(
                minutes=(i // 10 - 5) * 30 - self.choice([0, 0, 0, 0, 90, 200]),
                seconds=self.choice([0, 0, -1]),
            )
            distance = self.choice([f"{i * 31.7:.1f}"] * 5 + ["-4", "0"])
            rows.append(
                (
                    i * 10**10,
                    self.choice(["hot"] * 5 + ["a", "A", "", None]),
                    self.choice([distance] * 80 + edge_case_distances),
                    self.choice([str(arrival_time)] * 60 + edge_case_times),
                )
            )
        return rows
