"""Round-trip and format compliance tests for WARC archives, using synthetic pages."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from roomtide.llm import warc
from roomtide.llm.warc import WarcFolder, read_ranges
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    create_df,
    new_file_of_a_lost_executor,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HTML_WITH_WARC_HEADERS = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
# Each row is (page_id, url, html, ID of the page its record is expected to refer to).
ROWS = [
    (9, "http://example.org/9", HTML_WITH_WARC_HEADERS, 0),
    (0, "http://example.org/ä b\r\nX: 1", HTML_WITH_WARC_HEADERS, None),
    (0, None, HTML_WITH_WARC_HEADERS, None),
    (None, "http://example.org/none", HTML_WITH_WARC_HEADERS, 0),
    (1, "", None, None),
    (2, "http://example.org/2", "", None),
    (3, "http://example.org/3", "x" * 99, None),
    (4, "http://example.org/4", "x" * 99, None),
    (5, "http://example.org/5", "é" * 50, None),
    (6, "http://example.org/6", "é" * 50, 5),
    (6, "http://example.org/6", "é" * 50, 5),
    (7, "http://example.org/7", generate_text(200_000, 1), None),
    *(
        (n, f"http://example.org/{n}", HTML_WITH_WARC_HEADERS, 0)
        for n in range(100, 400)
    ),
    (8, "http://example.org/8", generate_text(20_000, 2), None),
]


def expected_records(rows, resolve_revisits):
    return Counter(
        (
            page_id,
            "response" if refers_to is None else "revisit",
            refers_to,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            payload if resolve_revisits or refers_to is None else None,
        )
        for page_id, _, html, refers_to in rows
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc")
    pages_df = with_conflicting_columns(create_df(spark, ROWS, PAGES_SCHEMA)).coalesce(
        1
    )
    WarcFolder(spark, str(path)).write(
        pages_df, datetime(2025, 1, 2, tzinfo=UTC), file_bytes=20_000
    )
    return path


def test_edge_case_rows_round_trip(spark, folder):
    archive = WarcFolder(spark, str(folder))
    assert collect_row_counts(
        archive.records(archive.index()).drop("url")
    ) == expected_records(ROWS, False)
    assert collect_row_counts(archive.index().select("page_id", "url")) == Counter(
        row[:2] for row in ROWS
    )
    urls = {
        row.url
        for row in archive.records(archive.index().filter("page_id <= 1")).collect()
    }
    assert urls == {"http://example.org/%C3%A4%20b%0D%0AX:%201", None, ""}


def test_revisits_resolve_payloads_from_filtered_out_responses(spark, folder):
    archive = WarcFolder(spark, str(folder))
    pages_df = archive.pages(archive.index().filter("page_id IN (3, 6, 9)"))
    assert collect_row_counts(pages_df.drop("url")) == expected_records(
        [r for r in ROWS if r[0] in (3, 6, 9)], True
    )


def test_archives_are_well_formed_without_index(folder):
    headers = []
    for path in folder.glob("archives/*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while data:
            header_block, _, data = data.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode()))
            )
            data = data[int(headers[-1]["Content-Length"]) :]
            assert header_block.startswith(b"WARC/1.1\r\n") and data.startswith(
                b"\r\n\r\n"
            )
            data = data[4:]
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert all(
        h["WARC-Refers-To"] in response_ids
        for h in headers
        if h["WARC-Type"] == "revisit"
    )
    assert sum(h["WARC-Type"] != "warcinfo" for h in headers) == len(ROWS)
    assert sum(h["WARC-Type"] == "warcinfo" for h in headers) > 1
    assert {h["WARC-Date"] for h in headers} == {"2025-01-02T00:00:00Z"}


def test_records_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_MAX_BROADCAST_BYTES", 0)
    archive = WarcFolder(spark, str(tmp_path))
    archive.write(create_df(spark, ROWS, PAGES_SCHEMA))
    assert collect_row_counts(
        archive.records(archive.index()).drop("url")
    ) == expected_records(ROWS, False)


def test_index_excludes_orphan_files_from_lost_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "new_file", new_file_of_a_lost_executor)
    archive = WarcFolder(spark, str(tmp_path))
    archive.write(create_df(spark, ROWS, PAGES_SCHEMA))
    assert collect_row_counts(
        archive.records(archive.index()).drop("url")
    ) == expected_records(ROWS, False)
    indexed_file_count = archive.index().select("file").distinct().count()
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 2 * indexed_file_count


def test_read_ranges_coalesces_nearby_ranges():
    class CountingFile:
        reads = []

        def read_at(self, length, offset):
            self.reads.append((offset, length))
            return bytes(range(offset, offset + length))

    ranges = [(0, 4), (4, 2), (4, 2), (16, 3), (30, 5), (200, 1)]
    actual = list(read_ranges(CountingFile(), ranges, max_gap=10))
    assert actual == [
        bytes(range(offset, offset + length)) for offset, length in ranges
    ]
    assert CountingFile.reads == [(0, 19), (30, 5), (200, 1)]


def test_empty_table_round_trips_and_second_write_raises(spark, tmp_path):
    archive = WarcFolder(spark, str(tmp_path))
    archive.write(create_df(spark, [], PAGES_SCHEMA))
    assert archive.pages(archive.index()).collect() == []
    with pytest.raises(AnalysisException):
        archive.write(create_df(spark, [], PAGES_SCHEMA))


def test_corrupt_record_raises(spark, tmp_path):
    archive = WarcFolder(spark, str(tmp_path))
    archive.write(create_df(spark, ROWS[:1], PAGES_SCHEMA))
    (path,) = tmp_path.glob("archives/*.warc.gz")
    # Simulate corruption by zeroing the last 20 bytes.
    path.write_bytes(path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        archive.records(archive.index()).collect()
