"""Write web pages to indexed WARC archives and read selected records through the index.

A folder contains ``archives/*.warc.gz`` and ``index``, a Parquet table with one row per record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.filesystem import FileSystemPath
from roomtide.llm.batches import slice_batches
from roomtide.llm.files import new_file, open_file
from roomtide.llm.frames import limit_arrow_batches, keep_ids
from roomtide.llm.warc_records import pack_info, pack_page, unpack_page
from roomtide.operators.skew import skew_join, repartition_by
from roomtide.workspace import materialize

_MAX_BROADCAST_BYTES = 32 << 20

_PAGE = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX = pa.schema(
    _PAGE | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS = pa.schema(_PAGE | {"payload": pa.binary()})


class WarcFolder:
    """WARC archives and their index, stored in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._uri = FileSystemPath(spark, folder).uri

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row. Fails if the index already exists.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: every row with the smallest
        page id becomes a response and the others become revisits. A page with a null id is never
        a revisit target. Null html becomes an empty payload. Whitespace, control and non-ASCII
        characters in URLs are percent-encoded in record headers, but not in the index.
        """
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        archives_uri = f"{self._uri}/archives"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = slice_batches(batches, "payload", min(file_bytes, 4 << 20))
            for first_batch in slices:
                with new_file(archives_uri, ".warc.gz") as (file_name, stream):
                    stream.write(pack_info(file_name, warc_date))
                    for batch in chain([first_batch], slices):
                        entries = batch.to_pylist()
                        for page in entries:
                            page.update(file=file_name, offset=stream.tell())
                            page["length"] = stream.write(pack_page(page, warc_date))
                        yield pa.RecordBatch.from_pylist(entries, _INDEX)
                        if stream.tell() >= file_bytes:
                            break

        limit_arrow_batches(self._spark)
        index_df = _assign_record_types(pages, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_INDEX)
        )
        index_df.write.parquet(f"{self._uri}/index")

    def index(self) -> DataFrame:
        """Read each record's page, URL, type, payload size and SHA-256, file, offset and length."""
        return self._spark.read.schema(from_arrow_schema(_INDEX)).parquet(
            f"{self._uri}/index"
        )

    def records(
        self,
        index_df: DataFrame,
        max_gap: int = 64 << 10,
        max_read_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Read the records for the given index rows, taking every column from the archives.

        Records at most ``max_gap`` bytes apart are coalesced into one read of up to roughly
        ``max_read_bytes``. A response's ``payload`` is verified against its digest; a revisit's
        is null.
        """
        archives_uri = f"{self._uri}/archives"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for (file_name, _), bucket_entries in groupby(
                entries, itemgetter("file", "stretch")
            ):
                with open_file(archives_uri, file_name) as archive:
                    ranges = map(itemgetter("offset", "length"), bucket_entries)
                    gzip_members = read_ranges(archive, ranges, max_gap)
                    pages = [
                        _verify_page(unpack_page(member)) for member in gzip_members
                    ]
                yield pa.RecordBatch.from_pylist(pages, _RECORDS)

        bucketed_df = index_df.selectExpr(
            "file", "offset", "length", f"offset DIV {max_read_bytes} stretch"
        )
        return (
            repartition_by(bucketed_df, "file", "stretch")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(_RECORDS))
        )

    def pages(self, index_df: DataFrame) -> DataFrame:
        """Like ``records``, but resolve revisit payloads, even if the response is not selected."""
        revisits = index_df.where("record_type = 'revisit'")
        responses = self.index().where("record_type = 'response'")
        referenced_responses = keep_ids(
            responses, revisits.select("payload_digest").distinct(), "payload_digest"
        )
        payloads = self.records(referenced_responses.dropDuplicates(["payload_digest"]))
        # Payload size is unbounded, so avoid a broadcast join and let AQE split skewed digests.
        resolved_revisits = (
            self.records(revisits)
            .drop("payload")
            .join(
                payloads.select("payload_digest", "payload").hint("merge"),
                "payload_digest",
            )
        )
        return self.records(index_df.where("record_type = 'response'")).unionByName(
            resolved_revisits
        )


def read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[bytes]:
    """Yield the bytes of each sorted ``(offset, length)`` range, coalescing nearby reads."""
    range_groups: list[list[tuple[int, int]]] = []
    for offset, length in ranges:
        if not range_groups or offset - sum(range_groups[-1][-1]) > max_gap:
            range_groups.append([])
        range_groups[-1].append((offset, length))
    for group in range_groups:
        start = group[0][0]
        data = file.read_at(sum(group[-1]) - start, start)
        yield from (
            data[offset - start : offset - start + length] for offset, length in group
        )


def _verify_page(page: dict) -> dict:
    if (payload := page["payload"]) is not None:
        actual = len(payload), hashlib.sha256(payload).hexdigest()
        if actual != (page["payload_bytes"], page["payload_digest"]):
            raise ValueError(
                f"The payload of page {page['page_id']} does not match its record."
            )
    return page


def _assign_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark each page as a response or revisit, finding duplicates by digest instead of payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    originals = materialize(
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS first"
            ),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "payload_digest",
            "first.page_id AS original_id",
            "first.url AS original_url",
        )
    )
    (estimated_bytes,) = originals.selectExpr(
        "sum(100 + coalesce(octet_length(original_url), 0))"
    ).first()
    if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES:
        records = records.join(F.broadcast(originals), "payload_digest", "left")
    else:
        records = skew_join(records, originals, "payload_digest", "left")
    return records.withColumn(
        "refers_to", F.expr("nullif(original_id, page_id)")
    ).withColumns(
        {
            "record_type": F.expr("if(refers_to IS NULL, 'response', 'revisit')"),
            "payload": F.expr("if(refers_to IS NULL, payload, NULL)"),
        }
    )
