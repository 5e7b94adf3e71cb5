"""Parquet tables with one idempotent write per micro-batch."""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.schemas import column_names
from roomtide.workspace import (
    TIMESTAMP_STATISTICS_SETTINGS,
    create_literal_df,
    default_settings,
)

COMPACTION_FACTOR = 8
# Cap the number of batches rewritten at once so compaction cannot stall the stream for long.
MAX_COMPACTION_BATCHES = COMPACTION_FACTOR**4
GRACE_SECONDS = 900


class _Part(NamedTuple):
    first: int
    last: int
    name: str


class BatchTable:
    """A table with one subdirectory per batch ID, visible only once it has a ``_SUCCESS`` marker.

    Rewriting a batch ID is a no-op, so a ``foreachBatch`` function can safely be replayed. Data is
    never overwritten, so partial batches are never visible to readers, even after a crash.

    To limit the directory count, every 8th batch compacts the previous 7 into its own directory,
    every 64th the previous 63, and so on. ``merge`` combines rows from multiple batches during
    compaction and on read, for example by summing counts; its result must not depend on how batches
    are grouped. Files are sorted by the ``order`` column so filters on it can skip Parquet pages.

    Only one writer at a time is supported. It deletes its own directories ``grace_seconds`` after
    superseding them, giving in-flight reads that long to finish. Directories from earlier runs are
    never deleted; ``unused_folders`` lists the obsolete ones for external cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        grace_seconds: float = GRACE_SECONDS,
        order: str | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge or (lambda df: df)
        self._location = FileSystemPath(spark, path)
        self._grace_seconds = grace_seconds
        self._order = order
        self._own_live: set[_Part] = set()
        self._own_superseded: deque[tuple[float, _Part]] = deque()

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max((part.last for part in self._live_parts()), default=-1)

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return the merged rows, optionally filtered by a predicate on the merge keys."""
        parts = self._live_parts()
        df = self._read(parts).filter(predicate)
        return self._merge(df) if len(parts) > 1 else df

    def read_latest_folder(self) -> DataFrame:
        """Return the rows of the latest batch, including any batches compacted into it."""
        return self._read(self._live_parts()[-1:])

    def add(self, batch_id: int, df: DataFrame) -> bool:
        """Append a batch of pre-merged rows. Return False if the batch is already committed."""
        parts = self._live_parts()
        if parts and parts[-1].last >= batch_id:
            return False
        span = 1
        while (
            span < MAX_COMPACTION_BATCHES
            and (batch_id + 1) % (span * COMPACTION_FACTOR) == 0
        ):
            span *= COMPACTION_FACTOR
        parts_to_compact = [part for part in parts if part.first > batch_id - span]
        if parts_to_compact:
            df = self._merge(self._read(parts_to_compact).unionByName(df))
        self._write(
            parts_to_compact[0].first if parts_to_compact else batch_id, batch_id, df
        )
        return True

    def replace(self, batch_id: int, df: DataFrame) -> bool:
        """Write a snapshot superseding all earlier batches. Return False if already committed."""
        if self.last_batch() >= batch_id:
            return False
        self._write(0, batch_id, df)
        return True

    def unused_folders(self) -> list[str]:
        """List directories that new reads ignore because committed ones cover their batches."""
        live = self._live_parts()
        covered = [
            part for part in self._parts() if live and part.last <= live[-1].last
        ]
        return [
            f"{self._location.uri}/{part.name}" for part in covered if part not in live
        ]

    def _parts(self) -> list[_Part]:
        names = self._location.names(r"batches-\d+-\d+-\w+")
        parts = [_Part(*map(int, name.split("-")[1:3]), name) for name in names]
        return sorted(parts, key=lambda part: (part.first, -part.last, part.name))

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by a wider batch range, in batch order."""
        live: list[_Part] = []
        for part in self._parts():
            if live and part.first <= live[-1].last:
                continue
            if part in self._own_live or self._location.holds(f"{part.name}/_SUCCESS"):
                live.append(part)
        return live

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_literal_df(self._spark, [], self._schema)
        paths = [f"{self._location.uri}/{part.name}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, first_id: int, last_id: int, df: DataFrame) -> None:
        part = _Part(
            first_id, last_id, f"batches-{first_id}-{last_id}-{uuid.uuid4().hex[:12]}"
        )
        df = df.selectExpr(*column_names(self._schema))
        writer = (df.sortWithinPartitions(self._order) if self._order else df).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with default_settings(df.sparkSession, TIMESTAMP_STATISTICS_SETTINGS):
            writer.parquet(f"{self._location.uri}/{part.name}")
        self._retire_own_parts(covered_by=part)
        self._own_live.add(part)

    def _retire_own_parts(self, covered_by: _Part) -> None:
        now = time.monotonic()
        superseded = {part for part in self._own_live if part.first >= covered_by.first}
        self._own_live -= superseded
        self._own_superseded.extend(
            (now + self._grace_seconds, part) for part in superseded
        )
        while self._own_superseded and self._own_superseded[0][0] <= now:
            _, part = self._own_superseded.popleft()
            self._location.remove_subfolder(part.name)


class KeyedTable:
    """A table with one row per key and last-write-wins upserts."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._columns = column_names(schema)
        self._keys = list(keys)
        schema = f"{schema}, version bigint"
        self._versions = BatchTable(spark, path, schema, self._newest, order=keys[0])

    def is_empty(self) -> bool:
        """Return True if the table has never been written to."""
        return self._versions.last_batch() < 0

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns.

        Filtering on the first key column skips most unrelated data.
        """
        return self._versions.read(predicate).selectExpr(*self._columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch.

        Older directories are not scanned.
        """
        df = self._versions.read_latest_folder().filter(F.col("version") == batch_id)
        return df.selectExpr(*self._columns)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Atomically upsert rows with unique keys. Return False if the batch already exists."""
        version = self._versions.last_batch() + 1 if batch_id is None else batch_id
        return self._versions.add(
            version, df.selectExpr(*self._columns, f"{version}L AS version")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [column for column in df.columns if column not in self._keys]
        return df.groupBy(*self._keys).agg(
            *(F.expr(f"max_by({column}, version) AS {column}") for column in value_cols)
        )


class SlotOverwriteTable(KeyedTable):
    """A table where each write overwrites all existing rows in the slots it contains.

    A row with ``is_empty`` set to true is a tombstone that clears its slot's earlier rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, f"slot bigint, {schema}, is_empty boolean", keys=["slot"]
        )

    def read(self, predicate: Column | str = "true") -> DataFrame:
        return (
            super().read(predicate).filter("is_empty IS NULL").drop("slot", "is_empty")
        )

    def replace_slots(self, slots: DataFrame, df: DataFrame, batch_id: int) -> bool:
        """Overwrite each ``slot`` present in ``df`` and clear any others listed in ``slots``."""
        tombstones = slots.selectExpr("slot", "true AS is_empty")
        return self.upsert(
            df.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_versions = df.groupBy("slot").agg(F.max("version").alias("version"))
        return df.join(latest_versions, ["slot", "version"], "left_semi")
