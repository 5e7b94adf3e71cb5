"""Base classes for streaming jobs, with four strategies for persisting results.

* ``AppendJob``: writes rows to Spark's file sink, which commits each batch exactly once.
* ``StatefulJob``: keeps counts per word, room, user or gift in Spark's state store, and each batch
  emits only the updated counts.
* ``PartialAggregationJob``: for time-based keys with unbounded lateness. No watermark could evict
  such state, so each batch's partial aggregates are written to Parquet and merged there.
* ``PublishingJob``: extends partial aggregation by recomputing the results each batch affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtide.filesystem import FileSystemPath
from roomtide.operators.ranges import SlotRanges
from roomtide.schemas import column_names
from roomtide.stores.batch_table import BatchTable, SlotOverwriteTable
from roomtide.workspace import cached, create_literal_df, default_settings, is_local

_STREAMING = "org.apache.spark.sql.execution.streaming"
# RocksDB lets state exceed the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A plain rename is atomic on mounted file systems; the default manager forks a process per rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming query with a directory for Spark's checkpoint and the job's own tables.

    A new instance using the same directory resumes where the previous one stopped.
    """

    batch_interval = "5 seconds"
    output_mode = "append"

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = FileSystemPath(spark, checkpoint).uri

    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return records

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the transformed stream. Failed batches are replayed."""
        raise NotImplementedError

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the results persisted so far."""

    def start(self, records: DataFrame, until_drained: bool = False) -> StreamingQuery:
        """Trigger every ``batch_interval``, or if ``until_drained``, process the backlog and stop."""
        writer = (
            self.transform(records)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.checkpoint}/stream")
        )
        if until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.batch_interval)
        with default_settings(self.spark, self._settings()):
            return self._sink(writer).start()

    def drain(self, records: DataFrame) -> DataFrame:
        """Process all currently available records and return the result."""
        self.start(records, until_drained=True).awaitTermination()
        return self.result()

    def _settings(self) -> dict[str, str]:
        settings = dict(_STATE_SETTINGS)
        if self.checkpoint.startswith("file:"):
            settings |= _MOUNTED_FOLDER_SETTINGS
        if is_local(self.spark):
            # Each partition has its own state store, so the default of 200 is excessive locally.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        return settings

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.handle)

    def _table(
        self,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        order: str | None = None,
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.checkpoint}/{name}", schema, merge_fn, order=order
        )


class AppendJob(StreamJob):
    """Appends the transformed rows to a Parquet directory, exactly once."""

    schema: str
    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, checkpoint: str, output: str | None = None):
        super().__init__(spark, checkpoint)
        self.output = output or f"{self.checkpoint}/output"

    def result(self) -> DataFrame:
        if not FileSystemPath(self.spark, self.output).exists():
            return create_literal_df(self.spark, [], self.schema)
        output_df = self.spark.read.schema(self.schema).parquet(self.output)
        return output_df.selectExpr(*column_names(self.schema))

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.output)
        )


class StatefulJob(StreamJob):
    """Aggregates in the state store and persists the rows updated by each batch."""

    output_mode = "update"

    @abstractmethod
    def store(self, updates: DataFrame, batch_id: int) -> bool:
        """Write the updated rows. Return False if the batch was already written."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store(batch, batch_id):
            # The state store commits only when the batch is consumed, even during a replay.
            batch.write.format("noop").mode("append").save()


class PartialAggregationJob(StreamJob):
    """Stores each batch's partial aggregates and merges them on read."""

    schema: str
    order: str | None = None

    def __init__(self, spark: SparkSession, checkpoint: str):
        super().__init__(spark, checkpoint)
        self.partials = self._table("partials", self.schema, self.merge, self.order)

    def tally(self, batch: DataFrame) -> DataFrame:
        """Convert the batch to ``schema``. Override unless ``transform`` already does so."""
        return batch

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Aggregate rows matching ``schema`` to one row per key."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.partials.add(batch_id, self.merge(self.tally(batch)))

    def result(self) -> DataFrame:
        return self.partials.read()


class PublishingJob(PartialAggregationJob):
    """Stores partial aggregates by time ``slot`` and updates ``results`` after every batch.

    A slot's results depend on the partials from ``slots_before`` slots earlier to ``slots_after``
    slots later. A batch therefore reads and overwrites only nearby slots, even for late data.
    """

    order = "slot"
    result_schema: str
    slots_before = 0
    slots_after = 0

    def __init__(self, spark: SparkSession, checkpoint: str):
        super().__init__(spark, checkpoint)
        self.results = SlotOverwriteTable(
            spark, f"{self.checkpoint}/results", self.result_schema
        )

    @abstractmethod
    def finish(self, partials: DataFrame) -> DataFrame:
        """Finalize merged partials into rows with ``slot`` and the ``result_schema`` columns."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        before = self.slots_before
        after = self.slots_after
        batch_agg = self.merge(self.tally(batch))
        if batch_id == 0:
            # The first batch may be a full backlog and is the only data: skip caching and pruning.
            self.partials.add(batch_id, batch_agg)
            self.results.replace_slots(
                batch_agg.limit(0), self.finish(self.partials.read()), batch_id
            )
            return
        with cached(batch_agg):
            self.partials.add(batch_id, batch_agg)
            affected_ranges = SlotRanges.covering(batch_agg, "slot").widened(
                after, before
            )
            partials = self.partials.read(
                affected_ranges.widened(before, after).hold("slot")
            )
            slots_expr = f"explode(sequence(slot - {after}, slot + {before})) AS slot"
            affected_slots = (
                batch_agg.select("slot").distinct().selectExpr(slots_expr).distinct()
            )
            updated_results = self.finish(partials).filter(affected_ranges.hold("slot"))
            self.results.replace_slots(affected_slots, updated_results, batch_id)

    def result(self) -> DataFrame:
        return self.results.read()
