"""Streaming jobs that compute distance, time and speed between a vehicle's station readings."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.analytics.vehicles import (
    RESET_TIME,
    with_leg_metrics,
    get_valid_readings,
    with_legs,
    with_parsed_reading,
)
from roomtide.operators.ordered import SkewAwareWindow
from roomtide.operators.ranges import SlotRanges
from roomtide.operators.ranking import top_per_group
from roomtide.schemas import STATION_READINGS_SCHEMA, column_names
from roomtide.stores.batch_table import BatchTable, KeyedTable
from roomtide.stores.offsets import OffsetStore
from roomtide.streaming.job import StreamJob
from roomtide.workspace import cached

# The period is the leading sort key, so reads can skip data from other periods.
_TRIP_KEYS = ["period_date", "vehicle"]
_READING_SCHEMA = "reading_id bigint, vehicle string, reached_at timestamp, period_date date, distance_m double"
_LEG_SCHEMA = f"{_READING_SCHEMA}, delta_m double, gap_hours bigint, speed_kmh double"

DEFAULT_VEHICLE = "1"
_OFFSET_COLUMNS = ["topic", "partition_id", "reading_id"]
_STATUS_SCHEMA = (
    "vehicle string, readings bigint, rejected bigint, period_date date, reached_at timestamp, "
    "distance_m double, delta_m double, speed_kmh double"
)
_PREVIOUS_READING_SCHEMA = "before_id bigint, before_at timestamp, before_m double"


def _period_filter_sql(readings: DataFrame) -> str:
    periods = SlotRanges.covering(readings, F.unix_date("period_date"))
    return periods.hold("period_date", "date_from_unix_date({})".format)


class StationSpeeds(StreamJob):
    """Compares each reading with the previous reading from the same vehicle.

    ``reading_id`` defines arrival order. A new period starts daily at ``reset_at``, in which a
    vehicle has no previous reading. State is kept in a table of last readings rather than a per-key
    state function, so a batch skewed toward one vehicle is still distributed across tasks.
    """

    batch_interval = "20 seconds"

    def __init__(
        self, spark: SparkSession, checkpoint: str, reset_at: time = RESET_TIME
    ):
        super().__init__(spark, checkpoint)
        self._reset_at = reset_at
        self._columns = column_names(_READING_SCHEMA)
        self._last = KeyedTable(
            spark, f"{self.checkpoint}/last", _READING_SCHEMA, _TRIP_KEYS
        )
        self._legs = KeyedTable(
            spark, f"{self.checkpoint}/legs", _LEG_SCHEMA, [*_TRIP_KEYS, "reading_id"]
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return get_valid_readings(records, self._reset_at).selectExpr(*self._columns)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            window = SkewAwareWindow(batch, _TRIP_KEYS, ["reading_id"])
            readings = self._with_context(batch)
            legs = with_legs(window, readings).filter("NOT is_carried")
            self._legs.upsert(legs, batch_id)
            last_readings = readings.groupBy(*_TRIP_KEYS).agg(
                F.expr("max(reading_id) AS reading_id"),
                F.expr("max_by(reached_at, reading_id) AS reached_at"),
                F.expr("max_by(distance_m, reading_id) AS distance_m"),
            )
            self._last.upsert(last_readings, batch_id)

    def result(self) -> DataFrame:
        return self._legs.read().drop("distance_m")

    def _with_context(self, batch: DataFrame) -> DataFrame:
        """Union the batch with the stored readings needed to compute its legs.

        Usually only each trip's last reading is needed. If a reading is redelivered or arrives out
        of order, all of its trip's readings are reloaded so that their legs are recomputed.
        """
        readings = batch.withColumn("is_carried", F.lit(False))
        if self._last.is_empty():
            return readings
        first_ids = batch.groupBy(*_TRIP_KEYS).agg(
            F.expr("min(reading_id) AS first_id")
        )
        last_readings = self._last.read(_period_filter_sql(first_ids)).join(
            first_ids, _TRIP_KEYS
        )
        previous = last_readings.filter("reading_id < first_id")
        readings = readings.unionByName(
            previous.selectExpr(*self._columns, "true AS is_carried")
        )

        stale_trips = last_readings.filter("reading_id >= first_id")
        stale_legs = self._legs.read(_period_filter_sql(stale_trips)).join(
            stale_trips, _TRIP_KEYS, "left_semi"
        )
        return readings.unionByName(
            stale_legs.selectExpr(*self._columns, "false AS is_carried")
        )


class VehicleTracker(StreamJob):
    """Maintains a table of each vehicle's current position and speed from a topic of raw readings.

    The current reading is the valid one with the highest offset in the vehicle's latest period.
    Messages without a vehicle are assigned to ``DEFAULT_VEHICLE``. Invalid messages are written
    unchanged to ``quarantine``. Messages are deduplicated by offset across batches.
    """

    batch_interval = "20 seconds"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        offsets: OffsetStore,
        quarantine: str | None = None,
        reset_at: time = RESET_TIME,
    ):
        super().__init__(spark, checkpoint)
        self._offsets, self._reset_at = offsets, reset_at
        raw_schema = f"topic string, partition_id bigint, {STATION_READINGS_SCHEMA}"
        self.quarantine = BatchTable(
            spark, quarantine or f"{self.checkpoint}/quarantine", raw_schema
        )
        self._seen = self._table(
            "seen",
            "topic string, partition_id bigint, reading_id bigint",
            order="reading_id",
        )
        schema = f"slot bigint, {_STATUS_SCHEMA}, reading_id bigint, {_PREVIOUS_READING_SCHEMA}"
        path = f"{self.checkpoint}/vehicles"
        self._vehicles = KeyedTable(spark, path, schema, keys=["slot", "vehicle"])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            seen = self._seen.read(
                SlotRanges.covering(batch, "reading_id").hold("reading_id")
            )
            new_messages = batch.distinct().join(seen, _OFFSET_COLUMNS, "left_anti")
            with cached(with_parsed_reading(new_messages, self._reset_at)) as parsed:
                self.quarantine.add(batch_id, parsed.filter("period_date IS NULL"))
                self._vehicles.upsert(self._updated(parsed), batch_id)
                # Mark as seen last, so replaying an incomplete batch reprocesses the same messages.
                self._seen.add(batch_id, parsed)
            self._offsets.advance(
                batch.withColumn("until_offset", F.col("reading_id") + 1)
            )

    def result(self) -> DataFrame:
        return self._vehicles.read().select(*column_names(_STATUS_SCHEMA))

    def _updated(self, parsed: DataFrame) -> DataFrame:
        """Return the updated state of each vehicle in the batch, including its previous reading."""
        slot = F.shiftrightunsigned(F.xxhash64("vehicle"), 52).alias("slot")
        incoming = parsed.fillna({"vehicle": DEFAULT_VEHICLE}).selectExpr(
            *column_names(_READING_SCHEMA),
            "bigint(period_date IS NOT NULL) AS readings",
            "bigint(period_date IS NULL) AS rejected",
        )
        existing = self._vehicles.read(SlotRanges.covering(incoming, slot).hold("slot"))
        existing = existing.join(
            incoming.select("vehicle").distinct(), "vehicle", "left_semi"
        )
        unpivot_expr = """stack(2, reading_id, reached_at, distance_m, readings, rejected,
            before_id, before_at, before_m, 0L, 0L
        ) AS (reading_id, reached_at, distance_m, readings, rejected)"""
        readings = incoming.unionByName(
            existing.selectExpr("vehicle", "period_date", unpivot_expr)
        )

        valid_readings = readings.filter(
            "period_date IS NOT NULL AND reading_id IS NOT NULL"
        )
        newest_first = ["period_date DESC", "reading_id DESC", "reached_at DESC"]
        reading_expr = "struct(period_date, reading_id, reached_at, distance_m)"
        latest_readings = (
            top_per_group(valid_readings, ["vehicle"], newest_first, 2)
            .groupBy("vehicle")
            .agg(
                *(
                    F.expr(f"max(if(rank = {n}, {reading_expr}, NULL)) AS top{n}")
                    for n in (1, 2)
                )
            )
            .withColumn(
                "origin", F.expr("if(top2.period_date = top1.period_date, top2, NULL)")
            )
            .select("vehicle", "top1.*", "origin")
        )
        counts = readings.groupBy("vehicle").agg(
            F.expr("sum(readings) AS readings"), F.expr("sum(rejected) AS rejected")
        )
        vehicles = counts.join(latest_readings, "vehicle", "left").selectExpr(
            "*",
            "origin.reading_id AS before_id",
            "origin.reached_at AS before_at",
            "origin.distance_m AS before_m",
        )
        return with_leg_metrics(vehicles).select("*", slot)
