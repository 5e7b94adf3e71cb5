"""Vehicle distance and speed queries over station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import vehicles
from roomtide.plans.shared_sql import SHARED_CTES, valid_readings_sql
from roomtide.schemas import STATION_TOPIC
from roomtide.sources.message_log import FileLog
from roomtide.sources.tables import DataFolder
from roomtide.stores.offsets import OffsetStore
from roomtide.streaming.vehicles import StationSpeeds, VehicleTracker
from roomtide.workspace import new_scratch_path


def _legs(window_spec: str, source: str = "readings") -> str:
    return f"""(
        SELECT *, distance_m - lag(distance_m) OVER trip AS delta_m,
               date_diff('second', lag(reached_at) OVER trip, reached_at) AS gap_seconds,
               gap_seconds // 3600 AS gap_hours,
               if(gap_hours > 0, delta_m / 1000 / gap_hours, NULL) AS speed_kmh
        FROM {source} WINDOW trip AS ({window_spec}))"""


def station_speed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's trip legs from its readings in arrival order, resetting daily."""
    job = StationSpeeds(spark, new_scratch_path(spark, "speeds"))
    return job.drain(DataFolder(spark, data_dir).stream("station_readings"))


STATION_SPEED_STREAM_SQL = f"""{SHARED_CTES}
    SELECT reading_id, vehicle, reached_at, period_date, delta_m, gap_hours, speed_kmh
    FROM {_legs("PARTITION BY vehicle, period_date ORDER BY reading_id")}"""


def station_topic_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's latest position, speed and valid/rejected message counts from a topic."""
    work_dir = new_scratch_path(spark, "tracker")
    job = VehicleTracker(
        spark, work_dir, OffsetStore(spark, f"{work_dir}/offsets", "tracker")
    )
    log = FileLog(DataFolder(spark, data_dir).path("station_readings"))
    return job.drain(log.station_stream(spark, [STATION_TOPIC]))


STATION_TOPIC_TRACKER_SQL = f"""{SHARED_CTES},
    reports AS (
        SELECT DISTINCT * REPLACE (coalesce(vehicle, '1') AS vehicle) FROM station_readings
    ),
    good AS ({valid_readings_sql("reports")}),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY vehicle) AS good_reports
        FROM {_legs("PARTITION BY vehicle, period_date ORDER BY reading_id", "good")}
        QUALIFY rank() OVER (PARTITION BY vehicle ORDER BY period_date DESC, reading_id DESC) = 1
    )
    SELECT vehicle, coalesce(good_reports, 0) AS readings, sent - readings AS rejected,
           period_date, reached_at, distance_m, delta_m, speed_kmh
    FROM (SELECT vehicle, count(*) AS sent FROM reports GROUP BY ALL)
    LEFT JOIN latest USING (vehicle)"""


def delta_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's trip legs in event-time order."""
    return vehicles.legs_in_time_order(
        DataFolder(spark, data_dir).read("station_readings")
    )


DELTA_SPEED_SQL = f"""{SHARED_CTES}
    SELECT reading_id, vehicle, reached_at, delta_m, gap_seconds, gap_hours, speed_kmh
    FROM {_legs("PARTITION BY vehicle ORDER BY reached_at, reading_id")}"""


def daily_reset_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's cumulative distance and reading count, resetting daily."""
    return vehicles.running_distances(
        DataFolder(spark, data_dir).read("station_readings")
    )


_PERIOD = "PARTITION BY vehicle, period_date ORDER BY reached_at, reading_id"
DAILY_RESET_RUNNING_SQL = f"""{SHARED_CTES}
    SELECT reading_id, vehicle, period_date, row_number() OVER ({_PERIOD}) AS readings_so_far,
           sum(greatest(coalesce(delta_m, 0), 0)) OVER ({_PERIOD}) AS distance_so_far_m
    FROM {_legs(_PERIOD)}"""
