"""Distance, duration and speed metrics from vehicle station arrival reports."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import HOUR_SECONDS, parse_utc_time, utc_date
from roomtide.operators.ordered import SkewAwareWindow, lag, running_sum

RESET_TIME = time(11, 32)

_TIME_ORDER = ["reached_at", "reading_id"]


def with_parsed_reading(reports: DataFrame, reset_at: time = RESET_TIME) -> DataFrame:
    """Add ``distance_m``, ``reached_at`` and ``period_date`` (null only for invalid reports).

    A valid report has a plain decimal distance and a valid timestamp. Its period is the day that
    starts at the most recent ``reset_at`` (UTC).
    """
    reset_seconds = (
        reset_at.hour * HOUR_SECONDS + reset_at.minute * 60 + reset_at.second
    )
    is_decimal = F.col("distance_text").rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    return reports.select(
        "*",
        parse_utc_time("reached_text").alias("reached_at"),
        F.expr("try_cast(distance_text AS double) AS distance_m"),
    ).withColumn(
        "period_date", F.when(is_decimal, utc_date("reached_at", reset_seconds))
    )


def get_valid_readings(reports: DataFrame, reset_at: time = RESET_TIME) -> DataFrame:
    """Return valid reports with a non-null vehicle as typed rows, without deduplicating."""
    valid_reports = with_parsed_reading(reports, reset_at).filter(
        "vehicle IS NOT NULL AND period_date IS NOT NULL"
    )
    return valid_reports.select(
        "reading_id", "vehicle", "reached_at", "distance_m", "period_date"
    )


def with_legs(window: SkewAwareWindow, readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add metrics for the leg since the previous reading in ``window``."""
    previous_reading = lag("struct(distance_m, reached_at)")
    return with_leg_metrics(
        window.scan(readings, drop_copies=True, origin=previous_reading)
    )


def with_leg_metrics(readings: DataFrame) -> DataFrame:
    """Replace the ``origin`` column with the distance, elapsed time and speed since that reading.

    Speed is computed from whole elapsed hours, so it is null for legs shorter than one hour.
    """
    return readings.selectExpr(
        "* EXCEPT (origin)",
        "distance_m - origin.distance_m AS delta_m",
        "unix_seconds(reached_at) - unix_seconds(origin.reached_at) AS gap_seconds",
        f"gap_seconds div {HOUR_SECONDS} AS gap_hours",
        "if(gap_hours > 0, delta_m / 1000 / gap_hours, NULL) AS speed_kmh",
    )


def legs_in_time_order(reports: DataFrame) -> DataFrame:
    """Compute each vehicle's legs in event-time order, regardless of ingestion order."""
    readings = get_valid_readings(reports).drop("period_date")
    window = SkewAwareWindow(readings, ["vehicle"], _TIME_ORDER)
    return with_legs(window, readings).drop("distance_m")


def running_distances(reports: DataFrame, reset_at: time = RESET_TIME) -> DataFrame:
    """Return the cumulative reading count and distance in metres per vehicle and period.

    An odometer reset adds no distance.
    """
    readings = get_valid_readings(reports, reset_at)
    window = SkewAwareWindow(readings, ["vehicle", "period_date"], _TIME_ORDER)
    # Sum as decimals so totals don't depend on partitioning; deltas that overflow stay doubles.
    distance_deltas = window.scan(
        readings, drop_copies=True, origin_m=lag("distance_m")
    ).selectExpr(
        "*",
        "greatest(distance_m - origin_m, 0) AS step",
        "try_cast(step AS decimal(28, 12)) AS exact_step",
    )
    totals = window.scan(
        distance_deltas,
        readings_so_far=running_sum("1"),
        exact_m=running_sum("coalesce(exact_step, 0)"),
        other_m=running_sum("if(exact_step IS NULL, step, 0)"),
    )
    return totals.selectExpr(
        "reading_id",
        "vehicle",
        "period_date",
        "readings_so_far",
        "double(exact_m) + other_m AS distance_so_far_m",
    )
