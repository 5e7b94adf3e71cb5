"""UTC time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
SECOND_MICROS = 1_000_000

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Timestamps are 64-bit microsecond counts, covering about 292,000 years before and after 1970.
MAX_MILLIS = (2**63 - 1) // 1000


def _floor_seconds_sql(
    timestamp: str, bucket_seconds: int, offset_seconds: int = 0
) -> str:
    seconds_sql = f"(unix_seconds({timestamp}) - {offset_seconds})"
    return f"({seconds_sql} - pmod({seconds_sql}, {bucket_seconds}))"


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return F.expr(
        f"{_floor_seconds_sql(timestamp, bucket_seconds)} div {bucket_seconds}"
    )


def time_bucket_start(timestamp: str, bucket_seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``bucket_seconds`` since the epoch."""
    return F.expr(f"timestamp_seconds({_floor_seconds_sql(timestamp, bucket_seconds)})")


def utc_date(timestamp: str, day_start_seconds: int = 0) -> Column:
    """Return the UTC date, with days starting ``day_start_seconds`` after midnight."""
    midnight_sql = _floor_seconds_sql(timestamp, DAY_SECONDS, day_start_seconds)
    return F.expr(f"date_from_unix_date(int({midnight_sql} div {DAY_SECONDS}))")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.expr(
        f"int(pmod(unix_seconds({timestamp}), {DAY_SECONDS}) div {HOUR_SECONDS})"
    )


def from_millis_sql(millis: str) -> str:
    """Build SQL that converts epoch milliseconds to a timestamp, or null if out of range."""
    return f"if({millis} BETWEEN -{MAX_MILLIS} AND {MAX_MILLIS}, timestamp_millis({millis}), NULL)"


def from_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.expr(from_millis_sql(millis))


def parse_date(text: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return F.expr(
        rf"if({text} RLIKE r'^{DATE_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def parse_utc_time(text: str) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    matches_format = rf"{text} RLIKE r'^{DATE_PATTERN} {CLOCK_PATTERN}\z'"
    return F.expr(f"if({matches_format}, try_cast({text} || 'Z' AS timestamp), NULL)")
