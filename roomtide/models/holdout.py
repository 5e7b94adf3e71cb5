"""Time-based train/test split that holds out the last week of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY_SECONDS

WEEK_SECONDS = 7 * DAY_SECONDS


def last_week_start(chats: DataFrame) -> int:
    """Return the start of the archive's last seven UTC calendar days, in epoch seconds."""
    latest_timestamp = chats.agg(F.unix_seconds(F.max("sent_at"))).first()[0] or 0
    return (latest_timestamp // DAY_SECONDS + 1) * DAY_SECONDS - WEEK_SECONDS
