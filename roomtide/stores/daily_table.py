"""Date-partitioned Parquet tables where rerunning a day overwrites only that partition."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from roomtide.filesystem import FileSystemPath
from roomtide.workspace import materialize, settings

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_day_partitions(
    df: DataFrame, path: str, day_col: str, days: Sequence[date] = ()
) -> DataFrame:
    """Overwrite the partitions in ``df``, truncate any others in ``days``, and return the table."""
    spark, df = df.sparkSession, materialize(df) if days else df
    (
        df.hint("rebalance", day_col)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=day_col)
    )
    written_days = (
        {day for (day,) in df.select(day_col).distinct().collect()} if days else set()
    )
    for empty_day in set(days) - written_days:
        if FileSystemPath(spark, path).holds(f"{day_col}={empty_day}"):
            view = f"daily_{uuid.uuid4().hex}"
            spark.read.schema(df.schema).parquet(path).createTempView(view)
            empty_partition(df.drop(day_col), view, day_col, str(empty_day))
            spark.catalog.dropTempView(view)
    return spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def empty_partition(
    schema_df: DataFrame, table: str, column: str, value: str | None
) -> None:
    """Truncate one partition. ``schema_df`` supplies the table's non-partition columns."""
    statement = f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({column} = :value) TABLE {{none}}"
    # Use static mode because dynamic overwrite skips partitions with no incoming rows.
    with settings(schema_df.sparkSession, {OVERWRITE_MODE: "static"}):
        schema_df.sparkSession.sql(
            statement, {"table": table, "value": value}, none=schema_df.limit(0)
        )
