"""Helpers for shared scratch directories, cached DataFrames and temporary session settings."""

from __future__ import annotations

import json
import re
import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark's default timestamp encoding has no min/max statistics for file skipping, and supports a
# narrower range of timestamps.
TIMESTAMP_STATISTICS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"
_MATERIALIZED_PATHS: ContextVar[list[str]] = ContextVar("materialized")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="roomtide-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/roomtide/{prefix}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database located in the shared directory and return its name."""
    name = f"roomtide_{uuid.uuid4().hex}"
    location = FileSystemPath(spark, new_scratch_path(spark, "database")).uri
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", {"location": location})
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and lets the planner choose
    join strategies from the actual data size instead of an estimate.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    _MATERIALIZED_PATHS.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, join_key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that joins on ``join_key`` don't reshuffle these rows.

    Bucketing requires a catalog table. The table is dropped, but the DataFrame remains usable.
    """
    spark = rows.sparkSession
    table_name = f"roomtide_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "rows")
    num_buckets = int(spark.conf.get(_SHUFFLE_TASKS_SETTING))
    _MATERIALIZED_PATHS.get([]).append(path)
    writer = rows.repartition(num_buckets, join_key).write.bucketBy(
        num_buckets, join_key
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=FileSystemPath(spark, path).uri,
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def releasing_materialized(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread materialized inside the block.

    Any results needed afterwards must be written out before the block ends.
    """
    paths: list[str] = []
    token = _MATERIALIZED_PATHS.set(paths)
    try:
        yield
    finally:
        _MATERIALIZED_PATHS.reset(token)
        for parent, _, name in (path.rpartition("/") for path in paths):
            FileSystemPath(spark, parent).remove_subfolder(name)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append writer with its own attempt ID, to avoid committing a failed job's files."""
    attempt_id = secrets.randbits(31)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single constant-folded literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame that needs no Python workers."""
    rows_literal = typed_literal(rows, f"array<struct<{schema}>>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows_literal))
        .filter(F.lit(bool(rows)))
    )


def materialize_as_literal_df(rows: DataFrame) -> DataFrame:
    """Collect a small DataFrame of strings and numbers and return it as a literal DataFrame."""
    records = [row.asDict() for row in rows.collect()]
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
    return create_literal_df(rows.sparkSession, records, schema)


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame to executor memory and disk for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of the block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Apply defaults for unset session settings for the duration of the block."""
    return settings(
        spark, {k: v for k, v in values.items() if spark.conf.get(k, None) is None}
    )
