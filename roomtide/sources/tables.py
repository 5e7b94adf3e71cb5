"""Batch and streaming Parquet readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.filesystem import FileSystemPath
from roomtide.schemas import TABLE_SCHEMAS
from roomtide.sources.gift_dictionary import GiftDictionary
from roomtide.sources.lexicon import Lexicon

_MIN_SPLIT_BYTES = 4 << 20


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Parquet directory, oldest files first. A single file yields one micro-batch."""
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = FileSystemPath(spark, path)
    if location.is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, _, file_name = location.uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


class DataFolder:
    """A directory of input tables, each stored as a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._path}/{table}.parquet"

    def read(self, table: str, spread: bool = False) -> DataFrame:
        """Batch-read the table. Set ``spread`` to repartition small inputs for heavy per-row work."""
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        return self._spread(table, df) if spread else df

    def stream(self, table: str, spread: bool = False) -> DataFrame:
        """Stream the table. Set ``spread`` to repartition small inputs for heavy per-row work."""
        df = stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])
        return self._spread(table, df) if spread else df

    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("lexicon"))

    def gift_dictionary(self) -> GiftDictionary:
        return GiftDictionary(self.read("kv_store"))

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        """Repartition the table only if it is too small to give each core an input split."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = FileSystemPath(self.spark, self.path(table)).is_smaller_than(
            num_cores * _MIN_SPLIT_BYTES
        )
        return df.repartition(num_cores) if is_small else df
