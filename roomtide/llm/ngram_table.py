"""A character model that scales to any number of n-grams.

A key packs up to four 16-bit characters. A context uses the key of an n-gram whose last character
is zero, so one table stores the n-grams and contexts of every order.
"""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.filesystem import FileSystemPath
from roomtide.llm.lattice import NGRAM_ORDER, CharacterModel
from roomtide.task_files import resolve_file_system
from roomtide.workspace import materialize, new_scratch_path

_KEYS_PER_FILE = 1 << 16
_REMEMBERED_FILES = 128


def build_character_model(counts: DataFrame, max_in_memory: int) -> CharacterModel:
    """Build a model from all ``(gram, uses)`` rows, in memory or backed by shared storage."""
    counts = materialize(counts)
    if counts.count() <= max_in_memory:
        table = counts.toArrow()
        packed = table["gram"].to_numpy().astype(">i8").tobytes().decode("utf-16-be")
        ngrams = (
            packed[n : n + NGRAM_ORDER] for n in range(0, len(packed), NGRAM_ORDER)
        )
        return CharacterModel(dict(zip(ngrams, table["uses"].to_pylist())))

    suffixes = ["gram", *(f"gram & {(1 << 16 * n) - 1}" for n in range(1, NGRAM_ORDER))]
    keys = ", ".join(f"{suffix}, {suffix} & ~65535" for suffix in suffixes)
    key_counts = counts.selectExpr(f"explode(array({keys})) AS key", "uses")
    totals = materialize(key_counts.groupBy("key").agg(F.sum("uses").alias("uses")))
    store = _NgramStore(totals, max_in_memory)
    alphabet_size = totals.filter("key BETWEEN 1 AND 65535").count()
    return CharacterModel.from_totals(
        _NgramCountsView(store, ""), _NgramCountsView(store, "\0"), alphabet_size
    )


class _NgramStore:
    """Counts by key, with the most frequent in memory and the rest read lazily from sorted files."""

    def __init__(self, totals: DataFrame, max_in_memory: int):
        spark = totals.sparkSession
        most_frequent = (
            totals.orderBy(F.desc("uses"), "key").limit(max_in_memory).toArrow()
        )
        self._commonest = dict(
            zip(most_frequent["key"].to_pylist(), most_frequent["uses"].to_pylist())
        )
        self._uri = FileSystemPath(spark, new_scratch_path(spark, "ngrams")).uri
        totals.orderBy("key").write.option("maxRecordsPerFile", _KEYS_PER_FILE).parquet(
            self._uri
        )
        file_keys = spark.read.parquet(self._uri).select("_metadata.file_name", "key")
        min_keys = file_keys.groupBy("file_name").min("key").collect()
        self._files = sorted((key, name) for name, key in min_keys)
        self._read: dict[str, list[np.ndarray]] = {}

    def uses(self, key: int) -> int:
        if key in self._commonest:
            return self._commonest[key]
        file_index = bisect_right(self._files, key, key=lambda file: file[0]) - 1
        keys, counts = self._columns(self._files[max(file_index, 0)][1])
        row_index = keys.searchsorted(key, side="right") - 1
        return int(counts[row_index]) if keys[row_index] == key else 0

    def _columns(self, name: str) -> list[np.ndarray]:
        columns = self._read.pop(name, None)
        if columns is None:
            filesystem, directory = resolve_file_system(self._uri)
            with pq.ParquetFile(f"{directory}/{name}", filesystem=filesystem) as file:
                columns = [
                    column.to_numpy() for column in file.read(use_threads=False).columns
                ]
            if len(self._read) >= _REMEMBERED_FILES:
                del self._read[next(iter(self._read))]
        self._read[name] = columns
        return columns


class _NgramCountsView(NamedTuple):
    table: _NgramStore
    ending: str

    def get(self, ngram: str, default: int = 0, /) -> int:
        if max(ngram, default="") > "\uffff":
            return default
        packed = (ngram + self.ending).rjust(NGRAM_ORDER, "\0").encode("utf-16-be")
        return self.table.uses(int.from_bytes(packed, signed=True)) or default
