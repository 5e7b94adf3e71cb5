"""Shuffle integer tables as packed blocks to avoid the overhead of one Spark row per entry.

A table is a columnar array of shape ``(fields, entries)``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.llm.batches import rows_to_batch

BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "entries": pa.int32(), "block": pa.binary()}
)


def pack_buckets(table: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hash-partition entries into blocks, grouping bytes by significance for better compression."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    bucketed = table.astype("<i8", copy=False).take(
        np.argsort(bucket_ids, kind="stable"), axis=1
    )
    byte_planes = (
        bucketed.view(np.uint8).reshape(*bucketed.shape, 8).transpose(0, 2, 1).copy()
    )
    rows, offset, codec = [], 0, pa.Codec("zstd")
    for bucket_id, num_entries in enumerate(np.bincount(bucket_ids).tolist()):
        if num_entries:
            block = byte_planes[..., offset : offset + num_entries].flatten()
            rows.append((bucket_id, num_entries, codec.compress(block, asbytes=True)))
            offset += num_entries
    return rows_to_batch(rows, BLOCK_SCHEMA)


def map_buckets(
    blocks_df: DataFrame,
    buckets: int,
    num_fields: int,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Repartition blocks by bucket and apply ``func`` to each bucket's unpacked table."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        byte_planes = [
            np.frombuffer(
                codec.decompress(block, 8 * num_fields * n), np.uint8
            ).reshape(num_fields, 8, n)
            for n, block in zip(
                bucket["entries"].to_pylist(), bucket["block"].to_pylist()
            )
        ]
        table = np.stack(
            np.concatenate(byte_planes, axis=2).swapaxes(0, 1), axis=2
        ).view("<i8")[..., 0]
        byte_planes.clear()
        return pa.Table.from_batches([func(table)])

    partitioned_df = blocks_df.repartitionById(buckets, F.col("bucket"))
    return partitioned_df.groupBy("bucket").applyInArrow(
        process_bucket, from_arrow_schema(schema)
    )
