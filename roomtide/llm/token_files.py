"""Store a corpus as Huffman-coded token ids in binary files sorted by ``doc_id``.

A folder contains ``shards/*.tok`` and ``index``, a Parquet table with one row per shard segment.
All numbers are little-endian::

    shard    magic, u32 ids per block, u32 vocabulary size, u8 code length of each id, segments
    segment  u32 document count, u32 CRC-32 of the body, u64 body size, body
    body     i64 document ids, i64 token counts, u8 null flags for the document ids,
             i64 bit offset of each block within the codes, codes
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.filesystem import FileSystemPath
from roomtide.llm.batches import RaggedArray, rows_to_batch, slice_batches
from roomtide.llm.files import new_file, open_file
from roomtide.llm.frames import broadcast_with_code, select_texts
from roomtide.llm.huffman import HuffmanCode, limited_code_lengths
from roomtide.llm.tokenizer import load_encoder
from roomtide.operators.ordered import SkewAwareWindow, running_sum
from roomtide.operators.skew import get_shuffle_partitions, repartition_by
from roomtide.workspace import typed_literal, materialize

_MAGIC = b"HUFTOK01"
_SHARD_HEADER = "<8sII"
_SEGMENT_HEADER = "<IIQ"
_SEGMENT_BYTES = 1 << 20
_READ_BYTES = 4 << 20

_TOKENS = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})
_CODED = pa.schema(
    {
        "shard": pa.int32(),
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "codes": pa.binary(),
        "checkpoints": pa.binary(),
    }
)
_SEGMENTS = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_size: int = 256,
    shard_bytes: int = 64 << 20,
) -> None:
    """Write each row's token ids, followed by ``end_id``, using one corpus-wide Huffman code.

    Null or empty text produces only ``end_id``. Duplicate rows are preserved, null document ids
    sort first, and ties are ordered by their encoded bytes. Raises ``FileExistsError`` if the
    folder already has an index. Texts are tokenized once, and only compressed tokens are shuffled.
    """
    spark = documents.sparkSession
    output_path = FileSystemPath(spark, folder)
    if output_path.holds("index"):
        raise FileExistsError(f"{folder} already holds token files.")
    encoder = load_encoder(tokenizer_path)
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"The vocabulary has no id {end_id}.")

    tokens = materialize(
        _tokenize(documents, broadcast_with_code(spark, encoder), end_id)
    )
    token_counts = _count_ids(tokens, encoder.dtype, encoder.vocabulary_size)
    code_lengths = limited_code_lengths(token_counts, max_code_bits)
    codec = broadcast_with_code(spark, HuffmanCode(code_lengths, block_size))

    encoded_bytes = int(token_counts @ code_lengths) // 8
    num_shards = max(get_shuffle_partitions(tokens), -(-encoded_bytes // shard_bytes))
    encoded_df = _encode(
        tokens, encoder.dtype, codec, _compute_shard_boundaries(tokens, num_shards)
    )
    sorted_df = encoded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "doc_id", "codes"
    )
    segments = materialize(_write_shards(sorted_df, f"{output_path.uri}/shards", codec))

    index_df = SkewAwareWindow(segments, [], ["shard", "offset"]).scan(
        segments, end=running_sum("n_tokens")
    )
    index_df.selectExpr(*segments.columns, "end - n_tokens AS start").write.parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, optionally filtered to an inclusive id range.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian
    unsigned 32-bit integers. Only segments in the range are read. Corrupt segments raise an error.
    """
    shards_uri = f"{FileSystemPath(spark, folder).uri}/shards"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_segments in groupby(segments, itemgetter("file")):
            with open_file(shards_uri, file_name) as shard:
                codec = _read_code(shard)
                for segment in file_segments:
                    data = shard.read_at(segment["length"], segment["offset"])
                    yield _unpack_segment(data, codec, segment["start"])

    index_df = spark.read.parquet(f"{folder}/index")
    if id_range:
        min_id, max_id = id_range
        starts_after_range = (F.col("first_doc_id") > max_id).eqNullSafe(True)
        index_df = index_df.where(
            (F.col("last_doc_id") >= min_id) & ~starts_after_range
        )
    bucketed_df = index_df.withColumn("stretch", F.expr(f"offset DIV {_READ_BYTES}"))
    documents = (
        repartition_by(bucketed_df, "shard", "stretch")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_DOCUMENTS))
    )
    return (
        documents.where(F.col("doc_id").between(*id_range)) if id_range else documents
    )


def _tokenize(documents: DataFrame, encoder: Broadcast, end_id: int) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = encoder.value.ids(batch["text"])
            terminated_ids = RaggedArray(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                [batch["doc_id"], terminated_ids.to_binary()], schema=_TOKENS
            )

    return select_texts(documents).mapInArrow(
        tokenize_partition, from_arrow_schema(_TOKENS)
    )


def _count_ids(tokens: DataFrame, dtype: np.dtype, vocabulary_size: int) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocabulary_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids = RaggedArray.from_binary(batch["ids"], dtype).values
            local_counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "uses": local_counts[local_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _compute_shard_boundaries(tokens: DataFrame, num_shards: int) -> np.ndarray:
    """Return the inclusive upper id bound of every shard but the last. Reads only ``doc_id``."""
    quantiles = typed_literal(
        [n / num_shards for n in range(1, num_shards + 1)], "array<double>"
    )
    boundaries = F.percentile_approx("doc_id", quantiles, max(10_000, 4 * num_shards))
    return np.array(tokens.select(boundaries).first()[0] or [], np.int64)[:-1]


def _encode(
    tokens: DataFrame, dtype: np.dtype, codec: Broadcast, boundaries: np.ndarray
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", limit=256 << 10):
            ids = RaggedArray.from_binary(batch["ids"], dtype)
            shard_ids = np.searchsorted(
                boundaries, batch["doc_id"].fill_null(-(1 << 63)).to_numpy()
            )
            encoded = [part.to_binary() for part in codec.value.encode(ids)]
            yield pa.record_batch(
                [shard_ids, batch["doc_id"], ids.sizes, *encoded], schema=_CODED
            )

    return tokens.mapInArrow(encode_partition, from_arrow_schema(_CODED))


def _write_shards(sorted_df: DataFrame, shards_uri: str, codec: Broadcast) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "codes", _SEGMENT_BYTES)
        for shard_id, shard_batches in groupby(
            slices, lambda batch: batch["shard"][0].as_py()
        ):
            with new_file(shards_uri, ".tok") as (file_name, stream):
                _write_code(stream, codec.value)
                for batch in shard_batches:
                    byte_range = stream.tell(), stream.write(_pack_segment(batch))
                    id_range = batch["doc_id"][0].as_py(), batch["doc_id"][-1].as_py()
                    n_tokens = batch["n_tokens"].to_numpy().sum()
                    yield rows_to_batch(
                        [(file_name, shard_id, *byte_range, *id_range, n_tokens)],
                        _SEGMENTS,
                    )

    return sorted_df.mapInArrow(write_partition, from_arrow_schema(_SEGMENTS))


def _write_code(shard: pa.NativeFile, codec: HuffmanCode) -> None:
    shard.write(
        struct.pack(_SHARD_HEADER, _MAGIC, codec.block_size, len(codec.lengths))
    )
    shard.write(codec.lengths.tobytes())


def _read_code(shard: pa.NativeFile) -> HuffmanCode:
    header = shard.read(struct.calcsize(_SHARD_HEADER))
    magic, block_size, vocabulary_size = struct.unpack(_SHARD_HEADER, header)
    if magic != _MAGIC:
        raise ValueError("This is not a token shard.")
    return HuffmanCode(np.frombuffer(shard.read(vocabulary_size), np.uint8), block_size)


def _pack_segment(batch: pa.RecordBatch) -> bytes:
    codes = RaggedArray.from_binary(batch["codes"], np.uint8)
    checkpoints = RaggedArray.from_binary(batch["checkpoints"], np.int64)
    parts = (
        batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        batch["n_tokens"].to_numpy().astype("<i8"),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        (
            checkpoints.values + 8 * np.repeat(codes.bounds[:-1], checkpoints.sizes)
        ).astype("<i8"),
        codes.values,
    )
    body = b"".join(part.tobytes() for part in parts)
    return struct.pack(_SEGMENT_HEADER, len(batch), zlib.crc32(body), len(body)) + body


def _unpack_segment(data: bytes, codec: HuffmanCode, start: int) -> pa.RecordBatch:
    num_docs, checksum, body_size = struct.unpack_from(_SEGMENT_HEADER, data)
    body = data[struct.calcsize(_SEGMENT_HEADER) :]
    if (len(body), zlib.crc32(body)) != (body_size, checksum):
        raise ValueError("A segment of the token files is damaged.")
    reader = pa.BufferReader(body)
    doc_ids, doc_lengths = np.frombuffer(reader.read(16 * num_docs), "<i8").reshape(
        2, -1
    )
    is_null = np.frombuffer(reader.read(num_docs), bool)
    checkpoints = np.frombuffer(
        reader.read(8 * codec.blocks_of(doc_lengths).sum()), "<i8"
    )
    ids = codec.decode(reader.read(), checkpoints, doc_lengths)
    columns = [
        pa.array(doc_ids, mask=is_null),
        start + ids.bounds[:-1],
        doc_lengths,
        ids.to_binary(),
    ]
    return pa.record_batch(columns, schema=_DOCUMENTS)
