"""Count tokens exactly, encoding very large documents as overlapping chunks across tasks.

A tokenizer splits text from left to right into pre-tokens (pieces) and encodes each independently.
A chunk may begin mid-piece and so be misaligned with the previous chunk. However, once two scans
start a piece at the same offset, they agree for the rest of the text. Adjacent chunks are therefore
spliced at a piece with the same offsets and token ids in both, away from the chunk edges.

The token counts before that piece give the difference between tokenizing from the left chunk's
start and from the right chunk's start. These differences sum to the total for the text, so each
chunk boundary (``seam``) can be resolved independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.llm.batches import rows_to_batch, byte_sizes, slice_batches
from roomtide.llm.frames import broadcast_with_code, select_texts
from roomtide.llm.tokenizer import load_encoder
from roomtide.operators.skew import repartition_by
from roomtide.workspace import materialize

_WIDENING = 8

_COUNTS = pa.schema(
    {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_tokens": pa.int64()}
)
# ``origin`` and ``next_seam`` are character offsets in the full text; ``n_chars`` is its length.
_CHUNKS = pa.schema(
    {
        "row": pa.int64(),
        "n_chars": pa.int64(),
        "origin": pa.int64(),
        "starts_at_seam": pa.bool_(),
        "next_seam": pa.int64(),
        "text": pa.string(),
    }
)
# One row per piece that a chunk finds in a boundary's overlap. ``tokens`` is the chunk's token
# count before the piece: positive for the left chunk and negative for the right chunk.
_SIGHTINGS = pa.schema(
    {
        "row": pa.int64(),
        "origin": pa.int64(),
        "seam": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "tokens": pa.int64(),
    }
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, including duplicates and null ids.

    Null and empty texts have zero bytes and tokens. Texts long enough for two chunks are split.
    If an overlap has no common piece, e.g. inside a very long word, only that boundary is retried,
    widening the overlap until it contains one or reaches the end of the text. Counts are always
    exact.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    encoder = broadcast_with_code(documents.sparkSession, load_encoder(tokenizer_path))
    texts = select_texts(documents)
    n_bytes = F.octet_length("text").cast("bigint")
    is_long = n_bytes >= 2 * chunk_chars
    short_counts = _count_unchunked_tokens(texts.where(~is_long), encoder)

    metadata_cols = {"row": F.monotonically_increasing_id(), "n_bytes": n_bytes}
    long_texts = materialize(texts.where(is_long).withColumns(metadata_cols))
    if long_texts.isEmpty():
        return short_counts
    boundaries = reduce(
        DataFrame.union,
        _resolve_chunk_boundaries(long_texts, encoder, chunk_chars, overlap),
    )
    long_counts = boundaries.groupBy("row").agg(F.sum("tokens").alias("n_tokens"))
    return short_counts.union(
        long_texts.join(long_counts, "row").select(*_COUNTS.names)
    )


def _count_unchunked_tokens(texts: DataFrame, encoder: Broadcast) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes = [byte_sizes(batch["text"]), encoder.value.ids(batch["text"]).sizes]
            yield pa.record_batch([batch["doc_id"], *sizes], schema=_COUNTS)

    return texts.mapInArrow(count_batch_tokens, from_arrow_schema(_COUNTS))


def _resolve_chunk_boundaries(
    texts: DataFrame, encoder: Broadcast, chunk_chars: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield the boundaries resolved in each attempt, retrying failures with a wider overlap."""
    pending = texts.withColumn("failed", F.lit(None).cast("array<array<bigint>>"))
    while True:
        chunks = repartition_by(
            _split_into_chunks(pending, chunk_chars, overlap), "row", "origin"
        )
        boundaries = materialize(
            _splice_chunks(_sight_pieces(chunks, encoder, overlap))
        )
        yield boundaries.where("tokens IS NOT NULL")
        failed = boundaries.where("tokens IS NULL")
        if failed.isEmpty():
            return
        failed_by_row = failed.groupBy("row").agg(
            F.expr("collect_list(array(origin, seam)) AS failed")
        )
        pending = texts.join(failed_by_row, "row")
        overlap = overlap * _WIDENING


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return the chunks on both sides of each ``failed`` boundary, or initially all chunks."""

    def split_text(
        row: int, text: str, failed: list[list[int]] | None
    ) -> Iterator[tuple]:
        boundary_by_origin = (
            _merge_failed_boundaries(failed)
            if failed
            else _get_uniform_boundaries(len(text), chunk_chars)
        )
        boundaries = set(boundary_by_origin.values())
        for origin in boundaries.union(boundary_by_origin):
            end = boundary_by_origin.get(origin, origin) + overlap
            yield row, len(text), origin, origin in boundaries, boundary_by_origin.get(
                origin
            ), text[origin:end]

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = [
                chunk for record in batch.to_pylist() for chunk in split_text(**record)
            ]
            yield rows_to_batch(rows, _CHUNKS)

    return texts.select("row", "text", "failed").mapInArrow(
        generate_chunks, from_arrow_schema(_CHUNKS)
    )


def _get_uniform_boundaries(n_chars: int, chunk_chars: int) -> dict[int, int]:
    """Map each chunk's start offset to its end boundary. The last chunk includes the remainder."""
    origins = range(0, max(1, n_chars - chunk_chars + 1), chunk_chars)
    return dict(pairwise([*origins, n_chars]))


def _merge_failed_boundaries(failed: list[list[int]]) -> dict[int, int]:
    """Keep only the last of consecutive failed boundaries, to avoid re-encoding a long word."""
    origin_by_boundary: dict[int, int] = {}
    for origin, boundary in sorted(failed):
        origin_by_boundary[boundary] = origin_by_boundary.pop(origin, origin)
    return {origin: boundary for boundary, origin in origin_by_boundary.items()}


def _sight_pieces(chunks: DataFrame, encoder: Broadcast, overlap: int) -> DataFrame:
    """Encode each chunk and return only the pieces in its overlap regions."""

    def extract_overlap_pieces(
        row: int,
        n_chars: int,
        origin: int,
        starts_at_seam: bool,
        next_seam: int | None,
        text: str,
    ) -> Iterator[tuple]:
        ids, offsets, piece_indices = encoder.value.scan(text)
        pieces = [
            (origin + offsets[first][0], origin + offsets[stop - 1][1], first, stop)
            for first, stop in _iter_inner_piece_ranges(piece_indices)
        ]
        # Chunking can break a special token into ordinary pieces up to this far from the edge.
        margin = encoder.value.longest_added_token
        sign_by_boundary = {origin: -1} if starts_at_seam else {}
        if next_seam is not None:
            sign_by_boundary[next_seam] = 1
            # This sentinel row never matches. It records the boundary even if no piece is found.
            yield row, origin, next_seam, None, None, None, None
        for boundary, sign in sign_by_boundary.items():
            for start, end, first, stop in pieces:
                if boundary + margin <= start and end <= boundary + overlap - margin:
                    yield row, origin, boundary, start, end, ids[
                        first:stop
                    ], sign * first
            if boundary + overlap >= n_chars:
                # All scans align at the end of the text, so it is always a valid splice point.
                yield row, origin, boundary, n_chars, n_chars, [], sign * len(ids)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = [
                piece
                for chunk in batch.to_pylist()
                for piece in extract_overlap_pieces(**chunk)
            ]
            yield rows_to_batch(rows, _SIGHTINGS)

    return chunks.mapInArrow(encode_batches, from_arrow_schema(_SIGHTINGS))


def _iter_inner_piece_ranges(piece_indices: list[int]) -> Iterator[tuple[int, int]]:
    """Yield each piece's token range, skipping the first and last since they may be truncated."""
    first = 0
    for _, tokens in groupby(piece_indices):
        stop = first + len(list(tokens))
        if first > 0 and stop < len(piece_indices):
            yield first, stop
        first = stop


def _splice_chunks(overlap_pieces: DataFrame) -> DataFrame:
    """Splice adjacent chunks at their first common piece.

    Returns ``(row, seam, origin, tokens)``, where ``tokens`` is null if there is no common piece.
    """
    is_common = "count(*) = 2 AND min(origin) < max(origin) AS is_common"
    left_origin = F.min("origin").alias("origin")
    return (
        overlap_pieces.repartition("row", "seam")
        .groupBy("row", "seam", "start", "end", "ids")
        .agg(left_origin, F.sum("tokens").alias("tokens"), F.expr(is_common))
        .groupBy("row", "seam")
        .agg(
            left_origin,
            F.expr("min_by(tokens, start) FILTER (WHERE is_common) AS tokens"),
        )
    )
