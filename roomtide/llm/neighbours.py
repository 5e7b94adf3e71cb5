"""Approximate nearest neighbours by cosine similarity: multiprobe LSH, then exact reranking.

Buckets are partitioned into cells. A task processes a tile: one block of a cell's vectors and one
block of the queries that probe it. Candidates are scored locally, and only the top k are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.llm.frames import bounded_sample, deduplicate_by_key, broadcast_with_code
from roomtide.llm.multiprobe import HashTables
from roomtide.operators.skew import join_lookup, repartition_by
from roomtide.workspace import materialize

# Slot width as a multiple of the typical distance to the k-th nearest neighbour.
_WIDTH_PER_RADIUS = 2.5
_ROWS_PER_BUCKET = 32
_SCORE_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 256

_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class NeighbourIndex:
    """An LSH index over all valid ``(vec_id, embedding)`` rows.

    A row is skipped if its id is null, or its vector is null, zero, not of the most common length,
    or contains a null or non-finite value. Rows are deduplicated by id, keeping the greatest
    vector. The slot width is estimated from a sample of ``sample_rows`` rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 16,
        sample_rows: int = 4096,
        block_bytes: int = 8 << 20,
        seed: int = 0,
    ):
        spark = vectors.sparkSession
        vectors = _filter_valid_vectors(vectors)
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        self._dimension, num_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        self._block_rows = max(1, block_bytes // (8 * self._dimension))
        self._cells = max(1, math.ceil(2 * num_rows / self._block_rows))

        vectors = self._comparable(vectors)
        sample_table = bounded_sample(vectors, "vec_id", sample_rows, seed).toArrow()
        sample = _l2_normalise(
            _to_scaled_matrix(
                sample_table["embedding"].combine_chunks(), self._dimension
            )
        )
        radius = (
            np.median(_knn_radii(sample[:_QUERY_BATCH_SIZE], sample, 5))
            if num_rows
            else 1
        )
        num_hashes = math.ceil(math.log2(max(num_rows / _ROWS_PER_BUCKET, 2)))
        width = _WIDTH_PER_RADIUS * max(radius, 0.05)
        self._sample = broadcast_with_code(spark, sample)
        self._tables = broadcast_with_code(
            spark, HashTables(self._dimension, tables, num_hashes, width, seed)
        )
        self._members = self._hashed(vectors)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.98,
        max_probes: int = 2048,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k``, excluding its own id.

        The score is the exact cosine similarity in double precision, and ties go to the smaller id.
        Queries follow the same schema, validation and deduplication rules as the indexed rows.

        A query first probes its own bucket in each table. Its ``k``-th neighbour there, or in the
        sample, gives an upper bound on the true ``k``-th distance. Probing continues until a point
        at that distance would be found with probability ``recall``. If that takes more than
        ``max_probes`` per table, or finds fewer than ``k`` neighbours, the query falls back to a
        full scan of one table.
        """
        hashed = self._hashed(self._comparable(_filter_valid_vectors(queries)))
        queries = hashed.where("`table` = 0").select("vec_id", "embedding")
        initial_probes = hashed.selectExpr(
            "vec_id", "embedding", "cell", "array(bucket) AS buckets"
        )
        top_k = materialize(
            _rank_candidates(self._candidates(self._members, initial_probes, k), k)
        )

        kth_scores = top_k.where(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        queries = queries.join(kth_scores, "vec_id", "left")
        probe_plans = materialize(self._plan(queries, k, recall, max_probes))
        extra_probes = probe_plans.select("vec_id", "embedding", F.inline("visits"))
        extra_candidates = self._candidates(self._members, extra_probes, k)
        top_k = materialize(
            _rank_candidates(extra_candidates.union(top_k.drop("rank")), k)
        )

        complete = top_k.where(f"rank = {k}").selectExpr("query_id AS vec_id", "rank")
        fallback_queries = probe_plans.join(complete, "vec_id", "left").where(
            "visits IS NULL OR rank IS NULL"
        )
        if fallback_queries.isEmpty():
            return top_k
        first_table = self._members.where("`table` = 0").withColumn(
            "bucket", F.expr("0L")
        )
        all_cells_expr = f"explode(sequence(0L, {self._cells - 1})) AS cell"
        full_scan_probes = fallback_queries.selectExpr(
            "vec_id", "embedding", all_cells_expr, "array(0L) AS buckets"
        )
        return _rank_candidates(
            self._candidates(first_table, full_scan_probes, k).union(
                top_k.drop("rank")
            ),
            k,
        )

    def _comparable(self, vectors: DataFrame) -> DataFrame:
        same_length = vectors.where(F.size("embedding") == self._dimension)
        return deduplicate_by_key(same_length, "vec_id", "embedding")

    def _hashed(self, vectors: DataFrame) -> DataFrame:
        """Return one ``(vec_id, embedding, table, bucket, cell)`` row per vector and table."""
        tables = self._tables
        dimension = self._dimension
        num_cells = self._cells

        @F.arrow_udf("array<bigint>")
        def compute_buckets(embeddings: pa.Array) -> pa.Array:
            buckets = tables.value.buckets(
                _l2_normalise(_to_scaled_matrix(embeddings, dimension))
            )
            return pa.array(list(buckets), pa.list_(pa.int64()))

        return (
            materialize(vectors.withColumn("buckets", compute_buckets("embedding")))
            .select(
                "vec_id", "embedding", F.posexplode("buckets").alias("table", "bucket")
            )
            .withColumn(
                "cell", F.expr(f"`table` * {num_cells}L + pmod(bucket, {num_cells})")
            )
        )

    def _plan(
        self, queries: DataFrame, k: int, recall: float, max_probes: int
    ) -> DataFrame:
        """Add ``visits``: extra buckets to probe, by cell, or null if ``max_probes`` is too low."""
        tables = self._tables
        sample = self._sample
        num_cells = self._cells
        dimension = self._dimension

        def plan_probes(unit: np.ndarray, radius: float) -> list[dict] | None:
            probes_by_table = tables.value.probes(unit, radius, recall, max_probes)
            return probes_by_table and [
                {
                    "cell": table * num_cells + cell,
                    "buckets": extra_buckets[extra_buckets % num_cells == cell],
                }
                for table, extra_buckets in enumerate(
                    buckets[1:] for buckets in probes_by_table
                )
                for cell in np.unique(extra_buckets % num_cells)
            ]

        def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            probe_type = pa.struct(
                {"cell": pa.int64(), "buckets": pa.list_(pa.int64())}
            )
            for batch in batches:
                for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch.slice(offset, _QUERY_BATCH_SIZE)
                    unit_vectors = _l2_normalise(
                        _to_scaled_matrix(chunk["embedding"], dimension)
                    )
                    kth_distances = _cosine_to_euclidean(
                        chunk["floor"].fill_null(-1.0).to_numpy()
                    )
                    radii = np.minimum(
                        _knn_radii(unit_vectors, sample.value, k), kth_distances
                    )
                    probes = pa.array(
                        map(plan_probes, unit_vectors, radii), pa.list_(probe_type)
                    )
                    yield chunk.append_column("visits", probes)

        schema = f"{queries.schema.toDDL()}, visits array<struct<cell long, buckets array<long>>>"
        return repartition_by(queries, "vec_id").mapInArrow(plan_batches, schema)

    def _candidates(self, members: DataFrame, probes: DataFrame, k: int) -> DataFrame:
        """Score queries against the buckets they probe. Skewed cells are split on both sides."""
        num_blocks = F.ceil(F.count("*") / self._block_rows).cast("int")
        block_counts = materialize(
            members.groupBy("cell")
            .agg(num_blocks.alias("member_blocks"))
            .join(probes.groupBy("cell").agg(num_blocks.alias("probe_blocks")), "cell")
        )
        tile_keys = ("cell", "member_block", "probe_block")
        dimension = self._dimension

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            tiled = join_lookup(df, block_counts, "cell").selectExpr(
                *df.columns,
                f"pmod(hash(vec_id), {side}_blocks) AS {side}_block",
                f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
            )
            return repartition_by(tiled, *tile_keys).groupBy(*tile_keys)

        def score_tile(members: pa.Table, probes: pa.Table) -> pa.Table:
            return _top_k_in_tile(members, probes, dimension, k)

        member_tiles = group_by_tile(members.drop("table"), "member", "probe")
        probe_tiles = group_by_tile(probes, "probe", "member")
        return member_tiles.cogroup(probe_tiles).applyInArrow(
            score_tile, from_arrow_schema(_CANDIDATE_SCHEMA)
        )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates across tables, rank them and keep the top ``k`` per query."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _to_scaled_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two (exact) to avoid overflow."""
    matrix = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _knn_radii(unit_vectors: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Return a radius for each vector that contains ``k`` neighbours other than itself."""
    if len(sample) <= k:
        return np.full(len(unit_vectors), 2.0)
    return _cosine_to_euclidean(
        -np.partition(-(unit_vectors @ sample.T), k, axis=1)[:, k]
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _top_k_in_tile(
    members: pa.Table, probes: pa.Table, dimension: int, k: int
) -> pa.Table:
    if not len(members) or not len(probes):
        return _CANDIDATE_SCHEMA.empty_table()
    members = members.sort_by("bucket")
    buckets = members["bucket"].to_numpy()
    ids = members["vec_id"].to_numpy()
    query_ids = probes["vec_id"].to_numpy()
    probe_lists = probes["buckets"].combine_chunks()
    vectors, queries = (
        _to_scaled_matrix(t["embedding"].combine_chunks(), dimension)
        for t in (members, probes)
    )
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)

    order = np.argsort(probe_buckets := probe_lists.flatten().to_numpy())
    probe_buckets = probe_buckets[order]
    query_indices = probe_lists.value_parent_indices().to_numpy()[order]
    best_scores = np.full((len(probes), k), -np.inf)
    best_ids = np.zeros((len(probes), k), np.int64)
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(probe_buckets)) + 1, len(probe_buckets)]
    ):
        bucket_slice = slice(
            *np.searchsorted(buckets, [probe_buckets[start], probe_buckets[start] + 1])
        )
        num_batches = math.ceil(
            (stop - start)
            * (bucket_slice.stop - bucket_slice.start)
            / _SCORE_BATCH_SIZE
        )
        for batch_indices in (
            np.array_split(query_indices[start:stop], num_batches)
            if num_batches
            else ()
        ):
            # Unlike matmul, einsum uses a fixed summation order, so identical vectors tie exactly.
            scores = np.einsum(
                "qd,rd->qr", queries[batch_indices], vectors[bucket_slice]
            )
            scores /= np.outer(query_norms[batch_indices], norms[bucket_slice])
            scores[query_ids[batch_indices, None] == ids[bucket_slice]] = -np.inf
            candidate_ids = np.hstack(
                [
                    best_ids[batch_indices],
                    np.broadcast_to(ids[bucket_slice], scores.shape),
                ]
            )
            scores = np.hstack([best_scores[batch_indices], scores])
            top_indices = (
                np.arange(len(batch_indices))[:, None],
                np.lexsort((candidate_ids, -scores))[:, :k],
            )
            best_scores[batch_indices], best_ids[batch_indices] = (
                scores[top_indices],
                candidate_ids[top_indices],
            )

    valid_mask = np.isfinite(best_scores)
    columns = [
        query_ids[np.nonzero(valid_mask)[0]],
        best_ids[valid_mask],
        best_scores[valid_mask],
    ]
    return pa.table(columns, schema=_CANDIDATE_SCHEMA)
