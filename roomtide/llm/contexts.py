"""Filter out coincidental seed matches by comparing the few words that follow each seed.

Split a passage into seed-length blocks. If it has two more blocks than edits, then two blocks are
unedited and each block between them has one edit (Vroland et al., 2016). So after one of its
seeds, either the next block matches the source exactly or the next two have at most two edits.
Seeds of common words match more often as a corpus grows, but their contexts rarely match that far.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    positions_within_runs,
    hash_integers,
    split_by_size,
    rolling_hashes,
)
from roomtide.llm.frames import keep_ids, exclude_ids
from roomtide.llm.seeds import SeedConfig
from roomtide.workspace import materialize

# Larger hubs would overload a task. They bypass this filter and are split by the search instead.
_WORDS_PER_BUCKET = 1 << 20
_CONTEXTS_AT_ONCE = 1 << 12
_NOBODY = np.iinfo(np.int32).max


def filter_pieces_by_context(
    pieces: DataFrame, words: DataFrame, uncovered: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Keep pieces with a seed whose context matches in an uncovered span and an earlier text."""
    width = seeding.seed_words
    columns = pieces.columns
    size = f"length + {2 * width}"
    pieces = pieces.withColumns(
        {n: F.expr(f"if(hub < 0, 1, {n})") for n in ("seeks", "offers")}
    )
    hub_sizes = pieces.groupBy("hub").agg(F.expr(f"sum({size}) AS size"))
    skewed_hubs = materialize(hub_sizes.filter(f"size > {_WORDS_PER_BUCKET}"))
    (total_words,) = pieces.selectExpr(f"coalesce(sum({size}), 0)").first()
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, total_words // _WORDS_PER_BUCKET)

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        return _filter_hub_pieces(bucket, width).select(columns)

    overlap_expr = (
        "filter(uncovered, s -> seeks > 0 AND s[0] < start + length AND s[1] > start)"
    )
    filtered = (
        exclude_ids(pieces, skewed_hubs, "hub")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.expr("collect_list((hub, start, length, seeks, offers)) AS pieces"))
        .join(uncovered, "doc_id", "left")
        .join(words, "doc_id")
        .selectExpr("doc_id", "words", "uncovered", "inline(pieces)")
        .withColumn("open", F.expr(overlap_expr))
        .selectExpr(
            *("doc_id", "hub", "start", "length", "offers"),
            "coalesce(array_min(open)[0], 0) AS low",
            "coalesce(array_max(open)[1], 0) AS high",
            f"rpad(substring(words, 4 * start + 1, 4 * ({size})), 4 * ({size})) AS words",
            f"int(pmod(hub, {num_buckets})) AS bucket",
        )
        .repartitionById(num_buckets, F.col("bucket"))
        .groupBy("bucket")
        .applyInArrow(filter_bucket, pieces.schema)
    )
    return (
        filtered
        if skewed_hubs.isEmpty()
        else filtered.union(keep_ids(pieces, skewed_hubs, "hub"))
    )


def _filter_hub_pieces(pieces: pa.Table, width: int) -> pa.Table:
    """Keep the pieces that still qualify as a query (``seeks``) or a source (``offers``).

    The input must contain all pieces of its hubs. Queries are limited to ``[low, high)``.
    """
    values, bounds = RaggedArray.from_binary(
        pieces["words"].combine_chunks(), np.uint32
    )
    names = "doc_id", "hub", "start", "length", "offers", "low", "high"
    ids, hubs, starts, lengths, offers, lows, highs = (
        pieces[name].to_numpy() for name in names
    )
    rows = np.arange(len(ids), dtype=np.int32).repeat(lengths - width + 1)
    offsets = positions_within_runs(lengths - width + 1)
    doc_ranks = np.unique(ids, return_inverse=True)[1].astype(np.int32)[rows]
    is_query = (offsets >= (lows - starts)[rows]) & (
        offsets + 2 * width <= (highs - starts)[rows]
    )
    ranks = np.where([offers[rows] > 0, is_query], [doc_ranks, -doc_ranks], _NOBODY)

    positions = bounds[rows] + offsets
    seeds = rolling_hashes(values, width)[positions] + hash_integers(hubs)[rows]
    seeds = np.unique(seeds, return_inverse=True)[1]
    min_source, neg_max_query = _rank_bounds_by_group(ranks, seeds)
    shared = np.flatnonzero((min_source < -neg_max_query)[seeds])
    rows, positions, seeds, ranks = (
        rows[shared],
        positions[shared],
        seeds[shared],
        ranks[:, shared],
    )

    contexts = seeds << 40 | (rolling_hashes(values, 3 * width)[positions] >> 24).view(
        np.int64
    )
    _, first_idx, contexts = np.unique(contexts, return_index=True, return_inverse=True)
    rank_bounds = _rank_bounds_by_group(ranks, contexts)
    seed_offsets = sizes_to_offsets(np.bincount(seeds[first_idx]))
    weights = _weights(width)
    context_offsets = np.arange(width, 3 * width)
    for span in split_by_size(np.diff(seed_offsets), _CONTEXTS_AT_ONCE):
        chunk = slice(seed_offsets[span.start], seed_offsets[span.stop])
        idx = first_idx[chunk, None]
        keys = values[positions[idx] + context_offsets] @ weights + hash_integers(
            seeds[idx]
        )
        rank_bounds[:, chunk] = _rank_bounds_by_shared_key(rank_bounds[:, chunk], keys)

    min_source, neg_max_query = rank_bounds[:, contexts]
    roles = {"seeks": min_source < -ranks[1], "offers": ranks[0] < -neg_max_query}
    roles = {
        name: np.bincount(rows[mask], minlength=len(ids)) > 0
        for name, mask in roles.items()
    }
    columns = {name: pieces[name] for name in names[:4]}
    columns |= {name: mask.astype(np.int32) for name, mask in roles.items()}
    return pa.table(columns).filter(roles["seeks"] | roles["offers"])


def _rank_bounds_by_group(ranks: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return each group's minimum source document rank and negated maximum query document rank."""
    rank_bounds = np.full((2, groups.max(initial=-1) + 1), _NOBODY, ranks.dtype)
    for role_bounds, role_ranks in zip(rank_bounds, ranks):
        np.minimum.at(role_bounds, groups, role_ranks)
    return rank_bounds


def _weights(width: int) -> np.ndarray:
    """Build weight columns that hash the first block, and both blocks minus any two words."""
    subsets = [range(width), *combinations(range(2 * width), 2 * width - 2)]
    weights = np.zeros((2 * width, len(subsets)), np.uint64)
    for column, subset in enumerate(subsets):
        weights[list(subset), column] = hash_integers(
            np.arange(1, len(subset) + 1)
        ) | np.uint64(1)
    return weights


def _rank_bounds_by_shared_key(ranks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each row of ``keys``, return the rank bounds over all rows that share a key with it."""
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    keys = np.sort(
        keys & ~mask | np.arange(len(keys), dtype=np.uint64)[:, None], axis=None
    )
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (keys[1:] ^ keys[:-1]) > mask
    shared = np.flatnonzero(~(is_new & np.roll(is_new, -1)))
    rows = (keys[shared] & mask).view(np.int64)
    groups = np.cumsum(is_new[shared]) - 1
    rank_bounds = _rank_bounds_by_group(ranks[:, rows], groups)[:, groups]
    return _rank_bounds_by_group(
        np.hstack([ranks, rank_bounds]), np.append(np.arange(ranks.shape[1]), rows)
    )
