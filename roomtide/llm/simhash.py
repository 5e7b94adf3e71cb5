"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    positions_within_runs,
    split_by_size,
)
from roomtide.llm.frames import deduplicate_by_key, select_texts, exclude_ids
from roomtide.llm.pigeonring import BITS, PigeonringFilter
from roomtide.operators.graph import connected_components
from roomtide.operators.skew import broadcast_if_few, skew_join, repartition_by
from roomtide.workspace import typed_literal, materialize

_SHINGLE_BATCH_SIZE = 60_000
_VALUE_BATCH_SIZE = 16_384


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. The search is exact. Null texts and texts without
    words have fingerprint 0 and are matched normally. Rows with a null id are matched too; a group
    of only such rows has a null component. Fingerprints are deduplicated before comparison.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    ring_filter = PigeonringFilter.cheapest(max_distance, distinct_fingerprints.count())
    # Materialize the edges so no task chains two Python steps, doubling its executor's workers.
    roots = connected_components(
        materialize(
            find_near_duplicate_edges(distinct_fingerprints, ring_filter, block_size)
        )
    )
    fingerprint_roots = materialize(
        distinct_fingerprints.join(
            roots, F.col("fingerprint") == F.col("node"), "left"
        ).selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    )
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = skew_join(fingerprint_roots, component_ids, "root", "inner")
    labelled = skew_join(fingerprints, materialize(components), "fingerprint", "inner")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group.

    Rows are first deduplicated by id, including null ids, keeping the row with the greatest text.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter("NOT doc_id <=> component_id").select("doc_id")
    )
    return exclude_ids(documents, duplicate_ids)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, the bitwise strict majority of a text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles, including duplicates, are
    space-joined and hashed with XXH64. A text shorter than one shingle counts as a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(seed))
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                compute_simhash(text.as_py())
                for text in batch["text"].cast(pa.binary())
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(values, "int64")
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, ring_filter: PigeonringFilter, block_size: int
) -> DataFrame:
    """Return ``(source, target)`` edges that connect all near-duplicate ``fingerprint`` values.

    Each task emits a spanning forest, so the edge count scales with fingerprints rather than pairs.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for span in split_by_size(sizes, _VALUE_BATCH_SIZE):
                values = batch["members"][span].flatten().to_numpy()
                tiles = RaggedArray(
                    values.view(np.uint64), sizes_to_offsets(sizes[span])
                )
                targets = values[
                    _find_tile_components(
                        tiles, batch["start"][span].to_numpy(), ring_filter
                    )
                ]
                has_edge = targets != values
                yield pa.record_batch(
                    {"source": values[has_edge], "target": targets[has_edge]}
                )

    return _build_tiles(distinct_fingerprints, ring_filter, block_size).mapInArrow(
        generate_edges, "source bigint, target bigint"
    )


def _build_tiles(
    distinct_fingerprints: DataFrame, ring_filter: PigeonringFilter, block_size: int
) -> DataFrame:
    """Group fingerprints into ``(start, members)`` tiles sharing a key of the chain at ``start``.

    Oversized buckets are salted into blocks, and each pair of blocks forms a tile. This splits a
    hot bucket across tasks while still comparing every pair of fingerprints in it.
    """
    keys = [
        {"start": start, "mask": int(np.uint64(mask).view(np.int64))}
        for start, mask in ring_filter.keys()
    ]
    bucketed = distinct_fingerprints.select(
        "fingerprint",
        F.inline(typed_literal(keys, "array<struct<start int, mask bigint>>")),
    ).selectExpr(
        "fingerprint", "start", "xxhash64(start, mask, fingerprint & mask) AS bucket"
    )
    hot_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(F.expr(f"int(ceil(count(*) / {block_size})) AS blocks"))
        .filter("blocks > 2")
    )
    other_blocks_expr = "array_remove(sequence(0, blocks - 1), own)"
    salted = (
        bucketed.join(broadcast_if_few(hot_buckets), "bucket", "left")
        .selectExpr("*", "pmod(hash(fingerprint), blocks) AS own")
        .selectExpr("*", f"explode_outer({other_blocks_expr}) AS other")
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
    )
    tile_keys = ["start", "bucket", "low", "high"]
    return (
        repartition_by(salted, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("start", "members")
    )


def _find_tile_components(
    tiles: RaggedArray, starts: np.ndarray, ring_filter: PigeonringFilter
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its tile."""
    values, sizes = tiles.values, tiles.sizes
    starts = np.repeat(starts, sizes)
    limits = ring_filter.chain_limits()
    remaining_in_tile = np.repeat(sizes, sizes) - positions_within_runs(sizes) - 1
    roots = np.arange(len(values))
    active = np.arange(len(values))
    for offset in range(1, sizes.max()):
        active = active[remaining_in_tile[active] >= offset]
        left = active[roots[active] != roots[active + offset]]
        diff_bits = values[left] ^ values[left + offset]
        for masks, threshold in limits:
            is_candidate = (
                np.bitwise_count(diff_bits & masks[starts[left]]) <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= ring_filter.max_distance]
        roots = _union_roots(roots, left, left + offset)
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
