"""Find seed matches (shared word n-grams) between documents.

Each occurrence is linked only to the first and the preceding occurrence, so the number of matches
stays linear in the corpus size regardless of how many documents share a passage. Other occurrences
of a frequent seed can still be joined on ``hub``, a hash identifying the text window in which the
seed first occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    slice_batches,
    positions_within_runs,
    hash_integers,
    rolling_hashes,
)
from roomtide.llm.buckets import BLOCK_SCHEMA, map_buckets, pack_buckets
from roomtide.llm.frames import deterministic_uniform, keep_ids
from roomtide.workspace import materialize, materialize_bucketed, releasing_materialized

_SEEDS = pa.schema(dict.fromkeys(("seed", "doc_id", "start"), pa.int64()))
_MATCHES = pa.schema(
    dict.fromkeys(("doc_id", "source_doc_id"), pa.int64())
    | dict.fromkeys(
        ("start", "source_start", "length", "hub", "seeks", "offers"), pa.int32()
    )
)
_SEEDS_PER_BUCKET = 1 << 20
_BYTES_PER_WORD = 6
# Hot seed thresholds for the corpus (approximate) and the sample. Hot seeds are salted across
# all buckets.
_HOT_OCCURRENCES = _SEEDS_PER_BUCKET // 4
_HOT_SAMPLES = 64
# Extra words a seed pair spans beyond the minimum passage length. Their pairwise differences cover
# 1 to 6, so a pair still matches with up to 6 words inserted or deleted between its seeds.
_PAIR_SLACKS = (0, 1, 4, 6)

# Maps document batches to ``(seed, doc_id, start)`` tables.
SeedGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


class SeedConfig(NamedTuple):
    """Seeding parameters. Every n-gram of ``seed_words`` words is a seed."""

    min_words: int = 50
    seed_words: int = 4

    def intact_seeds(self, max_edit_rate: float) -> int:
        """Return the minimum number of unedited seeds within ``2 * min_words`` words of a passage.

        An edit invalidates at most ``seed_words`` seeds, and any longer passage contains a span
        shorter than ``2 * min_words`` that also qualifies as a passage.
        """
        return min(
            num_words + 1 - self.seed_words * (1 + int(num_words * max_edit_rate))
            for num_words in range(self.min_words, 2 * self.min_words)
        )

    def keeps_context(self, max_edit_rate: float) -> bool:
        """Return whether every passage fits two more non-overlapping seeds than it has edits."""
        return self.intact_seeds(max_edit_rate) > self.seed_words

    def for_edit_rate(self, max_edit_rate: float) -> SeedConfig:
        """Return a config with seeds shortened as needed for one to survive any allowed edits."""
        for seed_words in range(self.seed_words, 0, -1):
            if (seeding := self._replace(seed_words=seed_words)).intact_seeds(
                max_edit_rate
            ) > 0:
                return seeding
        raise ValueError("A passage must keep at least one word unedited.")


def find_seed_matches(
    texts: DataFrame, seeding: SeedConfig, max_edit_rate: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return seed matches, segments covered by frequent seeds, and those documents' word hashes.

    A match is ``(doc_id, source_doc_id, start, source_start, length)``, and a segment is
    ``(doc_id, hub, start, length, seeks, offers)``. Either the seeds a passage shares with its
    source occur nowhere else, or each frequent one falls in a query segment (``seeks``) and in a
    source segment (``offers``) with the same hub. Seeds shared by only two documents produce
    segments only near frequent seeds. These have a negative hub, and their document ids determine
    which is the source.

    A seed that occurs three or more times may link to documents that contain little of the
    surrounding passage. In regions covered by such seeds, full n-grams of ``min_words`` words are
    also used as seeds, so every exact duplicate of that length matches a document containing all
    of it. For near-duplicates, seed pairs spanning such an n-gram are used as well, since no
    shorter fragment contains both seeds.
    """
    seeding = seeding.for_edit_rate(max_edit_rate)
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    estimated_words = total_bytes // _BYTES_PER_WORD
    # Seeds are larger than their source text, so shuffle about half of them per pass.
    buckets_per_pass = max(num_cores, estimated_words // _SEEDS_PER_BUCKET // 2 + 1)

    def find_matches(
        df: DataFrame, generate_seeds: SeedGenerator, num_seeds: int, length: int
    ) -> DataFrame:
        buckets = max(num_cores, num_seeds // _SEEDS_PER_BUCKET)
        link = partial(
            _link_shared_seeds,
            buckets=buckets,
            with_firsts=length == seeding.seed_words,
        )
        merge = partial(
            _merge, length=length, seeding=seeding, max_edit_rate=max_edit_rate
        )
        passes = _partition_seeds(df, generate_seeds, buckets, buckets_per_pass)
        link_dfs = [
            map_buckets(blocks, pass_buckets, 3, link, BLOCK_SCHEMA)
            for blocks, pass_buckets in passes
        ]
        outer_context = copy_context()
        with releasing_materialized(df.sparkSession):
            links = reduce(
                DataFrame.union,
                map(materialize, link_dfs) if len(link_dfs) > 1 else link_dfs,
            )
            return outer_context.run(
                materialize, map_buckets(links, buckets, 5, merge, _MATCHES)
            )

    short_matches = find_matches(
        texts,
        partial(_generate_short_seeds, seeding=seeding),
        estimated_words,
        seeding.seed_words,
    )
    matched_ids = short_matches.selectExpr(
        "explode(array(doc_id, source_doc_id)) AS doc_id"
    ).distinct()
    word_hashes = materialize_bucketed(
        _compute_word_hashes(keep_ids(texts, materialize(matched_ids))), "doc_id"
    )
    segments = short_matches.where("hub != 0").select(
        "doc_id", "hub", "start", "length", "seeks", "offers"
    )
    short_matches = short_matches.where("hub = 0")

    frequent_ranges = short_matches.where("doc_id = source_doc_id")
    num_long_seeds = frequent_ranges.selectExpr("coalesce(sum(length), 0)").first()[
        0
    ] * (1 + len(_PAIR_SLACKS))
    frequent_seed_docs = word_hashes.join(
        _get_frequent_seed_ranges(short_matches, seeding), "doc_id"
    )
    long_matches = find_matches(
        frequent_seed_docs,
        partial(_generate_long_seeds, seeding=seeding),
        num_long_seeds,
        seeding.min_words,
    )
    return (
        short_matches.union(long_matches).where("doc_id > source_doc_id").drop("hub"),
        segments,
        word_hashes,
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    """Compute a 32-bit hash for each word of each text, vectorised over eight-byte blocks."""
    padded_texts = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " " * 8)
    data, bounds = RaggedArray.from_binary(padded_texts, np.uint8)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = word_bounds[::2].copy()
    sizes = word_bounds[1::2] - word_bounds[::2]
    uint64_view = np.ndarray(len(data[7:]), "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(8 - remaining_bytes, 0).view(np.uint64)
        return hash_integers(
            hash_integers(uint64_view[offsets] << excess_bits)
            + remaining_bytes.view(np.uint64)
        )

    hashes = hash_blocks(starts, sizes)
    long_word_idx = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_word_idx] - 1) // 8
    word_idx = long_word_idx.repeat(extra_blocks)
    block_offsets = 8 * positions_within_runs(extra_blocks) + 8
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + block_offsets, sizes[word_idx] - block_offsets),
    )
    return RaggedArray(hashes.astype(np.uint32), starts.searchsorted(bounds))


def _compute_word_hashes(texts: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _hash_words(batch["text"]).to_binary()
            yield pa.record_batch({"doc_id": batch["doc_id"], "words": words})

    return texts.mapInArrow(hash_batches, "doc_id bigint, words binary")


def _is_within_document(words: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the ``width``-word windows that do not cross a document boundary."""
    row_idx = np.repeat(np.arange(len(words.sizes), dtype=np.int32), words.sizes)
    return row_idx[: max(len(row_idx) - width + 1, 0)] == row_idx[width - 1 :]


def _build_seed_table(
    batch: pa.RecordBatch, words: RaggedArray, hashes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    positions = np.flatnonzero(mask)
    row_idx = np.repeat(
        np.arange(len(words.sizes)), np.diff(positions.searchsorted(words.bounds))
    )
    ids = batch["doc_id"].to_numpy()
    return np.array(
        [
            hashes[positions].view(np.int64),
            ids[row_idx],
            positions - words.bounds[row_idx],
        ]
    )


def _generate_short_seeds(
    batches: Iterator[pa.RecordBatch], seeding: SeedConfig
) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches):
        words = _hash_words(batch["text"])
        hashes = rolling_hashes(words.values, seeding.seed_words)
        yield _build_seed_table(
            batch, words, hashes, _is_within_document(words, seeding.seed_words)
        )


def _get_frequent_seed_ranges(matches: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Collect frequent-seed and known exact-duplicate ranges for documents with frequent seeds."""
    ranges_template = "collect_list(array(start, length)) FILTER (WHERE {}) AS {}"
    is_exact_duplicate = f"doc_id > source_doc_id AND length >= {seeding.min_words}"
    return (
        matches.groupBy("doc_id")
        .agg(
            F.expr(ranges_template.format("doc_id = source_doc_id", "frequent")),
            F.expr(ranges_template.format(is_exact_duplicate, "copied")),
        )
        .where("size(frequent) > 0")
    )


def _count_remaining_words_in_range(
    words: RaggedArray, ranges: pa.ListArray
) -> np.ndarray:
    """Return each word's distance to the furthest end of a range covering it, or <= 0 if none."""
    starts, lengths = ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
    starts = starts + np.repeat(words.bounds[:-1], ranges.value_lengths().to_numpy())
    ends = np.zeros(len(words.values), np.int64)
    np.maximum.at(ends, starts, starts + lengths)
    return np.maximum.accumulate(ends) - np.arange(len(ends))


def _generate_long_seeds(
    batches: Iterator[pa.RecordBatch], seeding: SeedConfig
) -> Iterator[np.ndarray]:
    """Generate seeds for ``min_words`` windows that are at least half covered by frequent seeds.

    Each window yields one seed over all its words and several over only its two ends. Windows
    inside a known exact duplicate are skipped because the earlier copy already represents them.
    """
    min_words, seed_words = seeding
    for batch in slice_batches(batches, "words", limit=1 << 20):
        words = RaggedArray.from_binary(batch["words"], np.uint32)
        coverage_sums = sizes_to_offsets(
            _count_remaining_words_in_range(words, batch["frequent"]) > 0
        )
        duplicate_lengths = _count_remaining_words_in_range(words, batch["copied"])
        is_mostly_frequent = (
            2 * (coverage_sums[min_words:] - coverage_sums[:-min_words]) >= min_words
        )
        seed_hashes = rolling_hashes(words.values, seed_words)
        variants = [(min_words, rolling_hashes(words.values, min_words))]
        for slack in _PAIR_SLACKS:
            offset = min_words + slack - seed_words
            variants.append(
                (
                    min_words + slack,
                    hash_integers(seed_hashes[: len(seed_hashes[offset:])])
                    + seed_hashes[offset:],
                )
            )
        tables = []
        for span, hashes in variants:
            mask = _is_within_document(words, span) & (
                duplicate_lengths[: len(hashes)] < span
            )
            tables.append(
                _build_seed_table(
                    batch, words, hashes, mask & is_mostly_frequent[: len(hashes)]
                )
            )
        yield np.hstack(tables)


def _find_hot_seeds(df: DataFrame, generate_seeds: SeedGenerator) -> np.ndarray:
    """Return the first occurrence of each seed that would skew a bucket, sorted by seed."""

    def get_occurrences(
        documents: DataFrame, seed_filter: np.ndarray | None = None
    ) -> DataFrame:
        def extract_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in generate_seeds(batches):
                filtered = (
                    table
                    if seed_filter is None
                    else table[:, np.isin(table[0], seed_filter)]
                )
                yield pa.record_batch(list(filtered), schema=_SEEDS)

        return documents.mapInArrow(extract_seeds, from_arrow_schema(_SEEDS))

    sample = df.where(
        deterministic_uniform("doc_id", 0) < _HOT_SAMPLES / _HOT_OCCURRENCES
    )
    counts = get_occurrences(sample).groupBy("seed").count()
    hot_seeds = (
        counts.where(F.col("count") >= _HOT_SAMPLES).toArrow()["seed"].to_numpy()
    )
    if not len(hot_seeds):
        return np.empty((3, 0), np.int64)
    first_occurrences = (
        get_occurrences(df, hot_seeds)
        .groupBy("seed")
        .agg(F.expr("min((doc_id, start)) AS first"))
    )
    columns = (
        first_occurrences.select("seed", "first.*").toArrow().sort_by("seed").columns
    )
    return np.array([column.to_numpy() for column in columns])


def _partition_seeds(
    df: DataFrame, generate_seeds: SeedGenerator, buckets: int, buckets_per_pass: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each pass's occurrence blocks, partitioned by seed, and its bucket count.

    Hot seeds are salted across all buckets, with their first occurrence replicated to each, so the
    preceding occurrence is resolved within the same bucket. The first occurrence is emitted twice
    to mark the seed as frequent even in buckets that receive few other occurrences.
    """
    first_occurrences = _find_hot_seeds(df, generate_seeds)

    def assign_buckets(
        batches: Iterator[pa.RecordBatch], pass_idx: int
    ) -> Iterator[pa.RecordBatch]:
        for table in generate_seeds(batches):
            hashes = hash_integers(table[0])
            if len(hot_idx := np.flatnonzero(np.isin(table[0], first_occurrences[0]))):
                hashes[hot_idx] = (
                    hashes[hot_idx] + hash_integers(table[1, hot_idx])
                ) % np.uint64(buckets)
                seed_idx = np.searchsorted(first_occurrences[0], table[0, hot_idx])
                replica_keys = np.unique(
                    seed_idx * buckets + hashes[hot_idx].astype(np.int64)
                ).repeat(2)
                table = np.hstack(
                    [table, first_occurrences[:, replica_keys // buckets]]
                )
                hashes = np.append(hashes, replica_keys.astype(np.uint64))
            # Truncate to 48 bits, since the bucket already distinguishes most seeds.
            table[0] &= (1 << 48) - 1
            selected_idx = np.flatnonzero(
                hashes % np.uint64(buckets) // np.uint64(buckets_per_pass) == pass_idx
            )
            yield pack_buckets(
                table.take(selected_idx, axis=1), hashes[selected_idx], buckets
            )

    for pass_idx, first_bucket in enumerate(range(0, buckets, buckets_per_pass)):
        blocks = df.mapInArrow(
            partial(assign_buckets, pass_idx=pass_idx), from_arrow_schema(BLOCK_SCHEMA)
        )
        yield blocks, min(buckets_per_pass, buckets - first_bucket)


def _is_run_start(table: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that differ from the previous entry."""
    is_start = np.ones(table.shape[1], bool)
    is_start[1:] = (table[:, 1:] != table[:, :-1]).any(axis=0)
    return is_start


def _order(table: np.ndarray) -> np.ndarray:
    """Return the indices that sort entries by all fields, packed into a single key for speed.

    If a field would overflow the key, the preceding fields and, if needed, the field itself are
    replaced by their dense ranks.
    """
    keys = np.zeros(table.shape[1], np.int64)
    key_range = 1
    if not len(keys):
        return keys
    for field in table:
        field_range = int(field.max()) - int(field.min()) + 1
        if key_range * field_range >= 1 << 63:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        if key_range * field_range >= 1 << 63:
            field, field_range = np.unique(field, return_inverse=True)[1], len(field)
        keys = keys * field_range + (field - field.min())
        key_range = key_range * field_range
    return np.argsort(keys)


def _run_bounds(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of the run of equal entries that contains each entry."""
    run_starts = np.flatnonzero(_is_run_start(table))
    sizes = np.diff(run_starts, append=table.shape[1])
    return np.repeat(run_starts, sizes), np.repeat(run_starts + sizes - 1, sizes)


def _link_shared_seeds(
    table: np.ndarray, buckets: int, with_firsts: bool
) -> pa.RecordBatch:
    """Link each occurrence of a shared seed to its first and preceding occurrences.

    ``table`` holds all occurrences of its seeds. Each entry in the output blocks has a ``doc_id``,
    a start, the id delta from the first occurrence, the id delta between the first and preceding
    occurrences, and both their starts. The entry's own start is shifted left, with the low bit set
    for a frequent seed. The first of only two occurrences is included only if ``with_firsts``.
    """
    order = np.argsort(table[0])
    is_first = _is_run_start(table[:1].take(order, axis=1))
    table = table.take(order[~(is_first & np.roll(is_first, -1))], axis=1)
    table = table.take(
        _order(np.array([np.cumsum(_is_run_start(table[:1])), *table[1:]])), axis=1
    )
    _, ids, starts = table
    first, last = _run_bounds(table[:1])
    is_hot = ~_is_run_start(table)[first + 1]
    is_frequent = (ids[first] < ids[last]) & (last - first > 1) | is_hot
    preceding = np.maximum(_run_bounds(table[:2])[0] - 1, first)
    keep_mask = is_frequent | (ids[first] < (ids[last] if with_firsts else ids))
    entries = [
        ids,
        starts << 1 | is_frequent,
        ids - ids[first],
        ids[preceding] - ids[first],
        starts[first]
        | np.where(ids[first] < ids[preceding], starts[preceding] << 32, 0),
    ]
    entries = np.compress(keep_mask, entries, axis=1)
    return pack_buckets(entries, hash_integers(entries[0]), buckets)


def _pieces(
    entries: np.ndarray, seeding: SeedConfig, max_edit_rate: float
) -> np.ndarray:
    """Merge seeds that may belong to an undetected passage into segments, grouped by hub.

    Segments are encoded as self-matches. ``seeks`` is set only near enough seeds that occur in
    earlier documents, and ``offers`` only near enough that may occur in later ones. ``entries``
    must be sorted by document and start.
    """
    entries = entries.compress(_is_run_start(entries[:2]), axis=1)
    ids = entries[0]
    starts = entries[1] >> 1
    is_frequent = entries[1] & 1 > 0
    positions = (np.cumsum(_is_run_start(entries[:1])) << 32) + starts
    has_earlier = entries[2] != 0
    seed_idx = np.flatnonzero(_meets_seed_density(positions, seeding, max_edit_rate))
    max_distance = int(
        2 * seeding.min_words * (1 + max_edit_rate)
    ) * seeding.keeps_context(max_edit_rate)
    frequent_positions = np.append(
        positions[seed_idx[is_frequent[seed_idx]]], np.iinfo(np.int64).max
    )
    next_frequent = frequent_positions[
        frequent_positions.searchsorted(positions[seed_idx] - max_distance)
    ]
    seed_idx = seed_idx[next_frequent <= positions[seed_idx] + max_distance]
    first_ids = ids[seed_idx] - entries[2, seed_idx]
    first_starts = entries[4, seed_idx] & 0xFFFFFFFF
    window_hashes = hash_integers(
        hash_integers(first_ids).view(np.int64) + first_starts // seeding.min_words
    )
    hubs = np.maximum(window_hashes >> 33, 1).view(np.int64)
    hubs[~is_frequent[seed_idx]] *= -1
    candidates = np.array([ids[seed_idx], hubs, starts[seed_idx], seed_idx])
    candidates = candidates.take(_order(candidates[:3]), axis=1)
    is_first = _is_run_start(candidates[:2]) | (
        np.diff(candidates[2], prepend=0) > seeding.min_words
    )
    (ids, hubs, starts, first_idx), last_idx = (
        candidates[:, is_first],
        candidates[3, np.roll(is_first, -1)],
    )
    lengths = positions[last_idx] - positions[first_idx] + seeding.seed_words

    def has_dense_seeds(mask: np.ndarray) -> np.ndarray:
        dense_idx = np.flatnonzero(mask)
        dense_idx = dense_idx[
            _meets_seed_density(positions[dense_idx], seeding, max_edit_rate)
        ]
        return dense_idx.searchsorted(first_idx) < dense_idx.searchsorted(
            last_idx, side="right"
        )

    is_query = has_dense_seeds(has_earlier)
    is_source = has_dense_seeds(is_frequent | ~has_earlier)
    role_flags = is_query & (hubs > 0), is_source & (hubs > 0)
    return np.array([ids, ids, starts, starts, lengths, hubs, *role_flags])[
        :, is_query | is_source
    ]


def _meets_seed_density(
    positions: np.ndarray, seeding: SeedConfig, max_edit_rate: float
) -> np.ndarray:
    """Return a mask of the sorted seed positions in regions dense enough for an edited passage."""
    min_seeds = seeding.intact_seeds(max_edit_rate)
    loss_rate = seeding.seed_words * max_edit_rate
    if len(positions) < min_seeds:
        return np.zeros(len(positions), bool)
    gaps = np.diff(positions, prepend=positions[0])
    required_seeds = (1.0 - loss_rate) * gaps
    required_seeds[gaps > 3 * seeding.min_words] = len(gaps) + seeding.seed_words
    surplus = np.cumsum(1 - required_seeds)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1][min_seeds - 1 :]
    prefix_min = np.minimum.accumulate(surplus)[: len(suffix_max)]
    # The 0.1 tolerance allows for floating-point rounding.
    is_dense = suffix_max - prefix_min + 0.1 >= -seeding.seed_words * loss_rate
    return np.convolve(is_dense, np.ones(min_seeds)) > 0


def _merge_adjacent_links(links: np.ndarray) -> np.ndarray:
    """Merge consecutive ``(doc_id, source_doc_id, diagonal, start, end)`` links that touch."""
    offsets = np.cumsum(_is_run_start(links[:3])) << 32
    max_ends = np.maximum.accumulate(offsets + links[4])
    is_first = offsets + links[3] > np.append(0, max_ends[:-1])
    return np.vstack([links[:4, is_first], (max_ends - offsets)[np.roll(is_first, -1)]])


def _generate_links(entries: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield links to first and preceding occurrences, then self-links for frequent seeds."""
    ids = entries[0]
    starts = entries[1] >> 1
    first_ids = entries[0] - entries[2]
    for is_linked, source_ids, source_starts in (
        (entries[2] != 0, first_ids, entries[4] & 0xFFFFFFFF),
        (entries[3] != 0, first_ids + entries[3], entries[4] >> 32),
        (entries[1] & 1 > 0, ids, starts),
    ):
        link_starts = starts[idx := np.flatnonzero(is_linked)]
        yield np.array(
            [
                ids[idx],
                source_ids[idx],
                link_starts - source_starts[idx],
                link_starts,
                link_starts + length,
            ]
        )


def _merge(
    entries: np.ndarray, length: int, seeding: SeedConfig, max_edit_rate: float
) -> pa.RecordBatch:
    """Merge adjacent links into matches, keeping those with enough nearby seeds for a passage."""
    entries = entries.take(_order(entries[:2]), axis=1)
    segments = (
        [_pieces(entries, seeding, max_edit_rate)]
        if length == seeding.seed_words
        else []
    )
    # Most links extend the previous one in the text, so merging first leaves few to sort by source.
    links = np.hstack(
        [
            _merge_adjacent_links(link_group)
            for link_group in _generate_links(entries, length)
        ]
    )
    ids, source_ids, diagonals, starts, ends = matches = _merge_adjacent_links(
        links[:, _order(links[:4])]
    )
    lengths = ends - starts
    pair_ids = np.cumsum(_is_run_start(matches[:2]))
    max_distance = 2 * seeding.min_words

    # A passage's diagonals fall within a single band in at least one of two staggered grids.
    max_drift = int(max_distance * max_edit_rate) + 1
    seed_counts = lengths - seeding.seed_words + 1
    selected = np.zeros(len(ids), bool)
    for offset in (0, max_drift):
        bands = np.cumsum(
            _is_run_start(np.array([pair_ids, (diagonals + offset) // (2 * max_drift)]))
        )
        selected |= _sum_within_distance(
            seed_counts, bands, starts, max_distance
        ) >= seeding.intact_seeds(max_edit_rate)
    has_min_coverage = (
        2 * _sum_within_distance(lengths, pair_ids, starts, seeding.min_words)
        >= seeding.min_words
    )
    selected = np.flatnonzero(selected & (ids > source_ids))

    # In repetitive text, keep only the first and last occurrence of a match in each window.
    dedup_keys = hash_integers(
        pair_ids[selected] << 32 | starts[selected] // seeding.min_words
    )
    dedup_keys = hash_integers(dedup_keys) + hash_integers(
        (starts - diagonals)[selected] << 32 | lengths[selected]
    )
    first_idx = np.unique(dedup_keys, return_index=True)[1]
    last_idx = len(dedup_keys) - 1 - np.unique(dedup_keys[::-1], return_index=True)[1]
    self_match_idx = np.flatnonzero(has_min_coverage & (ids == source_ids))
    selected = np.append(selected[np.union1d(first_idx, last_idx)], self_match_idx)
    columns = [ids, source_ids, starts, starts - diagonals, lengths]
    matches = np.pad([column[selected] for column in columns], ((0, 3), (0, 0)))
    return pa.record_batch(list(np.hstack([matches, *segments])), schema=_MATCHES)


def _sum_within_distance(
    values: np.ndarray, groups: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """For each entry, sum the values in its group that start within ``max_distance`` of it."""
    order = np.argsort(positions := (groups << 32) + starts)
    sorted_positions = positions[order]
    prefix_sums = sizes_to_offsets(values[order])
    low, high = (
        np.searchsorted(sorted_positions, positions + offset)
        for offset in (-max_distance, max_distance + 1)
    )
    return prefix_sums[high] - prefix_sums[low]
