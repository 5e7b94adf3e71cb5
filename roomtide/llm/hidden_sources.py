"""Find passages whose source is neither the first nor the previous occurrence of their seeds.

Occurrences of a frequent seed (``holders``) are grouped by hub, each with an excerpt of the
surrounding words, unless the next few words show that the match is coincidental. Within a hub, each
span not yet covered by a passage is searched for in every earlier occurrence. A lossless n-gram
count filter runs first, to avoid pairwise alignment of all occurrences of a common line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from roomtide.llm.banded import max_passage_edits, passages_through, prefilter_anchors
from roomtide.llm.batches import (
    RaggedArray,
    rows_to_batch,
    positions_within_runs,
    hash_integers,
    split_by_size,
)
from roomtide.llm.contexts import filter_pieces_by_context
from roomtide.llm.seeds import SeedConfig
from roomtide.operators.skew import join_lookup
from roomtide.workspace import materialize

# Larger hubs are split into blocks, and each block of query spans is paired with each source block.
_WORDS_PER_BLOCK = 1 << 22
_WORDS_HASHED_AT_ONCE = 1 << 16
_SEARCHES_AT_ONCE = 64
_SOURCES_AT_ONCE = 512
_ANCHORS_AT_ONCE = 1024
_ROUNDING = 1e-3
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_missed_passages(
    seed_ranges: DataFrame,
    words: DataFrame,
    passages: DataFrame,
    seeding: SeedConfig,
    max_edit_rate: float,
) -> DataFrame:
    """Extend the search until every passage containing a frequent seed overlaps a reported one.

    Returns only the additional rows, with the same schema as ``passages``. ``seed_ranges`` holds
    the ranges of frequent seeds, as ``(doc_id, hub, start, length, seeks, offers)``.
    """
    seeding, schema = seeding.for_edit_rate(max_edit_rate), to_arrow_schema(
        passages.schema
    )
    radius = 2 * seeding.min_words - seeding.seed_words
    margin = radius + max_passage_edits(seeding.min_words, max_edit_rate)
    has_seed = (
        f"least(s[1], start + length) - greatest(s[0], start) >= {seeding.seed_words}"
    )
    clipped_span = f"array(greatest(s[0], start - {radius}), least(s[1], start + length + {radius}))"
    query_spans = "if(seeks > 0 AND uncovered IS NOT NULL, uncovered, array())"
    doc_sizes = materialize(
        words.selectExpr("doc_id", "int(length(words) / 4) AS size")
    )
    uncovered = materialize(
        _find_uncovered_spans(doc_sizes, passages, seeding.min_words)
    )
    if seeding.keeps_context(max_edit_rate):
        seed_ranges = filter_pieces_by_context(seed_ranges, words, uncovered, seeding)
    holders = materialize(
        seed_ranges.join(uncovered, "doc_id", "left")
        .selectExpr(
            *seed_ranges.columns,
            f"greatest(start - {margin}, 0) AS origin",
            f"least(start, {margin}) + length + {margin} AS size",
            f"transform(filter({query_spans}, s -> {has_seed}), s -> {clipped_span}) AS open",
        )
        .where("offers > 0 OR size(open) > 0")
    )

    def search_group(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [rows_to_batch(_search_bucket(bucket, seeding, max_edit_rate), schema)]
        )

    (total_words,) = doc_sizes.selectExpr("coalesce(sum(size), 0)").first()
    pass_results = (
        materialize(
            bucketed.groupBy("bucket").applyInArrow(search_group, passages.schema)
        )
        for bucketed in _deal(holders, words, words_per_pass=total_words)
    )
    return reduce(DataFrame.union, pass_results)


def _find_uncovered_spans(
    doc_sizes: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Return each document's spans of at least ``min_words`` words that no passage covers."""
    doc_ends = doc_sizes.selectExpr("doc_id", "size AS start", "size AS end")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_prior_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        doc_ends.union(passages.select(*doc_ends.columns))
        .withColumn("reached", F.coalesce(max_prior_end, F.lit(0)))
        .where(f"start - reached >= {min_words}")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(array(reached, start)) AS uncovered"))
    )


def _deal(
    holders: DataFrame, words: DataFrame, words_per_pass: int
) -> Iterator[DataFrame]:
    """Partition each hub into a grid of cells and yield one bucketed DataFrame per pass.

    An occurrence is a query in its grid row and a source in its grid column. Excerpts overlap and
    may total many times the corpus size, so the cells are shuffled in separate passes.
    """
    hub_stats = materialize(
        holders.groupBy("hub")
        .agg(
            F.expr("min(doc_id) FILTER (WHERE offers > 0) AS first_id"),
            F.expr("max(doc_id) FILTER (WHERE size(open) > 0) AS last_id"),
            F.expr(
                f"sum(size) FILTER (WHERE size(open) > 0) / {_WORDS_PER_BLOCK} AS searching"
            ),
            F.expr(f"sum(size) / {_WORDS_PER_BLOCK} AS blocks"),
        )
        .where("first_id < last_id")
    )
    (total_blocks,) = hub_stats.selectExpr(
        "coalesce(sum(ceil(searching) * blocks), 0)"
    ).first()
    parallelism = holders.sparkSession.sparkContext.defaultParallelism
    num_passes = (
        int(total_blocks / max(words_per_pass / _WORDS_PER_BLOCK, parallelism)) + 1
    )
    buckets_per_pass = max(parallelism, int(2 * total_blocks / num_passes))
    candidates = join_lookup(holders, hub_stats, "hub").where("doc_id <= last_id")
    source_cells = (
        "transform(sequence(0, ceil(searching) - 1), n -> array(n, own_column))"
    )
    query_cells = "transform(sequence(0, ceil(blocks) - 1), n -> array(own_row, n))"
    bucketed = (
        candidates.withColumn(
            "own_row", F.expr("pmod(hash(doc_id, start), ceil(searching))")
        )
        .withColumn("own_column", F.expr("pmod(hash(doc_id, start), ceil(blocks))"))
        .withColumn("cells", F.expr(f"if(size(open) > 0, {query_cells}, array())"))
        .withColumn("cell", F.expr(f"explode(array_union(cells, {source_cells}))"))
        .selectExpr(
            *("doc_id", "origin", "size", "start", "length"),
            "if(cell[0] = own_row, open, array()) AS open",
            "cell[1] = own_column AND offers > 0 AS is_source",
            "xxhash64(hub, cell) AS cell",
        )
        .withColumn(
            "bucket", F.expr(f"int(pmod(cell, {num_passes * buckets_per_pass}))")
        )
    )
    if num_passes > 1:
        bucketed = materialize(bucketed)
    for pass_index in range(num_passes):
        yield (
            bucketed.where(f"bucket div {buckets_per_pass} = {pass_index}")
            .join(words, "doc_id")
            .withColumn("excerpt", F.expr("substring(words, 4 * origin + 1, 4 * size)"))
            .drop("words", "size")
            .repartitionById(buckets_per_pass, F.col("bucket"))
        )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts, sizes) + positions_within_runs(sizes)


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` words. Only the high bits are well mixed."""
    hashes = words * _MULTIPLIER
    for n in range(1, width):
        hashes = (hashes[:-1] + words[n:]) * _MULTIPLIER
    return hashes


class _SourceIndex:
    """Inverted word n-gram index over the source excerpts of one cell."""

    def __init__(
        self,
        excerpts: RaggedArray,
        source_indices: np.ndarray,
        min_shared: dict[int, int],
    ):
        self._excerpts = excerpts
        self._numbers = source_indices
        self._fewest_shared = min_shared
        self._mask = np.uint64((1 << len(source_indices).bit_length()) - 1)
        self._indexes: dict[int, np.ndarray] = {}

    def _index(self, width: int) -> np.ndarray:
        """Return sorted keys that pack an n-gram hash (high bits) and excerpt rank (low bits)."""
        if width not in self._indexes:
            values, bounds = self._excerpts
            starts = bounds[self._numbers]
            sizes = bounds[self._numbers + 1] - starts
            parts = []
            for batch in split_by_size(sizes, _WORDS_HASHED_AT_ONCE):
                hashes = _runs(
                    values[_expand_ranges(starts[batch], sizes[batch])], width
                )
                ranks = np.repeat(
                    np.arange(batch.start, batch.stop, dtype=np.uint64), sizes[batch]
                )
                parts.append(hashes & ~self._mask | ranks[: len(hashes)])
            keys = np.concatenate(parts)
            parts.clear()
            self._indexes[width] = self._numbered(keys)
        return self._indexes[width]

    def _numbered(self, keys: np.ndarray) -> np.ndarray:
        """Sort keys in place, salting duplicates so an nth repeat matches only other nth repeats."""
        keys.sort()
        (duplicates,) = (keys[1:] == keys[:-1]).nonzero()
        if len(duplicates):
            keys[duplicates] += (
                hash_integers(duplicates + 1 - keys.searchsorted(keys[duplicates]))
                & ~self._mask
            )
            keys.sort()
        return keys

    def sharing_enough(self, words: np.ndarray, before: int) -> np.ndarray:
        """Return the excerpt indices below ``before`` that share enough n-grams with ``words``.

        The threshold is the minimum that any passage shares with its source. The most frequent
        n-grams are too few to reach it alone, so their posting lists need not be scanned.
        """
        num_earlier = int(self._numbers.searchsorted(before))
        candidates = self._numbers[:num_earlier]
        for width, min_shared in self._fewest_shared.items():
            if not len(candidates):
                break
            index = self._index(width)
            ngrams = self._numbered(_runs(words, width) & ~self._mask)
            starts = index.searchsorted(ngrams)
            sizes = index.searchsorted(ngrams | np.uint64(num_earlier)) - starts
            if np.count_nonzero(sizes) < min_shared:
                return candidates[:0]
            order = (-sizes).argsort()
            num_skipped = min_shared * 7 // 8
            common = order[:num_skipped]
            rare = order[num_skipped:]
            if width > min(self._fewest_shared) and sizes[rare].sum() > max(
                num_earlier, 4096
            ):
                continue
            hits = index[_expand_ranges(starts[rare], sizes[rare])] & self._mask
            ranks, counts = np.unique(hits, return_counts=True)
            is_candidate = counts + num_skipped >= min_shared
            if not is_candidate.any():
                return candidates[:0]
            ranks = ranks[is_candidate]
            counts = counts[is_candidate]
            keys = ngrams[common, None] | ranks
            counts += (index.take(index.searchsorted(keys), mode="clip") == keys).sum(
                axis=0
            )
            matches = self._numbers[ranks[counts >= min_shared]]
            candidates = matches[
                candidates.take(candidates.searchsorted(matches), mode="clip")
                == matches
            ]
        return candidates


def _missing_ngram_mask(
    words: np.ndarray, source_words: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return an (n-gram, source) mask, true where an n-gram of ``words`` is definitely absent."""
    hashes, source_hashes = (
        (_runs(seq, width) >> np.uint64(48)).view(np.int64)
        for seq in (words, source_words)
    )
    codes = np.zeros(1 << 16, np.min_scalar_type(len(hashes)))
    codes[hashes] = np.arange(1, len(hashes) + 1)
    is_missing = np.ones((len(hashes) + 1, len(sizes)), bool)
    is_missing[
        codes[source_hashes], np.arange(len(sizes)).repeat(sizes)[: len(source_hashes)]
    ] = False
    return is_missing[codes[hashes]]


def _filter_sources_by_edit_bound(
    words: np.ndarray,
    excerpts: RaggedArray,
    sources: np.ndarray,
    min_words: int,
    max_edit_rate: float,
) -> np.ndarray:
    """Keep the sources that could match a range of ``words``, given a lower bound on edit distance.

    The source must contain a passage's first and last words. Each missing word costs one edit, and
    any other edit breaks at most two bigrams. Repetitive texts share many n-grams but rarely pass.
    """
    starts = excerpts.bounds[sources]
    sizes = excerpts.bounds[sources + 1] - starts
    candidates = [sources[:0]]
    for batch in split_by_size(sizes + len(words), _WORDS_HASHED_AT_ONCE):
        source_words = excerpts.values[_expand_ranges(starts[batch], sizes[batch])]
        missing, missing_bigram = (
            _missing_ngram_mask(words, source_words, sizes[batch], width)
            for width in (1, 2)
        )
        slack = max_edit_rate - missing.astype(float)
        slack[1:] -= 0.5 * (missing_bigram & ~missing[1:] & ~missing[:-1])
        slack = slack.cumsum(axis=0)
        end_slack = np.where(missing, -np.inf, slack)[min_words - 1 :]
        start_slack = np.minimum.accumulate(
            np.where(missing, np.inf, slack)[: len(end_slack)]
        )
        candidates.append(
            sources[batch][
                (end_slack - start_slack + max_edit_rate > -_ROUNDING).any(axis=0)
            ]
        )
    return np.concatenate(candidates)


class _SpanSearch(NamedTuple):
    """A query span within an excerpt and its remaining candidate sources, earliest first."""

    holder: int
    low: int
    high: int
    sources: np.ndarray


def _search_bucket(
    bucket: pa.Table, seeding: SeedConfig, max_edit_rate: float
) -> list[tuple]:
    excerpts = _ExcerptBatch(bucket, seeding, max_edit_rate)
    search_batches = batched(excerpts.searches(), _SEARCHES_AT_ONCE)
    return [row for batch in search_batches for row in excerpts.passages(batch)]


class _ExcerptBatch:
    """The excerpts in a bucket of cells. Positions are offsets into the concatenated excerpts."""

    def __init__(self, bucket: pa.Table, seeding: SeedConfig, max_edit_rate: float):
        rows = bucket.sort_by(
            [(name, "ascending") for name in ("cell", "doc_id", "start")]
        )
        self._seeding = seeding
        self._max_edit_rate = max_edit_rate
        self._ids = rows["doc_id"].to_numpy()
        self._cells = rows["cell"].to_numpy()
        self._open = rows["open"].to_pylist()
        self._is_source = rows["is_source"].to_numpy()
        self._excerpts = RaggedArray.from_binary(
            rows["excerpt"].combine_chunks(), np.uint32
        )
        self._offsets = self._excerpts.bounds[:-1] - rows["origin"].to_numpy()
        self._first_seeds = self._offsets + rows["start"].to_numpy()
        self._seed_counts = rows["length"].to_numpy() - seeding.seed_words + 1

    def searches(self) -> Iterator[_SpanSearch]:
        # Longer n-grams are more selective, but fewer of them survive a passage's edits.
        widths = range(self._seeding.seed_words - 1, 1, -1)[-2:] or [1]
        min_shared = {
            width: self._seeding._replace(seed_words=width).intact_seeds(
                self._max_edit_rate
            )
            for width in widths
        }
        limits = self._seeding.min_words, self._max_edit_rate
        cell_bounds = np.append(
            np.unique(self._cells, return_index=True)[1], len(self._ids)
        )
        may_match = self._known_runs(cell_bounds, widths[0]) >= min_shared[widths[0]]
        query_spans = [
            spans if is_candidate else []
            for spans, is_candidate in zip(self._open, may_match)
        ]
        for first, stop in pairwise(cell_bounds.tolist()):
            if not any(query_spans[first:stop]):
                continue
            source_index = _SourceIndex(
                self._excerpts, self._distinct_sources(first, stop), min_shared
            )
            doc_ids = self._ids[first:stop]
            for row, before in enumerate(first + doc_ids.searchsorted(doc_ids), first):
                for span in query_spans[row]:
                    low, high = (self._offsets[row] + position for position in span)
                    words = self._excerpts.values[low:high]
                    if len(candidates := source_index.sharing_enough(words, before)):
                        candidates = _filter_sources_by_edit_bound(
                            words, self._excerpts, candidates, *limits
                        )
                    if len(candidates):
                        yield _SpanSearch(row, low, high, candidates)

    def _known_runs(self, cell_bounds: np.ndarray, width: int) -> np.ndarray:
        """Return an upper bound on how many of each excerpt's n-grams occur earlier in its cell.

        This prunes small cells before they are indexed.
        """
        (values, bounds), sizes = self._excerpts, self._excerpts.sizes
        counts = sizes.copy()
        for batch in split_by_size(np.diff(bounds[cell_bounds]), _WORDS_HASHED_AT_ONCE):
            first = cell_bounds[batch.start]
            stop = cell_bounds[batch.stop]
            if bounds[stop] - bounds[first] < _WORDS_PER_BLOCK // 4:
                mask = np.uint64((1 << int(stop - first).bit_length()) - 1)
                ranks = np.arange(stop - first, dtype=np.uint64)
                tags = hash_integers(self._cells[first:stop]) & ~mask | ranks
                keys = _runs(values[bounds[first] : bounds[stop]], width) & ~mask
                keys = np.sort(keys + np.repeat(tags, sizes[first:stop])[: len(keys)])
                duplicate_ranks = keys[1:][(keys[1:] ^ keys[:-1]) <= mask] & mask
                counts[first:stop] = np.bincount(
                    duplicate_ranks.view(np.int64), minlength=stop - first
                )
        return counts

    def _distinct_sources(self, first: int, stop: int) -> np.ndarray:
        """Deduplicate source excerpts by content and seed range, keeping the earliest."""
        (values, bounds), earliest = self._excerpts, {}
        for row in (first + np.flatnonzero(self._is_source[first:stop])).tolist():
            seed_range = self._first_seeds[row] - bounds[row], self._seed_counts[row]
            earliest.setdefault(
                (seed_range, values[bounds[row] : bounds[row + 1]].tobytes()), row
            )
        return np.fromiter(earliest.values(), np.int64)

    def passages(self, searches: Iterable[_SpanSearch]) -> Iterator[tuple]:
        """Yield a passage from each span's earliest matching source, then search the remainder."""
        values, min_words, batch_size = (
            self._excerpts.values,
            self._seeding.min_words,
            1,
        )
        while searches := [
            s for s in searches if len(s.sources) and s.high - s.low >= min_words
        ]:
            batch_size = min(4 * batch_size, _SOURCES_AT_ONCE)
            anchors = [
                self._leading(self._anchors(s, s.sources[:batch_size]))
                for s in searches
            ]
            matches = passages_through(
                values, np.vstack(anchors), min_words, self._max_edit_rate
            )
            split_points = matches[:, 0].searchsorted(
                np.cumsum([len(group) for group in anchors])
            )
            remaining = []
            for search, rows in zip(searches, np.split(matches[:, 1:], split_points)):
                if not len(rows):
                    remaining.append(
                        search._replace(sources=search.sources[batch_size:])
                    )
                    continue
                sources = self._excerpts.rows_at(rows[:, 2])
                best = np.lexsort([*rows.T, rows[:, 0] - rows[:, 1], sources])[0]
                pair, (start, end, *_, edits) = [search.holder, sources[best]], rows[
                    best
                ].tolist()
                ranges = rows[best, :4] - self._offsets[pair].repeat(2)
                yield *self._ids[pair].tolist(), *ranges.tolist(), edits
                remaining += [search._replace(high=start), search._replace(low=end)]
            searches = remaining

    def _leading(self, anchors: np.ndarray) -> np.ndarray:
        """Narrow a large anchor set by aligning batches, earliest source first, until one matches."""
        values = self._excerpts.values
        min_words = self._seeding.min_words
        anchors = anchors[np.argsort(anchors[:, 3], kind="stable")]
        while len(anchors) > _ANCHORS_AT_ONCE:
            batch, anchors = np.split(anchors, [_ANCHORS_AT_ONCE])
            if len(
                matches := passages_through(
                    values, batch, min_words, self._max_edit_rate
                )
            ):
                return batch[matches[:, 0]]
        return anchors.copy()

    def _anchors(self, search: _SpanSearch, sources: np.ndarray) -> np.ndarray:
        """Return anchors at the start of each run of seeds shared by the query span and a source."""
        (values, bounds), width = self._excerpts, self._seeding.seed_words
        source_starts = _expand_ranges(
            self._first_seeds[sources], self._seed_counts[sources]
        )
        sources = np.repeat(sources, self._seed_counts[sources])
        is_first = source_starts == self._first_seeds[sources]
        first_words = values[source_starts]

        first = self._first_seeds[search.holder]
        stop = min(first + self._seed_counts[search.holder], search.high - width + 1)
        first = max(first, search.low)
        words = [-1, *values[first : stop + width - 1].tolist()]
        positions_by_ngram = {}
        for n in range(stop - first):
            positions_by_ngram.setdefault(tuple(words[n : n + width + 1]), []).append(
                first + n
            )

        anchors = [np.empty((0, 6), np.int64)]
        for (previous_word, *seed), positions in positions_by_ngram.items():
            hits = np.flatnonzero(first_words == seed[0])
            hits = hits[
                is_first[hits] | (values[source_starts[hits] - 1] != previous_word)
            ]
            if len(hits):
                hits = hits[
                    (values[source_starts[hits, None] + np.arange(width)] == seed).all(
                        axis=1
                    )
                ]
                query_cols = np.array(positions)[:, None], search.low, search.high
                source_cols = (
                    source_starts[hits],
                    bounds[sources[hits]],
                    bounds[sources[hits] + 1],
                )
                anchors.append(
                    np.stack(
                        np.broadcast_arrays(*query_cols, *source_cols), -1
                    ).reshape(-1, 6)
                )
        return prefilter_anchors(
            values, np.vstack(anchors), self._seeding.min_words, self._max_edit_rate
        )
