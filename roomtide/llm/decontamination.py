"""Find exact and fuzzy matches of benchmark items inside documents.

Item-sized windows of each document are embedded by CGK walks and hashed. Spark joins them to the
items on these signatures, and candidates are verified by exact edit distance. Two bounded-size
prefilters skip most windows without false negatives: a window must contain enough bigrams from
the items of its length, and a signature must pass a membership test against the item signatures.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomtide.llm.batches import (
    RaggedArray,
    TokenizedTexts,
    rows_to_batch,
    sizes_to_offsets,
    byte_sizes,
    slice_batches,
    map_where,
    positions_within_runs,
    rolling_hashes,
    hash_words,
)
from roomtide.llm.cgk import MAX_WORDS, WalkHasher
from roomtide.llm.edit_distance import find_best_match
from roomtide.llm.frames import broadcast_with_code, select_texts, exclude_ids
from roomtide.operators.skew import broadcast_if_few
from roomtide.workspace import materialize

# Runs of letters and digits. In scripts without spaces, each character is a word.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD = regex.compile(rf"(?V1)[{_UNSPACED}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED}]]+")
_MAX_FILTER_SLOTS = 1 << 22
_WINDOWS_AT_ONCE = 4096
# Padding symbol. A CGK walk treats it like any other symbol.
_BLANK = 0x9E3779B9

_PARTS = pa.schema(
    {
        "item_id": pa.int64(),
        "item_start": pa.int32(),
        "item_words": pa.int32(),
        "symbols": pa.binary(),
        "pairs": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
    }
)
_STRETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "context": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)
_MATCHES = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64()}
    | dict.fromkeys(("item_start", "item_words", "edits", "start", "end"), pa.int32())
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    min_words: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return matches as ``(doc_id, item_id, item_start, item_words, edits, start, end)``.

    Offsets, lengths and edits are in words. A document matches an item of
    ``benchmark (item_id, text)`` if it has a span within ``max_edit_rate`` edits per item word. The
    closest span is reported, with ties going to the earliest. Case and punctuation are ignored.
    Items over 64 words are split evenly into parts that are matched independently. Exact matches
    are always found; those at the edit limit are found with probability about ``recall`` or more.

    Items under ``min_words``, including null and empty ones, are skipped because they would match
    by chance. Rows with the same id, or with a null id, are reported together.
    """
    if not 0 <= max_edit_rate <= 1 / 3 or min_words < 2:
        raise ValueError(
            "Allow at most one edit in three words, and ask for two words or more."
        )
    spark = documents.sparkSession
    hasher = WalkHasher.for_recall(recall, max_edit_rate, seed)
    parts = _build_item_parts(benchmark, hasher, min_words)
    parts = materialize(parts.withColumn("part", F.monotonically_increasing_id()))
    prefilter = broadcast_with_code(spark, _CandidateFilter(parts, max_edit_rate))
    spans = _find_candidate_spans(documents, hasher, prefilter, max_edit_rate)
    spans = materialize(spans.withColumn("stretch", F.monotonically_increasing_id()))

    signature = F.explode("signatures").alias("signature")
    candidates = (
        spans.select("stretch", signature)
        .join(broadcast_if_few(parts.select("part", signature)), "signature")
        .select("stretch", "part")
        .distinct()
        .join(
            broadcast_if_few(parts.drop("pairs", "signatures"), max_rows=50_000), "part"
        )
        .join(spans.drop("signatures"), "stretch")
    )
    return (
        _verify_candidates(candidates, max_edit_rate)
        .groupBy("doc_id", "item_id", "item_start", "item_words")
        .agg(F.min(F.struct("edits", "start", "end")).alias("best"))
        .select("doc_id", "item_id", "item_start", "item_words", "best.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop contaminated documents. Rows with the same id, or a null id, are dropped together."""
    matches = find_contamination(documents, benchmark, **settings)
    return exclude_ids(documents, materialize(matches.select("doc_id").distinct()))


def _allowed_edits(words: int, max_edit_rate: float) -> int:
    return int(words * max_edit_rate + 1e-9)


def _encode_texts(texts: pa.Array) -> RaggedArray:
    """Encode each text as one 32-bit symbol per word."""

    def extract_words(tokens: list[str]) -> Iterator[str]:
        return (" ".join(_WORD.findall(token)) for token in tokens)

    tokens = TokenizedTexts(texts)
    trimmed = pc.utf8_lower(pc.ascii_trim(tokens.distinct, string.punctuation))
    needs_regex = pc.match_substring_regex(trimmed, "[^0-9a-zß-öø-ÿ]")
    words = pc.ascii_split_whitespace(
        map_where(needs_regex, extract_words, trimmed, trimmed)
    )
    is_word = byte_sizes(words.flatten()) > 0
    bounds = sizes_to_offsets(is_word)[words.offsets.to_numpy()]
    symbols_by_token = RaggedArray(hash_words(words.flatten())[is_word], bounds)
    return tokens.expand(symbols_by_token.to_binary(), np.uint32)


def _left_pad(texts: RaggedArray, padding: int) -> RaggedArray:
    """Left-pad texts so that an item missing its first words can match at the start of a text."""
    values = np.insert(texts.values, np.repeat(texts.bounds[:-1], padding), _BLANK)
    return RaggedArray(values, texts.bounds + padding * np.arange(len(texts.bounds)))


class _CandidateFilter:
    """Bounded hash tables of item bigrams and signatures. Collisions only cause false positives."""

    def __init__(self, parts: DataFrame, max_edit_rate: float):
        lengths = parts.select("item_words").distinct().collect()
        self.edits = {
            words: _allowed_edits(words, max_edit_rate) for (words,) in sorted(lengths)
        }
        # An edit changes at most two of an item's bigrams.
        self._pairs_needed = {
            words: words - 1 - 2 * edits for words, edits in self.edits.items()
        }
        self._lengths_by_pair = _build_bit_table(
            parts.selectExpr("explode(pairs)", "item_words - 1")
        )
        signatures = parts.selectExpr("explode(signatures) AS signature")
        self._signatures = _build_bit_table(
            signatures.selectExpr("signature", "signature >>> 58")
        )

    def windows(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of windows with enough item bigrams, sorted by start."""
        length_masks = _lookup_slots(
            self._lengths_by_pair, rolling_hashes(texts.values, 2)
        )
        positions = np.flatnonzero(length_masks)
        length_masks = length_masks[positions]
        packed_windows = [np.empty(0, np.int64)]
        for words, min_hits in self._pairs_needed.items():
            hits = positions[length_masks & np.uint64(1 << words - 1) != 0]
            starts = _find_dense_window_starts(
                hits, min_hits, words - 1, len(texts.values)
            )
            packed_windows.append(starts * MAX_WORDS + words - 1)
        starts, lengths = np.divmod(np.sort(np.concatenate(packed_windows)), MAX_WORDS)
        return starts, lengths + 1

    def may_hold(self, signatures: np.ndarray) -> np.ndarray:
        return (
            _lookup_slots(self._signatures, signatures) >> (signatures >> 58) & 1 == 1
        )


def _build_bit_table(bits: DataFrame) -> np.ndarray:
    """Build a bitmask table from ``(hash, bit)`` rows, setting each bit in its hash's slot."""
    bits = bits.toDF("hash", "bit")
    table = np.zeros(min(16 << bits.count().bit_length(), _MAX_FILTER_SLOTS), np.int64)
    slots = bits.groupBy(F.expr(f"hash & {len(table) - 1}"))
    indices, masks = (
        slots.agg(F.expr("bit_or(shiftleft(1L, int(bit)))")).toArrow().columns
    )
    table[indices.to_numpy()] = masks.to_numpy()
    return table.view(np.uint64)


def _lookup_slots(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[hashes.view(np.int64) & (len(table) - 1)]


def _find_dense_window_starts(
    hits: np.ndarray, min_hits: int, width: int, num_positions: int
) -> np.ndarray:
    """Return the starts of ``width``-long windows with at least ``min_hits`` of the sorted hits."""
    if min_hits <= 0:
        return np.arange(num_positions)
    first_hits = hits[: max(len(hits) - min_hits + 1, 0)]
    last_hits = hits[min_hits - 1 :]
    fits = last_hits - first_hits < width
    earliest = np.maximum(last_hits[fits] - width + 1, 0)
    num_starts = first_hits[fits] - earliest + 1
    return np.unique(
        np.repeat(earliest, num_starts) + positions_within_runs(num_starts)
    )


def _build_item_parts(
    benchmark: DataFrame, hasher: WalkHasher, min_words: int
) -> DataFrame:
    def split_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=1 << 18):
            items = _encode_texts(batch["text"])
            n_parts = np.where(
                items.sizes >= min_words, -(-items.sizes // MAX_WORDS), 0
            )
            rows, idx = np.repeat(
                np.arange(len(batch)), n_parts
            ), positions_within_runs(n_parts)
            offsets, ends = (
                (idx + n) * items.sizes[rows] // n_parts[rows] for n in (0, 1)
            )
            starts, lengths = items.bounds[rows] + offsets, ends - offsets
            symbols = [
                items.values[start : start + n] for start, n in zip(starts, lengths)
            ]
            columns = [
                batch["item_id"].take(rows),
                offsets,
                lengths,
                [part.tobytes() for part in symbols],
                [rolling_hashes(part, 2).view(np.int64) for part in symbols],
                list(hasher.signatures(items.values, starts, lengths).view(np.int64)),
            ]
            yield pa.record_batch(columns, schema=_PARTS)

    return select_texts(benchmark, "item_id").mapInArrow(
        split_and_hash, from_arrow_schema(_PARTS)
    )


def _find_candidate_spans(
    documents: DataFrame, hasher: WalkHasher, prefilter: Broadcast, max_edit_rate: float
) -> DataFrame:
    """Group nearby windows into one row with their surrounding words and candidate signatures."""
    padding = _allowed_edits(MAX_WORDS, max_edit_rate)

    def build_spans(
        texts: RaggedArray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        signatures = hasher.signatures(texts.values, starts, lengths)
        may_match = prefilter.value.may_hold(signatures)
        rows = texts.rows_at(starts)
        block_starts = starts - (starts - texts.bounds[rows]) % MAX_WORDS
        for group in np.split(
            np.arange(len(starts)), np.flatnonzero(np.diff(block_starts)) + 1
        ):
            candidate_signatures = np.unique(signatures[group][may_match[group]])
            if len(candidate_signatures):
                row = rows[group[0]]
                start = block_starts[group[0]]
                origin = texts.bounds[row] + padding
                low = max(start - MAX_WORDS, origin)
                context = texts.values[
                    low : min(start + 3 * MAX_WORDS, texts.bounds[row + 1])
                ]
                yield row, low - origin, context.tobytes(), candidate_signatures.view(
                    np.int64
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = _left_pad(_encode_texts(batch["text"]), padding)
            ids = batch["doc_id"].to_pylist()
            starts, lengths = prefilter.value.windows(texts)
            for offset in range(0, len(starts), _WINDOWS_AT_ONCE):
                chunk = slice(offset, offset + _WINDOWS_AT_ONCE)
                spans = build_spans(texts, starts[chunk], lengths[chunk])
                yield rows_to_batch(
                    [(ids[row], *rest) for row, *rest in spans], _STRETCHES
                )

    return select_texts(documents).mapInArrow(search, from_arrow_schema(_STRETCHES))


def _verify_candidates(candidates: DataFrame, max_edit_rate: float) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for pair in batch.to_pylist():
                item, context = (
                    np.frombuffer(pair[n], np.uint32) for n in ("symbols", "context")
                )
                edits, start, end = find_best_match(item.tolist(), context.tolist())
                if edits <= _allowed_edits(len(item), max_edit_rate):
                    offset = pair["start"]
                    matches.append(
                        pair | dict(edits=edits, start=offset + start, end=offset + end)
                    )
            yield pa.RecordBatch.from_pylist(matches, _MATCHES)

    return candidates.mapInArrow(verify, from_arrow_schema(_MATCHES))
