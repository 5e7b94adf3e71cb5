"""Array helpers for processing Arrow batches of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding their first row, is below ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), len(sizes)]):
        if stop > start:
            yield slice(start, stop)


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of ``column`` each, to bound working memory."""
    for batch in batches:
        for span in split_by_size(byte_sizes(batch[column]), limit):
            yield batch[span]
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[n] for row in rows] for n in range(len(schema))], schema=schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


class RaggedArray(NamedTuple):
    """Numeric rows stored contiguously: row ``n`` is ``values[bounds[n] : bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.BinaryArray, dtype: np.dtype) -> RaggedArray:
        bounds = sizes_to_offsets(byte_sizes(rows))
        _, offsets, data = rows.buffers()
        start = np.frombuffer(offsets, np.int32)[rows.offset] if len(rows) else 0
        values = np.frombuffer(data or b"", np.uint8)[start : start + bounds[-1]].view(
            dtype
        )
        return cls(values, bounds // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded to process each distinct word once."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        self.distinct: pa.StringArray = encoded.dictionary
        self.codes = RaggedArray(
            np.delete(codes, blanks), bounds - np.searchsorted(blanks, bounds)
        )

    def expand(self, packed_values: pa.BinaryArray, dtype: np.dtype) -> RaggedArray:
        """Concatenate the values of each text's words, given packed values per distinct word."""
        by_word = RaggedArray.from_binary(packed_values.take(self.codes.values), dtype)
        return RaggedArray(by_word.values, by_word.bounds[self.codes.bounds])


def hash_words(words: pa.StringArray) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.uint32, len(words))


class WordCache:
    """A per-word cache of function results that is cleared when it exceeds ``max_bytes``."""

    def __init__(self, result_type: pa.DataType, max_bytes: int = 32 << 20):
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._max_bytes = max_bytes

    def apply(
        self, func: Callable[[pa.Array], pa.Array], distinct_words: pa.Array
    ) -> pa.Array:
        """Return each word's result. ``func`` receives the cache misses and must preserve order."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = self._words[:0], self._results[:0]
        # Look up cached words in the input, so that the hash table is built on the smaller side.
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._results = pa.concat_arrays([self._results, func(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._results.take(cache_indices)


def map_where(
    mask: pa.Array,
    func: Callable[[list], Iterable],
    values: pa.Array,
    defaults: pa.Array,
) -> pa.Array:
    """Apply ``func`` to the list of values selected by ``mask``, using ``defaults`` elsewhere."""
    results = func(values.filter(mask).to_numpy(zero_copy_only=False).tolist())
    return pc.replace_with_mask(defaults, mask, pa.array(list(results), defaults.type))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return well-distributed unsigned 64-bit hashes of integers."""
    mixed = values.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(_ODD_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(32))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``width`` values. Cost is independent of width."""
    num_windows = len(values) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(values), _ODD_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(num_windows, pow(_ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return hash_integers((prefix_sums[width:] - prefix_sums[:num_windows]) * inverses)
