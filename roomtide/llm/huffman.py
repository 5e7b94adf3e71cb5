"""Canonical length-limited Huffman codes, with vectorised block encoding and decoding."""

from __future__ import annotations

import numpy as np

from roomtide.llm.batches import RaggedArray, sizes_to_offsets, positions_within_runs

# A code plus its bit offset within the first byte must fit in 32 bits.
MAX_CODE_BITS = 25
_LENGTH_BITS = 5
_BLOCK_BATCH_SIZE = 4096


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's optimal code length, limited to ``max_bits``, or 0 if its count is 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the
    higher symbol never gets the longer code.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_symbols)} symbols in at most {max_bits} bits each."
        )
    if len(used_symbols) <= 1:
        lengths[used_symbols] = 1
        return lengths

    sorted_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    packages, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[sorted_symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_symbols))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    num_selected = 2 * len(used_symbols) - 2
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[sorted_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, ordered by length and then by symbol.

    Every row is byte-aligned and split into blocks of ``block_size`` symbols. A block's
    checkpoint is its starting bit offset, so blocks can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths
        self.block_size = block_size
        self._width = max(1, int(lengths.max(initial=0)))
        used_symbols = np.flatnonzero(lengths)
        symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        # The decoding table has an entry for every possible value of the next ``width`` bits.
        entry_counts = 1 << (self._width - lengths[symbols].astype(np.int64))
        bounds = sizes_to_offsets(entry_counts)
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: bounds[-1]] = np.repeat(
            symbols << _LENGTH_BITS | lengths[symbols], entry_counts
        )
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[symbols] = bounds[:-1].astype(np.uint64) << np.uint64(
            64 - self._width
        )

    def blocks_of(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes // self.block_size)

    def encode(self, rows: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each row's encoded bytes and row-relative checkpoints. Rows must be non-empty."""
        bit_lengths = self.lengths[rows.values].astype(np.int64)
        bit_lengths[rows.bounds[1:] - 1] += (
            -np.add.reduceat(bit_lengths, rows.bounds[:-1]) % 8
        )
        bit_offsets = sizes_to_offsets(bit_lengths)

        # A code spans at most two consecutive 32-bit words.
        shifted = self._left_aligned[rows.values] >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        word_pairs = np.add.reduceat(
            shifted, np.flatnonzero(np.diff(bit_offsets[:-1] >> 5, prepend=-1))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        payloads = RaggedArray(
            words.astype(">u4").view(np.uint8), bit_offsets[rows.bounds] >> 3
        )

        num_blocks = self.blocks_of(rows.sizes)
        row_starts = np.repeat(rows.bounds[:-1], num_blocks)
        block_starts = row_starts + positions_within_runs(num_blocks) * self.block_size
        return payloads, RaggedArray(
            bit_offsets[block_starts] - bit_offsets[row_starts],
            sizes_to_offsets(num_blocks),
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        """Decode rows of the given sizes, using each block's starting bit offset in ``payload``."""
        padded = payload + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        num_blocks = self.blocks_of(sizes)
        remaining = (
            np.repeat(sizes, num_blocks)
            - positions_within_runs(num_blocks) * self.block_size
        )
        block_sizes = np.minimum(remaining, self.block_size)
        batches = (
            slice(n, n + _BLOCK_BATCH_SIZE)
            for n in range(0, num_blocks.sum(), _BLOCK_BATCH_SIZE)
        )
        parts = [
            self._decode_blocks(windows, checkpoints[batch], block_sizes[batch])
            for batch in batches
        ]
        return RaggedArray(np.concatenate(parts, dtype="<u4"), sizes_to_offsets(sizes))

    def _decode_blocks(
        self, windows: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode all blocks in lockstep, with one table lookup per symbol."""
        entries = np.empty((sizes.max(), len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._width), out=step_entries, mode="clip"
            )
            bit_offsets = bit_offsets + (step_entries & ((1 << _LENGTH_BITS) - 1))
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> _LENGTH_BITS
