"""Tokenize Arrow batches of text. Spark has no dictionary matcher for unspaced Han text.

A batch is flattened into one array of code points, so that numpy can vectorize dictionary lookups
across all its texts. Each segmenter takes that array and returns the words' start and end offsets.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

Spans = tuple[np.ndarray, np.ndarray]

HAN_RANGE = (0x4E00, 0x9FFF)
HAN = f"[{chr(HAN_RANGE[0])}-{chr(HAN_RANGE[1])}]"
ALPHANUMERIC_RANGES = ((ord("0"), ord("9")), (ord("a"), ord("z")))
# Kana, rare Han and Hangul: smart segmentation emits each such character as its own word.
SYLLABLE_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x4DBF),
    (0xAC00, 0xD7AF),
    (0xF900, 0xFAFF),
)

# Han numerals, and the common units and measure words that attach to the preceding number.
HAN_NUMERALS = "零一二两三四五六七八九十百千万亿"
UNITS = (
    "年 月 周 日 天 岁 小时 点 分钟 分 秒 元 块 角 毛 公里 千米 厘米 毫米 米 吨 公斤 千克 斤 克 "
    "毫升 升 度 个 位 名 只 条 张 件 本 台 辆 架 杯 瓶 份 首 次 遍 场 局 把 发 级 号 层 倍"
).split()
NUMBER = f"(?:[0-9]+(?:[.,][0-9]+)*|[{HAN_NUMERALS}]+)"
UNIT = f"(?:{'|'.join(sorted(UNITS, key=len, reverse=True))})"

_COMPOUND = r"[a-z0-9]+(?:(?:[#&+.@_-]|(?<=[0-9]),(?=[0-9]))[a-z0-9]+)*[+#]*"
_CHUNK_CHARACTERS = 1 << 20


class WordTrie:
    """A prefix tree in two flat arrays. Node 0 is the root; edge ``i`` leads to node ``i + 1``."""

    _CHARACTER_BITS = 21

    def __init__(self, words: Iterable[str]):
        edges: dict[int, int] = {}
        terminal_nodes = []
        for word in words:
            node = 0
            for character in word:
                edge = node << self._CHARACTER_BITS | ord(character)
                node = edges.setdefault(edge, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._ends_word = np.isin(np.arange(len(edges) + 1), terminal_nodes)

    def matches(self, codes: np.ndarray) -> Iterator[Spans]:
        """Yield the spans of all dictionary matches, shortest first."""
        starts = np.flatnonzero(_in_ranges(codes, HAN_RANGE))
        nodes = np.zeros_like(starts)
        length = 0
        while starts.size:
            edge_keys = nodes << self._CHARACTER_BITS | codes[starts + length]
            nodes = self._edges.get_indexer(edge_keys) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length += 1
            match_starts = starts[self._ends_word[nodes]]
            yield match_starts, match_starts + length


Segmenter = Callable[[np.ndarray, WordTrie], Spans]


def longest_match(codes: np.ndarray, trie: WordTrie) -> Spans:
    """Segment Han text by forward maximum matching, and keep ASCII alphanumeric runs as words."""
    end_by_start = np.arange(1, codes.size + 1)
    for starts, ends in trie.matches(codes):
        end_by_start[starts] = ends
    starts, ends = _runs(_in_ranges(codes, *ALPHANUMERIC_RANGES))
    end_by_start[starts] = ends
    is_word_start = np.zeros(codes.size, bool)
    is_word_start[starts] = True

    is_han = _in_ranges(codes, HAN_RANGE)
    cursors, _ = _runs(is_han)
    while cursors.size:
        is_word_start[cursors] = True
        cursors = end_by_start[cursors]
        cursors = cursors[is_han[cursors]]
    return np.flatnonzero(is_word_start), end_by_start[is_word_start]


def leftovers(codes: np.ndarray, trie: WordTrie) -> Spans:
    """Return the spans of Han text that ``longest_match`` splits into single characters."""
    starts, ends = longest_match(codes, trie)
    is_single = np.zeros(codes.size, bool)
    is_single[starts[ends - starts == 1]] = True
    return _runs(is_single & _in_ranges(codes, HAN_RANGE))


def best_reading(codes: np.ndarray, trie: WordTrie, unit: str = UNIT) -> Spans:
    """Apply smart segmentation: resolve overlapping words and keep numbers with their units.

    Candidates are dictionary words, Latin words with inner connectors (``a.b@c``), numbers and
    quantities. Han, kana and Hangul characters outside the selected words become separate words.
    """
    text = codes.tobytes().decode("utf-32-le")
    # Match all three patterns in one scan, so that a quantity never starts inside a Latin word.
    matches = re.finditer(f"({NUMBER}){unit}|({_COMPOUND})|({NUMBER})", text)
    spans = [m.span(group) for m in matches for group in (0, m.lastindex)]
    starts, ends = np.hstack(
        [np.array(spans, np.int64).reshape(-1, 2).T, *trie.matches(codes)]
    )
    order = np.lexsort((-ends, starts))
    starts, ends = starts[order], ends[order]

    # Group overlapping candidates. Usually the first spans the group, leaving no ambiguity.
    max_ends = np.maximum.accumulate(ends)
    group_bounds = np.flatnonzero(
        np.append(starts, codes.size) >= np.append(0, max_ends)
    )
    firsts = group_bounds[:-1]
    stops = group_bounds[1:]
    is_unambiguous = ends[firsts] == max_ends[stops - 1]
    selected = [np.column_stack((starts, ends))[firsts[is_unambiguous]]]
    for first, stop in zip(firsts[~is_unambiguous], stops[~is_unambiguous]):
        selected.append(
            _resolve_overlaps(
                list(zip(starts[first:stop].tolist(), ends[first:stop].tolist()))
            )
        )
    starts, ends = np.vstack(selected).T

    end_by_start = np.arange(1, codes.size + 1)
    end_by_start[starts] = ends
    is_uncovered = np.append(0, np.maximum.accumulate(end_by_start)[:-1]) == np.arange(
        codes.size
    )
    is_word_start = is_uncovered & _in_ranges(codes, HAN_RANGE, *SYLLABLE_RANGES)
    is_word_start[starts] = True
    return np.flatnonzero(is_word_start), end_by_start[is_word_start]


class _SegmentationPath(NamedTuple):
    """A linked list of non-overlapping words: the last word and the path that precedes it."""

    earlier: _SegmentationPath | None = None
    last_word: tuple[int, int] = (0, 0)
    start: int = 0
    words: int = 0
    covered: int = 0
    evenness: int = 1
    late_weight: int = 0

    def followed_by(self, start: int, end: int) -> _SegmentationPath:
        length, word_count = end - start, self.words + 1
        return _SegmentationPath(
            earlier=self,
            last_word=(start, end),
            start=self.start if self.words else start,
            words=word_count,
            covered=self.covered + length,
            evenness=self.evenness * length,
            late_weight=self.late_weight + length * word_count,
        )

    def merit(self) -> tuple:
        """Return the ranking key of this path as a prefix, independent of the words that follow."""
        return self.covered, -self.words, -self.start, self.evenness, self.late_weight

    def final_merit(self) -> tuple:
        end = self.last_word[1]
        return self.covered, -self.words, end - self.start, end


def _resolve_overlaps(candidates: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Select the best non-overlapping subset of spans, which must be sorted by start offset.

    Maximize the characters covered. Break ties by fewest words, widest extent, latest end, most
    even word lengths, and finally by having the longer words last.
    """
    best_by_end: dict[int, _SegmentationPath] = {}
    empty = _SegmentationPath()
    prefix, position = empty, candidates[0][0]
    for start, end in candidates:
        while position < start:
            position += 1
            prefix = max(
                prefix, best_by_end.get(position, empty), key=_SegmentationPath.merit
            )
        extended = prefix.followed_by(start, end)
        best_by_end[end] = max(
            best_by_end.get(end, empty), extended, key=_SegmentationPath.merit
        )
    best = max(best_by_end.values(), key=_SegmentationPath.final_merit)
    selected = []
    while best.words:
        selected.append(best.last_word)
        best = best.earlier
    return selected


def segment_texts(
    texts: pa.Array, segmenter: Segmenter, trie: WordTrie, min_length: int = 1
) -> pa.Array:
    """Split each text into words, lowercasing ASCII letters. Null text gives an empty list."""
    values = texts.fill_null("").to_numpy(zero_copy_only=False)
    chunks = np.array_split(values, 1 + texts.nbytes // _CHUNK_CHARACTERS)
    return pa.concat_arrays(
        [_segment_chunk(chunk, segmenter, trie, min_length) for chunk in chunks]
    )


def _segment_chunk(
    texts: np.ndarray, segmenter: Segmenter, trie: WordTrie, min_length: int
) -> pa.Array:
    encoded = ("\n".join(texts) + "\n").encode().lower()
    codes = np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4")
    starts, ends = segmenter(codes, trie)
    meets_min_length = ends - starts >= min_length
    starts = starts[meets_min_length]
    ends = ends[meets_min_length]

    # View the bytes as an Arrow array whose elements alternate between gaps and words.
    byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(
        0, byte_offsets[np.column_stack((starts, ends)).ravel()]
    ).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        2 * starts.size, pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    text_starts = np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64) + 1))
    list_offsets = np.searchsorted(starts, text_starts).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, segments.take(np.arange(1, len(segments), 2))
    )


def _in_ranges(codes: np.ndarray, *ranges: tuple[int, int]) -> np.ndarray:
    return np.logical_or.reduce(
        [(codes >= low) & (codes <= high) for low, high in ranges]
    )


def _runs(mask: np.ndarray) -> Spans:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
