"""Exact bit-parallel edit distance between symbol sequences (Myers, 1999)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    *_, distance = _prefix_distances(left, right, starts_anywhere=False)
    return distance


def find_best_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` of the closest substring; on ties, the first and shortest."""
    by_end = list(_prefix_distances(pattern, text, starts_anywhere=True))
    edits = min(by_end)
    end = by_end.index(edits)
    by_length = list(
        _prefix_distances(pattern[::-1], text[:end][::-1], starts_anywhere=False)
    )
    return edits, end - by_length.index(edits), end


def _prefix_distances(
    pattern: Sequence[int], text: Sequence[int], starts_anywhere: bool
) -> Iterator[int]:
    """Yield the edit distance from the pattern to each prefix of the text.

    With ``starts_anywhere``, yield the distance to each prefix's closest suffix instead.
    """
    if not pattern:
        yield from (0 if starts_anywhere else length for length in range(len(text) + 1))
        return
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos

    # Bit n of v_pos/v_neg marks a vertical delta of +1/-1 from row n to n + 1 in the current column.
    distance = len(pattern)
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = row_mask, 0
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        h_pos = h_pos << 1 | (not starts_anywhere)
        h_neg = h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
        v_neg = h_pos & diag_zero & row_mask
        yield distance
