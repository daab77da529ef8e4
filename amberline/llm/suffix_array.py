"""Build an enhanced suffix array over one task's short segments and find its maximal repeats.

The scan follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel for a suffix or interval that has no preceding byte, or several different ones.
LEFT_DIVERSE = -1


class SuffixArray(NamedTuple):
    """Suffixes in byte order: each one's index, longest common prefix (LCP) with the next, and preceding byte."""

    suffixes: np.ndarray
    shared: np.ndarray
    before: np.ndarray


def build_suffix_array(
    texts: Sequence[bytes], text_indices: np.ndarray, offsets: np.ndarray
) -> SuffixArray:
    """Sort the suffixes ``texts[text_indices[i]][offsets[i]:]``, identifying each by its index ``i``."""
    text_lengths = np.fromiter(map(len, texts), np.int64)
    width = int(text_lengths.max())
    padded = np.array(texts, f"S{2 * width + 4}").view(np.uint8).reshape(len(texts), -1)
    suffix_lengths = text_lengths[text_indices] - offsets
    # The sort key is the zero-padded suffix followed by its length, which distinguishes padding from real zero bytes.
    keys = sliding_window_view(padded, width + 4, axis=1)[text_indices, offsets]
    keys[:, width:] = suffix_lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width + 4}").ravel(), kind="stable")
    keys = keys[order]
    suffix_lengths = suffix_lengths[order]
    mismatches = keys[:-1] != keys[1:]
    mismatches[:, width] = True
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[:-1], suffix_lengths[1:])
    )
    prev_bytes = np.where(
        offsets > 0, padded[text_indices, offsets - 1].astype(np.int16), LEFT_DIVERSE
    )
    return SuffixArray(order, np.append(lcp, 0), prev_bytes[order])


def find_maximal_intervals(
    suffix_array: SuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each maximal repeat of at least ``min_length`` bytes.

    The repeat's occurrences are ``suffix_array.suffixes[start:end]``. The stack holds the open intervals of the
    LCP interval tree. Every interval is right-maximal; it is maximal if it is also left-diverse, meaning that
    its suffixes are not all preceded by the same byte.
    """
    lcp = np.where(suffix_array.shared >= min_length, suffix_array.shared, 0)
    ranks = _find_left_diverse_ranks(lcp, suffix_array.before)
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, depth, prev_byte in zip(
        ranks.tolist(), lcp[ranks].tolist(), suffix_array.before[ranks].tolist()
    ):
        start = rank
        while depth < stack[-1][0]:
            length, start, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield length, start, rank + 1
        if depth > stack[-1][0]:
            stack.append([depth, start, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE


def _find_left_diverse_ranks(lcp: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the ranks inside left-diverse outermost intervals.

    Other ranks can be skipped: if an outermost interval has a single preceding byte, so do its nested intervals.
    """
    interval_ids = np.cumsum(np.append(True, lcp[:-1] == 0))
    is_diverse = (lcp > 0) & (
        (prev_bytes == LEFT_DIVERSE) | (prev_bytes != np.roll(prev_bytes, -1))
    )
    return np.flatnonzero(np.bincount(interval_ids, is_diverse)[interval_ids])
