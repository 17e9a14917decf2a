"""A suffix array over word ids with vectorised search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hopgauge.llm.arrays import iter_weighted_slices, concat_ranges

SEPARATOR = -1

_MAX_OCCURRENCES_PER_BATCH = 1 << 20


class SuffixArray:
    """A suffix array over ``ids``, which must end in a ``SEPARATOR``. Matches never span one."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids = ids
        self.order = _sort_suffixes(ids)

    def maximal_matches(
        self, query_ids: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Find maximal matches of at least ``min_lengths`` for the query suffixes at ``starts``.

        Yields bounded batches of (positions in ``query_ids``, positions in ``ids``, match length).
        A match is maximal if it cannot be extended to the left or right. ``query_ids`` must also
        end in a ``SEPARATOR``.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            words = query_ids[starts + length]
            next_low = self._bisect(low, high, length, words)
            next_high = self._bisect(
                next_low, high, length, words + (words != SEPARATOR)
            )
            # Suffixes outside the narrowed range match exactly ``length`` words.
            for range_starts, sizes in (
                (low, next_low - low),
                (next_high, high - next_high),
            ):
                eligible = np.flatnonzero((length >= min_lengths) & (sizes > 0))
                for batch_slice in iter_weighted_slices(
                    sizes[eligible], _MAX_OCCURRENCES_PER_BATCH
                ):
                    batch = eligible[batch_slice]
                    query_positions = np.repeat(starts[batch], sizes[batch])
                    match_positions = self.order[
                        concat_ranges(range_starts[batch], sizes[batch])
                    ]
                    prev_words = query_ids[query_positions - 1]
                    is_maximal = (prev_words == SEPARATOR) | (
                        prev_words != self.ids[match_positions - 1]
                    )
                    if is_maximal.any():
                        yield query_positions[is_maximal], match_positions[
                            is_maximal
                        ], length
            is_active = next_low < next_high
            starts = starts[is_active]
            min_lengths = min_lengths[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, words: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is >= ``words``."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self.ids[self.order[middle] + depth] < words[active]
            low[active] = np.where(is_below, middle + 1, low[active])
            high[active] = np.where(is_below, high[active], middle)
        return low


def _sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    n = len(ids)
    positions = np.arange(n)
    order = np.arange(n)
    ranks = np.empty(n, np.int64)
    keys = np.where(ids == SEPARATOR, positions - n, ids)
    prefix_length = 1
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = order[positions] = order[positions][key_order]
        is_group_start = np.concatenate([[True], np.diff(keys[key_order]) != 0, [True]])
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * n + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
