"""A suffix array over an integer sequence, built and searched with NumPy."""

from collections.abc import Iterator

import numpy as np

from macropanel.llm.arrays import (
    iter_bounded_slices,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
)

# Sentinel for pattern positions that must never match.
NO_SYMBOL = -1

_OCCURRENCE_BATCH_SIZE = 2**20


class SuffixArray:
    """Suffix array of ``symbols``; ``order`` holds the start positions of the sorted suffixes.

    Symbols must be non-negative, and the last one must be unique. The suffixes are sorted by prefix
    doubling, and each step sorts only those that are still tied.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = np.arange(len(symbols))
        rank = symbols.astype(np.int64)
        tied = np.arange(len(symbols))
        prefix_length = 1
        while len(tied):
            suffixes = self.order[tied]
            keys = rank[suffixes] << 32 | rank.take(
                suffixes + prefix_length, mode="clip"
            )
            key_order = keys.argsort()
            suffixes = suffixes[key_order]
            is_group_start = run_start_mask(keys[key_order])
            self.order[tied] = suffixes
            rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_length *= 2

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ):
        """Binary search each ``order`` range for the lower bound of ``symbol`` at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[middle] + depth] < symbol[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern slice, return the range of ``order`` whose suffixes start with it."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active, depth = np.arange(len(starts)), 0
        while len(active):
            symbol = pattern[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, symbol)
            high[active] = self._bisect(low[active], high[active], depth, symbol + 1)
            depth += 1
            active = active[(low[active] < high[active]) & (depth < lengths[active])]
        return low, high

    def _extend(
        self,
        pattern: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Extend each match up to its first mismatch and return the new lengths."""
        lengths = lengths.copy()
        active = np.arange(len(starts))
        while len(active):
            offsets = lengths[active]
            active = active[
                pattern[starts[active] + offsets]
                == self.symbols[positions[active] + offsets]
            ]
            lengths[active] += 1
        return lengths

    def longest_matches(
        self, pattern: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of maximal exact matches as (query index, position, length) arrays.

        Query ``i`` is the pattern suffix at ``starts[i]`` and must match at least
        ``min_lengths[i]`` symbols. The pattern must end with ``NO_SYMBOL``.
        """
        low, high = self.find(pattern, starts, min_lengths)
        matched = np.flatnonzero(low < high)
        if not len(matched):
            return

        # An occurrence preceded by the same symbol as the query is part of a longer match.
        # Such occurrences form contiguous runs in the suffix array, so whole runs are skipped.
        preceding = self.symbols[self.order - 1]
        run_bounds = np.append(
            np.flatnonzero(run_start_mask(preceding)), len(preceding)
        )
        for batch in iter_bounded_slices((high - low)[matched], _OCCURRENCE_BATCH_SIZE):
            query_idx = matched[batch]
            first_run = np.searchsorted(run_bounds, low[query_idx], "right") - 1
            run_counts = np.searchsorted(run_bounds, high[query_idx]) - first_run
            query_idx = query_idx[lengths_to_segment_ids(run_counts)]
            run_idx = concat_ranges(first_run, run_counts)
            is_left_maximal = (
                preceding[run_bounds[run_idx]] != pattern[starts[query_idx] - 1]
            )
            query_idx = query_idx[is_left_maximal]
            run_idx = run_idx[is_left_maximal]

            range_starts = np.maximum(run_bounds[run_idx], low[query_idx])
            counts = np.minimum(run_bounds[run_idx + 1], high[query_idx]) - range_starts
            query_idx = query_idx[lengths_to_segment_ids(counts)]
            positions = self.order[concat_ranges(range_starts, counts)]
            yield query_idx, positions, self._extend(
                pattern, starts[query_idx], positions, min_lengths[query_idx]
            )
