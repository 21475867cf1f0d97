"""Longest common prefix (LCP) array construction for a block of bytes, capped at a threshold.

Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), vectorized over each level.
"""

from __future__ import annotations

import numpy as np

from kiosque.llm.arrays import sizes_to_bounds, members, bounds_to_group_ids, run_bounds

# Symbols are encoded as byte + 1; zero is the end-of-block sentinel.
_SYMBOL_BITS = 9
_INITIAL_SORT_DEPTH = 5


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array, including the empty suffix, sorted by at least the first ``depth`` bytes.

    Uses prefix doubling: each pass doubles the sorted depth and re-sorts only the suffixes that are still tied.
    """
    size = len(data) + 1
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_INITIAL_SORT_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_SORT_DEPTH):
        keys <<= _SYMBOL_BITS
        keys |= symbols[offset : offset + size]

    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = rows = np.arange(size)
    sorted_depth = _INITIAL_SORT_DEPTH
    while True:
        keys, order = _sort_with_indices(keys)
        suffixes[rows] = tied = tied[order]
        group_bounds = run_bounds(keys)
        sizes = np.diff(group_bounds)
        if sorted_depth >= depth or len(sizes) == len(rows):
            return suffixes
        ranks[tied] = group_ranks = np.repeat(rows[group_bounds[:-1]], sizes)
        tied_idx = np.flatnonzero(np.repeat(sizes > 1, sizes))
        tied, rows = tied[tied_idx], rows[tied_idx]
        keys = group_ranks[tied_idx] * size + ranks[tied + sorted_depth]
        sorted_depth *= 2


def transform(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the Burrows-Wheeler transform (BWT): the symbol preceding each suffix, in suffix array order."""
    return np.concatenate([np.zeros(1, np.uint16), data.astype(np.uint16) + 1])[
        suffixes
    ]


def lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute the LCP length in bytes of each suffix and its predecessor, capped at ``threshold``.

    Level ``n`` holds suffix array intervals for prefixes of ``n`` bytes. Each interval is extended
    backwards by every BWT symbol it contains. If a new interval ends at a row whose LCP is unset, that
    LCP is ``n``. Only those intervals advance to the next level.
    """
    size = len(bwt)
    index = _RunIndex(bwt)
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(threshold):
        starts, ends = index.extend_backwards(starts, ends)
        unset_idx = np.flatnonzero(lcp[ends] == threshold)
        if not len(unset_idx):
            break
        starts, ends = starts[unset_idx], ends[unset_idx]
        lcp[ends] = level
    return lcp[:size]


class _RunIndex:
    """Run-length index over a BWT. Repetitive text has wide intervals, but few runs in each."""

    def __init__(self, bwt: np.ndarray):
        self.bounds = run_bounds(bwt)
        self.run_of_row = bounds_to_group_ids(self.bounds)
        symbols = bwt[self.bounds[:-1]]
        order = np.argsort(symbols, kind="stable")
        # LF mapping: prepending a run's symbol shifts all of its suffixes by the same row offset.
        self.moves = np.empty(len(order), np.int64)
        self.moves[order] = (
            sizes_to_bounds(np.diff(self.bounds)[order])[:-1] - self.bounds[order]
        )
        # Link each run to the previous and next run of the same symbol.
        same = np.flatnonzero(np.diff(symbols[order]) == 0)
        self.previous = np.full(len(order), -1)
        self.following = np.full(len(order), len(order))
        self.previous[order[same + 1]], self.following[order[same]] = (
            order[same],
            order[same + 1],
        )

    def extend_backwards(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one backward search step to disjoint intervals, returning an interval per distinct symbol in each."""
        first_run = self.run_of_row[starts]
        last_run = self.run_of_row[ends - 1]
        runs = members(first_run, last_run + 1)
        interval_ids = np.repeat(np.arange(len(starts)), last_run - first_run + 1)
        start_idx = np.flatnonzero(self.previous[runs] < first_run[interval_ids])
        end_idx = np.flatnonzero(self.following[runs] > last_run[interval_ids])
        start_runs = runs[start_idx]
        end_runs = runs[end_idx]
        new_starts = (
            np.maximum(self.bounds[start_runs], starts[interval_ids[start_idx]])
            + self.moves[start_runs]
        )
        new_ends = (
            np.minimum(self.bounds[end_runs + 1], ends[interval_ids[end_idx]])
            + self.moves[end_runs]
        )
        # The new intervals are disjoint too, so sorting pairs each start with its end.
        return np.sort(new_starts), np.sort(new_ends)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Packs both into a uint64 for a faster sort when they fit."""
    index_bits = (len(keys) - 1).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys.view(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & ((1 << index_bits) - 1)).view(np.int64)
