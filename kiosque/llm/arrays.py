"""NumPy helpers for ranges and hashes. All ranges are half-open: ``[start, end)``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the bounds of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def members(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand the ranges into one concatenated array of indices."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside the ranges, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size``. Returns each chunk's range index, start and end."""
    bounds = sizes_to_bounds(-((starts - ends) // max_size))
    range_ids = bounds_to_group_ids(bounds)
    chunk_starts = (
        starts[range_ids] + (np.arange(len(range_ids)) - bounds[range_ids]) * max_size
    )
    return range_ids, chunk_starts, np.minimum(chunk_starts + max_size, ends[range_ids])


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive items into slices. A batch exceeds ``target_size`` by at most the size of its last item."""
    return (
        slice(*pair)
        for pair in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // target_size).tolist()
        )
    )


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixer. Each ``salt`` gives a different mapping."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN_GAMMA
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading the data as 8-byte words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    word_counts = (sizes >> 3) + 1
    bounds = sizes_to_bounds(word_counts)
    word_offsets = np.arange(bounds[-1]) - np.repeat(bounds[:-1], word_counts)
    values = words[np.repeat(starts, word_counts) + (word_offsets << 3)]
    # Truncate the last word at the end of the range and mark that position with a sentinel bit.
    sentinels = (1 << ((sizes & 7) << 3)).astype(np.uint64)
    last_idx = bounds[1:] - 1
    values[last_idx] = values[last_idx] & (sentinels - 1) | sentinels
    return np.add.reduceat(mix64(values, word_offsets), bounds[:-1])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window."""
    hashes = values.astype(np.uint64, copy=False)
    steps = _doubling_steps(width)
    for step, multiplier in zip(steps, mix64(np.arange(len(steps))) | 1):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
