"""Range, run-length and hashing utilities for one-dimensional NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Fibonacci hashing multiplier for spreading keys: the odd integer nearest 2**64 / golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. The high bits are mixed best."""
    values = values * np.uint64(GOLDEN_RATIO_64)
    values ^= values >> np.uint64(32)
    values *= np.uint64(GOLDEN_RATIO_64)
    return values


def counts_to_offsets(counts) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each half-open range ``[start, end)``."""
    offsets = counts_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indexes of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges into sorted, disjoint ranges."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    boundaries = [*changes(counts_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


class RollingHash:
    """Polynomial rolling hash that hashes any range of an array in constant time."""

    def __init__(self, values: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(values) + 1))

        self._sums = compute_powers(GOLDEN_RATIO_64)
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._back = compute_powers(pow(GOLDEN_RATIO_64, -1, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._back[starts])


class HashSet(NamedTuple):
    """Sorted distinct 64-bit hashes, with a prefilter on the high bits to reject most misses."""

    keys: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashSet:
        """Build a set from ``hashes`` with a prefilter load factor of at most 1/8."""
        keys = np.unique(hashes)
        prefix_bits = max(16, len(keys).bit_length() + 3)
        occupied = np.zeros(1 << prefix_bits, bool)
        occupied[keys >> np.uint64(64 - prefix_bits)] = True
        return cls(keys, occupied)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of matching ``hashes`` and their corresponding indexes in ``keys``."""
        shift = np.uint64(65 - len(self.occupied).bit_length())
        candidates = np.flatnonzero(self.occupied[(hashes >> shift).view(np.int64)])
        key_indexes = np.searchsorted(self.keys[:-1], hashes[candidates])
        is_match = self.keys[key_indexes] == hashes[candidates]
        return candidates[is_match], key_indexes[is_match]
