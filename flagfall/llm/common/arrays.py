"""Hashing and indexing of flat NumPy arrays that concatenate the elements of many documents."""

from collections.abc import Sequence

import numpy as np

# Two independent odd multipliers for polynomial hashes modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD6E8FEB86659FD93


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Rabin-Karp rolling hash over a sequence of 64-bit values. Hashes any contiguous range in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full(
            len(values) + 1, pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        return (self._sums[width:] - self._sums[:-width]) * self._inverse_powers[
            :-width
        ]


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and position within that segment for every element of consecutive segments."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(len(segment_ids)) - offsets(sizes)[segment_ids]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
