"""Helpers for ragged arrays: many short segments stored contiguously in one flat NumPy array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# Fibonacci hashing multiplier that spreads small differences over all 64 bits; bijective because it is odd.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def segment_sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments."""
    sums = np.zeros(len(sizes), values.dtype)
    is_non_empty = sizes > 0
    sums[is_non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][is_non_empty]
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segment_unique(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment sizes."""
    values = values.copy()
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[:-1][sizes > 0]] = True
    return values[is_run_start], segment_sum(is_run_start.astype(np.int64), sizes)


class KeyIndex:
    """A hash table of distinct 64-bit keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self._index = pd.Index(self._spread(keys))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or -1 if missing, which selects a default appended to the values."""
        return self._index.get_indexer(self._spread(keys))

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * GOLDEN_RATIO
