"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array.

Segment `i` is `values[offsets[i]:offsets[i + 1]]`, as in an Arrow list array.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicated values, including their first occurrences."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[duplicate_indices]] = repeated[order[duplicate_indices + 1]] = True
    return repeated


def windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment id of every sliding window of size `width` within a segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by the windows at `starts`."""
    coverage = np.bincount(starts, minlength=length).cumsum()
    coverage[width:] -= coverage[:-width].copy()
    return coverage > 0


def hash64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Hash ordered `(hash, integer)` pairs."""
    return hash64(hashes * GOLDEN_GAMMA + others.astype(np.uint64, copy=False))


def slide(values: np.ndarray, width: int, combine: Callable = hash_pairs) -> np.ndarray:
    """Reduce each sliding window of size `width`, by default to its hash, in log(width) steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
