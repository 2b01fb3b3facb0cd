"""PartEnum signatures for an exact Jaccard join (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are bucketed into size bands narrow enough that similar sets fall in the same or adjacent
bands, and each set gets signatures for its own band and the next. Within a band, similar sets
differ in at most `k` features. Features are hashed into more than `k / 2` partitions of three cells
each, and every pair of cells in a partition forms a signature. At least one partition has at most
one difference, so two similar sets always share a signature.

With extra partitions they share several, so a set can drop up to `spares` of its signatures without
missing a match. The join uses this to skip high-frequency signatures caused by boilerplate.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hotzones.llm import ragged

_CELLS = 3
_MAX_SET_SIZE = 2**31
_NARROWEST_BAND = Fraction(19, 20)


class Signatures(NamedTuple):
    """Per signature: its hash, set index, band, and how many signatures the set can drop there."""

    values: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    spares: np.ndarray


class PartEnum:
    """Signature scheme for a Jaccard threshold. `slack` is the fraction of extra partitions."""

    def __init__(self, threshold: float, slack: float = 0.25):
        if not 0 < threshold <= 1 or slack < 0:
            raise ValueError(
                "threshold must be above 0 and at most 1, and slack not negative"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._slack = slack
        upper_bounds = [1]
        while upper_bounds[-1] < 2 * _MAX_SET_SIZE:
            upper_bounds.append(
                math.floor(
                    (upper_bounds[-1] + 1) / min(self.threshold, _NARROWEST_BAND)
                )
            )
        self._tops = np.array(upper_bounds)

    @property
    def per_feature(self) -> float:
        """Approximate number of signatures generated per feature of a set."""
        threshold = float(min(self.threshold, _NARROWEST_BAND))
        return (
            2
            * _CELLS
            * (1 + self._slack)
            * (1 - threshold)
            / (1 + threshold)
            / threshold
        )

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, using exact integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def sign(self, features: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Generate signatures for sets of distinct 64-bit hashes, in order, skipping empty sets."""
        set_ids = np.repeat(np.flatnonzero(np.diff(offsets)), 2)
        sizes = np.diff(offsets)[set_ids]
        bands = np.searchsorted(self._tops, sizes) + np.arange(len(set_ids)) % 2
        upper_bounds = self._tops[bands]
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        max_diffs = self._max_differences(
            sizes + np.minimum(upper_bounds, max_match_sizes)
        )
        n_partitions = np.ceil(
            (self._max_differences(2 * upper_bounds) + 1) * (1 + self._slack) / 2
        ).astype(int)
        partition_offsets = ragged.lengths_to_offsets(n_partitions)

        hashes = features.view(np.uint64)[ragged.concat_ranges(offsets[set_ids], sizes)]
        cell_ids = (hashes >> 34).view(np.int64) * np.repeat(
            _CELLS * n_partitions, sizes
        ) >> 30
        cell_ids += np.repeat(_CELLS * partition_offsets[:-1], sizes)
        cell_sums = np.zeros((partition_offsets[-1], _CELLS), np.uint64)
        np.add.at(cell_sums.ravel(), cell_ids, hashes)
        occupied = np.zeros(cell_sums.shape, bool)
        occupied.ravel()[cell_ids] = True

        set_band_ids = ragged.offsets_to_segment_ids(_CELLS * partition_offsets)
        positions = (
            np.arange(len(set_band_ids)) - _CELLS * partition_offsets[set_band_ids]
        )
        projections = cell_sums.sum(axis=1, keepdims=True) - cell_sums
        values = ragged.hash_pairs(
            projections.ravel(), bands[set_band_ids] << 40 | positions
        )

        # It takes two differences to change all of a partition's non-empty signatures, or one if
        # only one cell is occupied. Omit empty signatures when the others guarantee a match.
        n_occupied = occupied.sum(axis=1, keepdims=True)
        spares = (
            ragged.segment_sums(np.minimum(n_occupied.ravel(), 2), partition_offsets)
            - max_diffs
            - 1
        )
        required = (n_occupied > occupied).ravel() | (spares < 0)[set_band_ids]
        set_band_ids = set_band_ids[required]
        return Signatures(
            values[required],
            set_ids[set_band_ids],
            bands[set_band_ids],
            spares.clip(0)[set_band_ids],
        )

    def _max_differences(self, size_sum: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)
