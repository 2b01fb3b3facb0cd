"""A gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002).

Two words are similar if they share many three-character subsequences, where each skipped character
lowers a subsequence's weight. This keeps `stuupid` and `stxupid` close to `stupid`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from hotzones.llm import ragged
from hotzones.llm.batches import iter_slices
from hotzones.llm.words import to_padded_code_points

_SLICE_BYTES = 2**14


class Landmarks:
    """Landmark words against which the kernel is evaluated for a Nystrom approximation.

    A subsequence may skip up to `max_gaps` characters, each scaling its weight by `decay`. The
    kernel is the cosine similarity of two words' subsequence weights, raised to `power` to suppress
    spurious matches.
    """

    def __init__(
        self,
        words: Sequence[str],
        decay: float = 0.7,
        max_gaps: int = 2,
        power: int = 3,
    ):
        self.words = list(words)
        self._decay = decay
        self._max_gaps = max_gaps
        self._power = power
        word_ids, features, weights = self._subsequences(
            pa.array(self.words, pa.string())
        )
        order = np.argsort(features)
        self._postings = ragged.run_offsets(features[order])
        self._features = features[order[self._postings[:-1]]]
        self._owners = word_ids[order]
        self._weights = weights[order]

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in blocks of rows."""
        for (batch,) in iter_slices([words], _SLICE_BYTES):
            word_ids, features, weights = self._subsequences(batch)
            feature_ids = np.searchsorted(self._features[:-1], features)
            matched = np.flatnonzero(self._features[feature_ids] == features)
            counts = np.diff(self._postings)[feature_ids[matched]]
            posting_indices = ragged.concat_ranges(
                self._postings[feature_ids[matched]], counts
            )
            flat_indices = (
                np.repeat(word_ids[matched] * len(self.words), counts)
                + self._owners[posting_indices]
            )
            products = (
                np.repeat(weights[matched], counts) * self._weights[posting_indices]
            )
            cosines = np.bincount(
                flat_indices, products, len(batch) * len(self.words)
            ).astype(np.float32)
            values = cosines.copy()
            for _ in range(self._power - 1):
                values *= cosines
            yield values.reshape(len(batch), -1)

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps kernel rows to Nystrom features."""
        gram = np.vstack(list(self.kernel(pa.array(self.words)))).astype(float)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def _subsequences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's distinct subsequences, with weights L2-normalized per word."""
        code_points, offsets = to_padded_code_points(words)
        code_points = code_points.astype(np.uint64)
        parts = []
        for second, third in combinations(range(1, 3 + self._max_gaps), 2):
            starts, word_ids = ragged.windows(offsets, third + 1)
            features = (
                code_points[starts] << 42
                | code_points[starts + second] << 21
                | code_points[starts + third]
            )
            parts.append(
                (word_ids, features, np.full(len(starts), self._decay ** (third - 2)))
            )
        word_ids, features, weights = (
            np.concatenate(column) for column in zip(*parts, strict=True)
        )
        keys = ragged.hash64(features) + word_ids.astype(np.uint64)
        order = np.argsort(keys)
        group_offsets = ragged.run_offsets(keys[order])
        first_indices = order[group_offsets[:-1]]
        word_ids = word_ids[first_indices]
        weights = ragged.segment_sums(weights[order], group_offsets)
        return (
            word_ids,
            features[first_indices],
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )
