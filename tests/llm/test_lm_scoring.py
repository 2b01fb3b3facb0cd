"""Test the lattice against exhaustive segmentation and the word model against reference counts."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hotzones.llm.lattice import Lattice, Pieces
from hotzones.llm.queries import likelihood_scores

PIECE_BYTES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"aba",
    b"bb",
    b"\xc3",
    b"\xa9",
    "é".encode(),
]
SMALL_VOCAB = Pieces(PIECE_BYTES, range(1, len(PIECE_BYTES) + 1))


def segmentations(data: bytes) -> list[list[int]]:
    prefixes = [
        (i, piece) for i, piece in enumerate(PIECE_BYTES) if data.startswith(piece)
    ]
    paths = [
        [i, *rest]
        for i, piece in prefixes
        for rest in segmentations(data[len(piece) :])
    ]
    return paths if data else [[]]


def segmentation_probabilities(word: str) -> list[tuple[list[int], float]]:
    return [
        (path, SMALL_VOCAB.probabilities[path].prod())
        for path in segmentations(f" {word}".encode())
    ]


def test_lattice_sums_over_all_segmentations():
    rng = random.Random(0)
    words = ["".join(rng.choices("aabé", k=rng.randint(1, 9))) for _ in range(50)]
    likelihoods = []
    expected_counts = np.zeros(len(PIECE_BYTES))
    for count, word in enumerate(words):
        likelihoods.append(sum(prob for _, prob in segmentation_probabilities(word)))
        for path, prob in segmentation_probabilities(word):
            np.add.at(expected_counts, path, count * prob / likelihoods[-1])
    lattice = Lattice.of(pa.array(words), SMALL_VOCAB)
    log_probs = np.log(SMALL_VOCAB.probabilities)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(log_probs, np.arange(50)) == pytest.approx(
        expected_counts
    )
