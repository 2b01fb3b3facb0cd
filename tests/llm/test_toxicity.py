"""Tests for the toxicity classifier's string kernel and SVM. The insults are synthetic test data."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hotzones.llm.queries import toxicity_scores
from hotzones.llm.string_kernel import Landmarks
from hotzones.llm.svm import fit_svm

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "worthless", "moron"]
NON_TOXIC_WORDS = """
    you are a the what such an really kind clever friend idea student studio worth more morning
    world idiom thanks for this that work today and we they very good house read write
""".split()


def generate_sentence(rng: random.Random, *extra_words: str) -> str:
    words = [*rng.choices(NON_TOXIC_WORDS, k=rng.randint(4, 14)), *extra_words]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def test_kernel_matches_gap_weighted_subsequence_reference():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= 3:
                weights[padded[i], padded[j], padded[k]] += 0.5 ** (k - i - 2)
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    def cosine_similarity(a, b):
        return sum(
            value * extract_features(b).get(key, 0)
            for key, value in extract_features(a).items()
        )

    landmark_words = ["banana", "a", "idiot"]
    words = ["bandana", "a", "ixdiot", "é🔥", "idiot"]
    expected = [
        [cosine_similarity(word, landmark) ** 2 for landmark in landmark_words]
        for word in words
    ]
    landmarks = Landmarks(landmark_words, decay=0.5, max_gaps=3, power=2)
    assert np.vstack([*landmarks.kernel(pa.array(words))]) == pytest.approx(
        np.array(expected)
    )
    gram = np.vstack([*landmarks.kernel(pa.array(landmark_words))])
    whitened = gram @ landmarks.whitening()
    assert whitened @ whitened.T == pytest.approx(gram, abs=1e-6)


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[1.0, 0], [3, 0], [-5, 7], [9, 7]])
    weights, bias = fit_svm(points, np.array([False, True, False, True]), cost=1e4)
    assert (*weights, bias) == pytest.approx((1, 0, -2), abs=0.01)
