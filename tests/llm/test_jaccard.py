"""Test the PartEnum recall guarantee and compare the similarity join with SQL and brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hotzones.llm import queries, ragged
from hotzones.llm.partenum import PartEnum


def brute_force_pairs(sets, threshold):
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from([0.3, 0.8, 0.9, 0.99, 1.0]),
    st.sampled_from([0, 0.25]),
    st.integers(1, 300),
    st.randoms(use_true_random=True),
)
def test_similar_sets_both_meet_required_signature_overlap(
    threshold, slack, num_common, rng
):
    scheme = PartEnum(threshold, slack)
    num_different = int(num_common / scheme.threshold) - num_common
    features = ragged.hash64(
        np.arange(num_common + num_different) + rng.getrandbits(40)
    )
    split_index = rng.randint(0, num_different)
    sets = features[: num_common + split_index], features[split_index:]
    signatures = scheme.sign(
        np.concatenate(sets), ragged.lengths_to_offsets([*map(len, sets)])
    )
    is_shared = ragged.is_repeated(signatures.values)
    counts = Counter(
        zip(*(column[is_shared] for column in signatures[1:]), strict=True)
    )
    band_matches = Counter(
        band for (_, band, surplus), count in counts.items() if count > surplus
    )
    assert 2 in band_matches.values()
