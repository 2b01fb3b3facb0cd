"""Test the array helpers and connected components against pure-Python references."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from hotzones.llm import ragged
from hotzones.llm.batches import rebatch_arrays, iter_slices
from hotzones.llm.components import connected_components
from hotzones.llm.memo import ArrowLRUCache


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 50))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = ragged.slide(ragged.hash64(np.array(values)), width).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len({*zip(hashes, windows, strict=True)}) == len({*hashes}) == len({*windows})
    )


def test_slicing_and_rebatching_preserve_rows_and_order():
    texts = pa.array(["a" * 9, "", "b" * 50, "c", "d"])
    assert [len(chunk) for (chunk,) in iter_slices([texts], limit=10)] == [3, 1, 1]
    chunks = [[np.arange(start, start + 3)] for start in range(0, 15, 3)]
    assert [batch.tolist() for (batch,) in rebatch_arrays(chunks, 7)] == [
        [*range(9)],
        [*range(9, 15)],
    ]


def test_lru_cache_computes_only_cache_misses():
    cache = ArrowLRUCache(pa.string(), capacity=3)
    calls = []

    def spy_upper(words):
        calls.append(words.to_pylist())
        return pc.utf8_upper(words)

    for words in (
        ["a", "b"],
        ["c", "a", "x" * 99],
        [],
        ["d"],
        ["a", "b", "c", "x" * 99],
    ):
        actual = cache.apply(spy_upper, pa.array(words, pa.string()))
        assert actual.to_pylist() == [word.upper() for word in words]
    assert calls == [["a", "b"], ["c", "x" * 99], ["d"], ["b", "x" * 99]]
