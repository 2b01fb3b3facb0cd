"""Test target allocation, scheduling and block packing for source mixing."""

import random
from collections import Counter, defaultdict

import pytest

from hotzones.llm import mixing
from hotzones.llm.mixing import (
    mix_sources,
    resample_documents,
    schedule_blocks,
    allocate_by_weight,
)
from hotzones.llm.queries import source_mix
from hotzones.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {name: weights[name] for name in weights.keys() - targets.keys()}
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aaaabc"), "w " * rng.randint(0, 60))
        for doc_id in range(300)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_allocation_redistributes_excess_from_capped_sources():
    assert allocate_by_weight(100, [5, 2, 1, 0], [10, 40, 99, 99]) == [10, 40, 50, 0]
    assert allocate_by_weight(100, [1, 1], [10, 0]) == [10, 0]
    with pytest.raises(ValueError):
        allocate_by_weight(1, [-1], [1])


def test_every_schedule_prefix_preserves_source_proportions(spark):
    counts, seen = [700, 0, 1, 250, 49], Counter()
    for slot, (_, source, block) in enumerate(
        sorted(collect_rows(schedule_blocks(spark, counts, 7)))
    ):
        assert block == seen[source] and abs(block - slot * counts[source] / 1000) <= 3
        seen[source] += 1
    assert [seen[source] for source in range(5)] == counts


def test_slots_contain_fixed_size_single_source_blocks(docs):
    mix = mix_sources(docs, {"a": 1, "b": 1}, budget=0.9, block_words=50)
    source_by_doc_id = dict(collect_rows(docs.select("doc_id", "source")))
    slots = defaultdict(list)
    for slot, position, doc_id, _, n_words in sorted(collect_rows(mix.pieces)):
        assert position == len(slots[slot])
        slots[slot] += [source_by_doc_id[doc_id]] * n_words
    assert {"".join(set(block)) for block in slots.values()} == {"a", "b"}
    assert sum(len(block) != 50 for block in slots.values()) <= 2


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_pieces(df, seed):
        mix = mix_sources(df, {"a": 1, "b": 3, "c": 1}, block_words=50, seed=seed)
        return sorted(collect_rows(mix.pieces))

    assert (
        collect_pieces(docs.repartition(5), 0)
        == collect_pieces(docs, 0)
        != collect_pieces(docs, 1)
    )


def test_resampling_repeats_rows_once_per_epoch(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "b", "x"),
        (3, "a", None),
        (None, "a", "x"),
    ]
    df = create_local_df(spark, rows, SCHEMA)
    assert_same_rows(
        resample_documents(df, mix_sources(df, {"a": 1}, budget=9)), rows[:2] * 2
    )


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCE_TABLE_BYTES", 100)
    with pytest.raises(ValueError, match="too many sources"):
        mix_sources(docs, {})
