"""Tests for repeated passage removal and the Count-Min sketch that finds candidate duplicates."""

import random

import numpy as np
import pytest

from hotzones.llm import count_min, queries, ragged
from hotzones.llm.count_min import PARTIAL_SCHEMA, CountMin
from hotzones.llm.substrings import remove_repeated_passages
from hotzones.sources.tables import create_local_df
from tests.support import assert_same_rows


def test_preserves_whitespace_outside_removed_passages(spark):
    rows = [
        (5, "a b c a b c"),
        (5, "a b c"),
        (6, "\n x\ta  b\nc  y\n"),
        (6, "z a b c"),
        (7, None),
    ]
    docs_df = create_local_df(
        spark, [*rows, (None, "a b c")], "doc_id int, text string"
    )
    assert_same_rows(
        remove_repeated_passages(docs_df, width=3).select("text", "n_removed"),
        [
            ("a b c a b c", 0),
            ("a b c", 0),
            ("\n x\ty\n", 3),
            ("z ", 3),
            (None, 0),
            ("a b c", 0),
        ],
    )


def test_merged_sketches_flag_all_duplicates_with_few_false_positives(spark):
    cms = CountMin(2 * count_min.KEYS_PER_SHARD)
    keys = ragged.hash64(np.arange(600_000))
    partitions = keys[:301_000], keys[300_000:], keys[:500]
    rows = [
        row
        for partition in partitions
        for shards, cells, counts in cms.sketch([partition])
        for row in zip(
            shards.tolist(), cells.to_pylist(), counts.to_pylist(), strict=True
        )
    ]
    merged_df = cms.merge(create_local_df(spark, rows, PARTIAL_SCHEMA))
    flagged = cms.may_repeat(cms.bitmap(merged_df), keys)
    assert cms.shards == 3
    assert (
        flagged[:500].all() and flagged[300_000:301_000].all() and flagged.mean() < 0.01
    )

    probes = keys[:5000].view(np.int64)
    joined_df = cms.rows_that_may_repeat(
        merged_df, create_local_df(spark, zip(probes), "key long")
    )
    assert_same_rows(joined_df, list(zip(probes[flagged[:5000]].tolist())))
