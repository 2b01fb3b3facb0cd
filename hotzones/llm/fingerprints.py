"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Charikar (STOC 2002) for the fingerprint, and Manku, Jain and Das Sarma (WWW 2007) for the
permuted block tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from hotzones.llm import ragged
from hotzones.llm.batches import (
    map_groups,
    rebatch_arrays,
    text_or_empty,
    with_computed_columns,
)
from hotzones.llm.components import connected_components, with_component
from hotzones.llm.tables import ScratchDir, doc_id, materialize
from hotzones.llm.words import Words
from hotzones.runtime import job_settings
from hotzones.sources.tables import create_local_df

BITS = 64
KEY_BLOCKS = 2
BUCKET_SIZE = 4096

_SHARD_ENTRIES = 2**15
_FULL_WEIGHT_LENGTH = 8
_WEIGHT_STEPS = 16
_BYTE_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1

# Each search step is materialized, so its shuffle files can be cleaned up instead of accumulating.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a column with the 64-bit SimHash of each full text.

    Terms are lowercased words, weighted by `1 + ln(count)` times the word length capped at eight.
    Length is a proxy for rarity, so a fingerprint depends only on its text and is comparable across
    corpora. A tied vote produces a 0 bit, so null text or text with no words hashes to 0. Every row
    is fingerprinted independently, including duplicates.
    """
    return with_computed_columns(
        docs, lambda texts: [simhash(texts)], f"{output} long", text_or_empty(text_col)
    )


def with_fingerprints(
    docs: DataFrame, output_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add independently seeded fingerprint columns. The first matches `with_fingerprint`."""
    schema = ", ".join(f"{output} long" for output in output_cols)
    num_seeds = len(output_cols)
    return with_computed_columns(
        docs, lambda texts: simhashes(texts, num_seeds), schema, text_or_empty(text_col)
    )


def simhash(texts: pa.Array) -> np.ndarray:
    """Compute SimHash fingerprints for a batch of texts."""
    return simhashes(texts, 1)[0]


def simhashes(texts: pa.Array, num_seeds: int) -> list[np.ndarray]:
    """Compute SimHash fingerprints for a batch of texts, returning one array per seed."""
    terms, counts = Words.of(pc.utf8_lower(texts)).distinct()
    lengths = np.minimum(
        pc.utf8_length(terms.vocabulary).to_numpy(), _FULL_WEIGHT_LENGTH
    )
    # Round weights to integers so the result doesn't depend on summation order.
    weights = np.rint(_WEIGHT_STEPS * (1 + np.log(counts))) * lengths[terms.codes]
    bin_offsets = 256 * ragged.offsets_to_segment_ids(terms.offsets)

    def compute_fingerprints(seed: int) -> np.ndarray:
        hash_bytes = terms.hashes(seed).astype("<u8").view(np.uint8).reshape(-1, 8)
        votes = [
            np.bincount(bin_offsets + column, weights, 256 * len(texts)).reshape(
                -1, 256
            )
            @ _BYTE_SIGNS
            for column in hash_bytes.T
        ]
        return (
            np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )

    return [compute_fingerprints(seed) for seed in range(num_seeds)]


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def near_pairs(
    fingerprints_df: DataFrame,
    radius: int = 3,
    key_blocks: int = KEY_BLOCKS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs of distinct fingerprints within Hamming distance `radius`.

    Fingerprints are deduplicated first, keeping the minimum `doc_id` for each. Rows with a null
    `doc_id` or `fingerprint` are ignored. Returns `(doc_id, other_id, distance)` with the smaller
    ID first.

    The bits are split into `radius + key_blocks` blocks, so a matching pair shares at least
    `key_blocks` of them. One table is built per combination of that many blocks. Buckets with more
    than `bucket_size` fingerprints are split recursively on their remaining bits. Neither
    `key_blocks` nor `bucket_size` affects the result.
    """
    masks = _table_masks(radius, key_blocks)
    find_pairs = partial(_find_shard_pairs, masks=masks, radius=radius)
    with ScratchDir(fingerprints_df.sparkSession, "block-tables") as scratch:
        representatives = scratch.store(_select_representatives(fingerprints_df))
        entries = _build_sharded_tables(
            representatives, masks, radius, bucket_size, scratch
        )
        pairs = map_groups(
            entries, ["shard"], find_pairs, "doc_id long, other_id long, distance int"
        )
        return materialize(pairs.distinct(), "near-pairs")


def cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, others: Sequence[str] = ()
) -> DataFrame:
    """Label each distinct fingerprint with the minimum `doc_id` in its near-duplicate cluster.

    `others` lists additional columns from `with_fingerprints`; a match in any column adds an edge.
    This improves recall without a large radius, which is slow and links unrelated texts. Returns
    `(fingerprint, class_id)`. The input is read more than once, so pass a materialized DataFrame.

    Uses the same search as `near_pairs` without emitting every pair. Each bucket produces fewer
    edges than it has fingerprints, while preserving the same connected components.
    """
    spark = fingerprints_df.sparkSession
    columns = ["fingerprint", *others]
    with job_settings(spark, _FREE_SHUFFLES), ScratchDir(spark, "classes") as scratch:
        valid_df = fingerprints_df.select(doc_id(), *columns).dropna(
            subset=["doc_id", "fingerprint"]
        )
        deduped_df = scratch.store(
            valid_df.groupBy(*columns).agg(F.min("doc_id").alias("doc_id"))
        )
        edge_dfs = [
            _build_edges(
                deduped_df.select("doc_id", col(name).alias("fingerprint")),
                radius,
                scratch,
            )
            for name in columns
        ]
        components = connected_components(reduce(DataFrame.union, edge_dfs), scratch)
        clusters = with_component(
            _select_representatives(deduped_df), components, "doc_id"
        )
        return materialize(
            clusters.selectExpr("fingerprint", "component_id AS class_id"), "classes"
        )


def _build_edges(
    fingerprints_df: DataFrame, radius: int, scratch: ScratchDir
) -> DataFrame:
    """Build edges between near-duplicate fingerprints and from documents to their representatives."""
    masks = _table_masks(radius, KEY_BLOCKS)
    representatives = scratch.store(_select_representatives(fingerprints_df))
    exact_edges = fingerprints_df.join(
        representatives.withColumnRenamed("doc_id", "other_id"), "fingerprint"
    )
    near_edges = map_groups(
        _build_sharded_tables(representatives, masks, radius, BUCKET_SIZE, scratch),
        ["shard"],
        partial(_find_shard_edges, radius=radius),
        "doc_id long, other_id long",
    )
    return scratch.store(
        near_edges.union(
            exact_edges.select(*near_edges.columns).filter("doc_id != other_id")
        )
    )


def _select_representatives(fingerprints_df: DataFrame) -> DataFrame:
    valid_df = fingerprints_df.select(doc_id(), "fingerprint").dropna()
    return valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    if not 0 <= radius <= BITS - key_blocks or key_blocks < 1:
        raise ValueError(f"radius and key_blocks must make between 1 and {BITS} blocks")
    return _block_masks(0, radius, key_blocks)


def _block_masks(base_mask: int, radius: int, key_blocks: int) -> list[int]:
    """Extend the signed `base_mask` with each combination of `key_blocks` blocks of unset bits."""
    bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
    unset_bits = [value for value in bit_values if not base_mask & value]
    num_blocks = radius + key_blocks
    blocks = [sum(unset_bits[start::num_blocks]) for start in range(num_blocks)]
    return [base_mask + sum(selected) for selected in combinations(blocks, key_blocks)]


def _build_sharded_tables(
    representatives: DataFrame,
    masks: list[int],
    radius: int,
    bucket_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Index materialized representatives in each table and assign buckets to size-bounded shards.

    Returns `(shard, table, mask, fingerprint, doc_id)`. Oversized buckets are split recursively.
    """
    spark = representatives.sparkSession
    bucket_cols = ["table", "mask", "key"]
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    # This threshold guarantees an oversized bucket has more than `radius` bits left to split on.
    is_oversized = col("count") > max(bucket_size, 2**radius)
    exploded_masks = posexplode(lit(masks).cast("array<long>")).alias("table", "mask")
    entries = representatives.select("*", exploded_masks)
    level_dfs = []
    total_entries = 0
    while True:
        entries = entries.withColumn("key", bucket_key)
        total_entries += entries.count()
        oversized_buckets = scratch.store(
            entries.groupBy(*bucket_cols).count().filter(is_oversized)
        )
        # Safe to collect: the masks form a fixed tree, so their number doesn't grow with the data.
        parent_masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not parent_masks:
            break
        level_dfs.append(entries.join(oversized_buckets, bucket_cols, "anti"))
        mask_splits = [
            (mask, child)
            for mask in parent_masks
            for child in _block_masks(mask, radius, 1)
        ]
        entries = scratch.store(
            entries.join(oversized_buckets, bucket_cols, "semi")
            .join(
                broadcast(create_local_df(spark, mask_splits, "mask long, finer long")),
                "mask",
            )
            .selectExpr("doc_id", "fingerprint", "table", "finer AS mask")
        )
    shard = pmod(
        xxhash64(*bucket_cols), lit(total_entries // _SHARD_ENTRIES + 1)
    ).alias("shard")
    all_entries = reduce(DataFrame.unionByName, level_dfs, entries)
    return all_entries.select(shard, "table", "mask", "fingerprint", "doc_id")


def _iter_bucket_matches(
    shard: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of same-bucket pairs within `radius`, in batches no larger than the shard.

    Buckets are laid out contiguously in descending size order. For each `gap`, every entry is
    compared with the one `gap` positions ahead, scanning only buckets larger than `gap`.
    """
    tables, masks, fingerprints = (
        shard[name].to_numpy() for name in ("table", "mask", "fingerprint")
    )
    bucket_keys = tables, masks, fingerprints & masks
    order = np.lexsort(bucket_keys)
    run_offsets = ragged.run_offsets(*(column[order] for column in bucket_keys))
    size_order = np.argsort(-np.diff(run_offsets))
    sizes = np.diff(run_offsets)[size_order]
    order = order[ragged.concat_ranges(run_offsets[size_order], sizes)]
    offsets = ragged.lengths_to_offsets(sizes)
    bits = fingerprints[order].view(np.uint64)
    bucket_ids = ragged.offsets_to_segment_ids(offsets)
    ends = offsets[np.searchsorted(-sizes, -np.arange(1, sizes[0]))]
    for gap, end in enumerate(ends, start=1):
        matches = np.flatnonzero(
            np.bitwise_count(bits[: end - gap] ^ bits[gap:end]) <= radius
        )
        matches = matches[bucket_ids[matches] == bucket_ids[matches + gap]]
        yield order[matches], order[matches + gap]


def _find_shard_pairs(shard: pa.Table, masks: list[int], radius: int) -> list:
    """Return a shard's near-duplicate pairs and their Hamming distances.

    Each pair is emitted only by the first table in which it matches.
    """
    ids, tables, fingerprints = (
        shard[name].to_numpy() for name in ("doc_id", "table", "fingerprint")
    )
    pair_batches = [(ids[:0], ids[:0], np.zeros(0, np.uint8))]
    for left, right in rebatch_arrays(_iter_bucket_matches(shard, radius), len(shard)):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        first_tables = ((diff_bits[:, None] & np.array(masks)) == 0).argmax(axis=1)
        should_emit = (first_tables == tables[left]) & (ids[left] != ids[right])
        pair_ids = np.sort([ids[left[should_emit]], ids[right[should_emit]]], axis=0)
        pair_batches.append(
            (*pair_ids, np.bitwise_count(diff_bits[should_emit].view(np.uint64)))
        )
    return [np.concatenate(column) for column in zip(*pair_batches, strict=True)]


def _find_shard_edges(shard: pa.Table, radius: int) -> list:
    """Return edges from each document to the minimum ID in its shard-local connected component."""
    ids, nodes = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    for matches in rebatch_arrays(_iter_bucket_matches(shard, radius), len(shard)):
        left, right = (nodes[row_indices] for row_indices in matches)
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    is_non_root = ids[roots] < ids
    return [ids[is_non_root], ids[roots[is_non_root]]]
