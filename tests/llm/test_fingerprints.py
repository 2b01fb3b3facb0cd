"""Test SimHash and its block tables against a brute-force reference."""

import math
import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from hotzones.llm import fingerprints
from hotzones.llm.fingerprints import cluster_fingerprints, near_pairs
from hotzones.sources.tables import create_local_df
from tests.support import assert_same_rows

SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return (int(left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(seed: int) -> list[tuple[int, int]]:
    """Generate distinct fingerprints clustered around a few centers."""
    rng, hashes = random.Random(seed), set()
    for center in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(60):
            flipped_bits = rng.sample(range(0, 64, 3), rng.randint(0, 5))
            hashes.add(to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits)))
    return list(enumerate(rng.sample(sorted(hashes), len(hashes))))


def brute_force_pairs(rows, radius):
    pairs = [(a, b, hamming_distance(x, y)) for (a, x), (b, y) in combinations(rows, 2)]
    return [pair for pair in pairs if pair[2] <= radius]


@pytest.mark.parametrize(
    ("radius", "key_blocks", "bucket_size"),
    [(3, 2, 4096), (5, 1, 4096), (2, 2, 12), (0, 1, 1)],
)
def test_near_pairs_matches_brute_force(spark, radius, key_blocks, bucket_size):
    rows = generate_clustered_fingerprints(radius)
    noise = [(1000, rows[0][1]), rows[1], (None, 5), (1001, None)]
    actual = near_pairs(
        create_local_df(spark, rows + noise, SCHEMA), radius, key_blocks, bucket_size
    )
    assert_same_rows(actual, brute_force_pairs(rows, radius))


def test_near_or_exact_match_on_any_fingerprint_merges_clusters(spark):
    distant_hashes = [0xFF << 8 * byte_index for byte_index in range(5)]
    rows = [
        (0, distant_hashes[0], distant_hashes[0]),
        (1, distant_hashes[1], distant_hashes[0]),
        (2, distant_hashes[2], distant_hashes[0] ^ 7),
        (3, distant_hashes[2] ^ 1, distant_hashes[3]),
        (4, distant_hashes[4], distant_hashes[1]),
    ]
    actual = cluster_fingerprints(
        create_local_df(spark, rows, f"{SCHEMA}, second long"), others=["second"]
    )
    assert_same_rows(
        actual,
        [(fingerprint, 4 if doc_id == 4 else 0) for doc_id, fingerprint, _ in rows],
    )


def generate_bit_variants(center: int, bit_positions: range) -> list[int]:
    """Generate all fingerprints that differ from `center` only at `bit_positions`."""
    variants = [center]
    for position in bit_positions:
        variants += [bits ^ 1 << position for bits in variants]
    return [to_signed_int64(bits) for bits in variants]


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    rows = list(enumerate(generate_bit_variants(2**63, range(10))))
    edge_counts = []
    connected_components = fingerprints.connected_components

    def spy_connected_components(edges, scratch):
        edge_counts.append(edges.count())
        return connected_components(edges, scratch)

    monkeypatch.setattr(fingerprints, "connected_components", spy_connected_components)
    monkeypatch.setattr(fingerprints, "_SHARD_ENTRIES", 64, raising=False)
    actual = cluster_fingerprints(create_local_df(spark, rows, SCHEMA), radius=4)
    assert_same_rows(actual, [(fingerprint, 0) for _, fingerprint in rows])
    assert sum(edge_counts) <= math.comb(6, 2) * len(rows)


def test_clustering_preserves_connectivity_in_skewed_buckets_and_across_shards(
    spark, monkeypatch
):
    cluster = generate_bit_variants(0, range(0, 64, 5))
    # Each neighbor is at Hamming distance 3 from one cluster member and farther from all others.
    neighbors = [cluster[77] ^ 0b111 << 1, cluster[4099] ^ 0b10000100001 << 31]
    outliers = [cluster[5] ^ 0b1111 << 51, cluster[5] ^ 0b1011110 << 50]
    rows = list(enumerate([*outliers, *neighbors, *cluster]))
    group_sizes = []
    map_groups = fingerprints.map_groups

    def spy_map_groups(entries, keys, *args):
        group_sizes.extend(
            count for *_, count in entries.groupBy(*keys).count().collect()
        )
        return map_groups(entries, keys, *args)

    monkeypatch.setattr(fingerprints, "map_groups", spy_map_groups)
    monkeypatch.setattr(fingerprints, "_SHARD_ENTRIES", 256)
    actual = cluster_fingerprints(create_local_df(spark, rows, SCHEMA))
    assert_same_rows(
        actual, [(fingerprint, 0 if doc_id < 2 else 2) for doc_id, fingerprint in rows]
    )
    assert max(group_sizes) < len(cluster)
