"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Shuffle all PartEnum signatures once, in compact form, to find the few candidates that share more
   signatures than they can safely drop (their `spare` count). Only candidates are read again.
3. Drop each candidate's most frequent signatures (prefix filtering), and group candidates that
   share a signature into blocks of bounded size.
4. Compare each candidate exactly with its own block, and probe the other blocks that contain one of
   its signatures. No task ever holds more than two blocks' worth of shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from hotzones.llm import ragged
from hotzones.llm.batches import (
    sort_for_determinism,
    to_list_array,
    map_groups,
    map_slices,
    rebatch_arrays,
    text_or_empty,
    flatten_list_array,
    with_computed_columns,
)
from hotzones.llm.components import connected_components, with_component
from hotzones.llm.partenum import PartEnum
from hotzones.llm.tables import ScratchDir, doc_id, select_by_id, materialize
from hotzones.llm.words import Words

BLOCK_SHINGLES = 2**18

_DOCUMENTS_PER_BLOCK = 512
_SHARD_SIGNATURES = 2**19
_SIGNATURE_BATCH_SIZE = 2**18


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join, excluding pairs with identical shingle sets.

    `members` is `(doc_id, n_shingles, representative_id)` for every document. `pairs` is
    `(doc_id, other_id, jaccard)` for all similar representatives, with the smaller id first.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityJoinResult:
    """Find all pairs whose sets of `width`-word shingles have a similarity of at least `threshold`.

    Words are ASCII-lowercased. A text shorter than `width` words has one shingle; a null or
    wordless text has none and never matches. Rows with a null `doc_id` are dropped, and the rest
    are deduplicated by id, keeping a text with the most shingles. Shingles are compared by 64-bit
    hashes. `block_shingles` bounds the work per task and does not affect the result.
    """
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        join = _SimilarityJoin(
            docs, width, PartEnum(threshold), block_shingles, scratch
        )
        host_blocks = scratch.store(
            join.entries.selectExpr("signature", "block AS host").distinct()
        )
        probes = join.visits(
            join.entries.join(host_blocks, "signature").filter("host < block")
        )
        pairs = join.compare(probes, within_blocks=True, all_pairs=True)
        return SimilarityJoinResult(
            materialize(join.members, "members"), materialize(pairs, "pairs")
        )


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster exact and near duplicates into connected components, labelled by their smallest id.

    Returns `(doc_id, n_shingles, component_id)`. Similarity and edge cases are handled as in
    `find_similar_pairs`.

    Pairs are not enumerated. Each document probes the first block of each of its signatures, and
    then only blocks where the signature still occurs in another component. The cost of a large
    near-duplicate cluster is therefore linear in its size. Only documents that fall just below the
    threshold are compared with all of their near misses.
    """
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        join = _SimilarityJoin(
            docs, width, PartEnum(threshold), block_shingles, scratch
        )
        first_blocks = scratch.store(
            join.entries.groupBy("signature").agg(F.min("block").alias("host"))
        )
        later_entries = scratch.store(
            join.entries.join(first_blocks, "signature").filter("host < block")
        )
        edges = join.compare(join.visits(later_entries), within_blocks=True)
        components = connected_components(edges, scratch)

        labelled_entries = with_component(
            later_entries.drop("host"), components, "doc_id"
        )
        remaining_probes = join.visits(
            _pair_across_components(labelled_entries, scratch)
        )
        if not remaining_probes.isEmpty():
            new_edges = join.compare(remaining_probes).select("doc_id", "other_id")
            components = connected_components(new_edges.union(components), scratch)
        groups = with_component(join.members, components, "representative_id")
        return materialize(
            groups.select("doc_id", "n_shingles", "component_id"), "groups"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with the smallest id in their `find_similar_groups` cluster, or with a null id."""
    groups = find_similar_groups(docs, width, threshold)
    return select_by_id(docs, groups.filter("doc_id != component_id"), "anti")


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, as values and offsets."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = ragged.lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[ragged.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    starts, text_indices = ragged.windows(padded_offsets, width)
    shingles = ragged.slide(hashes, width)[starts]
    keys = ragged.hash_pairs(shingles, text_indices)
    order = np.argsort(keys)
    keep_mask = np.zeros(len(keys), bool)
    keep_mask[order[ragged.run_offsets(keys[order])[:-1]]] = True
    return shingles[keep_mask].view(np.int64), np.searchsorted(
        text_indices[keep_mask], np.arange(len(texts) + 1)
    )


class _SimilarityJoin:
    """Builds the intermediate tables (steps 1 to 3) and runs the exact comparisons (step 4).

    Aggregates are materialized before being joined back to their input. Spark would otherwise run
    both in one stage, where it cannot split the skewed partition of a hot key.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        scheme: PartEnum,
        block_shingles: int,
        scratch: ScratchDir,
    ):
        self._scheme = scheme
        self._block_shingles = block_shingles
        self._scratch = scratch
        texts = docs.select(text_or_empty(), doc_id()).dropna()
        digests = scratch.store(_compute_set_digests(texts, width))
        duplicates = scratch.store(_find_duplicate_sets(digests, scratch))
        self.members = digests.join(duplicates, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(first, doc_id) AS representative_id"
        )

        total_shingles = digests.agg(F.sum("n_shingles")).first()[0] or 0
        num_shards = int(total_shingles * scheme.per_feature) // _SHARD_SIGNATURES + 1
        representatives = select_by_id(texts, duplicates, "anti")
        candidates = scratch.store(
            _prefilter_candidates(representatives, width, scheme, num_shards)
        )
        self._sets = scratch.store(
            _sets(select_by_id(texts, candidates, "semi"), width)
        )

        prefixes = scratch.store(_select_prefix_signatures(self._sets, scheme, scratch))
        prefixes_with_parts = prefixes.join(self._parts(prefixes, "home"), "home")
        self._placed = scratch.store(
            prefixes_with_parts.withColumn("block", xxhash64("home", _part("home")))
        )
        self.entries = self._placed.select(
            "doc_id", "size", "block", explode("signatures").alias("signature")
        )

    def visits(self, entries: DataFrame) -> DataFrame:
        """Materialize one probe per document and `host` block, deduplicated across signatures."""
        return self._scratch.store(entries.select("doc_id", "size", "host").distinct())

    def compare(
        self, probes: DataFrame, within_blocks: bool = False, all_pairs: bool = False
    ) -> DataFrame:
        """Compare probes with all documents in their `host` block, and optionally self-join blocks.

        A block's self-join runs in its first tile, so its shingle sets are not shuffled again.
        """
        part_counts = self._parts(probes, "host")
        block_members = self._placed.selectExpr(
            "block AS host", "doc_id", "false AS is_guest"
        )
        probe_side = probes.join(part_counts, "host").withColumn("is_guest", lit(True))
        host_side = block_members.join(
            part_counts, "host", "left" if within_blocks else "inner"
        )
        salted_sides = [
            probe_side.withColumn("part", _part("host")),
            host_side.selectExpr(
                "*", "explode(sequence(1, coalesce(parts, 1))) AS part"
            ),
        ]
        tile_assignments = [
            side.select("host", "part", "doc_id", "is_guest") for side in salted_sides
        ]
        meets_threshold = self._scheme.links
        return map_groups(
            reduce(DataFrame.union, tile_assignments).join(self._sets, "doc_id"),
            ["host", "part"],
            partial(
                _compare_tile,
                links=meets_threshold,
                within_blocks=within_blocks,
                all_pairs=all_pairs,
            ),
            "doc_id long, other_id long, jaccard double",
        )

    def _parts(self, df: DataFrame, key: str) -> DataFrame:
        """Compute how many block-sized `parts` are needed to hold the documents of each key."""
        weight = greatest("size", lit(self._block_shingles // _DOCUMENTS_PER_BLOCK))
        num_parts = ceil(F.sum(weight) / self._block_shingles).alias("parts")
        return self._scratch.store(df.groupBy(key).agg(num_parts))


def _part(key: str) -> Column:
    return pmod(xxhash64(lit(key), key, "doc_id"), "parts") + 1


def _compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and the digest (`high`, `low`) of each document's shingle set."""

    def digest_batch(batch: pa.Array) -> list:
        shingles, offsets = hash_shingle_sets(batch, width)
        halves = shingles, ragged.hash64(shingles).view(np.int64)
        return [
            np.diff(offsets),
            *(ragged.segment_sums(half, offsets) for half in halves),
        ]

    digests = with_computed_columns(
        texts, digest_batch, "n_shingles long, high long, low long", col("text")
    )
    return _deduplicate_by_id(digests, col("n_shingles"))


def _find_duplicate_sets(digests: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each duplicate document to `first`, the smallest id with the same shingle set."""
    groups = digests.filter("n_shingles > 0").groupBy("high", "low")
    representatives = groups.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    duplicates = digests.join(scratch.store(representatives), ["high", "low"])
    return duplicates.filter("doc_id > first").select("doc_id", "first")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    shingle_sets = with_computed_columns(
        texts,
        lambda batch: [to_list_array(*hash_shingle_sets(batch, width))],
        "shingles array<long>",
    )
    return _deduplicate_by_id(shingle_sets, F.size("shingles")).select(
        "shingles", "doc_id"
    )


def _deduplicate_by_id(df: DataFrame, size: Column) -> DataFrame:
    """Keep the largest row per `doc_id` and drop `text`. Ties break the same way in every pass."""
    size_window = Window.partitionBy("doc_id").orderBy(size.desc(), xxhash64("text"))
    ranked = df.withColumn("place", row_number().over(size_window))
    return ranked.filter("place = 1").drop("place", "text")


def _prefilter_candidates(
    texts: DataFrame, width: int, scheme: PartEnum, num_shards: int
) -> DataFrame:
    """Find documents with more than `spare` shared signatures; no others can have a match.

    Signatures are shuffled as arrays and truncated to 32 bits within their shard, which can only
    add false positives.
    """

    def iter_signatures(
        batches: Iterator[list[pa.Array]],
    ) -> Iterator[list[np.ndarray]]:
        for text_batch, ids in batches:
            signatures = scheme.sign(*hash_shingle_sets(text_batch, width))
            yield [
                signatures.values,
                ids.to_numpy()[signatures.owners],
                signatures.spares,
            ]

    def pack_by_shard(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for values, ids, spare_counts in rebatch_arrays(
            iter_signatures(batches), _SIGNATURE_BATCH_SIZE
        ):
            # Salt signatures that repeat within a batch so a hot signature cannot skew its shard.
            # Only one sentinel row, marked by a negative spare count, keeps the unsalted key.
            is_duplicate = ragged.is_repeated(values)
            sentinels = np.unique(values[is_duplicate])
            values[is_duplicate] = ragged.hash_pairs(values[is_duplicate], ids[:1])
            values = np.concatenate([values, sentinels])
            ids = np.pad(ids, (0, len(sentinels)))
            spare_counts = np.pad(spare_counts, (0, len(sentinels)), constant_values=-1)
            shard_ids = ((values >> 32) % num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = ragged.run_offsets(shard_ids[order])
            columns = values.astype(np.int32), ids, spare_counts
            yield [
                shard_ids[order[offsets[:-1]]],
                *(to_list_array(column[order], offsets) for column in columns),
            ]

    def find_shared_signatures(shard: pa.Table) -> list:
        keys, ids, spare_counts = (
            flatten_list_array(shard[name])[0] for name in ("keys", "ids", "spares")
        )
        is_shared = ragged.is_repeated(keys) & (spare_counts >= 0)
        return [ids[is_shared], spare_counts[is_shared]]

    schema = "shard long, keys array<int>, ids array<long>, spares array<int>"
    packed = map_slices(sort_for_determinism(texts), pack_by_shard, schema)
    collisions = map_groups(
        packed, ["shard"], find_shared_signatures, "doc_id long, spare int"
    )
    return (
        collisions.groupBy("doc_id", "spare")
        .count()
        .filter("count > spare")
        .select("doc_id")
    )


def _select_prefix_signatures(
    shingle_sets: DataFrame, scheme: PartEnum, scratch: ScratchDir
) -> DataFrame:
    """Keep each document's shared signatures, except the `spare` most frequent in each band.

    All documents drop signatures in the same global order, so a similar pair retains its rarest
    shared one. A document's blocking key, `home`, is the smallest id that has any of its retained
    signatures.
    """

    def iter_signatures(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for shingles, ids in batches:
            features, offsets = flatten_list_array(shingles)
            values, doc_indices, bands, spare_counts = scheme.sign(features, offsets)
            yield [
                values.view(np.int64),
                ids.take(doc_indices),
                np.diff(offsets)[doc_indices],
                bands,
                spare_counts,
            ]

    schema = "signature long, doc_id long, size int, band int, spare int"
    signatures = map_slices(shingle_sets, iter_signatures, schema, limit=2**17)
    buckets = signatures.groupBy("signature").agg(
        count("*").alias("n"), F.min("doc_id").alias("first")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("n"), "signature"
    )
    return (
        signatures.join(scratch.store(buckets.filter("n > 1")), "signature")
        .repartition("doc_id")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > spare")
        .groupBy("doc_id", "size")
        .agg(
            F.min("first").alias("home"), collect_list("signature").alias("signatures")
        )
    )


def _pair_across_components(entries: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Join entries to the earlier blocks where their signature occurs in another component."""
    host_blocks = entries.groupBy("signature", col("block").alias("host")).agg(
        F.min("component_id").alias("least"), F.max("component_id").alias("most")
    )
    signature_window = Window.partitionBy("signature")
    spans_components = F.min("least").over(signature_window) < F.max("most").over(
        signature_window
    )
    candidate_blocks = scratch.store(
        host_blocks.withColumn("is_mixed", spans_components).filter("is_mixed")
    )
    probe_condition = "host < block AND (least != component_id OR most != component_id)"
    return entries.join(candidate_blocks, "signature").filter(probe_condition)


def _compare_tile(
    tile: pa.Table,
    links: Callable[..., np.ndarray],
    within_blocks: bool,
    all_pairs: bool,
) -> list:
    """Compare probe rows with host rows. If `within_blocks`, also self-join the hosts in part 1.

    Unless `all_pairs` is set, only edges that merge two components are emitted. The tile is sorted
    so that a retried task picks the same edges.
    """
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    shingles, offsets = flatten_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    is_probe = tile["is_guest"].to_numpy()
    host_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe)
    bitsets = _build_shared_shingle_bitsets(shingles, offsets)
    labels = np.arange(len(ids))
    pairs = [(ids[:0], ids[:0], np.zeros(0))]
    self_join_hosts = within_blocks and tile["part"][0].as_py() == 1
    for row in (
        np.concatenate([host_rows, probe_rows]) if self_join_hosts else probe_rows
    ):
        candidates = host_rows if is_probe[row] else host_rows[host_rows < row]
        size_sums = sizes[candidates] + sizes[row]
        is_eligible = (labels[candidates] != labels[row]) & links(
            np.minimum(sizes[candidates], sizes[row]), size_sums
        )
        candidates = candidates[is_eligible]
        size_sums = size_sums[is_eligible]
        columns = np.flatnonzero(bitsets[row])
        overlaps = np.bitwise_count(
            bitsets[np.ix_(candidates, columns)] & bitsets[row, columns]
        ).sum(1, np.int64)
        matches = np.flatnonzero(links(overlaps, size_sums))
        if not all_pairs:
            merged_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, merged_labels)] = labels[row]
            matches = matches[first_indices]
        matched_ids = ids[candidates[matches]]
        similarity = overlaps[matches] / (size_sums[matches] - overlaps[matches])
        pairs.append(
            (
                np.minimum(matched_ids, ids[row]),
                np.maximum(matched_ids, ids[row]),
                similarity,
            )
        )
    return [np.concatenate(column) for column in zip(*pairs, strict=True)]


def _build_shared_shingle_bitsets(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per shingle found in at least two sets."""
    is_shared = ragged.is_repeated(shingles)
    # Numbering shingles in order of appearance keeps the bits of a set close together.
    bit_indices = pa.array(shingles[is_shared]).dictionary_encode().indices.to_numpy()
    bitsets = np.zeros(
        (len(offsets) - 1, bit_indices.max(initial=0) // 64 + 1), np.uint64
    )
    bit_masks = np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    rows = ragged.offsets_to_segment_ids(offsets)[is_shared]
    np.add.at(bitsets.ravel(), rows * bitsets.shape[1] + bit_indices // 64, bit_masks)
    return bitsets
