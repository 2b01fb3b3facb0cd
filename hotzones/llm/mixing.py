"""Mix sources according to target weights, interleaving them evenly throughout the output.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
The unit interval is divided proportionally among the sources. Slot `i` is assigned to the source
whose subinterval contains `i / golden ratio mod 1`, and a source's n-th slot gets its n-th block.
This is a low-discrepancy sequence, so every contiguous range of slots matches the target
proportions to within a few blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from hotzones.llm.batches import temp_column_name, with_computed_columns
from hotzones.llm.ragged import GOLDEN_GAMMA
from hotzones.llm.tables import column_refs, doc_id, materialize
from hotzones.llm.words import count_words
from hotzones.runtime import SHUFFLE_PARTITIONS
from hotzones.sources.tables import create_local_df

# Size limit for the per-source table collected to the driver to apply weights. Larger tables are rejected.
MAX_SOURCE_TABLE_BYTES = 32 * 2**20

_SOURCE_ROW_BYTES = 64
_LANES_PER_PARTITION = 4

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


class MixResult(NamedTuple):
    """The read order and per-document statistics of a mix.

    `pieces` defines the read order: sorted by `slot` and `position`, each row selects `n_words`
    words of `doc_id` starting at offset `first_word`. `documents` holds each document's `source`,
    its `size` in words, its source's `source_size` and `target`, and its sampled word count, `taken`.
    """

    pieces: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixResult:
    """Sample `budget` times the corpus word count, reading each document at most `max_epochs` times.

    `weights` is either a mapping from `source` values to weights (missing sources default to 0) or
    a function of the sorted sources. Null is treated as a separate source and sorts last. Each
    source contributes its target, rounded to a whole word, so only its last block may be partial
    and only its last document truncated. Null and empty texts have size 0 and are never sampled.
    Rows with the same `doc_id` are merged into one document using the sum of their sizes and their
    minimum source; rows with a null `doc_id` are dropped. The result depends on `seed`, but not on
    row order or partitioning.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative, nor max_epochs or block_words below 1"
        )
    spark = docs.sparkSession
    valid_docs = docs.select(doc_id(), col("source").cast("string"), "text").dropna(
        subset="doc_id"
    )
    by_id = with_computed_columns(
        valid_docs, lambda texts: [count_words(texts)], "size long"
    ).groupBy("doc_id")
    doc_sizes = materialize(
        by_id.agg(F.min("source").alias("source"), F.sum("size").alias("size")), "sizes"
    )

    source_names, source_sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = allocate_by_weight(
        budget * sum(source_sizes),
        source_weights,
        [max_epochs * size for size in source_sizes],
    )
    quotas = [round(target) for target in targets]
    sources = create_local_df(
        spark,
        zip(
            range(len(source_names)),
            source_names,
            source_sizes,
            targets,
            quotas,
            strict=True,
        ),
        "source_no long, name string, source_size long, target double, quota long",
    )
    doc_sizes = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    lanes = _LANES_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS))
    slots = schedule_blocks(
        spark, [-(-quota // block_words) for quota in quotas], lanes
    )
    pieces = (
        _build_shuffled_blocks(doc_sizes, block_words, seed, lanes)
        .join(slots, ["source_no", "block_no"])
        .select("slot", "position", "doc_id", "first_word", "n_words")
    )
    sampled_word_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = doc_sizes.join(sampled_word_counts, "doc_id", "left").fillna(0, "taken")
    columns = "doc_id", "source", "size", "source_size", "target", "taken"
    return MixResult(pieces, documents.select(*columns))


def resample_documents(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Emit each row once per read in `mix`, counting partial reads of at least half the document."""
    copies_col = temp_column_name()
    copy_counts = mix.documents.filter("taken > 0").select(
        "doc_id", F.round(col("taken") / col("size")).cast("int").alias(copies_col)
    )
    exploded_copies = explode(array_repeat(lit(0), copies_col))
    return (
        docs.join(copy_counts, "doc_id")
        .withColumn(copies_col, exploded_copies)
        .select(*column_refs(docs))
    )


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate `total` by weight, capping each allocation at its limit and redistributing the excess."""
    if not all(0 <= weight < np.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    allocations = [0.0] * len(weights)
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    active_indices.sort(key=lambda i: limits[i] / weights[i])
    remaining_weights = np.cumsum([weights[i] for i in reversed(active_indices)])[::-1]
    for i, remaining_weight in zip(active_indices, remaining_weights, strict=True):
        allocations[i] = float(min(limits[i], total * weights[i] / remaining_weight))
        total -= allocations[i]
    return allocations


def schedule_blocks(
    spark: SparkSession, block_counts: Sequence[int], lanes: int
) -> DataFrame:
    """Assign a slot to every block of every source, returning `(slot, source_no, block_no)` rows.

    Generating twice as many points as blocks keeps every gap narrower than one block's share of
    the unit interval, so each source gets enough slots. Its surplus slots, all at the end of the
    mix, stay empty.
    """
    counts = np.array(block_counts, np.int64)
    total = sum(block_counts)

    @arrow_udf("source_no long, blocks long")
    def assign_source(slots: pa.Array) -> pa.Array:
        points = (slots.to_numpy().astype(np.uint64) * GOLDEN_GAMMA >> 11) / 2**53
        source_indices = np.searchsorted(
            counts.cumsum()[:-1], points * total, side="right"
        )
        return pa.StructArray.from_arrays(
            [source_indices, counts[source_indices]], ["source_no", "blocks"]
        )

    # Mark the UDF nondeterministic, or Spark duplicates it in the join's null filter, in a second Python worker.
    assignments = spark.range(2 * total).withColumn(
        "source", assign_source.asNondeterministic()("id")
    )
    slots = assignments.selectExpr(
        "id AS slot", "source.*", f"id div {2 * total // lanes + 1} AS lane"
    )
    ranked = _with_exclusive_prefix_sum(slots, lit(1), ["slot"], "block_no")
    return ranked.filter("block_no < blocks").select("slot", "source_no", "block_no")


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], list[int]]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    row_bytes = coalesce(octet_length("source"), lit(0)) + _SOURCE_ROW_BYTES
    if (totals.agg(F.sum(row_bytes)).first()[0] or 0) > MAX_SOURCE_TABLE_BYTES:
        raise ValueError(
            "there are too many sources to weigh one by one; group them first"
        )
    rows = sorted(totals.collect(), key=lambda row: (row.source is None, row.source))
    return [row.source for row in rows], [row.size for row in rows]


def _build_shuffled_blocks(
    doc_sizes: DataFrame, block_words: int, seed: int, lanes: int
) -> DataFrame:
    """Reshuffle each source's documents every epoch and split them into blocks, up to its quota."""
    sort_key = shiftrightunsigned(xxhash64("doc_id", "epoch", lit(seed)), 2)
    doc_epochs = (
        doc_sizes.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0L, (quota - 1) div source_size))"))
        .select("doc_id", "source_no", "size", "quota", "epoch", sort_key.alias("draw"))
        .withColumn("lane", expr(f"epoch * {lanes} + draw div {2**62 // lanes + 1}"))
    )
    spans = (
        _with_exclusive_prefix_sum(doc_epochs, col("size"), ["draw", "doc_id"], "start")
        .filter("start < quota")
        .withColumn("stop", least(col("start") + col("size"), "quota"))
    )
    block_numbers = expr(
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
    )
    block_start = col("block_no") * block_words
    piece_start = greatest("start", block_start)
    return spans.withColumn("block_no", block_numbers).select(
        "source_no",
        "block_no",
        "doc_id",
        (piece_start - block_start).alias("position"),
        (piece_start - col("start")).alias("first_word"),
        (least("stop", block_start + block_words) - piece_start).alias("n_words"),
    )


def _with_exclusive_prefix_sum(
    rows: DataFrame, value: Column, order_by: list[str], output_col: str
) -> DataFrame:
    """Add a per-source exclusive prefix sum of `value` without moving a source to a single partition.

    Rows are ordered by their range bucket, `lane`, and then by `order_by`. Only a source's per-lane
    totals are summed in a single partition.
    """
    lane_keys = ["source_no", "lane"]
    running_total = F.sum("total").over(Window.partitionBy("source_no").orderBy("lane"))
    lane_totals = rows.groupBy(*lane_keys).agg(F.sum(value).alias("total"))
    lane_offsets = lane_totals.select(
        *lane_keys, (running_total - col("total")).alias("base")
    )
    lane_window = (
        Window.partitionBy(*lane_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("base") + F.sum(value).over(lane_window) - value
    return (
        rows.join(lane_offsets, lane_keys)
        .withColumn(output_col, prefix_sum)
        .drop("base")
    )
