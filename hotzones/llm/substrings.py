"""Substring deduplication: remove passages that already appear in an earlier document.

The first pass counts all sliding word windows in a count-min sketch. The second pass shuffles and
groups only the windows the sketch flags as possible duplicates, a small fraction in most corpora.

A window's sketch key is its minimizer: the minimum hash of its n-grams, where n is two thirds of
the window width. Identical windows have identical keys, so there are no false negatives. Adjacent
windows usually share a key, so the sketch needs a tenth as many counters as with one key per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    octet_length,
    sort_array,
    xxhash64,
)

from hotzones.llm import ragged
from hotzones.llm.batches import (
    sort_for_determinism,
    map_slices,
    rebatch_arrays,
    text_or_empty,
    flatten_list_array,
    temp_column_name,
    with_computed_columns,
)
from hotzones.llm.count_min import PARTIAL_SCHEMA, CountMin
from hotzones.llm.tables import ScratchDir, column_refs, doc_id, materialize
from hotzones.llm.words import Words, to_binary_array, utf8_buffers, find_word_starts

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_WORD = 6
_WINDOW_BATCH_SIZE = 2**19


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Remove from `text` every window of `width` words that also occurs under a smaller `doc_id`.

    Adds `n_words` (the count before removal) and `n_removed`. Words are compared exactly, ignoring
    the whitespace between them. Each word is removed with its trailing whitespace; other formatting
    is preserved. Duplicates are detected on the input text, and repeats within a document are kept.

    Null text stays null and has zero words. Rows that share a `doc_id` are not deduplicated against
    each other, and rows with a null `doc_id` are excluded from matching. A sketch larger than
    `max_broadcast_bytes` is joined instead of broadcast, with the same result.
    """
    starts_col = temp_column_name()
    version_col = temp_column_name()
    deduped_col = temp_column_name()
    repeats = find_repeated_windows(docs, width, max_broadcast_bytes).toDF(
        "doc_id", version_col, starts_col
    )
    joined = docs.withColumn(version_col, _text_hash()).join(
        repeats, ["doc_id", version_col], "left"
    )
    deduped = with_computed_columns(
        joined.select(*column_refs(docs), starts_col),
        lambda texts, window_starts: _remove_windows(texts, window_starts, width),
        f"{deduped_col} string, n_words long, n_removed long",
        text_or_empty(),
        col(starts_col),
    )
    return deduped.withColumn("text", coalesce(deduped_col, "text")).drop(
        deduped_col, starts_col
    )


def find_repeated_windows(
    docs: DataFrame, width: int = 50, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Find the windows in each document that also occur under a smaller `doc_id`.

    Returns `(doc_id, version, starts)`. `starts` holds zero-based word positions, and `version` is
    a hash that distinguishes texts with the same ID. Windows are grouped by a 128-bit digest.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(
        text_or_empty(), doc_id(), _text_hash().alias("version")
    ).dropna()
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    windows_per_key = (width - _key_width(width) + 2) / 2
    count_min = CountMin(int(text_bytes / _BYTES_PER_WORD / windows_per_key))

    def build_sketch(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        return count_min.sketch(_distinct_keys(batch, width)[0] for (batch,) in batches)

    with ScratchDir(docs.sparkSession, "sketch") as scratch:
        sketch = count_min.merge(
            map_slices(texts.select("text"), build_sketch, PARTIAL_SCHEMA)
        )
        if count_min.bitmap_bytes <= max_broadcast_bytes:
            bitmap = docs.sparkSession.sparkContext.broadcast(count_min.bitmap(sketch))
            candidates = _find_candidate_windows(
                texts, width, lambda keys: count_min.may_repeat(bitmap.value, keys)
            )
        else:
            texts_with_keys = _with_candidate_keys(
                texts, width, count_min, scratch.store(sketch)
            )
            candidates = _find_candidate_windows(
                texts_with_keys,
                width,
                lambda keys, doc_keys: np.isin(
                    keys.view(np.int64), flatten_list_array(doc_keys)[0]
                ),
            )
        min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
        duplicates = candidates.withColumn("first", min_doc_id).filter(
            "beaten OR doc_id > first"
        )
        repeats = duplicates.groupBy("doc_id", "version").agg(
            collect_set("start").alias("starts")
        )
        return materialize(
            repeats.withColumn("starts", sort_array("starts")), "repeats"
        )


def _text_hash() -> Column:
    return xxhash64("text")


def _key_width(width: int) -> int:
    return max(2 * width // 3, 1)


def _keys(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the sketch key of the window at each position."""
    ngram_hashes = ragged.slide(hashes, _key_width(width))
    return ragged.hash64(
        ragged.slide(ngram_hashes, width - _key_width(width) + 1, np.minimum)
    )


def _distinct_keys(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each text and the text index of each key."""
    words = Words.of(texts)
    starts, text_indices = ragged.windows(words.offsets, width)
    keys = _keys(words.hashes(), width)[starts]
    run_starts = ragged.run_offsets(text_indices, keys)[:-1]
    order = run_starts[np.lexsort((keys[run_starts], text_indices[run_starts]))]
    unique_indices = order[ragged.run_offsets(text_indices[order], keys[order])[:-1]]
    return keys[unique_indices], text_indices[unique_indices]


def _with_candidate_keys(
    texts: DataFrame, width: int, count_min: CountMin, sketch: DataFrame
) -> DataFrame:
    """Join each text with its keys that the sketch flags as possible duplicates."""

    def extract_keys(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for batch, ids in batches:
            keys, text_indices = _distinct_keys(batch, width)
            yield [ids.take(text_indices), keys.view(np.int64)]

    keys = map_slices(
        texts.select("text", "doc_id"), extract_keys, "doc_id long, key long"
    )
    candidates_by_doc = count_min.rows_that_may_repeat(sketch, keys).groupBy("doc_id")
    texts_with_keys = texts.join(
        candidates_by_doc.agg(collect_set("key").alias("keys")), "doc_id"
    )
    return texts_with_keys.select(*texts.columns, "keys")


def _find_candidate_windows(
    texts: DataFrame, width: int, may_repeat: Callable[..., np.ndarray]
) -> DataFrame:
    """Return candidate duplicate windows, with each digest split into `high` and `low`.

    A window that also occurs under a smaller ID in the same batch is marked `beaten`, and its
    digest is replaced by its `doc_id`. This limits skew: a passage found in millions of documents
    shuffles only one row per batch to each of its digest groups.
    """

    def extract_candidates(
        batches: Iterator[list[pa.Array]],
    ) -> Iterator[list[np.ndarray]]:
        for batch, ids, versions, *extra_columns in batches:
            words = Words.of(batch)
            hashes = [words.hashes(seed) for seed in range(2)]
            starts, text_indices = ragged.windows(words.offsets, width)
            is_candidate = may_repeat(_keys(hashes[0], width)[starts], *extra_columns)
            starts, text_indices = starts[is_candidate], text_indices[is_candidate]
            yield [
                *(
                    ragged.slide(word_hashes, width)[starts].view(np.int64)
                    for word_hashes in hashes
                ),
                ids.to_numpy()[text_indices],
                versions.to_numpy()[text_indices],
                starts - words.offsets[text_indices],
            ]

    def mark_local_duplicates(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for high, low, ids, versions, starts in rebatch_arrays(
            extract_candidates(batches), _WINDOW_BATCH_SIZE
        ):
            order = np.argsort(high)
            group_offsets = ragged.run_offsets(high[order], low[order])
            min_ids = np.repeat(
                np.minimum.reduceat(ids[order], group_offsets[:-1]),
                np.diff(group_offsets),
            )
            is_duplicate = np.zeros(len(ids), bool)
            is_duplicate[order] = ids[order] > min_ids
            high[is_duplicate], low[is_duplicate] = ids[is_duplicate], 0
            yield [high, low, ids, versions, starts, is_duplicate]

    schema = "high long, low long, doc_id long, version long, start int, beaten boolean"
    return map_slices(sort_for_determinism(texts), mark_local_duplicates, schema)


def _remove_windows(texts: pa.Array, window_starts: pa.Array, width: int) -> list:
    """Return the remaining texts (null if unchanged) and their total and removed word counts."""
    data, offsets = utf8_buffers(texts)
    word_starts, word_offsets = find_word_starts(data, offsets)
    starts, start_offsets = flatten_list_array(window_starts)
    starts = starts + word_offsets[ragged.offsets_to_segment_ids(start_offsets)]
    is_removed = ragged.window_coverage_mask(starts, width, len(word_starts))
    text_ends = offsets[1:][ragged.offsets_to_segment_ids(word_offsets)]
    lengths = np.minimum(np.append(word_starts[1:], len(data)), text_ends) - word_starts
    remaining_data = np.delete(
        data, ragged.concat_ranges(word_starts[is_removed], lengths[is_removed])
    )
    removed_bytes = ragged.segment_sums(lengths * is_removed, word_offsets)
    remaining_texts = to_binary_array(
        remaining_data, offsets - ragged.lengths_to_offsets(removed_bytes)
    )
    changed_texts = remaining_texts.take(
        pa.array(np.arange(len(texts)), mask=removed_bytes == 0)
    )
    return [
        changed_texts,
        np.diff(word_offsets),
        ragged.segment_sums(is_removed, word_offsets),
    ]
