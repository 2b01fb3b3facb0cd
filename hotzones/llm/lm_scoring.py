"""Document scoring with a subword language model and a word-level baseline.

Each text is ASCII-lowercased and tokenized into space-prefixed words plus an end-of-sequence (EOS)
token. Pieces never span a word boundary, so the sum over all segmentations of a text is the product
of the per-word sums, and each word's lattice is evaluated once for the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    sign,
)

from hotzones.llm import ragged
from hotzones.llm.batches import (
    to_list_array,
    map_slices,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from hotzones.llm.lattice import Lattice, Pieces
from hotzones.llm.tables import ScratchDir, doc_id, materialize
from hotzones.llm.words import Words

# The most frequent words are broadcast. These count and length limits cap the broadcast at 16 MB.
MAX_COMMON_WORDS = 2**18
_MAX_COMMON_WORD_BYTES = 32

_LATTICE_BYTES = 2**17
_SCORE_COLUMNS = ("n_known", "base_score", "score")


class _TrainingStats(NamedTuple):
    """Document, word and distinct word counts for the training set."""

    documents: int
    words: int
    distinct_words: int


def score_documents(
    docs: DataFrame,
    vocabulary: Pieces,
    training: Column | None = None,
    iterations: int = 2,
    smoothing: float = 0.1,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where `training` is true (all by default), then score every row.

    The set of pieces is fixed. Their probabilities are fitted to the training words with
    `iterations` steps of expectation maximization; with 0, the vocabulary's own are used.

    | Column | Meaning |
    | --- | --- |
    | `score` | log10 probability of the text over all its segmentations, including EOS |
    | `base_score` | The same under a whole-word model with additive `smoothing` |
    | `n_tokens`, `n_known` | Number of tokens (words and EOS), and how many were seen in training |
    | `train_tokens` | Total word and EOS tokens in the training set |

    A null text is treated as empty and has only EOS. Each input row produces one output row with
    its `doc_id`, even if that is null or duplicated, and training rows are not deduplicated. With
    no training rows, all tokens are unknown and the vocabulary's probabilities are unchanged.
    """
    is_training = coalesce(lit(True) if training is None else training, lit(False))
    texts = docs.select(text_or_empty(), is_training.alias("learns"), doc_id())
    with ScratchDir(docs.sparkSession, "word-counts") as scratch:
        word_counts = scratch.store(_count_words(texts.select("text", "learns")))
        train_counts = word_counts.filter("learned > 0").select("word", "learned")
        num_words, num_distinct_words = train_counts.agg(
            F.sum("learned"), F.count("*")
        ).first()
        stats = _TrainingStats(
            texts.filter("learns").count(), num_words or 0, num_distinct_words
        )
        num_tokens = stats.words + stats.documents
        num_distinct_tokens = stats.distinct_words + (stats.documents > 0)

        def compute_base_score(count: Column) -> Column:
            return log10(
                (count + smoothing)
                / (num_tokens + smoothing * (num_distinct_tokens + 1))
            )

        log_probabilities, eos_log_probability = _fit_piece_probabilities(
            train_counts, vocabulary, stats, iterations
        )
        lexicon = scratch.store(
            _with_word_score(word_counts, vocabulary, log_probabilities).withColumns(
                {
                    "n_known": sign("learned"),
                    "base_score": compute_base_score(col("learned")),
                }
            )
        )
        scores = _sum_word_scores(texts, lexicon, max_common_words, scratch).select(
            "doc_id",
            (col("n_words") + 1).alias("n_tokens"),
            (col("n_known").cast("long") + int(stats.documents > 0)).alias("n_known"),
            lit(num_tokens).cast("long").alias("train_tokens"),
            (col("base_score") + compute_base_score(lit(stats.documents))).alias(
                "base_score"
            ),
            (col("score") + eos_log_probability / math.log(10)).alias("score"),
        )
        return materialize(scores, "scores")


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (`uses`) and in training texts (`learned`)."""

    def count_batches(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for text_batch, is_training in batches:
            words = Words.of(pc.ascii_lower(text_batch))
            train_mask = np.repeat(
                is_training.to_numpy(zero_copy_only=False), np.diff(words.offsets)
            )
            counts = np.bincount(words.codes)
            yield [
                words.vocabulary,
                counts,
                np.bincount(words.codes[train_mask], minlength=len(counts)),
            ]

    partial_counts = map_slices(
        texts, count_batches, "word string, uses long, learned long", limit=2**22
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("uses", "learned"))
    )


def _fit_piece_probabilities(
    train_counts: DataFrame, vocabulary: Pieces, stats: _TrainingStats, iterations: int
) -> tuple[np.ndarray, float]:
    """Estimate the log probabilities of the pieces and of the EOS token.

    The vocabulary's own probabilities serve as a prior, averaging one pseudocount per piece.
    """
    prior = vocabulary.probabilities * len(vocabulary.probabilities)
    eos_count = stats.documents + 1
    counts = prior + vocabulary.probabilities * stats.words
    for _ in range(iterations):
        counts = prior + _compute_expected_counts(
            train_counts, vocabulary, np.log(counts / (counts.sum() + eos_count))
        )
    return np.log(counts / (counts.sum() + eos_count)), math.log(
        eos_count / (counts.sum() + eos_count)
    )


def _compute_expected_counts(
    train_counts: DataFrame, vocabulary: Pieces, log_probabilities: np.ndarray
) -> np.ndarray:
    broadcast_vocabulary = train_counts.sparkSession.sparkContext.broadcast(vocabulary)

    def run_e_step(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        piece_counts = np.zeros(len(log_probabilities))
        for words, word_counts in batches:
            lattice = Lattice.of(words, broadcast_vocabulary.value)
            piece_counts += lattice.expected_uses(
                log_probabilities, word_counts.to_numpy()
            )
        yield [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]]

    partial_counts = map_slices(
        train_counts, run_e_step, "piece long, uses double", _LATTICE_BYTES
    )
    total_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_vocabulary.unpersist()
    return np.bincount(
        total_counts["piece"], total_counts["uses"], len(log_probabilities)
    )


def _with_word_score(
    word_counts: DataFrame, vocabulary: Pieces, log_probabilities: np.ndarray
) -> DataFrame:
    broadcast_vocabulary = word_counts.sparkSession.sparkContext.broadcast(vocabulary)

    def score_words(words: pa.Array) -> list:
        lattices = (
            Lattice.of(batch, broadcast_vocabulary.value)
            for (batch,) in iter_slices([words], _LATTICE_BYTES)
        )
        scores = [lattice.log_likelihoods(log_probabilities) for lattice in lattices]
        return [np.concatenate(scores) / math.log(10)]

    return with_computed_columns(word_counts, score_words, "score double", col("word"))


def _collect_common_words(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect up to `max_words` of the most frequent words, using a histogram to avoid a sort."""
    short_words = lexicon.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    binned_words = short_words.withColumn("grade", floor(4 * log2("uses")))
    histogram = sorted(binned_words.groupBy("grade").count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_words, side="right"
    )
    top_bins = [bin_id for bin_id, _ in histogram[:cutoff]]
    common_words = binned_words.filter(col("grade").isin(top_bins))
    return common_words.select("word", *_SCORE_COLUMNS).toArrow().combine_chunks()


def _sum_word_scores(
    texts: DataFrame, lexicon: DataFrame, max_common_words: int, scratch: ScratchDir
) -> DataFrame:
    """Sum the lexicon's `_SCORE_COLUMNS` over each text's words.

    Common words use a map-side broadcast lookup. Only rare words are shuffled, so the join has few
    rows and no hot key.
    """
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        _collect_common_words(lexicon, max_common_words)
    )

    def look_up_scores(batch: pa.Array) -> list:
        common_words = broadcast_words.value
        words = Words.of(pc.ascii_lower(batch))
        indices = pc.index_in(words.vocabulary, common_words["word"])
        score_arrays = [
            common_words[name].take(indices).fill_null(0).to_numpy()
            for name in _SCORE_COLUMNS
        ]
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
        return [
            np.diff(words.offsets),
            to_list_array(
                words.vocabulary.take(words.codes[is_rare]),
                ragged.lengths_to_offsets(is_rare)[words.offsets],
            ),
            *(
                ragged.segment_sums(values[words.codes], words.offsets)
                for values in score_arrays
            ),
        ]

    schema = "n_words long, rare array<string>, " + ", ".join(
        f"{name} double" for name in _SCORE_COLUMNS
    )
    common_scores = with_computed_columns(
        texts.select("doc_id", "text"), look_up_scores, schema, col("text")
    )
    # Materialize the nondeterministic row ids before use, so a task retry cannot reassign them.
    common_scores = scratch.store(
        common_scores.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_scores = (
        common_scores.select("row", explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SCORE_COLUMNS))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SCORE_COLUMNS
    }
    return (
        common_scores.join(rare_scores, "row", "left")
        .withColumns(totals)
        .select("doc_id", "n_words", *_SCORE_COLUMNS)
    )
