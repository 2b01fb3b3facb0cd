"""Toxicity scoring using a support vector machine with a subsequence string kernel.

The kernel of two passages is the mean kernel of their words. It is approximated with landmark
words (the Nystroem method), which makes the model linear. A passage's margin is then a mean of
word scores, so scoring evaluates the kernel once per distinct word and needs no shuffle.

Words are lowercased and stripped of non-alphanumeric characters, and words spelled out letter by
letter are joined, so `I.d.i.o.t` and `i d i o t` both normalize to `idiot`. The kernel handles
the remaining spelling variation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, lit, log, when, xxhash64

from hotzones.llm import ragged
from hotzones.llm.batches import (
    to_list_array,
    map_slices,
    text_or_empty,
    flatten_list_array,
    temp_column_name,
    with_computed_columns,
)
from hotzones.llm.memo import ArrowLRUCache
from hotzones.llm.string_kernel import Landmarks
from hotzones.llm.svm import fit_platt, fit_svm, sigmoid
from hotzones.llm.tables import ScratchDir, doc_id
from hotzones.llm.words import Words, as_list
from hotzones.runtime import get_parallelism

THRESHOLD = 0.7

# Longer texts are split into equal passages so that a toxic section is not diluted by the rest.
PASSAGE_WORDS = 400

# Shorter passages are averaged over this many words so that one outlier word cannot flag them.
_MIN_NORMALIZATION_WORDS = 100

# A log-likelihood ratio that words rarely reach by chance, even in a large vocabulary.
_SIGNIFICANCE_THRESHOLD = 9

# The fraction of the highest landmark score above which a word is suspicious, and the discount
# factor for a score that the word reaches only after deleting one character.
_SUSPICION_THRESHOLD = 0.12
_CHAR_DELETION_FACTOR = 0.75

_MIN_SPELLED_LETTERS = 4
_LOOKALIKE_CANDIDATES = 20_000
_MAX_WORD_LENGTH = 48


class ToxicityModel:
    """Linear log-odds model with a `bias` and one weight per landmark; constant without landmarks."""

    def __init__(
        self,
        bias: float,
        landmarks: Landmarks | None = None,
        weights: np.ndarray | None = None,
    ):
        self.bias = bias
        self.landmarks = landmarks
        self.weights = weights
        self._word_scores = ArrowLRUCache(pa.float64())

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text's most toxic passage."""
        if self.landmarks is None:
            return sigmoid(np.full(len(texts), self.bias))
        words, offsets, scales = _Passages.of(texts)
        terms, weights = _compute_term_weights(words)
        scores = self._word_scores.apply(self._worst_readings, terms.vocabulary)
        weighted_scores = weights * scores.to_numpy()[terms.codes]
        margins = scales * ragged.segment_sums(weighted_scores, terms.offsets)
        return sigmoid(self.bias + np.maximum.reduceat(margins, offsets[:-1]))

    def _worst_readings(self, words: pa.Array) -> pa.Array:
        """Score words, also trying every single-character deletion of the suspicious ones."""
        scores = self._margins(words)
        lengths = pc.utf8_length(words).to_numpy()
        candidate_indices = np.flatnonzero(
            (scores > self._suspicion) & (lengths <= _MAX_WORD_LENGTH)
        )
        if len(candidate_indices):
            candidates = as_list(words.take(candidate_indices))
            variants = [
                word[:i] + word[i + 1 :]
                for word in candidates
                for i in range(len(word))
            ]
            starts = ragged.lengths_to_offsets(lengths[candidate_indices])[:-1]
            max_scores = np.maximum.reduceat(self._margins(pa.array(variants)), starts)
            scores[candidate_indices] = np.maximum(
                scores[candidate_indices], _CHAR_DELETION_FACTOR * max_scores
            )
        return pa.array(scores)

    def _margins(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(
            [block @ self.weights for block in self.landmarks.kernel(words)]
        )

    @cached_property
    def _suspicion(self) -> float:
        return _SUSPICION_THRESHOLD * self._margins(pa.array(self.landmarks.words)).max(
            initial=0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    n_landmarks: int = 384,
    cost: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on sentences or longer texts. `labels` has `(doc_id, toxic)`, where `toxic` is 0 or 1.

    Samples at most `max_examples` texts per class, selected by a hash of the ID. Up to two thirds
    of the landmarks are the words most associated with toxicity, and the rest are the benign words
    most easily confused with them.

    Null labels are ignored, and an ID with conflicting labels is toxic. Null text is treated as
    empty, and an ID with multiple rows yields one example. If either class is empty or no word is
    associated with toxicity, the model always predicts the smoothed fraction of toxic examples
    (0.5 if there are no examples).
    """
    with ScratchDir(docs.sparkSession, "examples") as scratch:
        sample = scratch.store(
            _sample_training_examples(docs, labels, max_examples, seed)
        )
        class_counts = {False: 0, True: 0} | dict(
            sample.groupBy("toxic").count().collect()
        )
        words = (
            _select_landmark_words(sample, class_counts, n_landmarks, scratch)
            if all(class_counts.values())
            else []
        )
        if not words:
            return ToxicityModel(
                np.log((class_counts[True] + 1) / (class_counts[False] + 1))
            )
        landmarks = Landmarks(words)
        embedded = with_computed_columns(
            sample, lambda texts: [_embed(texts, landmarks)], "row array<float>"
        )
        examples = embedded.select("doc_id", "toxic", "row").toArrow().sort_by("doc_id")

    whitening = landmarks.whitening()
    features = (
        flatten_list_array(examples["row"])[0].reshape(-1, len(words)) @ whitening
    )
    is_toxic = examples["toxic"].to_numpy()
    weights, bias = fit_svm(features, is_toxic, cost)
    slope, intercept = fit_platt(features @ weights + bias, is_toxic)
    return ToxicityModel(
        slope * bias + intercept, landmarks, slope * whitening @ weights
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a document-level toxicity score from 0 to 1. Null text is scored as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, lambda texts: [broadcast_model.value.score(texts)], f"{output_col} double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    score_col = temp_column_name()
    return (
        with_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


class _Passages(NamedTuple):
    """Normalized words by passage, each text's passage offsets, and per-passage scale factors."""

    words: Words
    offsets: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Passages:
        words = _clean_words(texts)
        lengths = np.diff(words.offsets)
        counts = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
        offsets = ragged.lengths_to_offsets(counts)
        text_indices = ragged.offsets_to_segment_ids(offsets)
        passage_indices = np.arange(offsets[-1]) - offsets[text_indices]
        starts = (
            words.offsets[text_indices]
            + passage_indices * lengths[text_indices] // counts[text_indices]
        )
        boundaries = np.append(starts, words.offsets[-1])
        return cls(
            words._replace(offsets=boundaries),
            offsets,
            _compute_length_scales(np.diff(boundaries)),
        )


def _compute_term_weights(words: Words) -> tuple[Words, np.ndarray]:
    """Weight distinct words by sublinear term frequency, `1 + ln(count)`, to dampen repetition."""
    terms, counts = words.distinct()
    return terms, 1 + np.log(counts)


def _compute_length_scales(lengths: np.ndarray) -> np.ndarray:
    return _MIN_NORMALIZATION_WORDS / np.maximum(lengths, _MIN_NORMALIZATION_WORDS)


def _clean_words(texts: pa.Array) -> Words:
    words = Words.of(pc.utf8_lower(texts))
    cleaned = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pN]+", "")
    lengths = pc.utf8_length(cleaned).to_numpy()[words.codes]
    codes, keep_mask = words.codes.copy(), lengths > 0
    runs = ragged.run_offsets(
        lengths == 1, ragged.offsets_to_segment_ids(words.offsets)
    )
    letter_runs = np.flatnonzero(
        (np.diff(runs) >= _MIN_SPELLED_LETTERS) & (lengths[runs[:-1]] == 1)
    )
    starts = runs[letter_runs]
    counts = np.diff(runs)[letter_runs]
    letters = to_list_array(
        cleaned.take(codes[ragged.concat_ranges(starts, counts)]),
        ragged.lengths_to_offsets(counts),
    )
    keep_mask[ragged.concat_ranges(starts + 1, counts - 1)] = False
    codes[starts] = len(cleaned) + np.arange(len(starts))
    joined = pc.binary_join(letters, pa.scalar("", cleaned.type))
    encoded = pa.concat_arrays([cleaned, joined]).dictionary_encode()
    offsets = ragged.lengths_to_offsets(keep_mask)[words.offsets]
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[codes[keep_mask]], offsets
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    texts = docs.select(text_or_empty(), doc_id())
    doc_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = xxhash64("doc_id", lit(seed))
    shuffled = doc_labels.join(texts, "doc_id", "semi").orderBy(sample_key, "doc_id")
    toxic, clean = (
        shuffled.filter(condition).limit(max_examples)
        for condition in ("toxic", "NOT toxic")
    )
    examples = texts.join(broadcast(toxic.union(clean)), "doc_id")
    repartitioned = examples.repartition(get_parallelism(docs.sparkSession), "doc_id")
    return repartitioned.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _select_landmark_words(
    sample: DataFrame,
    class_counts: dict[bool, int],
    n_landmarks: int,
    scratch: ScratchDir,
) -> list[str]:
    def count_doc_frequencies(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for texts, labels in batches:
            words = _clean_words(texts).distinct()[0]
            is_toxic = np.repeat(
                labels.to_numpy(zero_copy_only=False), np.diff(words.offsets)
            )
            codes_by_class, vocab_size = (
                words.codes[is_toxic],
                words.codes[~is_toxic],
            ), len(words.vocabulary)
            yield [
                words.vocabulary,
                *(np.bincount(codes, minlength=vocab_size) for codes in codes_by_class),
            ]

    doc_frequencies = scratch.store(
        map_slices(
            sample.select("text", "toxic"),
            count_doc_frequencies,
            "word string, toxic long, clean long",
        )
        .filter(length("word").between(1, _MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_prior = class_counts[True] / (class_counts[True] + class_counts[False])
    doc_count = col("toxic") + col("clean")
    log_likelihood_ratio = sum(
        when(
            col(label) > 0, col(label) * log(col(label) / (doc_count * prior))
        ).otherwise(0)
        for label, prior in (("toxic", toxic_prior), ("clean", 1 - toxic_prior))
    )
    toxic_candidates = doc_frequencies.filter(
        col("toxic") > doc_count * toxic_prior
    ).withColumn("evidence", log_likelihood_ratio)
    top_toxic = (
        toxic_candidates.orderBy(desc("evidence"), "word")
        .limit(n_landmarks - n_landmarks // 3)
        .collect()
    )
    n_significant = sum(row.evidence > _SIGNIFICANCE_THRESHOLD for row in top_toxic)
    toxic_words = [
        row.word for row in top_toxic[: max(n_significant, n_landmarks // 8)]
    ]
    benign_candidates = doc_frequencies.filter(
        (col("clean") > 0) & ~col("word").isin(toxic_words)
    )
    top_benign = (
        benign_candidates.orderBy(desc("clean"), "word")
        .limit(_LOOKALIKE_CANDIDATES)
        .toArrow()
    )
    if not toxic_words or not len(top_benign):
        return toxic_words
    blocks = Landmarks(toxic_words).kernel(top_benign["word"].combine_chunks())
    confusion_scores = (
        np.concatenate([block.sum(axis=1) ** 2 for block in blocks])
        * top_benign["clean"].to_numpy()
    )
    lookalike_indices = np.argsort(-confusion_scores, kind="stable")[
        : n_landmarks - len(toxic_words)
    ]
    return toxic_words + top_benign["word"].take(lookalike_indices).to_pylist()


def _embed(texts: pa.Array, landmarks: Landmarks) -> pa.Array:
    """Embed each text as the scaled sum of its words' kernel values against the landmarks."""
    words = _clean_words(texts)
    terms, weights = _compute_term_weights(words)
    text_indices = ragged.offsets_to_segment_ids(terms.offsets)
    embeddings = np.zeros((len(texts), len(landmarks.words)))
    block_start = 0
    for block in landmarks.kernel(words.vocabulary):
        block_terms = np.flatnonzero(
            (terms.codes >= block_start) & (terms.codes < block_start + len(block))
        )
        for text_terms in np.split(
            block_terms, ragged.run_offsets(text_indices[block_terms])[1:-1]
        ):
            embeddings[text_indices[text_terms[:1]]] += (
                weights[text_terms] @ block[terms.codes[text_terms] - block_start]
            )
        block_start += len(block)
    embeddings *= _compute_length_scales(np.diff(words.offsets))[:, None]
    return to_list_array(
        embeddings.astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * embeddings.shape[1],
    )
