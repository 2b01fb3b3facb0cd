"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hotzones.llm import ragged
from hotzones.llm.batches import map_slices, text_or_empty, with_computed_columns
from hotzones.llm.words import Words, to_padded_code_points

UNDETERMINED = "und"

# Caps the broadcast matrix (four bytes per cell). Larger models are rejected before n-gram counting.
MAX_MODEL_CELLS = 2**25


class LanguageModel(NamedTuple):
    """Sorted language labels, with their log priors and log probabilities per n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def fit_language_model(
    docs: DataFrame, max_order: int = 4, buckets: int = 2**17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the per-language n-gram counts of documents with non-null `lang` and `text`.

    N-grams of 1 to `max_order` characters are extracted from each lowercased word, padded with a
    space on each side. Rows are not deduplicated. If there are no usable rows, the model has no
    languages.
    """
    labelled_docs = docs.select("text", col("lang").cast("string")).dropna()
    max_languages = MAX_MODEL_CELLS // buckets
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{buckets} buckets leave room for only {max_languages} languages"
        )
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        counts_by_language = defaultdict(lambda: np.zeros(buckets))
        for texts, labels in batches:
            for label in labels.unique():
                words = Words.of(pc.utf8_lower(texts.filter(pc.equal(labels, label))))
                word_counts = np.bincount(words.codes)
                for word_ids, bucket_ids in _iter_hashed_ngrams(
                    words.vocabulary, max_order, buckets
                ):
                    counts_by_language[label.as_py()] += np.bincount(
                        bucket_ids, word_counts[word_ids], buckets
                    )
        for label, bucket_counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield [
                languages.index(label) * buckets + nonzero_buckets,
                bucket_counts[nonzero_buckets],
            ]

    partial_counts = map_slices(
        labelled_docs.select(text_or_empty(), "lang"),
        count_ngrams,
        "cell long, n double",
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), buckets), float(smoothing))
    counts.ravel()[total_counts["cell"].to_numpy()] += total_counts["n"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    class_counts = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages,
        np.log(class_counts / class_counts.sum()),
        np.log(counts).astype(np.float32),
        max_order,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and its posterior `lang_score`.

    Ties go to the language that sorts first. Null texts and texts without letters get
    `UNDETERMINED` and 0, as do all texts if the model has no languages. Only `text` is read.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: _predict(broadcast_model.value, texts),
        "lang_pred string, lang_score double",
    )


def _predict(model: LanguageModel, texts: pa.Array) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    words = Words.of(pc.utf8_lower(texts))
    ngrams = list(
        _iter_hashed_ngrams(
            words.vocabulary, model.max_order, model.log_probabilities.shape[1]
        )
    )
    scores = np.tile(model.log_priors, (len(texts), 1))
    # Two sparse products per language: sum n-gram scores per distinct word, then word scores per text.
    for language_index, row in enumerate(model.log_probabilities):
        word_scores = sum(
            np.bincount(word_ids, row[bucket_ids], len(words.vocabulary))
            for word_ids, bucket_ids in ngrams
        )
        scores[:, language_index] += ragged.segment_sums(
            word_scores[words.codes], words.offsets
        )
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    predictions = np.array(model.languages, object)[scores.argmax(axis=1)]
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return [
        np.where(has_letters, predictions, UNDETERMINED),
        np.where(has_letters, posterior, 0.0),
    ]


def _iter_hashed_ngrams(
    words: pa.Array, max_order: int, buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the word index and hash bucket of every n-gram, one n-gram order at a time."""
    code_points, offsets = to_padded_code_points(words)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for order in range(1, max_order + 1):
        hashes = ragged.hash_pairs(hashes[:-1], code_points[order - 1 :])
        starts, word_ids = ragged.windows(offsets, order)
        yield word_ids, ((hashes[starts] >> 32) * buckets >> 32).view(np.int64)
