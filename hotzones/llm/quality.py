"""Quality rules, run as a cascade that stops at a document's first failure.

`plan_cascade` times each rule on a sample and puts first the one that rejects most per second.
The order decides how much work is done, never which documents are kept.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotzones.llm import ragged
from hotzones.llm.batches import map_slices, text_or_empty, with_computed_columns
from hotzones.llm.words import Words, count_words, is_space, utf8_buffers

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

Measure = Callable[[pa.Array], np.ndarray]


def n_words(texts: pa.Array) -> np.ndarray:
    """Count the words."""
    return count_words(texts)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points in words."""
    data, offsets = utf8_buffers(texts)
    return pc.utf8_length(texts).to_numpy() - ragged.segment_sums(
        is_space(data), offsets
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count the `SYMBOLS`, which are typical of markup, tables and spam."""
    return _count_bytes(texts, SYMBOLS)


def n_exclamations(texts: pa.Array) -> np.ndarray:
    """Count the exclamation marks."""
    return _count_bytes(texts, b"!")


def n_upper_words(texts: pa.Array) -> np.ndarray:
    """Count the words that have capitals and no small letters."""
    return _count_matching_words(texts, pc.utf8_is_upper)


def n_letter_words(texts: pa.Array) -> np.ndarray:
    """Count the words that have a letter of any script."""
    return _count_matching_words(
        texts, partial(pc.match_substring_regex, pattern=r"\pL")
    )


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count the lines that have a word."""
    return np.diff(_encode_lines(texts).offsets)


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count the lines that have a word and equal an earlier line."""
    lines = _encode_lines(texts)
    return np.diff(lines.offsets) - np.diff(lines.distinct()[0].offsets)


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count the words in any window of `REPEAT_WINDOW` words that the text has more than once."""
    words = Words.of(texts)
    starts, owners = ragged.windows(words.offsets, REPEAT_WINDOW)
    hashes = ragged.slide(ragged.hash64(words.codes), REPEAT_WINDOW)[starts]
    repeats = starts[ragged.is_repeated(ragged.hash_pairs(hashes, owners))]
    return ragged.segment_sums(
        ragged.window_coverage_mask(repeats, REPEAT_WINDOW, len(words.codes)),
        words.offsets,
    )


class Rule(NamedTuple):
    """Reject a text whose `measure`, or its ratio to the measure `per`, is out of bounds.

    The bounds themselves pass, and so does a ratio to zero.
    """

    name: str
    measure: Measure
    per: Measure | None = None
    low: float = -math.inf
    high: float = math.inf

    def rejects(self, value_of: Callable[[Measure], np.ndarray]) -> np.ndarray:
        """Judge some texts, given a way to get any measure of them."""
        values = value_of(self.measure)
        if self.per is not None:
            totals = value_of(self.per)
            values = values / np.where(totals > 0, totals, np.nan)
        return (values < self.low) | (values > self.high)


DEFAULT_RULES = (
    Rule("too_short", n_words, low=10),
    Rule("odd_word_length", word_chars, per=n_words, low=2, high=15),
    Rule("symbols", n_symbols, per=n_words, high=0.1),
    Rule("exclamations", n_exclamations, per=n_words, high=0.25),
    Rule("capitals", n_upper_words, per=n_words, high=0.5),
    Rule("few_letters", n_letter_words, per=n_words, low=0.7),
    Rule("repeated_lines", n_dup_lines, per=n_lines, high=0.3),
    Rule("repeated_phrases", n_repeat_words, per=n_words, high=0.2),
)


class Estimate(NamedTuple):
    """What a rule did to a sample: the share of it that it rejected, and CPU seconds per text."""

    rule: Rule
    selectivity: float
    cost: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[Estimate]:
    """Try every rule on about `sample_size` documents, and order them by rejections per cost.

    Of rules that tie, the cheaper comes first. An empty table leaves the given order.
    """

    def try_rules(parts: Iterator[list[pa.Array]]) -> Iterator[list]:
        for (texts,) in parts:
            for number, rule in enumerate(rules):
                started = time.thread_time()
                rejected = rule.rejects(
                    lambda measure, texts=texts: measure(texts)
                ).sum()
                yield [
                    [number],
                    [len(texts)],
                    [rejected],
                    [time.thread_time() - started],
                ]

    share = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select("text").sample(share, seed).select(text_or_empty())
    trials = map_slices(
        sample, try_rules, "number int, texts long, rejected long, seconds double"
    )
    rates = trials.groupBy("number").agg(
        F.sum("rejected") / F.sum("texts"), F.sum("seconds") / F.sum("texts")
    )
    measured = {number: figures for number, *figures in rates.collect()}
    estimates = [
        Estimate(rule, *measured.get(at, (0.0, 0.0))) for at, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda one: (-one.selectivity / max(one.cost, 1e-12), one.cost)
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Run rules in the given order, each on what the earlier ones let through.

    Adds `kept`, and `rejected_by` with the first failing rule or null. Each measure in `report` is
    taken of all documents, added under its own name and not taken again for a rule. A null text
    counts as empty, which the default rules reject. Every row is judged on its own and as a whole.
    """

    def judge(texts: pa.Array) -> list:
        known = {measure: measure(texts) for measure in report}
        reported = [known[measure] for measure in report]
        alive = np.arange(len(texts))
        rejected_by = np.full(len(texts), None)

        def value_of(measure: Measure) -> np.ndarray:
            if measure not in known:
                known[measure] = measure(texts.take(alive))
            return known[measure]

        for rule in rules:
            if not len(alive):
                break
            rejected = rule.rejects(value_of)
            rejected_by[alive[rejected]] = rule.name
            alive = alive[~rejected]
            known = {measure: values[~rejected] for measure, values in known.items()}
        return [*reported, np.equal(rejected_by, None), rejected_by]

    columns = [f"{measure.__name__} long" for measure in report]
    return with_computed_columns(
        docs, judge, ", ".join([*columns, "kept boolean", "rejected_by string"])
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
) -> DataFrame:
    """Plan a cascade for these documents and apply it to all of them.

    Timings vary, so `rejected_by` may name another failing rule in the next run. `kept` cannot.
    """
    return apply_cascade(
        docs, [estimate.rule for estimate in plan_cascade(docs, rules)], report
    )


def _count_bytes(texts: pa.Array, wanted: bytes) -> np.ndarray:
    data, offsets = utf8_buffers(texts)
    hits = np.flatnonzero(np.logical_or.reduce([data == byte for byte in wanted]))
    return np.diff(np.searchsorted(hits, offsets))


def _count_matching_words(
    texts: pa.Array, test: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    words = Words.of(texts)
    passing = test(words.vocabulary).to_numpy(zero_copy_only=False)
    return ragged.segment_sums(passing[words.codes], words.offsets)


def _encode_lines(texts: pa.Array) -> Words:
    """Code the lines that have a word as if each were one word."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    filled = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    coded = lines.filter(filled).dictionary_encode()
    offsets = ragged.lengths_to_offsets(filled)[split.offsets.to_numpy()]
    return Words(coded.dictionary, coded.indices.to_numpy(), offsets)
