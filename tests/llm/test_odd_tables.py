"""Test nulls in every column, duplicate rows, malformed text and internal column name conflicts."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from hotzones.llm import language, queries, substrings, toxicity
from hotzones.llm.fingerprints import simhash
from hotzones.llm.jaccard import hash_shingle_sets
from hotzones.llm.partenum import PartEnum
from hotzones.llm.quality import DEFAULT_RULES, evaluate_quality
from hotzones.llm.string_kernel import Landmarks

CONFLICTING_COLUMN_NAMES = """
    a.b count size score toxic toxicity word key row start starts version name taken target lane
    kept rejected_by secrets lang_pred fingerprint token_ids n_tokens n_words component_id
""".split()


@pytest.mark.parametrize("text", ["", " \n", "?!"])
def test_handles_batch_with_no_words(text):
    texts = pa.array([text] * 2)
    landmarks = Landmarks(["word"])
    language_model = language.LanguageModel(
        ["en"], np.zeros(1), np.zeros((1, 8)), max_order=4
    )
    results = [
        simhash(texts),
        *(rule.measure(texts) for rule in DEFAULT_RULES),
        *language._predict(language_model, texts),
        *substrings._remove_windows(texts, pa.nulls(2, pa.list_(pa.int32())), 50),
        toxicity.ToxicityModel(0.0, landmarks, np.ones(1)).score(texts),
        toxicity._embed(texts, landmarks),
    ]
    assert {len(result) for result in results} == {2}
    assert not len(substrings._distinct_keys(texts, 50)[0])
    assert bool(len(PartEnum(0.8).sign(*hash_shingle_sets(texts, 5)).values)) == bool(
        text.strip()
    )
