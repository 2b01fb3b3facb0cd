"""Test language identification for held-out accuracy and edge-case handling."""

import os
import zlib

import numpy as np
import pytest

from hotzones.llm.language import fit_language_model
from hotzones.llm.queries import language_predictions
from hotzones.sources.tables import create_local_df

SCHEMA = "text string, lang string"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="only 2 languages"):
        fit_language_model(
            create_local_df(spark, zip("abc", "xyz", strict=True), SCHEMA),
            buckets=2**24,
        )
