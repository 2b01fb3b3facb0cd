from __future__ import annotations

import pytest


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
