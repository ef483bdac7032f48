"""Corpus fixtures for the report and pipeline tests."""

import pytest


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize over the sample, edge-case (nulls, duplicate rows, extreme texts) and empty corpora."""
    return request.getfixturevalue(request.param)
