"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_LABELS, EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write an edge-case corpus with nulls in every column, empty and very long texts, and duplicate rows."""
    return write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_DOCUMENTS, EDGE_CASE_LABELS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Write a corpus with no documents or labels."""
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(params=["sample_source", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)
