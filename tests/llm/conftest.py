"""Fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
