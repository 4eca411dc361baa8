"""Fixtures for the tokenizer encodings (loaded from ``TOKENIZER_DIR``) and the sample documents."""

import pytest

from tests.support import records
from tickstrata.llm import presets
from tickstrata.llm.queries import read_table


@pytest.fixture(scope="session")
def byte_encoding():
    return presets.byte_encoding()


@pytest.fixture(scope="session")
def word_encoding():
    return presets.word_encoding()


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    """Return the rows of the sample ``documents`` table, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in records(read_table(spark, sample_dir))}
