"""Tests that encoding deduplicated chunks produces the same token IDs as encoding the full text."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_reference_encoder, generate_text
from tickstrata.llm.tokenizer import Encoder, get_tokenizer_path

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ast'., \n\t\r\x1c1é×Σİ́ \u0085 日<|", max_size=30
) | st.text(max_size=10)


@pytest.fixture(
    scope="module", params=["byte_encoding", "word_encoding", "with_prefix_space"]
)
def encoders(request):
    encoding = request.getfixturevalue(request.param)
    return Encoder(encoding), make_reference_encoder(encoding)


@pytest.fixture(scope="module")
def with_prefix_space(byte_encoding):
    """Return an encoding that adds a prefix space to each text, so its input must not be split into chunks."""
    definition = json.loads(byte_encoding.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    return replace(byte_encoding, definition=json.dumps(definition))


def assert_matches_reference(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]] == [
        reference_encode(text) for text in texts
    ]


def test_edge_case_and_sample_texts_match_reference(encoders, sample_documents):
    assert_matches_reference(
        encoders,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 5000),
            *(row["text"] for row in sample_documents.values()),
        ],
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_arbitrary_unicode_texts_match_reference(encoders, texts):
    assert_matches_reference(encoders, texts)


def test_tokenizer_directory_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert get_tokenizer_path("a.json", "/vocabularies") == "/vocabularies/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path("a.json")
