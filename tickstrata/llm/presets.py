"""Default vocabularies and mix configuration for the queries and the corpus pipeline."""

from __future__ import annotations

from tickstrata.llm.lattice import Vocabulary
from tickstrata.llm.mixing import MixConfig
from tickstrata.llm.tokenizer import Encoding, get_tokenizer_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)


def byte_encoding(folder: str | None = None, end_id: int = 1) -> Encoding:
    """Load the lossless byte-level BPE encoding (50,257 tokens)."""
    return Encoding.from_file(get_tokenizer_path("byte_bpe_50k.json", folder), end_id)


def word_encoding(folder: str | None = None, end_id: int = 2) -> Encoding:
    """Load the BPE encoding with end-of-word markers (49,408 tokens). Case and whitespace are not preserved."""
    return Encoding.from_file(get_tokenizer_path("word_bpe_49k.json", folder), end_id)


def load_multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary (50,256 tokens)."""
    return Vocabulary.from_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", folder)
    )
