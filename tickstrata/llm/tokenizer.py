"""Encode documents as token ids using a ``tokenizers`` file.

Most of a corpus consists of a few frequent words. Texts are therefore split at the tokenizer's own boundaries,
and each distinct chunk is tokenized once per task. The resulting ids match those of the unsplit text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickstrata.llm.arrays import (
    WordCache,
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
)

# Storage type of the token ids in ``ids`` columns.
ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL = 4 << 10
_BOUNDARY_PROBE_TEXT = "One, two.\nIt's  a.b,c 3.5 é (x) \n\n\ty.\r\n z... end "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition``, serialized with each task, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoding:
        """Load the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def largest_id(self) -> int:
        """The largest token id that can appear in an encoded document."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class Encoder:
    """Per-task encoder for an :class:`Encoding`. Adds no special tokens and treats their names as plain text."""

    def __init__(self, encoding: Encoding) -> None:
        chunk_encoder = _ChunkEncoder(encoding.definition)
        self._end_id = encoding.end_id
        self._may_cut = chunk_encoder.may_cut
        self._memo = WordCache(chunk_encoder)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each document, and the document offsets."""
        data, offsets = flatten_bytes(texts)
        chunk_offsets = (
            _find_word_boundaries(data, offsets)
            if self._may_cut
            else np.unique(offsets)
        )
        cached_ids, indices = self._memo.look_up(to_binary_array(data, chunk_offsets))
        encoded_chunks = cached_ids.take(indices)
        doc_offsets = encoded_chunks.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, offsets)
        ]
        ids = np.insert(encoded_chunks.values.to_numpy(), doc_offsets[1:], self._end_id)
        return ids, doc_offsets + np.arange(len(doc_offsets))


class _ChunkEncoder:
    """Encode chunks in batches to minimize calls to the tokenizer."""

    def __init__(self, definition: str) -> None:
        # Each task has one core, so disable the library's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word, self._ends_word = _get_word_boundary_flags(self._tokenizer)
        self.may_cut = _splits_at_word_boundaries(self._tokenizer)

    def __call__(self, chunks: pa.Array) -> pa.LargeListArray:
        is_word = (
            pc.match_substring_regex(chunks, r"^ \pL+$").to_numpy(zero_copy_only=False)
            & self.may_cut
        )
        words = chunks.filter(is_word)
        non_words = chunks.filter(~is_word)
        parts = [pa.array([], pa.large_list(pa.uint32()))]
        parts += [
            self._encode_apart(non_words[span].to_pylist())
            for span in slice_by_bytes(non_words, _BYTES_PER_CALL)
        ]
        parts += [
            self._encode_together(words[span].to_pylist())
            for span in slice_by_bytes(words, _BYTES_PER_CALL)
        ]
        return pa.concat_arrays(parts).take(
            np.where(is_word, len(non_words) + is_word.cumsum(), (~is_word).cumsum())
            - 1
        )

    def _encode_apart(self, chunks: list[str]) -> pa.LargeListArray:
        encoded = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(chunks)
        )
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(token_counts), np.array(encoded.ids, ID_TYPE)
        )

    def _encode_together(self, words: list[str]) -> pa.LargeListArray:
        """Encode space-prefixed words as one string, at half the cost, if their tokens mark the word boundaries."""
        (encoded,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        boundaries = (
            np.flatnonzero(self._ends_word[ids[:-1]] | self._starts_word[ids[1:]]) + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._encode_apart(words)
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], boundaries, [len(ids)]]), ids
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts.

    Splits occur at text boundaries, at spaces and newlines after a visible character, and at periods and commas
    after a lowercase ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer itself splits at every boundary type. If not, it must be given whole texts."""
    data, offsets = flatten_bytes(pa.array([_BOUNDARY_PROBE_TEXT]))
    chunks = to_binary_array(data, _find_word_boundaries(data, offsets)).to_pylist()
    chunked_pieces = [
        piece for chunk in chunks for piece in _pre_tokenize(tokenizer, chunk.decode())
    ]
    matches_added_tokens = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        chunked_pieces == _pre_tokenize(tokenizer, _BOUNDARY_PROBE_TEXT)
        and not matches_added_tokens
    )


def _get_word_boundary_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return two masks indexed by token id: tokens with the space prefix, and tokens with the end-of-word suffix."""
    prefix = "".join(_pre_tokenize(tokenizer, " a")).removesuffix("a")
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    flags = np.zeros((2, max(vocabulary.values()) + 1), bool)
    flags[
        0,
        [
            token_id
            for token, token_id in vocabulary.items()
            if prefix and token.startswith(prefix)
        ],
    ] = True
    flags[
        1,
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ],
    ] = True
    return flags
