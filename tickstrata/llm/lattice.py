"""Vectorised lattices that sum over all subword segmentations of a batch of words."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tickstrata.llm.arrays import split_offsets, expand_counts, flatten_bytes

# Longer words are scored in chunks of this many bytes, which bounds the number of steps per pass.
MAX_WORD_BYTES = 256


class Vocabulary:
    """A trie of byte-string tokens. All single bytes are included, so every word has at least one segmentation."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        distinct_tokens = dict.fromkeys(
            [*filter(None, tokens), *(bytes([byte]) for byte in range(256))]
        )
        nodes = {b"": 0}
        for token in distinct_tokens:
            for end in range(1, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        self.size = len(distinct_tokens)
        self._steps = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[token] for token in distinct_tokens]] = np.arange(
            self.size
        )

    @property
    def background(self) -> np.ndarray:
        """Language-independent token probabilities from Zipf's law, since vocabularies list common tokens first."""
        weights = 1 / (256 + np.arange(self.size))
        return weights / weights.sum()

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a ``.tiktoken`` file, where each line starts with a base64-encoded token."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, start offsets, token IDs)`` per length, for matches that fit in ``remaining_bytes``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while starts.size:
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length]) + 1
            token_ids = self._piece_at[nodes]
            length = length + 1
            yield length, starts[token_ids >= 0], token_ids[token_ids >= 0]
            can_extend = (nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """A segmentation lattice for non-empty words, with a state per byte boundary and an edge per matching token.

    Edges are grouped by length and by start offset within the word. Edges in a group never share a
    state, so each group is processed in a single array operation across all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        offsets, self._word_of_part = split_offsets(offsets, MAX_WORD_BYTES)
        sizes = np.diff(offsets)
        chunk_ids, positions = expand_counts(sizes)
        self._pieces = vocabulary.size
        self._part_of_state = np.repeat(np.arange(len(sizes)), sizes + 1)
        self._entries = offsets[:-1] + np.arange(len(sizes))
        self._exits = self._entries + sizes
        groups = {}
        for length, starts, token_ids in vocabulary.matches(
            data, sizes[chunk_ids] - positions
        ):
            edge_positions = positions[starts].astype(np.uint16)
            edges_by_position = np.split(
                np.argsort(edge_positions, kind="stable"),
                np.cumsum(np.bincount(edge_positions)),
            )
            for position, edges in enumerate(edges_by_position):
                if edges.size:
                    groups[position, length] = (
                        starts[edges] + chunk_ids[starts[edges]],
                        length,
                        token_ids[edges],
                    )
        self._groups = [groups[key] for key in sorted(groups)]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (word, language) log-likelihoods over all segmentations from (token, language) log probabilities."""
        first_chunks = np.flatnonzero(np.diff(self._word_of_part, prepend=-1))
        return np.add.reduceat(
            self._forward(log_probabilities)[self._exits], first_chunks
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts for one language's words using the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        log_weights = (np.log(occurrences)[self._word_of_part] - forward[self._exits])[
            self._part_of_state
        ]
        backward = np.full_like(forward, -np.inf)
        backward[self._exits] = 0
        counts = np.zeros(self._pieces)
        for states, length, token_ids in reversed(self._groups):
            suffix_scores = log_probabilities[token_ids] + backward[states + length]
            backward[states] = np.logaddexp(backward[states], suffix_scores)
            np.add.at(
                counts,
                token_ids,
                np.exp(forward[states] + suffix_scores + log_weights[states]),
            )
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(
            (len(self._part_of_state), *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        forward[self._entries] = 0
        for states, length, token_ids in self._groups:
            prefix_scores = forward.take(states, axis=0) + log_probabilities.take(
                token_ids, axis=0
            )
            forward[states + length] = np.logaddexp(
                forward.take(states + length, axis=0), prefix_scores
            )
        return forward
