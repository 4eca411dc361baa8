"""Helpers for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
MEMO_BYTES = 48 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is within ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of roughly ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-group ``counts`` into each item's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def split_offsets(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split items delimited by ``offsets`` into chunks of at most ``size``; return chunk offsets and item indices."""
    item_indices, chunk_indices = expand_counts(-(-np.diff(offsets) // size))
    return (
        np.append(offsets[item_indices] + chunk_indices * size, offsets[-1]),
        item_indices,
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``items``, split at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class WordCache:
    """Memoizes an expensive per-word computation, caching up to ``MEMO_BYTES`` with no eviction."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return an array of values and each word's index into it, computing values for cache misses."""
        # The arrays grow between calls, so release the old buffers that Arrow's allocator would hold but not reuse.
        pa.default_memory_pool().release_unused()
        encoded = words.cast(pa.string()).dictionary_encode()
        # This argument order builds the hash table on the smaller side, the batch's distinct words.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        positions = np.full(len(encoded.dictionary), -1, np.int32)
        positions[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_new = positions < 0
        new_words = encoded.dictionary.filter(is_new)
        positions[is_new] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + values.nbytes <= MEMO_BYTES:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values, positions[encoded.indices.to_numpy()]
