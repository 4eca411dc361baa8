"""Store a corpus as bit-packed token ids, using the minimum bit width for the vocabulary.

A store is a folder of ``.tok`` files, ordered by name, plus a Parquet table of its documents named ``index``.
The index is written last, so its presence marks the store as complete. File layout (little-endian):

======== =======================================================================================
blocks   ``block_tokens`` ids each, least significant bit first; every block is byte-aligned
offsets  one uint64 start offset per block, followed by the end offset of the last block
footer   the token count (uint64), ``block_tokens`` and the bit width (uint32), and ``MAGIC``
======== =======================================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstrata.llm import storage
from tickstrata.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from tickstrata.llm.rows import document_id, document_text
from tickstrata.llm.tokenizer import ID_TYPE, Encoder, Encoding
from tickstrata.operators.matching import Lookup
from tickstrata.sources.scratch import materialize

MAGIC = b"BITPACK1"
BLOCK_TOKENS = 16_384
FILE_TOKENS = 1 << 28
INDEX_SCHEMA = "doc_id long, start long, n_tokens long, file string, position long"

_FOOTER_FORMAT = "<QII8s"
_TOKENS_PER_BATCH = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids contiguously using ``bits`` bits each. Raises ``ValueError`` if an id does not fit."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype(ID_TYPE).view(np.uint8), bitorder="little"
    ).reshape(-1, 8 * ID_TYPE.itemsize)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from :func:`pack_bits` output by shifting and masking a 64-bit word per id."""
    words = np.ndarray(len(packed) + 1, "<u8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(count) * bits
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64))
        & ((1 << bits) - 1)
    ).astype(ID_TYPE)


def write_tokens(
    documents: DataFrame,
    path: str,
    encoding: Encoding,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize documents and write them to a new store at ``path`` in ascending ``doc_id`` order.

    Files roll over at a document boundary after roughly ``file_tokens`` tokens. Null or empty text produces
    only the end token. Null ids sort first, ties are broken by a hash of the text, and duplicate rows are
    kept. Extra columns are ignored, and empty input produces a store with no token files. Task retries are
    idempotent: they write the same files under the same names.
    """
    folder = storage.create_output_folder(documents.sparkSession, path)
    bits = max(1, encoding.largest_id.bit_length())
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    write_partition = partial(
        _write_files,
        folder=folder,
        encoding=encoding,
        bits=bits,
        block_tokens=block_tokens,
        file_tokens=file_tokens,
    )
    sorted_docs = (
        documents.select(document_id(), document_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    locations = materialize(
        sorted_docs.mapInArrow(
            write_partition, "doc_id long, n_tokens long, file string, position long"
        )
    )
    file_sizes = locations.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    file_start = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    index = Lookup(
        file_sizes.select("file", file_start.alias("before")), ["file"]
    ).join_to(locations, "position")
    start = (F.col("before") + F.col("position")).alias("start")
    index.select("doc_id", start, "n_tokens", "file", "position").write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``doc_id``, ``start`` in the corpus, ``n_tokens``, ``file`` and ``position`` in that file."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    return index.withColumn(
        "file", F.concat(F.lit(f"{storage.get_folder_uri(spark, path)}/"), "file")
    )


def with_token_ids(ranges: DataFrame) -> DataFrame:
    """Add an ``ids`` column with the ``n_tokens`` ids at ``position`` in ``file``, reading only the required blocks.

    ``ranges`` can be the full index, a subset of its rows, or any other ranges within the files.
    """
    ranges = ranges.drop("ids")
    partitioned = storage.repartition_by_read_size(
        ranges, "position", "n_tokens", _TOKENS_PER_BATCH
    )
    return partitioned.mapInArrow(_read_ranges, f"{ranges.schema.toDDL()}, ids binary")


class PackedFile:
    """Random-access reader for an open token file. Caches the most recently read block."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_start = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = storage.read_range(
            file, max(footer_start, 0), struct.calcsize(_FOOTER_FORMAT)
        )
        self.tokens, self._block_tokens, self.bits, magic = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of packed token ids")
        offsets_size = 8 * (-(-self.tokens // self._block_tokens) + 1)
        self._offsets = np.frombuffer(
            storage.read_range(file, footer_start - offsets_size, offsets_size), "<u8"
        ).tolist()
        self._number, self._ids = -1, np.empty(0, ID_TYPE)

    def read(self, position: int, count: int) -> np.ndarray:
        """Read ``count`` token ids starting at ``position``."""
        if not 0 <= position <= position + count <= self.tokens:
            raise IndexError(
                f"ids {position} to {position + count} are not among the file's {self.tokens}"
            )
        ids, num_read = np.empty(count, ID_TYPE), 0
        while num_read < count:
            block_number, offset = divmod(position + num_read, self._block_tokens)
            chunk = self._block(block_number)[offset : offset + count - num_read]
            ids[num_read : num_read + len(chunk)] = chunk
            num_read += len(chunk)
        return ids

    def _block(self, number: int) -> np.ndarray:
        if number != self._number:
            start, end = self._offsets[number : number + 2]
            count = min(self._block_tokens, self.tokens - number * self._block_tokens)
            self._ids = unpack_bits(
                storage.read_range(self._file, start, end - start), self.bits, count
            )
            self._number = number
        return self._ids


class _BlockWriter:
    """Writes token ids to a stream incrementally, buffering at most one partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_tokens: int) -> None:
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._offsets = [0]
        self._waiting = np.empty(0, ID_TYPE)
        self.tokens = 0

    def append(self, ids: np.ndarray) -> None:
        self.tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % self._block_tokens]
        )
        for block in full_blocks.reshape(-1, self._block_tokens):
            self._write_block(block)

    def finish(self) -> None:
        if self._waiting.size:
            self._write_block(self._waiting)
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT, self.tokens, self._block_tokens, self._bits, MAGIC
            )
        )

    def _write_block(self, ids: np.ndarray) -> None:
        self._offsets.append(
            self._offsets[-1] + self._stream.write(pack_bits(ids, self._bits))
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, file_tokens: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize documents and yield chunks of (output file number, doc ids, token ids, per-document token counts)."""
    encoder, total_tokens = Encoder(encoding), 0
    for batch in batches:
        for span in slice_by_bytes(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][span])
            file_numbers = (total_tokens + offsets[:-1]) // file_tokens
            total_tokens += len(ids)
            for file_number, start, count in zip(
                *np.unique(file_numbers, return_index=True, return_counts=True)
            ):
                chunk_offsets = offsets[start : start + count + 1]
                yield file_number, batch["doc_id"][span].slice(start, count), ids[
                    chunk_offsets[0] : chunk_offsets[-1]
                ], np.diff(chunk_offsets)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoding: Encoding,
    bits: int,
    block_tokens: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for file_number, chunks in groupby(
        _encode_batches(batches, encoding, file_tokens), key=lambda chunk: chunk[0]
    ):
        file_name = storage.get_task_file_name(file_number, "tok")
        with storage.create_file(f"{folder}/{file_name}") as stream:
            writer = _BlockWriter(stream, bits, block_tokens)
            for _, doc_ids, ids, sizes in chunks:
                positions = writer.tokens + sizes_to_offsets(sizes)[:-1]
                writer.append(ids)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_tokens": sizes,
                        "file": pa.repeat(file_name, len(sizes)),
                        "position": positions,
                    }
                )
            writer.finish()


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, ranges in storage.iter_file_batches(batches):
        reader = PackedFile(file)
        positions = ranges["position"].to_pylist()
        sizes = ranges["n_tokens"].to_numpy()
        for span in slice_by_size(sizes, _TOKENS_PER_BATCH):
            ids = np.concatenate(
                list(map(reader.read, positions[span], sizes[span].tolist()))
            )
            yield ranges[span].append_column(
                "ids", to_binary_array(ids, sizes_to_offsets(sizes[span]))
            )
