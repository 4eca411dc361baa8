"""Binary file writes and byte-range reads from Spark tasks, on any shared file system that pyarrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.sources.files import Folder

_SPLITS_PER_TASK = 16


def get_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified folder URI that tasks use to open its files."""
    return Folder(spark, path).uri


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    return folder.uri


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """List ``file`` and ``file_bytes`` for non-empty files under ``path`` that match ``pattern``, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(path).select(
        F.col("path").alias("file"), F.col("length").alias("file_bytes")
    )


def repartition_by_read_size(
    ranges_df: DataFrame, offset_col: str, size_col: str, split_size: int
) -> DataFrame:
    """Repartition rows describing ``file`` ranges by the amount of data to read, rather than by row size.

    Ranges that start in the same file split of ``split_size`` share a partition. ``ranges_df`` is scanned twice.
    """
    total_size = ranges_df.agg(F.sum(size_col)).first()[0] or 0
    num_partitions = max(
        ranges_df.sparkSession.sparkContext.defaultParallelism,
        total_size // (split_size * _SPLITS_PER_TASK),
    )
    repartitioned_df = ranges_df.repartition(
        num_partitions, "file", F.floor(F.col(offset_col) / split_size)
    )
    return repartitioned_df.sortWithinPartitions("file", offset_col)


def get_task_file_name(number: int, extension: str) -> str:
    """Return the name of the current task's ``number``-th file. Names are stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}-{number:05d}.{extension}"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def iter_file_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.NativeFile, pa.RecordBatch]]:
    """Yield (open file, rows) for each run of consecutive rows with the same ``file``. The file closes on the next iteration."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        for uri, (start, stop) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            with open_file(uri) as file:
                yield file, batch[start:stop]


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at offset ``start``, or raise ``EOFError``."""
    data = file.read_at(size, start)
    if len(data) != size:
        raise EOFError(f"the file ends before byte {start + size}")
    return data


def read_ranges(
    file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing contiguous ranges into a single read."""
    ends = starts + sizes
    for start_idx, stop_idx in pairwise(
        [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(starts)]
    ):
        base_offset = starts[start_idx]
        data = read_range(file, base_offset, ends[stop_idx - 1] - base_offset)
        yield from (
            data[start:end]
            for start, end in zip(
                starts[start_idx:stop_idx] - base_offset,
                ends[start_idx:stop_idx] - base_offset,
            )
        )


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so readers never see a failed task's partial output."""
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow file system and path. Hadoop URIs are unescaped and use ``s3a`` for S3."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
