"""Count the tokens in each document of flat, unindexed token files.

Files are split into fixed-size blocks, so many tasks can scan one large file in parallel. Each block is
read once and searched for the end-of-document id in one vectorised comparison. A prefix scan over small
per-block summaries then gives each block the number of preceding documents and the end offset of the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstrata.llm import storage
from tickstrata.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22


def read_document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``number``, ``start``, ``n_tokens`` and ``terminated`` for each document in the files under ``path``.

    ``id_type`` is the NumPy dtype of a token id. A document's length includes its trailing ``separator``, so two
    consecutive separators produce an empty document of one token. Documents can span blocks but not files: tokens
    after a file's last separator form a document with ``terminated`` set to false. Documents are not deduplicated.
    Empty files and folders produce no rows, and a file that ends partway through a token id raises an error.
    """
    id_limits = np.iinfo(id_type)
    bytes_per_token = np.dtype(id_type).itemsize
    if not id_limits.min <= separator <= id_limits.max:
        raise ValueError(f"{separator} is not an id of type {id_type}")
    error_message = F.concat(
        "file", F.lit(f" does not hold a whole number of {bytes_per_token}-byte ids")
    )
    blocks_df = (
        storage.list_files(spark, path, pattern)
        .filter(
            (F.col("file_bytes") > 0)
            & F.assert_true(
                F.col("file_bytes") % bytes_per_token == 0, error_message
            ).isNull()
        )
        .withColumn(
            "file_tokens",
            F.call_function("div", F.col("file_bytes"), F.lit(bytes_per_token)),
        )
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
            ),
        )
        .withColumn(
            "size", F.least(F.lit(block_tokens), F.col("file_tokens") - F.col("first"))
        )
    )
    boundaries_df = storage.repartition_by_read_size(
        blocks_df, "first", "size", block_tokens
    ).mapInArrow(
        partial(_scan, separator=separator, id_type=np.dtype(id_type)),
        "file string, first long, ends array<long>, n_ends long, last_end long, open_end long",
    )
    return _merge_block_spans(materialize(boundaries_df))


def summarize_by_file(lengths_df: DataFrame) -> DataFrame:
    """Aggregate document counts, token counts and length statistics per ``file``, plus a grand total row with a null ``file``."""
    return lengths_df.rollup("file").agg(
        F.count("*").alias("documents"),
        F.count_if(~F.col("terminated")).alias("unterminated"),
        F.sum("n_tokens").alias("tokens"),
        F.min("n_tokens").alias("shortest"),
        F.avg("n_tokens").alias("mean"),
        F.max("n_tokens").alias("longest"),
    )


def _merge_block_spans(boundaries_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = boundaries_df.select(
        "file",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(0)).alias(
            "end_before"
        ),
    )
    starts = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    ).alias("starts")
    return (
        boundaries_df.join(offsets_df, ["file", "first"])
        .select(
            "file",
            "documents_before",
            "open_end",
            F.posexplode(F.arrays_zip(starts, "ends")).alias("at", "span"),
        )
        .select(
            "file",
            (F.col("documents_before") + F.col("at")).alias("number"),
            F.col("span.starts").alias("start"),
            (F.col("span.ends") - F.col("span.starts")).alias("n_tokens"),
            (~F.col("span.ends").eqNullSafe(F.col("open_end"))).alias("terminated"),
        )
    )


def _scan(
    batches: Iterator[pa.RecordBatch], separator: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield one row for each block in which a document ends.

    ``open_end`` is the file's end offset if the block ends the file without a trailing separator, and null otherwise.
    """
    for file, blocks in storage.iter_file_batches(batches):
        for block in blocks.to_pylist():
            start = block["first"]
            stop = block["first"] + block["size"]
            data = storage.read_range(
                file, start * id_type.itemsize, block["size"] * id_type.itemsize
            )
            is_document_end = np.frombuffer(data, id_type) == separator
            is_unterminated = stop == block["file_tokens"] and not is_document_end[-1]
            is_document_end[-1] |= is_unterminated
            end_offsets = start + 1 + np.flatnonzero(is_document_end)
            if end_offsets.size:
                yield pa.record_batch(
                    {
                        "file": [block["file"]],
                        "first": [start],
                        "ends": [end_offsets],
                        "n_ends": [end_offsets.size],
                        "last_end": end_offsets[-1:],
                        "open_end": pa.array(
                            [stop if is_unterminated else None], pa.int64()
                        ),
                    }
                )
