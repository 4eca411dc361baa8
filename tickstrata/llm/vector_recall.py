"""Measure the recall of the :mod:`tickstrata.llm.embedding_dedup` search on a given table.

The index is tuned on a sample, so its recall on the full table is only an estimate until measured. This module
compares a fixed set of query rows against all rows by brute-force cosine similarity, in tiles of bounded size.
The search never reports a link below the threshold, so the found and true link counts are enough to compute recall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.llm.embedding_dedup import prepare_vectors
from tickstrata.llm.vector_tiles import to_scaled_matrix
from tickstrata.operators.matching import Lookup
from tickstrata.sources.scratch import materialize

QUERY_SAMPLE_INTERVAL = 100
TILE_SIZE = 8192

_TILE_KEYS = ["dimensions", "row_block", "query_block"]
_QUERIES_PER_CHUNK = 256


def measure_recall(
    embeddings_df: DataFrame,
    results_df: DataFrame,
    threshold: float = 0.9,
    query_every: int = QUERY_SAMPLE_INTERVAL,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return one row with the counts of ``queries``, ``found_links`` and ``true_links``, and the ``recall``.

    ``results_df`` is the output of ``find_near_duplicate_vectors`` for the same rows and threshold. Queries are
    the rows whose ``vec_id`` is divisible by ``query_every``; the cost is O(queries * rows). Rows with a null id
    are never queries. Vectors and duplicate rows are linked by the same rules as in the search. Recall is 1 when
    there are no true links, including for empty input. Extra columns are ignored.
    """
    if query_every < 1:
        raise ValueError("the step between query ids must be at least 1")
    is_query = F.col("vec_id") % query_every == 0
    valid_df = prepare_vectors(embeddings_df).filter(F.isnotnull("vector"))
    vectors_df = materialize(
        valid_df.withColumns(
            {"row": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )
    block_counts_df = vectors_df.groupBy("dimensions").agg(
        F.ceil(F.count("*") / tile_side).alias("row_blocks"),
        F.ceil(F.count_if(is_query) / tile_side).alias("query_blocks"),
    )
    joined_df = Lookup(
        block_counts_df.filter(F.col("query_blocks") > 0), ["dimensions"]
    ).join_to(vectors_df, "row")
    tiles_df = _replicate_to_tiles(
        joined_df.filter(is_query), "query", "row"
    ).unionByName(_replicate_to_tiles(joined_df, "row", "query"))
    true_links_df = tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _count_links(tile, threshold), "true_links long"
    )
    found_links_df = results_df.filter(is_query).select(
        F.lit(1).alias("queries"), F.col("n_links").alias("found_links")
    )
    counts_df = found_links_df.unionByName(true_links_df, allowMissingColumns=True)
    totals_df = counts_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts_df.columns]
    )
    return totals_df.withColumn(
        "recall", F.coalesce(F.try_divide("found_links", "true_links"), F.lit(1.0))
    )


def _replicate_to_tiles(
    df: DataFrame, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash each vector to one block on ``hash_axis`` and replicate it to every block on ``replicate_axis``."""
    return (
        df.withColumn(
            f"{hash_axis}_block",
            F.pmod(F.xxhash64("row"), F.col(f"{hash_axis}_blocks")),
        )
        .withColumn(
            f"{replicate_axis}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}_blocks") - 1)),
        )
        .select(
            *_TILE_KEYS, "row", "vector", F.lit(hash_axis == "query").alias("is_query")
        )
    )


def _count_links(tile: pa.Table, threshold: float) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"]))
    link_count = 0
    if len(queries) and len(candidates):
        vectors = to_scaled_matrix(candidates)
        row_ids = candidates["row"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            chunk = queries.slice(start, _QUERIES_PER_CHUNK)
            query_vectors = to_scaled_matrix(chunk)
            cosines = (
                query_vectors
                @ vectors.T
                / np.outer(np.linalg.norm(query_vectors, axis=1), norms)
            )
            link_count += np.count_nonzero(
                (cosines >= threshold) & (chunk["row"].to_numpy()[:, None] != row_ids)
            )
    return pa.table({"true_links": pa.array([link_count], pa.int64())})
