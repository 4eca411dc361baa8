"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order``. Nulls sort as the smallest values."""
    return top_per_key(df, keys, [F.desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the earliest row by ``order``. Nulls sort as the smallest values."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")
