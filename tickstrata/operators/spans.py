"""Sessionization and gap detection.

A *span* is a row with ``first_at`` and ``last_at`` (microseconds) and a count of ``rows``. A time bucket cannot
contain a gap longer than its width, so rows are pre-aggregated to one span per bucket. The number of spans
to sort per key is then bounded by the time range, regardless of the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.functions.clock import floor_to


def bucket_spans(
    df: DataFrame, keys: Sequence[str], time_micros: Column, max_gap: int
) -> DataFrame:
    """Aggregate rows into one span per key and time bucket of ``max_gap`` microseconds."""
    agg_exprs = [
        F.min(time_micros).alias("first_at"),
        F.max(time_micros).alias("last_at"),
        F.count("*").alias("rows"),
    ]
    return (
        df.groupBy(*keys, floor_to(time_micros, max_gap).alias("_bucket"))
        .agg(*agg_exprs)
        .drop("_bucket")
    )


def _with_previous_end(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans_df.withColumn("previous_end", F.max("last_at").over(preceding_window))


def gaps_between(spans_df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Return the gaps longer than ``max_gap``, each running from ``previous_end`` to ``first_at``."""
    return _with_previous_end(spans_df, keys).filter(
        F.col("first_at") - F.col("previous_end") > max_gap
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart."""
    follows_gap = F.col("first_at") - F.col("previous_end") > max_gap
    return (
        _with_previous_end(spans_df, keys)
        .withColumn(
            "_stretch",
            F.count_if(follows_gap).over(Window.partitionBy(*keys).orderBy("first_at")),
        )
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("rows").alias("rows"),
        )
        .drop("_stretch")
    )
