"""Helpers that increase parallelism when an input or job is too small to use all cores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def repartition_small_scan(df: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan across all cores if it has at most ``splits_per_core`` partitions per core.

    Use this before expensive per-row work: the more expensive the work, the sooner the shuffle pays off.
    Large inputs already have enough partitions and are returned unchanged, as are streaming DataFrames.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > splits_per_core * num_cores:
        return df
    return df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a few independent items, one thread each, and return results in input order."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
