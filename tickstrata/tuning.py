"""Spark session settings that control how work is partitioned. They affect query plans, never results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.tickstrata.batchBytes"
BLOCK_ROWS = "spark.tickstrata.blockRows"
BROADCAST_BYTES = "spark.tickstrata.broadcastBytes"
TILE_SERIES = "spark.tickstrata.tileSeries"


def batch_bytes(spark: SparkSession) -> int:
    """Return the approximate bytes read per batch from a file backlog, which limits reprocessing after a failure."""
    return int(spark.conf.get(BATCH_BYTES, str(64 * 1024**3)))


def block_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "50000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, for broadcasting a derived lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def tile_series(spark: SparkSession) -> int:
    """Return the number of series along each side of a correlation matrix tile."""
    return int(spark.conf.get(TILE_SERIES, "512"))
