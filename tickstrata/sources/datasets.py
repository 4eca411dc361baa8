"""Readers for the feed's datasets, each a Parquet file or folder named ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstrata.sources import schemas
from tickstrata.sources.streams import StreamSource


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived price API responses, one row per poll."""
    return spark.read.schema(schemas.RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's messages, each delivered at least once."""
    return spark.read.schema(schemas.TOPIC).parquet(
        f"{data_dir}/topic_messages.parquet"
    )


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested deliveries with their raw payloads."""
    return spark.read.schema(schemas.BRONZE).parquet(
        f"{data_dir}/bronze_messages.parquet"
    )


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened quotes, one row per message and currency."""
    return spark.read.schema(schemas.SILVER).parquet(f"{data_dir}/price_ticks.parquet")


def tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the longer history of additional assets: a few quotes per day, without volumes or ingestion times."""
    return spark.read.schema(schemas.TICK_HISTORY).parquet(
        f"{data_dir}/tick_history.parquet"
    )


def listed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlist of accepted assets."""
    return spark.read.schema(schemas.LISTED_ASSETS).parquet(
        f"{data_dir}/listed_assets.parquet"
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events feed, which has its own schema: ``event_id``, ``ts``, ``event_type``, ``value`` and more."""
    return spark.read.parquet(f"{data_dir}/events.parquet")


def responses_source(data_dir: str) -> StreamSource:
    """Return a streaming source for the responses dataset."""
    return StreamSource(_as_glob(data_dir, "api_responses"), schemas.RESPONSES)


def topic_source(data_dir: str) -> StreamSource:
    """Return a streaming source for the topic dataset."""
    return StreamSource(_as_glob(data_dir, "topic_messages"), schemas.TOPIC)


def bronze_source(data_dir: str) -> StreamSource:
    """Return a streaming source for the bronze dataset."""
    return StreamSource(_as_glob(data_dir, "bronze_messages"), schemas.BRONZE)


def _as_glob(data_dir: str, name: str) -> str:
    """Return the dataset path as a glob, the only form a file stream accepts for both a single file and a folder."""
    return f"{data_dir}/{{{name}.parquet}}"
