"""Run the streaming jobs as one-off queries over a data directory.

Each dataset is replayed in several batches, and the job stops and resumes between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import filter_base_currency_ticks
from tickstrata.plans.gold import FACT_COLUMNS
from tickstrata.sources import datasets
from tickstrata.sources.replay import replay_in_time_order
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse
from tickstrata.streaming.alerts import stream_alerts
from tickstrata.streaming.candles import candle_prices, stream_candles
from tickstrata.streaming.ingest import run_bronze
from tickstrata.streaming.latest import stream_latest
from tickstrata.streaming.layers import stream_gold, stream_silver
from tickstrata.streaming.quality import stream_quality
from tickstrata.streaming.ratios import stream_ratios
from tickstrata.streaming.sessions import stream_sessions
from tickstrata.streaming.unique import prepare_ids, stream_unique


def _replay_topic(spark: SparkSession, data_dir: str) -> Iterable[DataFrame]:
    return replay_in_time_order(
        datasets.topic(spark, data_dir), F.col("publish_timestamp_in_millis")
    )


def _replay_bronze(spark: SparkSession, data_dir: str) -> Iterable[DataFrame]:
    return replay_in_time_order(
        datasets.bronze(spark, data_dir), F.unix_seconds("_ingested_at")
    )


def _replay_silver(
    spark: SparkSession, data_dir: str, unused_column: str
) -> Iterable[DataFrame]:
    return replay_in_time_order(
        datasets.silver(spark, data_dir).drop(unused_column),
        F.unix_seconds("_ingested_at_utc"),
    )


def _run_after_each_batch(
    replay: Iterable[DataFrame],
    job: Callable[..., Table],
    warehouse: Warehouse,
    *static_inputs: DataFrame,
) -> DataFrame:
    """Run ``job`` after each replayed batch and return the final contents of its output table."""
    tables = [job(warehouse, stream, *static_inputs) for stream in replay]
    return tables[-1].read()


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic and return the resulting bronze rows."""
    return run_bronze(
        Warehouse.temporary(spark), datasets.topic_source(data_dir)
    ).read()


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze rows into the existing silver table and return the merged result."""
    warehouse = Warehouse.temporary(spark)
    warehouse.silver.adopt(datasets.silver(spark, data_dir))
    return _run_after_each_batch(
        _replay_bronze(spark, data_dir), stream_silver, warehouse
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily facts incrementally from a stream of silver rows."""
    facts = _run_after_each_batch(
        _replay_silver(spark, data_dir, "primary_key"),
        stream_gold,
        Warehouse.temporary(spark),
    )
    return facts.select(*FACT_COLUMNS)


def stream_unique_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated topic messages that are not already in bronze."""
    ingested_ids = prepare_ids(datasets.bronze(spark, data_dir))
    return _run_after_each_batch(
        _replay_topic(spark, data_dir),
        stream_unique,
        Warehouse.temporary(spark),
        ingested_ids,
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles from the topic, excluding quotes that were stale when published."""
    return candle_prices(
        _run_after_each_batch(
            _replay_topic(spark, data_dir), stream_candles, Warehouse.temporary(spark)
        )
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each asset and currency on the topic."""
    return _run_after_each_batch(
        _replay_topic(spark, data_dir), stream_latest, Warehouse.temporary(spark)
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly ingested prices that differ from the last known price by more than 5%."""
    return _run_after_each_batch(
        _replay_silver(spark, data_dir, "volume"),
        stream_alerts,
        Warehouse.temporary(spark),
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polling sessions for each asset."""
    return _run_after_each_batch(
        _replay_topic(spark, data_dir), stream_sessions, Warehouse.temporary(spark)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery error counts and an alarm flag for each one-hour sliding window."""
    listed_assets = datasets.listed_assets(spark, data_dir)
    return _run_after_each_batch(
        _replay_bronze(spark, data_dir),
        stream_quality,
        Warehouse.temporary(spark),
        listed_assets,
    )


def stream_pair_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each asset's minute close to the lead asset's.

    The lead asset is replayed in fewer batches, so its stream runs ahead of the other.
    """
    warehouse = Warehouse.temporary(spark)
    ticks = filter_base_currency_ticks(datasets.silver(spark, data_dir)).drop(
        "primary_key", "volume"
    )
    is_lead = F.col("asset") == warehouse.feed.lead_asset
    ingested_at = F.unix_seconds("_ingested_at_utc")
    lead_replay = replay_in_time_order(ticks.filter(is_lead), ingested_at, arrivals=2)
    other_replay = replay_in_time_order(ticks.filter(~is_lead), ingested_at, arrivals=3)
    lead_ticks = next(lead_replay)
    other_ticks = next(other_replay)
    ratios_table = stream_ratios(warehouse, lead_ticks, other_ticks)
    for _ in zip_longest(lead_replay, other_replay):
        stream_ratios(warehouse, lead_ticks, other_ticks)
    return ratios_table.read()
