"""Monitoring and data quality queries over a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickstrata.analytics.ticks import filter_valid_ticks
from tickstrata.monitoring import (
    freshness,
    payloads,
    polls,
    quotes,
    reconciliation,
    transit,
    volumes,
)
from tickstrata.plans.queries import gold_incremental_merge
from tickstrata.sources import datasets
from tickstrata.sources.warehouse import Warehouse

TIMELINE_START = datetime(2026, 3, 7, tzinfo=UTC)
BACKLOG_END = datetime(2026, 4, 7, tzinfo=UTC)
FRESHNESS_END = datetime(2026, 4, 9, tzinfo=UTC)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TIMELINE_START,
    end: datetime = FRESHNESS_END,
) -> DataFrame:
    """Report the recency and freshness status of the bronze layer at each hour."""
    return freshness.build_freshness_timeline(
        datasets.bronze(spark, data_dir), start, end
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish-to-ingestion latency per hour."""
    return freshness.compute_hourly_latency(datasets.bronze(spark, data_dir))


def subscription_backlog(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TIMELINE_START,
    end: datetime = BACKLOG_END,
) -> DataFrame:
    """Count the published messages awaiting ingestion at each minute."""
    return freshness.build_backlog_timeline(
        datasets.bronze(spark, data_dir), start, end
    )


def quote_age_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quote latency for the service, publisher and subscription stages."""
    return transit.compute_stage_latencies(datasets.bronze(spark, data_dir))


def probe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency of each smoke test message delivered through the topic."""
    return transit.compute_probe_latencies(datasets.bronze(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages ingested more than once and whether their payloads differ."""
    return reconciliation.find_duplicate_deliveries(datasets.bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages across the topic, bronze and silver layers."""
    layers = (
        datasets.topic(spark, data_dir),
        datasets.bronze(spark, data_dir),
        datasets.silver(spark, data_dir),
    )
    return reconciliation.reconcile_layers(Warehouse.temporary(spark), *layers)


def look_back_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays in days to help size the gold lookback window."""
    return reconciliation.summarize_late_arrivals(datasets.silver(spark, data_dir))


def gold_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally maintained gold table with a full refresh."""
    return reconciliation.find_gold_drift(
        gold_incremental_merge(spark, data_dir), datasets.silver(spark, data_dir)
    )


def message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest price messages on the topic."""
    return payloads.get_latest_messages(datasets.topic(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type observed in the payloads."""
    return payloads.profile_payload_fields(datasets.bronze(spark, data_dir))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often polls returned a valid quote, per day and asset."""
    return polls.count_poll_outcomes(datasets.responses(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive failed polls and whether they exhausted the retries."""
    return polls.find_outages(datasets.responses(spark, data_dir))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every silver column by ingestion month."""
    return volumes.profile_by_month(datasets.silver(spark, data_dir))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an asset's row count is far below or above its daily mean for the prior week."""
    return volumes.find_row_count_anomalies(datasets.silver(spark, data_dir))


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct message counts."""
    sketches = volumes.update_daily_sketches(
        Warehouse.temporary(spark), datasets.bronze(spark, data_dir)
    )
    return volumes.estimate_distinct_messages(sketches.read())


def approx_busiest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent assets in the raw feed."""
    return volumes.find_frequent_assets(datasets.bronze(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between an asset's valid quotes."""
    return quotes.find_tick_gaps(filter_valid_ticks(datasets.silver(spark, data_dir)))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price is an outlier relative to neighbouring ticks."""
    return quotes.find_price_spikes(
        filter_valid_ticks(datasets.silver(spark, data_dir))
    )


def currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose two prices imply an exchange rate that deviates from the market rate."""
    return quotes.find_rate_mismatches(
        filter_valid_ticks(datasets.silver(spark, data_dir))
    )
