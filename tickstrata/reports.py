"""Registry of the reports and models that depend only on the warehouse layers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tickstrata.analytics import averages, candles, comovement, history, prices, returns
from tickstrata.analytics.ticks import filter_base_currency_ticks, filter_valid_ticks
from tickstrata.models.factors import compute_explained_variance
from tickstrata.models.forecasts import classify_directions, forecast_ranges
from tickstrata.models.tick_scores import score_ticks
from tickstrata.models.tiers import cluster_into_tiers
from tickstrata.models.volatility import backtest, forecast_risk
from tickstrata.monitoring import (
    freshness,
    payloads,
    quotes,
    reconciliation,
    transit,
    volumes,
)
from tickstrata.sources.warehouse import Warehouse

# Forecasts are evaluated on this period before the latest ingestion time and trained on all earlier days.
HOLDOUT_PERIOD = timedelta(weeks=3)


def _read_ticks(warehouse: Warehouse) -> DataFrame:
    return filter_valid_ticks(warehouse.silver.read(), warehouse.feed)


def _read_base_ticks(warehouse: Warehouse) -> DataFrame:
    return filter_base_currency_ticks(warehouse.silver.read(), warehouse.feed)


def _holdout_cutoff_date(warehouse: Warehouse) -> date:
    last_ingested_at = warehouse.silver.greatest("_ingested_at_utc") or datetime.now(
        UTC
    )
    return (
        last_ingested_at.astimezone(ZoneInfo(warehouse.feed.zone)).date()
        - HOLDOUT_PERIOD
    )


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "ingest_latency": lambda wh: freshness.compute_hourly_latency(wh.bronze.read()),
    "quote_age_by_stage": lambda wh: transit.compute_stage_latencies(wh.bronze.read()),
    "probe_round_trips": lambda wh: transit.compute_probe_latencies(wh.bronze.read()),
    "duplicate_deliveries": lambda wh: reconciliation.find_duplicate_deliveries(
        wh.bronze.read()
    ),
    "payload_schema_drift": lambda wh: payloads.profile_payload_fields(
        wh.bronze.read()
    ),
    "approx_busiest_assets": lambda wh: volumes.find_frequent_assets(wh.bronze.read()),
    "look_back_sizing": lambda wh: reconciliation.summarize_late_arrivals(
        wh.silver.read(), wh.feed
    ),
    "gold_drift_audit": lambda wh: reconciliation.find_gold_drift(
        wh.gold.read(), wh.silver.read()
    ),
    "silver_column_profile": lambda wh: volumes.profile_by_month(wh.silver.read()),
    "row_count_anomalies": lambda wh: volumes.find_row_count_anomalies(
        wh.silver.read()
    ),
    "feed_gaps": lambda wh: quotes.find_tick_gaps(_read_ticks(wh)),
    "price_spikes": lambda wh: quotes.find_price_spikes(_read_ticks(wh)),
    "currency_mismatches": lambda wh: quotes.find_rate_mismatches(
        _read_ticks(wh), wh.feed
    ),
    "intraday_candles": lambda wh: candles.candles(_read_ticks(wh)),
    "period_summary": lambda wh: candles.aggregate_by_period(_read_ticks(wh)),
    "daily_summary_by_zone": lambda wh: candles.aggregate_daily_by_zone(
        wh.bronze.read(), feed=wh.feed
    ),
    "distinct_quotes": lambda wh: history.deduplicate_quotes(wh.silver.read()),
    "unchanged_price_runs": lambda wh: history.find_unchanged_price_runs(
        _read_ticks(wh)
    ),
    "significant_moves": lambda wh: history.find_significant_moves(_read_ticks(wh)),
    "daily_close_revisions": lambda wh: history.build_close_revision_history(
        _read_ticks(wh)
    ),
    "filled_price_grid": lambda wh: history.forward_fill_prices(_read_ticks(wh)),
    "latest_prices": lambda wh: prices.get_latest_prices(_read_ticks(wh)),
    "rolling_24h_range": lambda wh: prices.compute_rolling_24h_range(_read_ticks(wh)),
    "cross_rates": lambda wh: prices.compute_cross_rates(
        _read_ticks(wh), wh.feed.lead_asset
    ),
    "time_weighted_average": lambda wh: averages.compute_time_weighted_average(
        _read_ticks(wh)
    ),
    "exponential_averages": lambda wh: averages.compute_exponential_averages(
        _read_ticks(wh)
    ),
    "clipped_daily_average": lambda wh: averages.compute_sigma_clipped_daily_stats(
        _read_ticks(wh)
    ),
    "approx_price_quantiles": lambda wh: averages.compute_monthly_quantiles(
        _read_ticks(wh)
    ),
    "top_movers": lambda wh: returns.rank_top_movers(_read_ticks(wh)),
    "rolling_daily_statistics": lambda wh: returns.compute_rolling_statistics(
        _read_ticks(wh)
    ),
    "realized_volatility": lambda wh: returns.compute_realized_volatility(
        _read_ticks(wh)
    ),
    "max_drawdown": lambda wh: returns.compute_max_drawdowns(_read_ticks(wh)),
    "return_correlations": lambda wh: comovement.compute_return_correlations(
        _read_base_ticks(wh)
    ),
    "correlated_asset_groups": lambda wh: comovement.find_correlated_groups(
        _read_base_ticks(wh)
    ),
    "daily_range_forecast": lambda wh: forecast_ranges(
        wh, _read_base_ticks(wh), _holdout_cutoff_date(wh)
    ),
    "direction_classifier": lambda wh: classify_directions(
        wh, _read_base_ticks(wh), _holdout_cutoff_date(wh)
    ),
    "asset_clusters": lambda wh: cluster_into_tiers(wh, _read_base_ticks(wh)),
    "market_factors": lambda wh: compute_explained_variance(wh, _read_base_ticks(wh)),
    "bad_tick_scores": lambda wh: score_ticks(wh, wh.silver.read()),
    "volatility_models": lambda wh: forecast_risk(wh, _read_ticks(wh)),
    "volatility_backtest": lambda wh: backtest(_read_ticks(wh)),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute a report, overwrite ``reports.<name>`` with it and return the stored result."""
    return warehouse.store("reports", name, REPORTS[name](warehouse))
