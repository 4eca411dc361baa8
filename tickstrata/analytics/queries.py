"""Price analytics queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstrata.analytics import averages, candles, comovement, history, prices, returns
from tickstrata.analytics.ticks import filter_base_currency_ticks, filter_valid_ticks
from tickstrata.feed import DEFAULT_FEED
from tickstrata.sources import datasets
from tickstrata.sources.warehouse import Warehouse


def _load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ticks(datasets.silver(spark, data_dir))


def intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute, 1-hour and 4-hour OHLC candles."""
    return candles.candles(_load_ticks(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by week, month and quarter."""
    return candles.aggregate_by_period(_load_ticks(spark, data_dir))


def daily_summary_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by day for each reporting time zone, ordering ticks by UTC time."""
    return candles.aggregate_daily_by_zone(datasets.bronze(spark, data_dir))


def events_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the events feed and aggregate it by local date."""
    events = datasets.events(spark, data_dir)
    return candles.aggregate_by_local_day(
        events, "event_id", "ts", "event_type", "value", DEFAULT_FEED.zone
    )


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver quotes that were republished under new message ids."""
    return history.deduplicate_quotes(datasets.silver(spark, data_dir))


def unchanged_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive ticks with the same price into runs."""
    return history.find_unchanged_price_runs(_load_ticks(spark, data_dir))


def significant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to the ticks that moved more than 1% from the last retained tick."""
    return history.find_significant_moves(_load_ticks(spark, data_dir))


def daily_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time revision history of each daily close."""
    return history.build_close_revision_history(_load_ticks(spark, data_dir))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to an hourly grid, forward-filling for less than 24 hours."""
    return history.forward_fill_prices(_load_ticks(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving snapshot of each series' latest price and its price 24 hours earlier."""
    return Warehouse.temporary(spark).store(
        "gold", "latest_prices", prices.get_latest_prices(_load_ticks(spark, data_dir))
    )


def rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour high, low and tick count for each tick."""
    return prices.compute_rolling_24h_range(_load_ticks(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick's price to units of the lead asset."""
    return prices.compute_cross_rates(_load_ticks(spark, data_dir))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP)."""
    return averages.compute_time_weighted_average(_load_ticks(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages, adjusted for irregular tick intervals."""
    return averages.compute_exponential_averages(_load_ticks(spark, data_dir))


def clipped_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily highs, lows and averages after removing outliers by sigma clipping."""
    return averages.compute_sigma_clipped_daily_stats(_load_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly price quantiles."""
    return averages.compute_monthly_quantiles(_load_ticks(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and losers per day and currency."""
    return returns.rank_top_movers(_load_ticks(spark, data_dir))


def rolling_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and 30-day volatility."""
    return returns.compute_rolling_statistics(_load_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from 5-minute returns."""
    return returns.compute_realized_volatility(_load_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and recovery time of each series."""
    return returns.compute_max_drawdowns(_load_ticks(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a volume-weighted daily market index with counts of rising and falling assets."""
    return returns.compute_volume_weighted_index(
        _load_ticks(spark, data_dir), datasets.listed_assets(spark, data_dir)
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily asset returns."""
    return comovement.compute_return_correlations(
        filter_base_currency_ticks(datasets.silver(spark, data_dir))
    )


def correlated_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly correlated assets into connected components."""
    return comovement.find_correlated_groups(
        filter_base_currency_ticks(datasets.silver(spark, data_dir))
    )
