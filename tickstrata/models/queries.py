"""Entry points that train and apply each model on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickstrata.analytics.ticks import filter_base_currency_ticks, filter_valid_ticks
from tickstrata.models.factors import compute_explained_variance
from tickstrata.models.forecasts import classify_directions, forecast_ranges
from tickstrata.models.tick_scores import score_ticks
from tickstrata.models.tiers import cluster_into_tiers
from tickstrata.models.volatility import backtest, forecast_risk
from tickstrata.sources import datasets
from tickstrata.sources.warehouse import Warehouse

HOLDOUT_START_DATE = date(2026, 2, 15)


def daily_range_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the predicted and actual price range for each holdout day."""
    return forecast_ranges(
        Warehouse.temporary(spark),
        filter_base_currency_ticks(datasets.silver(spark, data_dir)),
        cut_off,
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, cut_off: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict, for each holdout day, the probability that an asset closes higher than the day before."""
    return classify_directions(
        Warehouse.temporary(spark),
        filter_base_currency_ticks(datasets.silver(spark, data_dir)),
        cut_off,
    )


def asset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four tiers by price movement and volume."""
    return cluster_into_tiers(
        Warehouse.temporary(spark),
        filter_base_currency_ticks(datasets.silver(spark, data_dir)),
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each asset's return variance explained by the top three market factors."""
    return compute_explained_variance(
        Warehouse.temporary(spark),
        filter_base_currency_ticks(datasets.silver(spark, data_dir)),
    )


def bad_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every silver row for review based on price change, volume, exchange rate and delay."""
    return score_ticks(Warehouse.temporary(spark), datasets.silver(spark, data_dir))


def volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model per series and return prediction intervals for its next close."""
    return forecast_risk(
        Warehouse.temporary(spark), filter_valid_ticks(datasets.silver(spark, data_dir))
    )


def history_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same models as :func:`volatility_models` on the long tick history."""
    return forecast_risk(
        Warehouse.temporary(spark),
        filter_valid_ticks(datasets.tick_history(spark, data_dir)),
    )


def volatility_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction interval coverage of closing prices for each series in the long tick history."""
    return backtest(filter_valid_ticks(datasets.tick_history(spark, data_dir)))
