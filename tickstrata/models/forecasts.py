"""Next-day forecasts, trained on the days before a cut-off and evaluated on the remaining holdout days.

Input ticks must be in a single currency. Each job stores its weights in ``models.<name>`` and its holdout
error, alongside that of a naive baseline, in ``models.<name>_evaluation``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    SERIES_DAY_KEYS,
    calendar_day_window,
    compute_daily_returns,
    previous_day_value,
)
from tickstrata.models import linear
from tickstrata.plans.gold import with_trade_date
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse

# Clip ranges and returns at this value so that a few outliers do not dominate the fit.
MAX_MOVE = 0.2
RANGE_HISTORY_DAYS = 14
RETURN_SCALE = 10
DIRECTION_PENALTY = 0.005


def build_range_examples(ticks_df: DataFrame) -> DataFrame:
    """Return each day's log range, with the previous day's range and the trailing two-week mean as features."""
    day_range = F.least(F.log(F.max("price") / F.min("price")), F.lit(MAX_MOVE))
    features = {
        "previous_range": previous_day_value("actual_range"),
        "mean_range": F.avg("actual_range").over(
            calendar_day_window().rangeBetween(-RANGE_HISTORY_DAYS, -1)
        ),
    }
    ranges_df = (
        with_trade_date(ticks_df)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(day_range.alias("actual_range"))
    )
    return ranges_df.withColumns(features).filter(F.isnotnull("previous_range"))


def forecast_ranges(
    warehouse: Warehouse, ticks_df: DataFrame, cut_off: date
) -> DataFrame:
    """Predict the price range for each holdout day. The baseline is the previous day's range."""
    examples_df = materialize(build_range_examples(ticks_df))
    is_train = F.col("trade_date") < cut_off
    model_table = warehouse.table("models", "daily_range")
    weights = linear.fit_least_squares(
        examples_df.filter(is_train), ["previous_range", "mean_range"], "actual_range"
    )
    linear.store_weights(model_table, weights)
    holdout_df = examples_df.filter(~is_train).withColumn(
        "predicted_range", linear.linear_score(linear.load_weights(model_table))
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_range")) ** 2))

    evaluation_df = holdout_df.agg(
        F.count("*").alias("examples"),
        rmse("predicted_range").alias("rmse"),
        rmse("previous_range").alias("naive_rmse"),
    )
    warehouse.store("models", "daily_range_evaluation", evaluation_df)
    return holdout_df.select("asset", "trade_date", "actual_range", "predicted_range")


def build_direction_examples(ticks_df: DataFrame) -> DataFrame:
    """Label each day by whether its close rose, with the previous day's asset and market returns as features."""

    def clip_and_scale(value: Column) -> Column:
        return (
            F.greatest(F.least(value, F.lit(MAX_MOVE)), F.lit(-MAX_MOVE)) * RETURN_SCALE
        )

    log_return = F.col("log_return")
    previous_return = F.col("previous")
    daily_df = compute_daily_returns(ticks_df).withColumn(
        "previous", previous_day_value("log_return")
    )
    returns_df = materialize(daily_df.filter(log_return.isNotNull()))
    next_date = F.date_add("trade_date", 1).alias("trade_date")
    market_df = returns_df.groupBy(next_date).agg(
        clip_and_scale(F.avg(log_return)).alias("market_move")
    )
    asset_cols = [
        (log_return > 0).alias("went_up"),
        clip_and_scale(previous_return).alias("own_move"),
    ]
    examples_df = returns_df.filter(previous_return.isNotNull()).join(
        market_df, "trade_date"
    )
    return examples_df.select("asset", "trade_date", *asset_cols, "market_move")


def classify_directions(
    warehouse: Warehouse, ticks_df: DataFrame, cut_off: date
) -> DataFrame:
    """Predict the probability of a higher close for each holdout day. The baseline is the training base rate."""
    examples_df = materialize(build_direction_examples(ticks_df))
    is_train = F.col("trade_date") < cut_off
    went_up = F.col("went_up")
    model_table = warehouse.table("models", "direction")
    weights = linear.fit_logistic(
        examples_df.filter(is_train),
        ["own_move", "market_move"],
        "went_up",
        DIRECTION_PENALTY,
    )
    linear.store_weights(model_table, weights)
    margin = linear.linear_score(linear.load_weights(model_table))

    def holdout_mean(value: Column) -> Column:
        return F.avg(F.when(~is_train, value))

    base_rate = F.avg(F.when(is_train, went_up.cast("double")))
    holdout_rate = holdout_mean(went_up.cast("double"))
    evaluation_df = examples_df.agg(
        F.count_if(~is_train).alias("examples"),
        holdout_mean(linear.log_loss(margin, went_up)).alias("log_loss"),
        (
            -holdout_rate * F.log(base_rate) - (1 - holdout_rate) * F.log(1 - base_rate)
        ).alias("naive_log_loss"),
    )
    warehouse.store("models", "direction_evaluation", evaluation_df)
    probability = linear.sigmoid(margin).alias("probability_up")
    return examples_df.filter(~is_train).select(
        "asset", "trade_date", "went_up", probability
    )
