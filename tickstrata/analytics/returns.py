"""Return and risk metrics for individual series and the overall market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    EVENT_TIME_COLUMN,
    calendar_day_window,
    compute_daily_closes,
    compute_daily_returns,
    previous_day_value,
    valid_volume,
)
from tickstrata.functions.clock import MINUTE, floor_timestamp_ntz
from tickstrata.operators.bars import get_last_per_key, sort_aggregate
from tickstrata.operators.blocks import split_into_blocks
from tickstrata.operators.dedup import top_per_key
from tickstrata.operators.matching import Lookup
from tickstrata.plans.gold import with_trade_date

INDEX_BASE = 100.0


def rank_top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the ``top_n`` gainers and losers per day and currency by change from the previous calendar day's close."""
    ratio = F.col("change_ratio")
    movers = (
        compute_daily_closes(ticks)
        .withColumn(
            "change_ratio", F.col("daily_close") / previous_day_value("daily_close")
        )
        .filter(ratio != 1)
        .withColumn("side", F.when(ratio > 1, "gainer").otherwise("loser"))
    )
    partition_keys = ["trade_date", "currency", "side"]
    rank_order = [F.when(ratio > 1, -ratio).otherwise(ratio), "asset"]
    ranked = top_per_key(movers, partition_keys, rank_order, top_n, "rank_no")
    return ranked.select(
        *partition_keys, "rank_no", "asset", "daily_close", "change_ratio"
    )


def compute_rolling_statistics(ticks: DataFrame) -> DataFrame:
    """Compute daily log returns, 7- and 30-day moving averages and 30-day volatility. Missing dates are not filled."""
    window_7d = calendar_day_window().rangeBetween(-6, 0)
    window_30d = calendar_day_window().rangeBetween(-29, 0)
    return compute_daily_returns(ticks).withColumns(
        {
            "avg_7d": F.avg("daily_close").over(window_7d),
            "avg_30d": F.avg("daily_close").over(window_30d),
            "volatility_30d": F.stddev_samp("log_return").over(window_30d),
        }
    )


def compute_realized_volatility(
    ticks: DataFrame, bar_width: int = 5 * MINUTE
) -> DataFrame:
    """Compute daily realized volatility from the log returns between consecutive intraday bar closes."""
    bars = get_last_per_key(
        ticks.withColumn("bar", floor_timestamp_ntz(EVENT_TIME_COLUMN, bar_width)),
        [*SERIES_KEYS, "bar"],
        ORDER,
        ["price"],
    )
    previous_close = F.lag("price").over(
        Window.partitionBy(*SERIES_DAY_KEYS).orderBy("bar")
    )
    log_return = F.col("move")
    return (
        with_trade_date(bars)
        .withColumn("move", F.log(F.col("price") / previous_close))
        .filter(log_return.isNotNull())
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each series, with its peak, trough and recovery times."""
    with_peaks = split_into_blocks(ticks, SERIES_KEYS, ORDER).with_greatest_before(
        "peak", F.col("price")
    )
    running_peak = F.greatest("peak", "price")
    trough_candidate = F.struct(
        (F.col("price") / running_peak).alias("share"),
        F.struct(*ORDER).alias("at"),
        "price",
        running_peak.alias("peak"),
    )
    troughs = Lookup(
        with_peaks.groupBy(*SERIES_KEYS).agg(F.min(trough_candidate).alias("trough")),
        SERIES_KEYS,
    )

    trough = F.col("trough")
    is_recovered = (F.struct(*ORDER) > trough["at"]) & (trough["share"] < 1)
    return (
        troughs.join_to(ticks, "message_id")
        .filter(F.col("price") >= trough["peak"])
        .groupBy(*SERIES_KEYS, "trough")
        .agg(
            F.min(EVENT_TIME_COLUMN).alias("peak_time"),
            F.min(F.when(is_recovered, F.col(EVENT_TIME_COLUMN))).alias(
                "recovered_time"
            ),
        )
        .select(
            *SERIES_KEYS,
            "peak_time",
            trough["peak"].alias("peak_price"),
            trough["at"][EVENT_TIME_COLUMN].alias("trough_time"),
            trough["price"].alias("trough_price"),
            (1 - trough["share"]).alias("drawdown"),
            "recovered_time",
        )
    )


def compute_volume_weighted_index(
    ticks: DataFrame, listed_assets: DataFrame
) -> DataFrame:
    """Compute a chain-linked daily index of listed assets per currency, weighted by the previous day's peak volume."""
    daily_bars = sort_aggregate(
        with_trade_date(ticks),
        SERIES_DAY_KEYS,
        F.max(F.struct(*ORDER, "price"))["price"].alias("close"),
        F.max(valid_volume()).alias("weight"),
    ).join(listed_assets, "asset", "left_semi")
    close = F.col("close")
    previous_close = F.col("previous")
    weight = F.col("previous_weight")
    cumulative_window = Window.partitionBy("currency").orderBy("trade_date")
    return (
        daily_bars.withColumns(
            {
                "previous": previous_day_value("close"),
                "previous_weight": previous_day_value("weight"),
            }
        )
        .filter(weight.isNotNull())
        .groupBy("currency", "trade_date")
        .agg(
            F.count("*").alias("members"),
            F.count_if(close > previous_close).alias("rising"),
            F.count_if(close < previous_close).alias("falling"),
            (F.sum(weight * F.log(close / previous_close)) / F.sum(weight)).alias(
                "market_return"
            ),
        )
        .withColumn(
            "index_level",
            INDEX_BASE * F.exp(F.sum("market_return").over(cumulative_window)),
        )
        .drop("market_return")
    )
