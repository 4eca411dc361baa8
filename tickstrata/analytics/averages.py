"""Averages and quantile bands that are robust to polling bursts and price spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    EVENT_TIME_COLUMN,
)
from tickstrata.functions.clock import DAY, HOUR, SECOND, ntz_to_micros
from tickstrata.operators.blocks import with_neighbours
from tickstrata.operators.clipping import sigma_clip
from tickstrata.operators.smoothing import exponential_smoothing
from tickstrata.plans.gold import GROUP, with_trade_date

BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_time_weighted_average(ticks_df: DataFrame) -> DataFrame:
    """Compute the daily average price, weighted by time until the next tick (or midnight for the last tick)."""
    time_of_day = F.pmod(ntz_to_micros(EVENT_TIME_COLUMN), F.lit(DAY))

    def compute_durations(day_window: WindowSpec) -> dict[str, Column]:
        return {"held": F.lead(time_of_day, default=DAY).over(day_window) - time_of_day}

    return (
        with_neighbours(
            with_trade_date(ticks_df), SERIES_DAY_KEYS, ORDER, 1, compute_durations
        )
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            (F.sum(F.col("price") * F.col("held")) / F.sum("held")).alias(
                "weighted_avg"
            ),
            (F.sum("held") / SECOND).alias("covered_seconds"),
        )
    )


def compute_exponential_averages(
    ticks_df: DataFrame, fast_half_life: int = HOUR, slow_half_life: int = DAY
) -> DataFrame:
    """Compute fast and slow exponential moving averages per series and timestamp. Half-lives are in microseconds."""
    return exponential_smoothing(
        ticks_df,
        SERIES_KEYS,
        ORDER,
        "price",
        {"fast_avg": fast_half_life, "slow_avg": slow_half_life},
    )


def compute_sigma_clipped_daily_stats(
    ticks_df: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute the daily high, low and mean after iteratively removing outliers until none remain."""
    clipped_df = sigma_clip(
        with_trade_date(ticks_df), GROUP, "price", "message_id", sigmas
    )
    return clipped_df.withColumnsRenamed(
        {"high": "clipped_high", "low": "clipped_low", "mean": "clipped_avg"}
    )


def compute_monthly_quantiles(
    ticks_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate price quantiles per series and month using mergeable sketches of bounded size."""
    quantiles = F.percentile_approx(
        "price", list(BAND_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        ticks_df.groupBy(
            *SERIES_KEYS,
            F.trunc(F.col(EVENT_TIME_COLUMN).cast("date"), "month").alias(
                "month_start"
            ),
        )
        .agg(F.count("*").alias("tick_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(BAND_QUANTILES)}
        )
        .drop("quantiles")
    )
