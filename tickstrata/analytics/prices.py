"""Price comparisons: 24-hour change, rolling 24-hour range and cross rates against the lead asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    EVENT_TIME_COLUMN,
)
from tickstrata.feed import DEFAULT_FEED
from tickstrata.functions.clock import DAY, HOUR, ntz_to_micros
from tickstrata.operators.asof import asof_join
from tickstrata.operators.matching import Lookup
from tickstrata.operators.sliding import with_trailing_range
from tickstrata.plans.gold import with_trade_date


def get_latest_prices(ticks_df: DataFrame) -> DataFrame:
    """Return the latest tick per series, with the most recent price from at least 24 hours before it.

    Each day's maximum event time narrows the time range that can contain these two ticks, so few rows are sorted.
    """
    day_ends_df = (
        with_trade_date(ticks_df)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(ntz_to_micros(F.max(EVENT_TIME_COLUMN)).alias("end"))
    )
    day_end = F.col("end")
    latest_time = F.col("newest")
    event_time = ntz_to_micros(EVENT_TIME_COLUMN)
    bounds_df = (
        day_ends_df.withColumn(
            "newest", F.max(day_end).over(Window.partitionBy(*SERIES_KEYS))
        )
        .groupBy(*SERIES_KEYS, "newest")
        .agg(F.max(F.when(day_end <= latest_time - DAY, day_end)).alias("earliest"))
    )
    in_lookback_range = event_time.between(
        F.coalesce("earliest", event_time), latest_time - DAY
    )
    latest_tick = F.max(F.struct(*ORDER, "price", "volume"))
    price_24h_ago = F.max(F.when(in_lookback_range, F.struct(*ORDER, "price")))["price"]
    return (
        Lookup(bounds_df, SERIES_KEYS)
        .join_to(ticks_df, "message_id")
        .filter((event_time == latest_time) | in_lookback_range)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[
                latest_tick[name].alias(name)
                for name in (EVENT_TIME_COLUMN, "price", "volume")
            ],
            price_24h_ago.alias("price_24h_ago"),
        )
        .withColumn("change_ratio", F.col("price") / F.col("price_24h_ago"))
    )


def compute_rolling_24h_range(ticks_df: DataFrame) -> DataFrame:
    """Compute each tick's trailing 24-hour high, low and tick count, matching the feed's rolling volume window."""
    return with_trailing_range(
        ticks_df,
        SERIES_KEYS,
        EVENT_TIME_COLUMN,
        "price",
        width=DAY,
        row_id="primary_key",
    ).select(
        "primary_key",
        *SERIES_KEYS,
        EVENT_TIME_COLUMN,
        F.col("high").alias("high_24h"),
        F.col("low").alias("low_24h"),
        F.col("rows").alias("ticks_24h"),
    )


def compute_cross_rates(
    ticks_df: DataFrame,
    lead_asset: str = DEFAULT_FEED.lead_asset,
    tolerance: int = HOUR,
) -> DataFrame:
    """Price other assets' ticks in ``lead_asset`` via an as-of join to its latest quote, at most ``tolerance`` microseconds old."""
    is_lead = F.col("asset") == lead_asset
    lead_df = ticks_df.filter(is_lead).select("currency", *ORDER, "price")
    return asof_join(
        ticks_df.filter(~is_lead),
        lead_df,
        ["currency"],
        ORDER,
        tolerance=tolerance,
        into="lead",
    ).select(
        "primary_key",
        *SERIES_KEYS,
        EVENT_TIME_COLUMN,
        F.col("lead")[EVENT_TIME_COLUMN].alias("lead_time"),
        F.col("lead.price").alias("lead_price"),
        (F.col("price") / F.col("lead.price")).alias("cross_rate"),
    )
