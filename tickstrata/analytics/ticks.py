"""Shared helpers for the analytics reports.

A *tick* is a quote with an asset, a timestamp and a positive price within the feed's limit. A *series* is one
asset in one currency, ordered by the quote's wall-clock time and then by message id.

Any series may be a hot key, so no report sorts all of a series' ticks in a single task. Most first aggregate
to one row per bar, which bounds the row count per day. The others split the series into blocks; see
:mod:`tickstrata.operators.blocks`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.operators.bars import get_last_per_key
from tickstrata.plans.gold import with_trade_date
from tickstrata.plans.messages import unpivot_currencies

EVENT_TIME_COLUMN = "event_time_aest"
SERIES_KEYS = ["asset", "currency"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "trade_date"]
ORDER = [EVENT_TIME_COLUMN, "message_id"]


def is_valid_tick(time_column: str, feed: Feed) -> Column:
    """Return a predicate for valid ticks. A null price can yield null rather than false."""
    return (
        F.isnotnull("asset")
        & F.isnotnull(time_column)
        & (F.col("price") > 0)
        & (F.col("price") <= feed.max_price)
    )


def valid_volume() -> Column:
    """Return the volume if it is finite and positive, otherwise null."""
    return F.when((F.col("volume") > 0) & (F.col("volume") < math.inf), F.col("volume"))


def filter_valid_ticks(silver: DataFrame, feed: Feed = DEFAULT_FEED) -> DataFrame:
    """Return the silver rows that are valid ticks."""
    return silver.filter(is_valid_tick(EVENT_TIME_COLUMN, feed))


def filter_base_currency_ticks(
    silver: DataFrame, feed: Feed = DEFAULT_FEED
) -> DataFrame:
    """Return the valid ticks in the feed's base currency, which is used for cross-asset comparisons."""
    return filter_valid_ticks(silver, feed).filter(
        F.col("currency") == feed.base_currency
    )


def messages_to_ticks(
    messages: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Convert parsed messages to valid ticks, using the UTC instant ``quote_time`` as the event time."""
    quotes = unpivot_currencies(messages, feed).withColumn(
        "quote_time", F.timestamp_seconds("source_timestamp")
    )
    ticks = quotes.filter(is_valid_tick("quote_time", feed))
    return ticks.select(
        "message_id", *SERIES_KEYS, "quote_time", "price", "volume", *extra_columns
    )


def compute_daily_closes(ticks: DataFrame) -> DataFrame:
    """Compute ``daily_close`` for each series and trade date that has ticks."""
    closing_ticks = get_last_per_key(
        with_trade_date(ticks), SERIES_DAY_KEYS, ORDER, ["price"]
    )
    return closing_ticks.select(*SERIES_DAY_KEYS, F.col("price").alias("daily_close"))


def calendar_day_window() -> WindowSpec:
    """Return a per-series window over daily rows, ordered so that range frames count calendar days."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("trade_date"))


def previous_day_value(column: str) -> Column:
    """Return the previous calendar day's value of a daily column, or null if the series has no row for that day."""
    return F.max(column).over(calendar_day_window().rangeBetween(-1, -1))


def compute_daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute daily closes and their ``log_return``, which is null if the previous calendar day has no close."""
    return compute_daily_closes(ticks).withColumn(
        "log_return", F.log(F.col("daily_close") / previous_day_value("daily_close"))
    )
