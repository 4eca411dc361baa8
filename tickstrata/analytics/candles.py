"""OHLC (open, high, low, close) aggregations for other time grains, time zones and feeds.

Ticks are scanned once into the finest bars a report needs; coarser bars are rolled up from those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    EVENT_TIME_COLUMN,
    messages_to_ticks,
)
from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.functions.clock import (
    MINUTE,
    floor_timestamp_ntz,
    hours_in_day,
    local_date,
    ntz_to_micros,
)
from tickstrata.operators.bars import bar_measures, combine_bars, make_bars
from tickstrata.operators.dedup import keep_latest
from tickstrata.plans.gold import daily_bars
from tickstrata.plans.messages import parse_messages

MINUTES_PER_DAY = 1440
REPORTING_ZONES = ("Australia/Melbourne", "UTC", "America/New_York")


def candles(
    ticks_df: DataFrame, widths_minutes: Sequence[int] = (5, 60, 240)
) -> DataFrame:
    """Build one candle per width, series and non-empty interval. Bars align to midnight, so widths must divide a day."""
    if any(width <= 0 or MINUTES_PER_DAY % width for width in widths_minutes):
        raise ValueError(
            f"every width must divide a day, unlike one of {widths_minutes}"
        )
    base_bar_start = floor_timestamp_ntz(
        EVENT_TIME_COLUMN, math.gcd(*widths_minutes) * MINUTE
    )
    group_keys = ["width_minutes", *SERIES_KEYS, "bar_start"]
    bars_df = (
        make_bars(
            ticks_df.withColumn("bar_start", base_bar_start),
            [*SERIES_KEYS, "bar_start"],
            ORDER,
        )
        .withColumn("width_minutes", F.explode(F.lit(list(widths_minutes))))
        .withColumn(
            "bar_start",
            floor_timestamp_ntz(
                "bar_start", F.col("width_minutes").cast("long") * MINUTE
            ),
        )
    )
    return combine_bars(bars_df, group_keys).select(
        *group_keys, *bar_measures("{}_price")
    )


def aggregate_by_period(
    ticks_df: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Return one bar per grain, calendar period and series. The mean is over ticks, not over daily means."""
    period_starts = F.create_map(
        *[
            expr
            for grain in grains
            for expr in (F.lit(grain), F.trunc("trade_date", grain))
        ]
    )
    daily_df = daily_bars(ticks_df).select(
        "*", F.explode(period_starts).alias("grain", "period_start")
    )
    group_keys = ["grain", "period_start", *SERIES_KEYS]
    bars_df = combine_bars(daily_df, group_keys, F.count("*").alias("trade_days"))
    return bars_df.select(*group_keys, *bar_measures("{}_price"), "trade_days")


def aggregate_daily_by_zone(
    bronze_df: DataFrame,
    zones: Sequence[str] = REPORTING_ZONES,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Build daily bars in each time zone, including the length of the day in hours.

    Reads from bronze because silver's wall-clock times cannot be ordered within the hour that repeats when
    daylight saving ends. The base bars cover the intervals in which no zone's date changes.
    """
    messages_df = keep_latest(
        parse_messages(bronze_df, feed.measure_fields), ["message_id"], ["_ingested_at"]
    )
    date_cols = {
        f"_date_{i}": local_date("quote_time", zone) for i, zone in enumerate(zones)
    }
    ticks_df = messages_to_ticks(messages_df, feed).withColumns(date_cols)
    base_bars_df = make_bars(
        ticks_df, [*SERIES_KEYS, *date_cols], ["quote_time", "message_id"]
    )
    zone_dates = [
        F.struct(F.lit(zone).alias("time_zone"), F.col(date_col).alias("trade_date"))
        for zone, date_col in zip(zones, date_cols, strict=True)
    ]
    group_keys = ["time_zone", "trade_date", *SERIES_KEYS]
    bars_df = combine_bars(
        base_bars_df.select("*", F.inline(F.array(*zone_dates))), group_keys
    )
    day_hours = hours_in_day("trade_date", F.col("time_zone")).alias("day_hours")
    return bars_df.select(*group_keys, *bar_measures("daily_{}"), day_hours).drop(
        "peak_24h_volume"
    )


def aggregate_by_local_day(
    df: DataFrame, id_col: str, time_col: str, category_col: str, value: str, zone: str
) -> DataFrame:
    """Apply the pipeline's deduplication and daily aggregation to any feed. A timezone-naive ``time_col`` is read as UTC."""
    is_ntz = isinstance(df.schema[time_col].dataType, TimestampNTZType)
    event_time = (
        F.timestamp_micros(ntz_to_micros(time_col)) if is_ntz else F.col(time_col)
    )
    latest_df = keep_latest(df, [id_col], [time_col, value, category_col]).filter(
        F.isnotnull(time_col)
    )
    dated_df = latest_df.withColumn("local_date", local_date(event_time, zone))
    group_keys = ["local_date", category_col]
    bars_df = make_bars(dated_df, group_keys, [time_col, id_col], value, volume=None)
    summary_df = bars_df.select(*group_keys, *bar_measures("{}_value")).drop(
        "peak_24h_volume"
    )
    return summary_df.withColumnRenamed("tick_count", "event_count")
