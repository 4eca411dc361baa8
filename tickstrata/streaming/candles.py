"""Hourly OHLC candles aggregated directly from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import SERIES_KEYS, messages_to_ticks
from tickstrata.functions.clock import HOUR, floor_timestamp, utc_date
from tickstrata.operators.bars import bar_measures, combine_bars, make_bars
from tickstrata.sources.manifest import Step
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse
from tickstrata.streaming.unique import drain_deduplicated_messages

CANDLE_KEY = [*SERIES_KEYS, "hour_start"]


def stream_candles(
    warehouse: Warehouse, topic: DataFrame, stale_after: int = HOUR
) -> Table:
    """Incrementally update the bars in ``gold.hourly_candles``.

    A quote published more than ``stale_after`` microseconds after its event time is routed to
    ``audit.stale_ticks`` instead. Staleness depends only on the message, not on its arrival time.
    """
    feed = warehouse.feed
    candles_table = warehouse.table("gold", "hourly_candles", utc_date("hour_start"))
    stale_ticks_table = warehouse.table("audit", "stale_ticks")
    is_stale = (
        F.unix_micros("source_published_at") - F.unix_micros("quote_time") > stale_after
    )

    def process_batch(messages_df: DataFrame, step: Step) -> None:
        ticks_df = messages_to_ticks(messages_df, feed, "source_published_at")
        stale_ticks_table.append(ticks_df.filter(is_stale), step)
        fresh_df = ticks_df.filter(~is_stale).withColumn(
            "hour_start", floor_timestamp("quote_time", HOUR)
        )
        bars_df = make_bars(fresh_df, CANDLE_KEY, ["quote_time", "message_id"])
        candles_table.fold(
            bars_df,
            CANDLE_KEY,
            lambda union_df: combine_bars(union_df, CANDLE_KEY),
            step=step,
        )

    drain_deduplicated_messages(
        warehouse, "hourly_candles", topic, process_batch, feed.measure_fields
    )
    return candles_table


def candle_prices(bars_df: DataFrame) -> DataFrame:
    """Return the open, high, low, close and tick count of each stored bar."""
    return bars_df.select(*CANDLE_KEY, *bar_measures("{}_price")).drop(
        "avg_price", "peak_24h_volume"
    )
