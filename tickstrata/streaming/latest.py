"""Maintain a live table of the latest price per asset and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstrata.analytics.ticks import SERIES_KEYS, messages_to_ticks
from tickstrata.operators.bars import get_last_per_key
from tickstrata.plans.messages import decode_deliveries, parse_messages
from tickstrata.sources.streams import drain
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse


def stream_latest(warehouse: Warehouse, topic: DataFrame) -> Table:
    """Upsert the latest tick for each series into ``gold.live_latest_prices``.

    The latest tick is a max aggregation, so duplicate and out-of-order quotes do not affect the result.
    The state store holds one row per series, and each batch writes only the series it affects.
    """
    feed = warehouse.feed
    table = warehouse.table("gold", "live_latest_prices")
    ticks = messages_to_ticks(
        parse_messages(decode_deliveries(topic), feed.measure_fields), feed
    )
    latest_ticks = get_last_per_key(
        ticks, SERIES_KEYS, ["quote_time", "message_id"], ["price", "volume"]
    )
    drain(
        latest_ticks.select(
            *SERIES_KEYS, "message_id", "quote_time", "price", "volume"
        ),
        warehouse.checkpoint("gold", "live_latest_prices"),
        lambda updates, _: table.upsert(updates, SERIES_KEYS),
        output_mode="update",
    )
    return table
