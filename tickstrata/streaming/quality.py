"""Monitor the delivery error rate over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.plans.messages import mark_listed, parse_messages
from tickstrata.sources.streams import drain
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

ERROR_TYPES = ("unreadable", "unlisted", "out_of_range")
# The alarm triggers when the error rate exceeds 1 / ALARM_ONE_IN.
ALARM_ONE_IN = 20


def count_errors_by_window(
    bronze: DataFrame, listed_assets: DataFrame, feed: Feed = DEFAULT_FEED
) -> DataFrame:
    """Count deliveries by their first failed check, in one-hour windows that slide every 15 minutes.

    Accepts both batch and streaming input.
    """
    prices = F.array(*feed.price_fields)
    error_type = (
        F.when(
            F.isnull("asset")
            | F.isnull("source_timestamp")
            | F.exists(prices, F.isnull),
            "unreadable",
        )
        .when(~F.col("listed"), "unlisted")
        .when(
            F.exists(prices, lambda price: ~price.between(0, feed.max_price)),
            "out_of_range",
        )
    )
    return (
        mark_listed(parse_messages(bronze, feed.price_fields), listed_assets)
        .select("_ingested_at", error_type.alias("fault"))
        .groupBy(F.window("_ingested_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("deliveries"),
            *[F.count_if(F.col("fault") == name).alias(name) for name in ERROR_TYPES],
            (F.count("fault") * ALARM_ONE_IN > F.count("*")).alias("alarm"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "deliveries",
            *ERROR_TYPES,
            "alarm",
        )
    )


def stream_quality(
    warehouse: Warehouse, bronze: DataFrame, listed_assets: DataFrame
) -> Table:
    """Maintain ``audit.delivery_quality``. State grows by four rows per hour, regardless of input volume."""
    table = warehouse.table("audit", "delivery_quality")
    drain(
        count_errors_by_window(bronze, listed_assets, warehouse.feed),
        warehouse.checkpoint("audit", "delivery_quality"),
        lambda updates, _: table.upsert(updates, ["window_start"]),
        output_mode="update",
    )
    return table
