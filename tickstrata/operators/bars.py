"""Mergeable open, high, low, close (OHLC) and mean aggregates per group.

A *bar* has ``first_tick`` and ``last_tick`` (the sort columns and ``price``), ``high``, ``low``,
``price_sum``, ``price_count``, ``peak_volume`` and ``tick_count``. Minute bars roll up exactly into
hourly bars, and micro-batch bars merge into stored ones. All measures are partially aggregated before
the shuffle, so large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for struct or string aggregates, which use sort-based aggregation in Spark.

    Grouping by a hash of the keys first lets the sort resolve nearly every comparison on an eight-byte prefix.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the ``keys``, ``order_by`` and ``values`` columns of each key's last row when sorted by ``order_by``."""
    last_row = F.max(F.struct(*order_by, *values)).alias("_last")
    return sort_aggregate(df, keys, last_row).select(*keys, "_last.*")


def make_bars(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    price: str = "price",
    volume: str | None = "volume",
) -> DataFrame:
    """Aggregate rows into one bar per key. The first and last prices are kept even if null; other measures skip nulls."""
    tick = F.struct(*order_by, F.col(price).alias("price"))
    return sort_aggregate(
        df,
        keys,
        F.min(tick).alias("first_tick"),
        F.max(tick).alias("last_tick"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("price_count"),
        F.max(volume or F.lit(None).cast("double")).alias("peak_volume"),
        F.count("*").alias("tick_count"),
    )


def combine_bars(
    bars: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge each key's bars into a single bar and compute any ``extra_aggregates``."""
    return sort_aggregate(
        bars,
        keys,
        *[F.min(name).alias(name) for name in ("first_tick", "low")],
        *[F.max(name).alias(name) for name in ("last_tick", "high", "peak_volume")],
        *[
            F.sum(name).alias(name)
            for name in ("price_sum", "price_count", "tick_count")
        ],
        *extra_aggregates,
    )


def bar_measures(name_template: str) -> list[Column]:
    """Return a bar's output columns. ``name_template`` formats the five price column names, e.g. ``daily_{}``."""
    prices = {
        "open": F.col("first_tick.price"),
        "high": F.col("high"),
        "low": F.col("low"),
        "close": F.col("last_tick.price"),
        "avg": F.try_divide("price_sum", "price_count"),
    }
    price_columns = [
        value.alias(name_template.format(name)) for name, value in prices.items()
    ]
    return [
        *price_columns,
        F.col("peak_volume").alias("peak_24h_volume"),
        F.col("tick_count"),
    ]
