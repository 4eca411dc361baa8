"""Detection of feed gaps and of anomalous quotes that pass range validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import ORDER, SERIES_KEYS, EVENT_TIME_COLUMN
from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.functions.binding import prevent_pushdown
from tickstrata.functions.clock import (
    HOUR,
    SECOND,
    floor_timestamp_ntz,
    micros_to_ntz,
    ntz_to_micros,
)
from tickstrata.operators.blocks import with_neighbours
from tickstrata.operators.matching import Lookup
from tickstrata.operators.ranks import medians
from tickstrata.operators.spans import bucket_spans, gaps_between
from tickstrata.sources.scratch import materialize

MIN_NEIGHBOURS = 4


def find_tick_gaps(ticks: DataFrame, threshold_us: int = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_us`` microseconds between an asset's consecutive ticks, in any currency."""
    gaps = gaps_between(
        bucket_spans(ticks, ["asset"], ntz_to_micros(EVENT_TIME_COLUMN), threshold_us),
        ["asset"],
        threshold_us,
    )
    start = F.col("previous_end")
    end = F.col("first_at")
    return gaps.select(
        "asset",
        micros_to_ntz(start).alias("gap_start"),
        micros_to_ntz(end).alias("gap_end"),
        ((end - start) / SECOND).alias("gap_seconds"),
    )


def with_neighbour_medians(
    ticks: DataFrame,
    window_radius: int,
    input_col: Column,
    measures: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Add the rolling median of each measure over ``window_radius`` ticks on either side within a series.

    Each measure is applied to a neighbour's ``input_col`` value. The current tick is excluded, and the
    median is null if there are fewer than ``MIN_NEIGHBOURS`` non-null values.
    """
    offsets = {
        f"_neighbour_{window_radius + i}": i
        for i in range(-window_radius, window_radius + 1)
        if i
    }

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("_seen", offset).over(window)
            for name, offset in offsets.items()
        }

    def sort_and_count(values: Column) -> Column:
        non_null_count = sum(
            values[i].isNotNull().cast("int") for i in range(len(offsets))
        )
        return F.struct(
            F.sort_array(values, asc=False).alias("descending"),
            non_null_count.alias("count"),
        )

    def compute_median(ordered: Column) -> Column:
        upper, lower = (
            F.get(ordered["descending"], F.shiftright(ordered["count"] - offset, 1))
            for offset in (1, 0)
        )
        return F.when(ordered["count"] >= MIN_NEIGHBOURS, (upper + lower) / 2)

    df = with_neighbours(
        ticks.withColumn("_seen", input_col),
        SERIES_KEYS,
        ORDER,
        window_radius,
        build_lag_columns,
    )
    for name, measure in measures.items():
        df = (
            df.withColumn(
                name, F.array(*[measure(F.col(neighbour)) for neighbour in offsets])
            )
            .withColumn(name, sort_and_count(F.col(name)))
            .withColumn(name, prevent_pushdown(compute_median(F.col(name))))
        )
    return df.drop("_seen", *offsets)


def find_price_spikes(
    ticks: DataFrame, factor: float = 1.2, window_radius: int = 5
) -> DataFrame:
    """Find ticks priced more than ``factor`` times above or below the median of their neighbours."""
    price = F.col("price")
    median = F.col("neighbour_median")
    direction = F.when(price > factor * median, "up").when(
        factor * price < median, "down"
    )
    return (
        with_neighbour_medians(
            ticks, window_radius, price, {"neighbour_median": lambda col: col}
        )
        .select(
            "primary_key",
            *SERIES_KEYS,
            EVENT_TIME_COLUMN,
            "price",
            "neighbour_median",
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )


def with_market_rate(df: DataFrame, condition: Column, row_id: str) -> DataFrame:
    """Add ``market_rate``, the exact hourly median of ``implied_rate`` over rows matching ``condition``."""
    hourly = materialize(df).withColumn(
        "hour", floor_timestamp_ntz(EVENT_TIME_COLUMN, HOUR)
    )
    eligible_rates = hourly.filter(condition & F.isnotnull("implied_rate"))
    rate_lookup = Lookup(
        medians(eligible_rates, ["hour"], "implied_rate", row_id, "market_rate"),
        ["hour"],
    )
    return rate_lookup.join_to(hourly, row_id, "left").drop("hour")


def find_rate_mismatches(
    ticks: DataFrame, feed: Feed = DEFAULT_FEED, tolerance: float = 0.01
) -> DataFrame:
    """Find messages whose implied exchange rate is not within a relative ``tolerance`` of the market rate."""
    base_tick = F.max(
        F.when(
            F.col("currency") == feed.base_currency,
            F.struct("asset", EVENT_TIME_COLUMN, "price"),
        )
    )
    counter_price = F.max(
        F.when(F.col("currency") == feed.counter_currency, F.col("price"))
    )
    rates = (
        ticks.groupBy("message_id")
        .agg(
            base_tick.alias("base"),
            (counter_price / base_tick["price"]).alias("implied_rate"),
        )
        .filter(F.isnotnull("implied_rate"))
        .select("message_id", "base.asset", f"base.{EVENT_TIME_COLUMN}", "implied_rate")
    )
    implied = F.col("implied_rate")
    market = F.col("market_rate")
    return with_market_rate(rates, F.lit(True), "message_id").filter(
        F.abs(implied - market) > tolerance * market
    )
