"""Deduplicated, compressed and resampled views of the price history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    EVENT_TIME_COLUMN,
)
from tickstrata.functions.clock import DAY, HOUR, ceil_to, micros_to_ntz, ntz_to_micros
from tickstrata.operators.bars import get_last_per_key
from tickstrata.operators.blocks import split_into_blocks
from tickstrata.operators.deadband import apply_deadband_filter
from tickstrata.operators.runs import equal_value_runs, runs_in_blocks
from tickstrata.plans.gold import with_trade_date
from tickstrata.sources.scratch import materialize


def deduplicate_quotes(silver_df: DataFrame) -> DataFrame:
    """Return the most recently ingested row per quote, with its counts of ``copies`` and distinct prices.

    A republished quote gets a new message ID, so deduplicating by ID does not remove it.
    """
    quote_keys = [*SERIES_KEYS, EVENT_TIME_COLUMN]
    latest = F.max(F.struct("_ingested_at_utc", "message_id", "price", "volume")).alias(
        "latest"
    )
    counts = [
        F.count("*").alias("copies"),
        F.count_distinct("price").alias("price_versions"),
    ]
    quotes_df = (
        silver_df.filter(F.isnotnull("asset") & F.isnotnull(EVENT_TIME_COLUMN))
        .groupBy(EVENT_TIME_COLUMN, *SERIES_KEYS)
        .agg(latest, *counts)
    )
    return quotes_df.select(
        *quote_keys,
        "latest.message_id",
        "latest.price",
        "latest.volume",
        "copies",
        "price_versions",
    )


def find_unchanged_price_runs(ticks_df: DataFrame) -> DataFrame:
    """Find runs of consecutive ticks with the same price. Long runs indicate a stale feed."""
    return equal_value_runs(ticks_df, SERIES_KEYS, ORDER, "price").withColumnRenamed(
        "length", "ticks"
    )


def find_significant_moves(
    ticks_df: DataFrame, band: tuple[float, float] = (0.99, 1.01)
) -> DataFrame:
    """Return the ticks whose price falls outside ``band`` relative to the last retained tick."""
    moves_df = apply_deadband_filter(
        ticks_df.select("primary_key", *SERIES_KEYS, *ORDER, "price"),
        SERIES_KEYS,
        ORDER,
        "price",
        band,
        "move_no",
    )
    return moves_df.select(
        "primary_key", *SERIES_KEYS, "move_no", EVENT_TIME_COLUMN, "price"
    )


def build_close_revision_history(ticks_df: DataFrame) -> DataFrame:
    """Return every version of each daily close, with the ingestion-time interval in which it was current.

    Ticks are first reduced to one per ingestion time. Days that are still too large are split into blocks.
    """
    ingested_df = with_trade_date(ticks_df).withColumnRenamed(
        "_ingested_at_utc", "known_from"
    )
    batch_closes_df = materialize(
        get_last_per_key(
            ingested_df, [*SERIES_DAY_KEYS, "known_from"], ORDER, ["price"]
        )
    )
    blocks = split_into_blocks(batch_closes_df, SERIES_DAY_KEYS, ["known_from"])
    tick = F.struct(*ORDER, "price")
    running_close_df = blocks.with_greatest_before("earlier", tick).withColumn(
        "daily_close", F.greatest(tick, "earlier")["price"]
    )
    return runs_in_blocks(replace(blocks, rows=running_close_df), "daily_close").select(
        *SERIES_DAY_KEYS,
        F.col("run_no").cast("int").alias("version"),
        "daily_close",
        F.col("valid_from").alias("known_from"),
        F.col("valid_to").alias("known_to"),
    )


def forward_fill_prices(
    ticks_df: DataFrame, step: int = HOUR, max_age: int = DAY
) -> DataFrame:
    """Forward-fill the last price to every multiple of ``step`` while its age is below ``max_age`` (both in microseconds)."""
    last_ticks_df = get_last_per_key(
        ticks_df.withColumn("from", ceil_to(ntz_to_micros(EVENT_TIME_COLUMN), step)),
        [*SERIES_KEYS, "from"],
        ORDER,
        ["price"],
    )
    superseded_at = F.lead("from").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("from")
    )
    return (
        last_ticks_df.withColumn(
            "until", F.least(superseded_at, ntz_to_micros(EVENT_TIME_COLUMN) + max_age)
        )
        .filter(F.col("from") < F.col("until"))
        .withColumn(
            "at",
            F.explode(F.sequence("from", F.col("until") - 1, F.lit(step).cast("long"))),
        )
        .select(
            *SERIES_KEYS,
            micros_to_ntz(F.col("at")).alias("grid_time"),
            "price",
            F.col(EVENT_TIME_COLUMN).alias("quote_time"),
        )
    )
