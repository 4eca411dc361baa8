"""Exponential moving averages (EMAs) over irregularly spaced time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.functions.clock import DAY, floor_to, micros_to_ntz, ntz_to_micros
from tickstrata.operators.blocks import BLOCK_COLUMN, blocks_with_neighbours

# Weights within a bucket are bounded by 2 to this power, which keeps them well clear of overflow.
MAX_HALF_LIVES_PER_BUCKET = 256


def exponential_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    half_lives: Mapping[str, int],
) -> DataFrame:
    """Return the last ``value`` by ``order_by`` for each key and timestamp, with one EMA per named half-life.

    ``order_by[0]`` is a wall-clock timestamp, and half-lives are in microseconds. An EMA starts at the first
    value and then follows ``w * previous + (1 - w) * value`` with ``w = 0.5 ** (elapsed / half-life)``.
    Unrolled, this is the current value minus the decayed sum of all changes so far. Within a block of at most
    one day it is therefore a running sum, and each block needs only one carry-over value from its history.
    That value is computed by a prefix scan over one row per block, in a logarithmic number of steps.
    """
    time_col, *tie_breakers = order_by
    time_micros = F.col("_at")
    # Filter nulls up front so the join infers no filter, and both uses of ``block_ema_df`` share a scan and shuffle.
    bucketed_df = (
        df.select(*keys, ntz_to_micros(time_col).alias("_at"), *tie_breakers, value)
        .withColumn(
            "_bucket",
            floor_to(
                time_micros,
                min(DAY, MAX_HALF_LIVES_PER_BUCKET * min(half_lives.values())),
            ),
        )
        .filter(reduce(and_, map(F.isnotnull, [*keys, "_bucket"])))
    )
    blocks = blocks_with_neighbours(
        bucketed_df,
        [*keys, "_bucket"],
        ["_at", *tie_breakers],
        1,
        lambda window: {"_next_at": F.lead(time_micros).over(window)},
    )
    preceding_window = blocks.within_block.rowsBetween(Window.unboundedPreceding, -1)

    def compute_block_ema(half_life: int) -> Column:
        weight = F.pow(2.0, (time_micros - F.col("_bucket")) / half_life)
        return (
            F.col(value)
            + F.coalesce(
                F.sum(F.col("_drop") * weight).over(preceding_window), F.lit(0.0)
            )
            / weight
        )

    block_ema_df = (
        blocks.rows.filter(~time_micros.eqNullSafe(F.col("_next_at")))
        .withColumn("_drop", F.col(value) - F.lead(value).over(blocks.within_block))
        .withColumns(
            {
                name: compute_block_ema(half_life)
                for name, half_life in half_lives.items()
            }
        )
    )
    ema_cols = [
        (
            F.col(name) + _decayed_offset(F.col("_past"), name, half_life, time_micros)
        ).alias(name)
        for name, half_life in half_lives.items()
    ]
    joined_df = block_ema_df.join(
        _compute_carry_over_state(block_ema_df, keys, value, half_lives),
        blocks.block_keys,
    )
    return joined_df.select(
        *keys, micros_to_ntz(time_micros).alias(time_col), value, *ema_cols
    )


def _decayed_offset(
    state: Column, name: str, half_life: int, time_micros: Column
) -> Column:
    """Return the offset between the carried-over EMA and the block's first value, decayed to ``time_micros``."""
    return state[name] * F.pow(0.5, (time_micros - state["since"]) / half_life)


def _compute_carry_over_state(
    block_ema_df: DataFrame,
    keys: Sequence[str],
    value: str,
    half_lives: Mapping[str, int],
) -> DataFrame:
    """Compute ``_past`` per block: the preceding row's timestamp, and its EMAs minus the block's first value."""
    block_summaries_df = block_ema_df.groupBy(*keys, "_bucket", BLOCK_COLUMN).agg(
        F.min_by(value, "_at").alias("_opening"),
        F.max("_at").alias("_end"),
        *[F.max_by(name, "_at").alias(name) for name in half_lives],
    )
    summary = F.struct("_bucket", BLOCK_COLUMN, "_opening", "_end", *half_lives)
    summaries = F.col("_chain")

    def build_state(since: Column, offsets: Sequence[Column]) -> Column:
        offset_fields = [
            offset.alias(name) for name, offset in zip(half_lives, offsets, strict=True)
        ]
        return F.struct(since.alias("since"), *offset_fields)

    def init_state(block: Column, index: Column) -> Column:
        previous_block = F.get(summaries, index - 1)
        offsets = [
            F.coalesce(previous_block[name] - block["_opening"], F.lit(0.0))
            for name in half_lives
        ]
        return build_state(
            F.coalesce(previous_block["_end"], block["_bucket"]), offsets
        )

    def apply_scan_step(states: Column, step: Column) -> Column:
        def merge_earlier_state(state: Column, index: Column) -> Column:
            earlier_state = F.get(
                states, index - F.call_function("shiftleft", F.lit(1), step)
            )
            offsets = [
                state[name]
                + F.coalesce(
                    _decayed_offset(earlier_state, name, half_life, state["since"]),
                    F.lit(0.0),
                )
                for name, half_life in half_lives.items()
            ]
            return build_state(state["since"], offsets)

        return F.transform(states, merge_earlier_state)

    steps = F.sequence(F.lit(0), F.log2(F.size(summaries)).cast("int"))
    final_states = F.aggregate(
        steps, F.transform(summaries, init_state), apply_scan_step
    )
    return (
        block_summaries_df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(summary)).alias("_chain"))
        .select(
            *keys,
            F.inline(
                F.arrays_zip(
                    summaries["_bucket"], summaries[BLOCK_COLUMN], final_states
                )
            ).alias("_bucket", BLOCK_COLUMN, "_past"),
        )
    )
