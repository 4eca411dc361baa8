"""Min, max and count over a trailing time window.

A range frame would rescan the whole window for every row and process each key in a single task. With time
buckets as wide as the window, every window is a suffix of one bucket plus a prefix of the next. Both are
running aggregates, so the work is linear and buckets can be processed independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickstrata import tuning
from tickstrata.functions.clock import floor_to, ntz_to_micros
from tickstrata.operators.blocks import (
    BLOCK_COLUMN,
    IS_SPLIT_COLUMN,
    Blocks,
    split_into_blocks,
    as_single_blocks,
)
from tickstrata.operators.skew import SALT, GroupStats
from tickstrata.sources.scratch import materialize

_AGGREGATES = {"high": F.max, "low": F.min, "rows": F.sum}
# Exit events sort before entry events at the same timestamp, because the window start is exclusive.
_ORDER = ["_at", "_enters"]


def with_trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    *,
    width: int,
    row_id: str,
) -> DataFrame:
    """Add ``high``, ``low`` and ``rows`` per key over (t - width, t], where t is the wall-clock ``time_col``.

    ``width`` is in microseconds. If any bucket exceeds the block size, rows are pre-aggregated per key and
    timestamp, and the results are joined back with a salted join.
    """
    bucket_keys = [*keys, "_bucket"]
    bucket_stats = GroupStats(
        df.withColumn("_bucket", floor_to(ntz_to_micros(time_col), width)), bucket_keys
    )
    if bucket_stats.largest <= tuning.block_rows(df.sparkSession):
        per_row_df = df.withColumns(
            {"high": F.col(value), "low": F.col(value), "rows": F.lit(1)}
        )
        unsplit_blocks = as_single_blocks(
            _to_window_events(per_row_df, time_col, width),
            bucket_keys,
            _ORDER,
            2 * bucket_stats.largest,
        )
        return _aggregate_sliding_window(unsplit_blocks).select(*per_row_df.columns)

    agg_exprs = [
        F.max(value).alias("high"),
        F.min(value).alias("low"),
        F.count("*").alias("rows"),
    ]
    per_timestamp_df = materialize(df.groupBy(*keys, time_col).agg(*agg_exprs))
    ranges_df = _aggregate_sliding_window(
        split_into_blocks(
            _to_window_events(per_timestamp_df, time_col, width), bucket_keys, _ORDER
        )
    )
    salted_df, replicated_df = bucket_stats.salted(
        ranges_df.select(*per_timestamp_df.columns, "_bucket"), row_id
    )
    return salted_df.join(
        replicated_df.drop("_bucket"), [time_col, *keys, SALT]
    ).select(*df.columns, *_AGGREGATES)


def _to_window_events(df: DataFrame, time_col: str, width: int) -> DataFrame:
    """Explode each row into a window entry event and an exit event ``width`` microseconds later."""
    return (
        df.withColumn("_enters", F.explode(F.lit([True, False])))
        .withColumn(
            "_at",
            ntz_to_micros(time_col) + F.when(F.col("_enters"), 0).otherwise(width),
        )
        .withColumn("_bucket", floor_to(F.col("_at"), width))
    )


def _aggregate_sliding_window(blocks: Blocks) -> DataFrame:
    """Return the entry events, replacing each one's measures with the aggregates over its trailing window."""
    bucket_window = Window.partitionBy(*blocks.keys)
    block_window = Window.partitionBy(*blocks.block_keys)
    preceding_window = bucket_window.orderBy(BLOCK_COLUMN).rangeBetween(
        Window.unboundedPreceding, -1
    )
    following_window = bucket_window.orderBy(F.desc(BLOCK_COLUMN)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    carry_over_df = (
        blocks.rows.filter(F.col(IS_SPLIT_COLUMN))
        .groupBy(*blocks.block_keys, "_enters")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in _AGGREGATES.items()])
        .withColumns(_stretch(preceding_window, following_window))
        .select(*blocks.block_keys, F.struct(*_AGGREGATES).alias("_carried"))
        .distinct()
    )
    suffix_window = block_window.orderBy(*map(F.desc, _ORDER)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        blocks.rows.withColumns(_stretch(blocks.within_block, suffix_window))
        .filter(F.col("_enters"))
        .join(carry_over_df, blocks.block_keys, "left")
        .withColumns(
            _merge_aggregates(
                {name: (F.col(name), F.col("_carried")[name]) for name in _AGGREGATES}
            )
        )
    )


def _stretch(entry_window: WindowSpec, exit_window: WindowSpec) -> dict[str, Column]:
    """Aggregate entry events over ``entry_window`` and exit events over ``exit_window``, and merge the results."""
    frames = [(F.col("_enters"), entry_window), (~F.col("_enters"), exit_window)]
    partial_aggs = {
        name: [
            agg_fn(F.when(condition, F.col(name))).over(frame)
            for condition, frame in frames
        ]
        for name, agg_fn in _AGGREGATES.items()
    }
    return _merge_aggregates(partial_aggs)


def _merge_aggregates(
    partial_aggs: Mapping[str, Sequence[Column]],
) -> dict[str, Column]:
    return {
        "high": F.greatest(*partial_aggs["high"]),
        "low": F.least(*partial_aggs["low"]),
        "rows": sum(F.coalesce(count, F.lit(0)) for count in partial_aggs["rows"]),
    }
