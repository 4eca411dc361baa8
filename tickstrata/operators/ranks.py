"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. This module uses block
row counts to locate the blocks that contain the target ranks, and sorts only those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.operators.blocks import Blocks, split_into_blocks
from tickstrata.operators.matching import Lookup

Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return a function that maps a group size to its nearest-rank position, ``ceil(size * percent / 100)``."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    row_id: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each key's values at the named ``positions``, which map group size to a 1-based ascending rank.

    ``row_id`` breaks ties so that equal values can be split across blocks. ``df`` is read
    several times; materialize it if it is expensive to compute.
    """
    blocks = split_into_blocks(df.select(*keys, value, row_id), keys, [value, row_id])
    target_ranks = {
        name: position(F.col("_group_size")) for name, position in positions.items()
    }
    rank_window = Window.partitionBy(*blocks.block_keys).orderBy(value)
    if blocks.any_cut:
        with_offsets_df = _find_blocks_with_positions(
            blocks, list(target_ranks.values())
        ).join_to(blocks.rows, row_id)
    else:
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        with_offsets_df = blocks.rows.withColumns(
            {"_before": F.lit(0), "_group_size": F.count("*").over(group_window)}
        )
    return (
        with_offsets_df.withColumn(
            "_position", F.col("_before") + F.row_number().over(rank_window)
        )
        .groupBy(*keys)
        .agg(
            *[
                F.max(F.when(F.col("_position") == rank, F.col(value))).alias(name)
                for name, rank in target_ranks.items()
            ]
        )
    )


def _find_blocks_with_positions(blocks: Blocks, positions: Sequence[Column]) -> Lookup:
    """Return a lookup of the blocks that contain a target position, with each block's row offset and group size."""
    target_blocks_df = (
        blocks.rows.groupBy(*blocks.block_keys)
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before", F.coalesce(F.sum("_size").over(blocks.earlier_blocks), F.lit(0))
        )
        .withColumn(
            "_group_size", F.sum("_size").over(Window.partitionBy(*blocks.keys))
        )
        .filter(
            F.exists(
                F.array(*positions),
                lambda rank: (rank - F.col("_before")).between(1, F.col("_size")),
            )
        )
    )
    return Lookup(target_blocks_df, blocks.block_keys)


def medians(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key, averaging the two middle values when the count is even."""
    middle_positions = {
        "_lower": lambda size: F.shiftright(size + 1, 1),
        "_upper": lambda size: F.shiftright(size, 1) + 1,
    }
    middle_values_df = values_at_ranks(df, keys, value, row_id, middle_positions)
    return middle_values_df.select(
        *keys, ((F.col("_lower") + F.col("_upper")) / 2).alias(output_col)
    )
