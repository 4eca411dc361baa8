"""Run-length encoding of time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.operators.blocks import (
    BLOCK_COLUMN,
    IS_SPLIT_COLUMN,
    Blocks,
    split_into_blocks,
)
from tickstrata.sources.scratch import materialize


def equal_value_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Collapse consecutive rows with the same non-null ``value`` into runs. ``order_by[0]`` is the time column.

    Each run is one row with the keys, ``run_no`` (1-based), the value, ``valid_from`` and ``last_seen``
    (timestamps of its first and last row), ``valid_to`` (start of the next run) and ``length``.
    """
    return runs_in_blocks(
        split_into_blocks(df.select(*keys, *order_by, value), keys, order_by), value
    )


def runs_in_blocks(blocks: Blocks, value: str) -> DataFrame:
    """Compute :func:`equal_value_runs` for series that are already split into blocks."""
    keys, order_by = blocks.keys, blocks.order
    output_cols = [
        *keys,
        "run_no",
        value,
        "valid_from",
        "last_seen",
        "valid_to",
        "length",
    ]
    block_runs_df = _runs_within_blocks(blocks, order_by[0], value)
    if not blocks.any_cut:
        return block_runs_df.withColumnRenamed("_local_no", "run_no").select(
            *output_cols
        )

    # Only a block's first and last runs can cross a boundary, so two rows per block determine all run numbers.
    is_boundary_run = F.col(IS_SPLIT_COLUMN) & (
        (F.col("_local_no") == 1) | F.isnull("valid_to")
    )
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN, "_local_no")
    continues_run = F.lag(value).over(key_window).eqNullSafe(F.col(value))
    run_increment = (
        F.when(F.col("_local_no") > 1, F.col("_local_no") - 1)
        .when(continues_run, 0)
        .otherwise(1)
    )
    boundary_runs_df = materialize(
        _runs_within_blocks(
            replace(blocks, rows=blocks.rows.filter(F.col(IS_SPLIT_COLUMN))),
            order_by[0],
            value,
        )
        .filter(is_boundary_run)
        .withColumns(
            {
                "_advance": run_increment,
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(key_window)
                ),
            }
        )
        .withColumn("run_no", F.sum("_advance").over(key_window))
    )
    merged_runs_df = boundary_runs_df.groupBy(*keys, "run_no", value).agg(
        F.min("valid_from").alias("valid_from"),
        F.max("last_seen").alias("last_seen"),
        F.max_by("valid_to", BLOCK_COLUMN).alias("valid_to"),
        F.sum("length").alias("length"),
    )
    offsets_df = boundary_runs_df.filter(F.col("_local_no") == 1).select(
        *blocks.block_keys, (F.col("run_no") - 1).alias("_offset")
    )
    interior_runs_df = (
        block_runs_df.filter(~is_boundary_run)
        .join(offsets_df, blocks.block_keys, "left")
        .withColumn("run_no", F.col("_local_no") + F.coalesce("_offset", F.lit(0)))
    )
    return merged_runs_df.select(*output_cols).unionByName(
        interior_runs_df.select(*output_cols)
    )


def _runs_within_blocks(blocks: Blocks, time_col: str, value: str) -> DataFrame:
    """Derive each block's runs from their first rows, as each ends where the next starts. The windows share a sort."""
    window = blocks.within_block
    full_block_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "_starts": ~F.lag(value).over(window).eqNullSafe(F.col(value)),
        "_time_before": F.lag(time_col).over(window),
        "_row": F.row_number().over(window),
        "_block_end": F.max(time_col).over(full_block_window),
        "_block_rows": F.count("*").over(full_block_window),
    }
    return (
        blocks.rows.withColumns(window_cols)
        .filter(F.col("_starts"))
        .select(
            *blocks.block_keys,
            IS_SPLIT_COLUMN,
            F.row_number().over(window).cast("bigint").alias("_local_no"),
            value,
            F.col(time_col).alias("valid_from"),
            F.coalesce(F.lead("_time_before").over(window), "_block_end").alias(
                "last_seen"
            ),
            F.lead(time_col).over(window).alias("valid_to"),
            (
                F.coalesce(F.lead("_row").over(window), F.col("_block_rows") + 1)
                - F.col("_row")
            ).alias("length"),
        )
    )
