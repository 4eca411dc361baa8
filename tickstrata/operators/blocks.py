"""Skew-resistant window operations on ordered series of any length.

``Window.partitionBy(series)`` processes a whole series in one task. This module range-partitions long
series into consecutive *blocks* of roughly equal size, using boundaries sampled from the data, so neither
a hot series nor a hot timestamp within it produces an oversized task. Operators process each block
separately, and either overlap adjacent blocks or carry an aggregate from one block to the next. Short
series are not split, and if no series is split, the query plan is that of a plain window.

``keys`` must be non-null, and ``order`` must be unique within a series. The block ID is a pure function of
the row, so a retried task assigns the same blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickstrata.functions.binding import prevent_pushdown
from tickstrata.operators.skew import GroupStats

BLOCK_COLUMN = "_block"
IS_SPLIT_COLUMN = "_is_cut"

SAMPLES_PER_BLOCK = 16
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of series partitioned into ordered blocks.

    ``rows`` includes a block ID that increases along each series and a flag marking split series.
    The largest blocks have about ``size`` rows.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    size: int
    any_cut: bool

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify one block of one series."""
        return [*self.keys, BLOCK_COLUMN]

    @property
    def within_block(self) -> WindowSpec:
        """A window partitioned by block and sorted by ``order``."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def earlier_blocks(self) -> WindowSpec:
        """A window over the preceding blocks of a series, for a DataFrame with one row per block."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_least_before(self, output_col: str, value: Column) -> DataFrame:
        """Add the minimum ``value`` over all preceding rows of the series, or null if there is none."""
        return self._with_extreme_before(output_col, value, F.min, F.least)

    def with_greatest_before(self, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over all preceding rows of the series, or null if there is none."""
        return self._with_extreme_before(output_col, value, F.max, F.greatest)

    def _with_extreme_before(
        self, output_col: str, value: Column, agg_fn: Callable, combine_fn: Callable
    ) -> DataFrame:
        carryover_df = (
            self.rows.filter(F.col(IS_SPLIT_COLUMN))
            .groupBy(*self.block_keys)
            .agg(agg_fn(value).alias("_extreme"))
            .select(
                *self.block_keys,
                agg_fn("_extreme").over(self.earlier_blocks).alias("_carried"),
            )
        )
        running_agg = agg_fn(value).over(
            self.within_block.rowsBetween(Window.unboundedPreceding, -1)
        )
        joined_df = self.rows.withColumn(output_col, running_agg).join(
            carryover_df, self.block_keys, "left"
        )
        return joined_df.withColumn(
            output_col, combine_fn(output_col, "_carried")
        ).drop("_carried")


def as_single_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block_size: int
) -> Blocks:
    """Assign each series to a single block. Each must be known to have at most ``block_size`` rows."""
    return Blocks(
        rows.withColumns({IS_SPLIT_COLUMN: F.lit(False), BLOCK_COLUMN: F.lit(0)}),
        keys,
        order,
        block_size,
        any_cut=False,
    )


def split_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Blocks:
    """Split long series into blocks. Finding the boundaries scans ``keys`` and ``order`` up to twice."""
    return _BlockBoundaries(rows, keys, order, reach=1).blocks()


def blocks_with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: WindowColumns,
) -> Blocks:
    """Split long series and add window ``columns`` that read at most ``reach`` preceding and following rows.

    Rows near a boundary are replicated to the adjacent block as window context. The copies are then dropped.
    """
    boundaries = _BlockBoundaries(rows, keys, order, reach)
    blocks = boundaries.blocks()
    assigned_df = blocks.rows.withColumn("_home", F.col(BLOCK_COLUMN))
    if blocks.any_cut:
        assigned_df = assigned_df.withColumn(
            BLOCK_COLUMN, F.explode(boundaries.blocks_in_reach(F.col("_home")))
        )
    windowed_df = assigned_df.withColumns(dict(columns(blocks.within_block)))
    return replace(
        blocks,
        rows=windowed_df.filter(F.col(BLOCK_COLUMN) == F.col("_home")).drop("_home"),
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: WindowColumns,
) -> DataFrame:
    """Return the rows of :func:`blocks_with_neighbours` without the block metadata columns."""
    return blocks_with_neighbours(rows, keys, order, reach, columns).rows.drop(
        BLOCK_COLUMN, IS_SPLIT_COLUMN
    )


class _BlockBoundaries:
    """Block start positions, each with overlap bounds covering at least ``reach`` rows on either side."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._order = order
        self._position = F.struct(
            *[F.col(name).alias(f"_{i}") for i, name in enumerate([*keys, *order])]
        )
        stats = GroupStats(rows, keys)
        self._size = min(stats.largest, stats.piece_size)
        self._seams = self._draw(max(self._size, reach), reach) if stats.any_hot else []

    def _draw(self, block_size: int, reach: int) -> list[Row]:
        """Collect sorted boundaries about ``block_size`` rows apart in each series, using a hash sample.

        ``block_size`` bounds both the boundary spacing and the number of samples per block.
        """
        samples_per_block = min(SAMPLES_PER_BLOCK * reach, block_size)
        series_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        position_json = F.to_json(self._position, _TIMESTAMP_FORMAT_OPTIONS)
        return (
            self._rows.filter(
                F.pmod(
                    F.xxhash64(*self._keys, *self._order),
                    F.lit(block_size // samples_per_block),
                )
                == 0
            )
            .select(
                self._position.alias("position"),
                F.xxhash64(*self._keys).alias("series"),
                F.row_number().over(series_window).alias("number"),
                F.lag(position_json, reach).over(series_window).alias("before"),
                position_json.alias("at"),
                F.lead(position_json, reach - 1).over(series_window).alias("after"),
            )
            .filter(
                (F.col("number") % samples_per_block == 0)
                & F.isnotnull("before")
                & F.isnotnull("after")
            )
            .orderBy("position")
            .drop("position", "number")
            .collect()
        )

    def _positions(self, field_name: str, start: int = 0, step: int = 1) -> Column:
        """Return the ``field_name`` position of every ``step``-th boundary as a constant array."""
        positions_json = (
            "["
            + ",".join(boundary[field_name] for boundary in self._seams[start::step])
            + "]"
        )
        position_type = self._rows.select(self._position).schema[0].dataType
        return F.from_json(
            F.lit(positions_json), ArrayType(position_type), _TIMESTAMP_FORMAT_OPTIONS
        )

    def blocks(self) -> Blocks:
        """Assign block IDs. In a split series, the ID is the number of boundaries at or before the row."""
        unsplit_blocks = as_single_blocks(
            self._rows, self._keys, self._order, self._size
        )
        if not self._seams:
            return unsplit_blocks

        keys_sql = ", ".join(f"`{name}`" for name in self._keys)
        split_hashes_sql = ", ".join(
            sorted({f"{boundary.series}L" for boundary in self._seams})
        )
        df = unsplit_blocks.rows.withColumn(
            IS_SPLIT_COLUMN, F.expr(f"xxhash64({keys_sql}) IN ({split_hashes_sql})")
        )
        # Binary search, resolving one bit of the block ID per step. Optimizer barriers at both ends stop Spark
        # from evaluating it before the boundaries are constant-folded or inlining it into filters.
        df = df.withColumn("_position", prevent_pushdown(self._position))
        for bit in reversed(range(len(self._seams).bit_length())):
            pivot = F.get(
                self._positions("at", (1 << bit) - 1, 2 << bit), F.col(BLOCK_COLUMN)
            )
            bit_value = F.when(
                F.col(IS_SPLIT_COLUMN) & (pivot <= F.col("_position")), 1
            ).otherwise(0)
            df = df.withColumn(BLOCK_COLUMN, 2 * F.col(BLOCK_COLUMN) + bit_value)
        df = df.withColumn(BLOCK_COLUMN, prevent_pushdown(F.col(BLOCK_COLUMN))).drop(
            "_position"
        )
        return replace(unsplit_blocks, rows=df, any_cut=True)

    def blocks_in_reach(self, block_id: Column) -> Column:
        """Return a row's own ``block_id`` and the IDs of adjacent blocks that may need it as window context."""
        overlaps_prev = F.col(IS_SPLIT_COLUMN) & (
            self._position <= F.get(self._positions("after"), block_id - 1)
        )
        overlaps_next = F.col(IS_SPLIT_COLUMN) & (
            self._position >= F.get(self._positions("before"), block_id)
        )
        first = F.when(overlaps_prev, block_id - 1).otherwise(block_id)
        last = F.when(overlaps_next, block_id + 1).otherwise(block_id)
        return F.sequence(first, last)
