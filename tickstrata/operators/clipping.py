"""Sigma clipping: outliers are removed again and again until none is left.

What a group keeps is always an interval of values, from a ``floor`` to a ``ceiling``. A small group is one
array, on which a task repeats the removal. A large group is cut into blocks by value. The task then gets
only the blocks at the two ends of the interval as arrays, and the closed blocks between them as their
moments. It goes on until a bound moves into a closed block; only that costs another pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstrata import tuning
from tickstrata.operators.bars import sort_aggregate
from tickstrata.operators.blocks import (
    BLOCK_COLUMN,
    IS_SPLIT_COLUMN,
    Blocks,
    split_into_blocks,
)
from tickstrata.operators.matching import Lookup
from tickstrata.sources.scratch import materialize

# Share of the mean added to the allowed distance, so that floating-point error never splits equal values.
ROUNDING_MARGIN = 1e-9
_PARTS_PER_BLOCK = 32
_MOMENTS = ("size", "mean", "variance", "low", "high")
_RESULT_SCHEMA = "rounds int, floor double, ceiling double, settled boolean, kept long, high double, low double, mean double"


def sigma_clip(
    rows: DataFrame, keys: Sequence[str], value: str, row_id: str, sigmas: float
) -> DataFrame:
    """Per key, drop all positive values further than ``sigmas`` deviations from the mean, until none is.

    Returns the keys, the ``rounds`` that removed something, the counts ``kept`` and ``removed``, and
    ``high``, ``low`` and ``mean`` of the rest.
    """
    if sigmas < 1:
        raise ValueError("less than one deviation could remove every value")
    blocks = split_into_blocks(rows.select(*keys, value, row_id), keys, [value, row_id])
    if blocks.size > tuning.block_rows(rows.sparkSession):
        blocks = _subdivide_blocks(blocks)
    moments = [F.count("*"), F.avg(value), F.var_pop(value), F.min(value), F.max(value)]
    named = [moment.alias(name) for name, moment in zip(_MOMENTS, moments, strict=True)]
    packed = sort_aggregate(
        blocks.rows,
        [*blocks.block_keys, IS_SPLIT_COLUMN],
        F.collect_list(value).alias("values"),
        *named,
    )
    if blocks.any_cut:
        packed = materialize(packed)

    start = {"rounds": F.lit(0), "floor": F.lit(-math.inf), "ceiling": F.lit(math.inf)}
    none_closed = F.slice(F.array(F.struct(*_MOMENTS)), 1, 0).alias("closed")
    whole = packed.filter(~F.col(IS_SPLIT_COLUMN)).select(
        *keys, F.col("size").alias("total"), "values", none_closed
    )
    outcomes = _clip_groups(whole.withColumns(start), keys, sigmas)
    if blocks.any_cut:
        for settled in _clip_in_passes(
            packed.filter(F.col(IS_SPLIT_COLUMN)), keys, sigmas
        ):
            outcomes = outcomes.unionByName(settled)
    removed = (F.col("total") - F.col("kept")).alias("removed")
    return outcomes.select(*keys, "rounds", "kept", removed, "high", "low", "mean")


def _subdivide_blocks(blocks: Blocks) -> Blocks:
    """The blocks of a huge table can be sorted, but are too long for arrays; cut each again by position."""
    size = max(
        tuning.block_rows(blocks.rows.sparkSession), blocks.size // _PARTS_PER_BLOCK
    )
    whole_block = blocks.within_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part = F.ceil(F.row_number().over(blocks.within_block) / size)
    is_cut = F.col(IS_SPLIT_COLUMN) | (F.count("*").over(whole_block) > size)
    parts = blocks.rows.withColumns(
        {
            BLOCK_COLUMN: F.struct(BLOCK_COLUMN, part.alias("part")),
            IS_SPLIT_COLUMN: is_cut,
        }
    )
    return replace(blocks, rows=parts, size=size, any_cut=True)


def _clip_in_passes(
    packed: DataFrame, keys: Sequence[str], sigmas: float
) -> Iterator[DataFrame]:
    """The outcomes of the groups that settle in each pass. A block of equal values never needs opening."""
    low, high, floor, ceiling = map(F.col, ("low", "high", "floor", "ceiling"))
    is_open = ((low <= floor) | (high >= ceiling)) & (low < high)
    states = packed.groupBy(*keys).agg(
        F.sum("size").alias("total"),
        F.lit(0).alias("rounds"),
        F.min(low).alias("floor"),
        F.max(high).alias("ceiling"),
    )
    while (pending := Lookup(states, keys)).bytes:
        gathered = (
            pending.join_to(packed, BLOCK_COLUMN)
            .filter((high >= floor) & (low <= ceiling))
            .groupBy(*states.columns)
            .agg(
                F.flatten(F.collect_list(F.when(is_open, F.col("values")))).alias(
                    "values"
                ),
                F.collect_list(F.when(~is_open, F.struct(*_MOMENTS))).alias("closed"),
            )
        )
        outcomes = materialize(_clip_groups(gathered, keys, sigmas))
        yield outcomes.filter(F.col("settled"))
        states = outcomes.filter(~F.col("settled")).select(*states.columns)


def _clip_groups(groups: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    carried = [*keys, "total"]
    schema = StructType(
        [
            *groups.select(*carried).schema.toNullable(),
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.select(carried).columns, *_compute_clip_results(batch, sigmas)],
                names=schema.names,
            )

    return groups.mapInArrow(clip_batches, schema)


def _unpack_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Single values and closed blocks alike as columns of moments, sorted by the batch row that owns them."""
    values = batch["values"].flatten().to_numpy()
    closed = batch["closed"].flatten()
    singles = [np.ones_like(values), values, np.zeros_like(values), values, values]
    cells = np.hstack([singles, [closed.field(name).to_numpy() for name in _MOMENTS]])
    owner = np.concatenate(
        [
            pc.list_parent_indices(batch[name]).to_numpy()
            for name in ("values", "closed")
        ]
    )
    in_order = np.argsort(owner, kind="stable")
    return owner[in_order], cells[:, in_order]


def _compute_clip_results(batch: pa.RecordBatch, sigmas: float) -> list[np.ndarray]:
    """Clip all groups of a batch at once; each drops out when it has settled or needs a closed block."""
    rounds, floor, ceiling = (
        np.array(batch[name]) for name in ("rounds", "floor", "ceiling")
    )
    kept, greatest, least, centre, allowed = np.zeros((5, len(batch)))
    owner, cells = _unpack_moments(batch)
    going = np.ones(len(batch), dtype=bool)
    while going.any():
        *_, low, high = cells
        remaining = going[owner] & (high >= floor[owner]) & (low <= ceiling[owner])
        owner = owner[remaining]
        cells = cells[:, remaining]
        size, mean, variance, low, high = cells
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        kept[going] = np.add.reduceat(size, starts)
        least[going], greatest[going] = np.minimum.reduceat(
            low, starts
        ), np.maximum.reduceat(high, starts)
        centre[going] = np.add.reduceat(size * mean, starts) / kept[going]
        squares = np.add.reduceat(
            size * (variance + (mean - centre[owner]) ** 2), starts
        )
        allowed[going] = (
            sigmas * np.sqrt(squares / kept[going]) + ROUNDING_MARGIN * centre[going]
        )

        going &= (
            (least >= floor)
            & (greatest <= ceiling)
            & ((least < centre - allowed) | (greatest > centre + allowed))
        )
        floor[going] = np.maximum(floor, centre - allowed)[going]
        ceiling[going] = np.minimum(ceiling, centre + allowed)[going]
        rounds += going

    settled = (least >= floor) & (greatest <= ceiling)
    return [
        rounds,
        floor,
        ceiling,
        settled,
        kept.astype(np.int64),
        greatest,
        least,
        centre,
    ]
