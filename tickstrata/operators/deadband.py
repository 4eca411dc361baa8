"""Deadband filtering: keep a row when its value falls outside a band around the last kept value.

The rule is sequential, but long series are filtered in parallel with exact results. Whatever a block's
initial reference value, the first row it keeps is a new running minimum or maximum of the block, which
leaves only a few *start candidates*. The first pass computes the block's final state for each candidate.
A sequential scan of these summaries gives each block its actual initial state, and the second pass filters
the blocks independently. Unsplit series need only the second pass.

Both passes are vectorised. The next kept row is found for all rows of a batch at once, and the resulting
chains are traversed by pointer doubling.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstrata.operators.blocks import (
    BLOCK_COLUMN,
    IS_SPLIT_COLUMN,
    Blocks,
    split_into_blocks,
)

Band = tuple[float, float]
Batches = Iterator[pa.RecordBatch]


def apply_deadband_filter(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    band: Band,
    number: str,
) -> DataFrame:
    """Keep each series' first row and every row whose ratio of ``value`` to the last kept value is outside ``band``.

    Values must be positive. The output column named by ``number`` numbers each series' kept rows from 1.
    """
    blocks = split_into_blocks(df, keys, order)
    with_state_df = blocks.rows.withColumns(
        {"_entry": F.lit(None).cast("double"), "_kept_before": F.lit(0)}
    )
    if blocks.any_cut:
        with_state_df = blocks.rows.join(
            _entries(blocks, value, band), blocks.block_keys, "left"
        )
    filter_fn = partial(
        _filter_blocks, columns=df.columns, value=value, band=band, number=number
    )
    sorted_df = _partition_and_sort_groups(
        with_state_df, blocks.block_keys, order
    ).drop(BLOCK_COLUMN, IS_SPLIT_COLUMN)
    return sorted_df.mapInArrow(filter_fn, _extend_schema(df, f"{number} bigint"))


def _entries(blocks: Blocks, value: str, band: Band) -> DataFrame:
    """Compute the initial state of each block of a split series: the last kept value and kept row count so far."""
    identity = blocks.block_keys
    split_df = blocks.rows.filter(F.col(IS_SPLIT_COLUMN)).select(
        *identity, *blocks.order, value
    )
    sorted_df = _partition_and_sort_groups(split_df, identity, blocks.order).drop(
        *blocks.order
    )
    summaries_df = sorted_df.mapInArrow(
        partial(_summarise_blocks, identity=identity, value=value, band=band),
        _extend_schema(
            split_df.select(*identity),
            "openings array<double>, exits array<double>, kept array<bigint>",
        ),
    )
    return _partition_and_sort_groups(
        summaries_df, blocks.keys, [BLOCK_COLUMN]
    ).mapInArrow(
        partial(_propagate_block_state, identity=identity, band=band),
        _extend_schema(
            split_df.select(*identity), "_entry double, _kept_before bigint"
        ),
    )


def _extend_schema(df: DataFrame, columns: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns)])


def _partition_and_sort_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Co-locate each group in one partition, sort its rows, and flag the first row."""
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return df.withColumn("_first", is_first).sortWithinPartitions(*keys, *order)


def _groups(batches: Batches) -> Iterator[Batches]:
    """Yield each group from :func:`_partition_and_sort_groups` as a lazy iterator of batch slices."""

    def iter_group_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch in batches:
            is_first = batch["_first"].to_numpy(zero_copy_only=False)
            for start, end in itertools.pairwise(
                sorted({0, *np.flatnonzero(is_first).tolist(), len(batch)})
            ):
                group_id += int(is_first[start])
                yield group_id, batch.slice(start, end - start)

    for _, slices in itertools.groupby(iter_group_slices(), key=lambda item: item[0]):
        yield (chunk for _, chunk in slices)


def _find_first_outside_band(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray | int,
    ref_values: np.ndarray,
    band: Band,
) -> np.ndarray:
    """Return the first index in each range whose value is outside the band around the range's reference value.

    Returns the range's end if there is no such index. Every value is outside the band of a NaN reference.
    The search uses a min/max sparse table to skip spans of decreasing power-of-two width that lie entirely
    inside the band.
    """
    low, high = band
    sparse_table = [(1, values, values)]
    while 2 * sparse_table[-1][0] <= np.max(ends - starts, initial=0):
        width, mins, maxs = sparse_table[-1]
        next_level = np.minimum(mins[:-width], mins[width:]), np.maximum(
            maxs[:-width], maxs[width:]
        )
        sparse_table.append((2 * width, *next_level))
    indices = starts.copy()
    for width, mins, maxs in reversed(sparse_table):
        min_ratio = mins.take(indices, mode="clip") / ref_values
        max_ratio = maxs.take(indices, mode="clip") / ref_values
        indices += width * (
            (min_ratio >= low) & (max_ratio <= high) & (indices + width <= ends)
        )
    return indices


def _find_next_kept_indices(
    values: np.ndarray, ends: np.ndarray | int, band: Band
) -> np.ndarray:
    """Return the index that would be kept after each row, or the row's own index if its range has none."""
    indices = np.arange(len(values))
    next_idx = _find_first_outside_band(values, indices + 1, ends, values, band)
    return np.where(next_idx < ends, next_idx, indices)


def _filter_blocks(
    batches: Batches, columns: list[str], value: str, band: Band, number: str
) -> Batches:
    last_value, kept_count = math.nan, 0
    for batch in batches:
        values = batch[value].to_numpy()
        is_first = batch["_first"].to_numpy(zero_copy_only=False)
        starts = np.union1d([0], np.flatnonzero(is_first))
        ends = np.append(starts[1:], len(values))
        initial_values = np.array(batch["_entry"].take(starts).fill_null(math.nan))
        initial_counts = np.array(
            batch["_kept_before"].take(starts).fill_null(0), np.int64
        )
        if not is_first[0]:
            initial_values[0], initial_counts[0] = last_value, kept_count
        first_kept_idx = _find_first_outside_band(
            values, starts, ends, initial_values, band
        )
        is_kept = np.zeros(len(values), bool)
        is_kept[first_kept_idx[first_kept_idx < ends]] = True
        jumps = _find_next_kept_indices(values, np.repeat(ends, ends - starts), band)
        while not is_kept[jumps[is_kept]].all():
            is_kept[jumps[is_kept]], jumps = True, jumps[jumps]
        running_count = is_kept.cumsum()
        row_numbers = running_count + np.repeat(
            initial_counts - running_count[starts] + is_kept[starts], ends - starts
        )
        kept_idx = np.flatnonzero(is_kept)
        last_value = (
            values[kept_idx[-1]]
            if row_numbers[-1] > initial_counts[-1]
            else initial_values[-1]
        )
        kept_count = row_numbers[-1]
        yield batch.select(columns).take(kept_idx).append_column(
            number, pa.array(row_numbers[kept_idx])
        )


def _summarise_blocks(
    batches: Batches, identity: list[str], value: str, band: Band
) -> Batches:
    for block in _groups(batches):
        first_chunk = next(block)
        value_chunks = (
            chunk[value].to_numpy() for chunk in itertools.chain([first_chunk], block)
        )
        summary = first_chunk.select(identity).slice(0, 1)
        for name, column in zip(
            ("openings", "exits", "kept"),
            _evaluate_start_candidates(value_chunks, band),
            strict=True,
        ):
            summary = summary.append_column(name, pa.array([column]))
        yield summary


def _evaluate_start_candidates(
    value_chunks: Iterable[np.ndarray], band: Band
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each start candidate's value, with the final kept value and kept row count if filtering starts there."""
    low, high = band
    candidates = np.empty(0)
    final_values = np.empty(0)
    kept_counts = np.empty(0, np.int64)
    running_min = np.array([math.inf])
    running_max = np.array([0.0])
    for values in value_chunks:
        final_idx = _find_next_kept_indices(values, len(values), band)
        hop_counts = (final_idx != np.arange(len(values))).astype(np.int64)
        while not np.array_equal(final_idx, final_idx[final_idx]):
            hop_counts = hop_counts + hop_counts[final_idx]
            final_idx = final_idx[final_idx]
        resume_idx = _find_first_outside_band(
            values,
            np.zeros(len(final_values), np.int64),
            len(values),
            final_values,
            band,
        )
        has_next = resume_idx < len(values)
        final_values[has_next] = values[final_idx[resume_idx[has_next]]]
        kept_counts[has_next] += hop_counts[resume_idx[has_next]] + 1

        running_min = np.minimum.accumulate(np.append(running_min[-1], values))
        running_max = np.maximum.accumulate(np.append(running_max[-1], values))
        # Once the running range exceeds the band width, every possible initial value has already kept a row.
        fits_in_band = running_max[:-1] / running_min[:-1] * low <= high * (1 + 1e-9)
        is_candidate = fits_in_band & (
            (values < running_min[:-1]) | (values > running_max[:-1])
        )
        candidates = np.append(candidates, values[is_candidate])
        final_values = np.append(final_values, values[final_idx[is_candidate]])
        kept_counts = np.append(kept_counts, hop_counts[is_candidate] + 1)
    return candidates, final_values, kept_counts


def _propagate_block_state(
    batches: Batches, identity: list[str], band: Band
) -> Batches:
    low, high = band
    for series in _groups(batches):
        last_value, total_kept = None, 0
        for chunk in series:
            initial_values, initial_counts = [], []
            for candidates, final_values, kept_counts in zip(
                chunk["openings"], chunk["exits"], chunk["kept"], strict=True
            ):
                initial_values.append(last_value)
                initial_counts.append(total_kept)
                ratios = (
                    np.array([math.inf])
                    if last_value is None
                    else candidates.values.to_numpy() / last_value
                )
                for idx in np.flatnonzero((ratios < low) | (ratios > high))[
                    :1
                ].tolist():
                    last_value = final_values[idx].as_py()
                    total_kept = total_kept + kept_counts[idx].as_py()
            state_batch = chunk.select(identity).append_column(
                "_entry", pa.array(initial_values, pa.float64())
            )
            yield state_batch.append_column(
                "_kept_before", pa.array(initial_counts, pa.int64())
            )
