"""Correlation matrix of many daily series with missing days, computed by tiled matrix multiplication.

A self-join on the date would shuffle one row per pair per day. Instead, each series is collected into one
row (its length is bounded by the date range), series are hashed into buckets, and each tile multiplies two
buckets. Pairs are filtered within the tile, so only the requested ones are materialized as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata import tuning
from tickstrata.sources.scratch import materialize

# Correlation is undefined if either series' standard deviation over the common days is below this value.
MIN_DEVIATION = 1e-9
# If the variance is below this fraction of the mean square, the sum-of-squares formula loses too much precision.
_ILL_CONDITIONED_THRESHOLD = 1e-4
_PAIRS_PER_EXACT_PASS = 4096


def compute_pairwise_correlations(
    df: DataFrame,
    series_col: str,
    date_col: str,
    value: str,
    min_common_days: int,
    threshold: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their common days.

    The input must have one row per series and day. Returns ``first`` and ``second`` (the series names, in
    lexicographic order), ``common_days`` and ``correlation`` for pairs with at least ``min_common_days``
    and, if ``threshold`` is given, a correlation strictly above it.
    """
    points = F.sort_array(
        F.collect_list(
            F.struct(F.unix_date(date_col).alias("day"), F.col(value).alias("value"))
        )
    )
    series_df = materialize(
        df.groupBy(F.col(series_col).alias("name"))
        .agg(points.alias("points"))
        .where(F.size("points") >= min_common_days)
        .select(
            "name",
            F.col("points.day").alias("days"),
            F.col("points.value").alias("values"),
        )
    )
    num_buckets = max(
        1, math.ceil(series_df.count() / tuning.tile_series(df.sparkSession))
    )
    bucket = F.col("band")
    other_bucket = F.col("partner")
    tiles_df = (
        series_df.withColumn("band", F.pmod(F.hash("name"), F.lit(num_buckets)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .withColumns(
            {
                "tile_row": F.least(bucket, other_bucket),
                "tile_column": F.greatest(bucket, other_bucket),
            }
        )
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    num_partitions = min(
        num_buckets * (num_buckets + 1) // 2,
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    pairs_df = (
        tiles_df.repartition(num_partitions, "tile_row", "tile_column")
        .groupBy("tile_row", "tile_column")
        .applyInArrow(
            lambda tile: _correlate_tile(tile, min_common_days, threshold),
            "one string, other string, common_days bigint, correlation double",
        )
    )
    name_cols = [
        F.least("one", "other").alias("first"),
        F.greatest("one", "other").alias("second"),
    ]
    return pairs_df.select(*name_cols, "common_days", "correlation")


def _correlate_tile(
    tile: pa.Table, min_common_days: int, threshold: float | None
) -> pa.Table:
    unique_days, day_idx = np.unique(
        pc.list_flatten(tile["days"]).to_numpy(), return_inverse=True
    )
    series_idx = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["days"]).to_numpy()
    )
    matrix = np.full((len(tile), len(unique_days)), np.nan)
    matrix[series_idx, day_idx] = pc.list_flatten(tile["values"]).to_numpy()

    bucket = tile["band"].to_numpy()
    tile_row = tile["tile_row"][0].as_py()
    tile_column = tile["tile_column"][0].as_py()
    left_idx = np.flatnonzero(bucket == tile_row)
    right_idx = np.flatnonzero(bucket == tile_column)
    common_days, correlation = _pairwise_correlations(
        matrix[left_idx], matrix[right_idx], min_common_days
    )
    keep_mask = common_days >= min_common_days
    if threshold is not None:
        keep_mask &= correlation > threshold
    i, j = np.nonzero(np.triu(keep_mask, 1) if tile_row == tile_column else keep_mask)
    return pa.table(
        {
            "one": tile["name"].take(left_idx[i]),
            "other": tile["name"].take(right_idx[j]),
            "common_days": common_days[i, j].astype(np.int64),
            "correlation": pa.array(correlation[i, j], from_pandas=True),
        }
    )


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_common_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common-day counts and correlations between the rows of two matrices. NaN marks a missing day."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    common_days = has_x @ has_y.T
    n = np.maximum(common_days, 1)
    mean_x, mean_y = x @ has_y.T / n, has_x @ y.T / n
    mean_sq_x = (x * x) @ has_y.T / n
    mean_sq_y = has_x @ (y * y).T / n
    var_x = mean_sq_x - mean_x**2
    var_y = mean_sq_y - mean_y**2
    covariance = x @ y.T / n - mean_x * mean_y

    ill_conditioned = (var_x < _ILL_CONDITIONED_THRESHOLD * mean_sq_x) | (
        var_y < _ILL_CONDITIONED_THRESHOLD * mean_sq_y
    )
    pairs_to_recompute = np.argwhere(ill_conditioned & (common_days >= min_common_days))
    for start in range(0, len(pairs_to_recompute), _PAIRS_PER_EXACT_PASS):
        i, j = pairs_to_recompute[start : start + _PAIRS_PER_EXACT_PASS].T
        common_mask = has_x[i] * has_y[j]
        dx = (x[i] - mean_x[i, j, None]) * common_mask
        dy = (y[j] - mean_y[i, j, None]) * common_mask
        for moment, products in (
            (var_x, dx * dx),
            (var_y, dy * dy),
            (covariance, dx * dy),
        ):
            moment[i, j] = products.sum(axis=1) / n[i, j]

    has_variance = np.minimum(var_x, var_y) >= MIN_DEVIATION**2
    return common_days, np.clip(
        covariance / np.sqrt(np.where(has_variance, var_x * var_y, np.nan)), -1.0, 1.0
    )
