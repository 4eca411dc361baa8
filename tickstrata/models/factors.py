"""Extract common factors from all assets' daily returns. Input ticks must be in a single currency.

The factors are the leading left singular vectors of the dates-by-assets return matrix. The number of assets
is unbounded but dates are limited by the calendar, so tasks aggregate the dates-by-dates Gram matrix and only
that matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import compute_daily_returns
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse

MIN_RETURNS = 5
# Eigenvalues below this fraction of the largest are treated as rounding noise rather than factors.
_RANK_TOLERANCE = 1e-12


def _build_normalized_returns(ticks_df: DataFrame) -> DataFrame:
    """Return one row per asset with its ``days`` and the corresponding L2-normalized ``returns``."""
    log_return = F.col("log_return")
    return (
        compute_daily_returns(ticks_df)
        .filter(log_return.isNotNull())
        .groupBy("asset", "currency")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("trade_date").alias("day"), log_return)
            ).alias("points"),
            F.sqrt(F.sum(log_return * log_return)).alias("length"),
        )
        .filter((F.size("points") >= MIN_RETURNS) & (F.col("length") > 0))
        .select(
            "asset",
            F.col("points.day").alias("days"),
            F.transform("points.log_return", lambda x: x / F.col("length")).alias(
                "returns"
            ),
        )
    )


def _compute_gram_matrix(columns: DataFrame, days: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(days), len(days)))
        for batch in batches:
            dense = np.zeros((len(batch), len(days)))
            indices = pc.list_parent_indices(
                batch["days"]
            ).to_numpy(), days.searchsorted(batch["days"].flatten().to_numpy())
            dense[indices] = batch["returns"].flatten().to_numpy()
            gram += dense.T @ dense
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "product": gram.flat[cells]})

    partial_sums_df = columns.select("days", "returns").mapInArrow(
        compute_partial_sums, "cell bigint, product double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    lower_triangle = np.zeros((len(days), len(days)))
    lower_triangle.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return lower_triangle


def compute_explained_variance(
    warehouse: Warehouse, ticks_df: DataFrame, num_factors: int = 3
) -> DataFrame:
    """Return the share of per-asset and market variance explained by each of the top ``num_factors`` factors.

    The factors' daily values are stored in ``models.market_factors``.
    """
    returns_df = materialize(_build_normalized_returns(ticks_df))
    days = np.array(
        sorted(
            day for (day,) in returns_df.select(F.explode("days")).distinct().collect()
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_gram_matrix(returns_df, days), UPLO="L"
    )
    top_indices = [
        i
        for i in np.argsort(-eigenvalues)[:num_factors]
        if eigenvalues[i] > _RANK_TOLERANCE * eigenvalues.max()
    ]
    factor_rows = [
        (factor, day, value, float(eigenvalues[i] / eigenvalues.sum()))
        for factor, i in enumerate(top_indices, start=1)
        for day, value in zip(
            days.tolist(), _normalize_sign(eigenvectors[:, i]).tolist(), strict=True
        )
    ]
    fitted_df = literal_table(
        warehouse.spark,
        factor_rows,
        "factor int, day int, value double, market_share double",
    )
    factors_df = warehouse.store(
        "models",
        "market_factors",
        fitted_df.withColumn("trade_date", F.date_from_unix_date("day")).drop("day"),
    )
    return (
        returns_df.select(
            "asset",
            F.inline(F.arrays_zip("days", "returns")).alias("day", "scaled_return"),
        )
        .join(factors_df, F.col("day") == F.unix_date("trade_date"))
        .groupBy("asset", "factor", "market_share")
        .agg((F.sum(F.col("scaled_return") * F.col("value")) ** 2).alias("asset_share"))
        .select("asset", "factor", "asset_share", "market_share")
    )


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude component positive for reproducibility, as a singular vector's sign is arbitrary."""
    return vector * np.sign(vector[np.abs(vector).argmax()])
