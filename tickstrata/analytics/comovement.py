"""Return correlations and correlated asset groups. Input ticks must be in a single currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import compute_daily_returns
from tickstrata.operators.components import connected_components
from tickstrata.operators.correlation import compute_pairwise_correlations
from tickstrata.sources.scratch import materialize


def compute_return_correlations(
    ticks_df: DataFrame, min_common_days: int = 5, threshold: float | None = None
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of assets with at least ``min_common_days`` in common."""
    returns_df = compute_daily_returns(ticks_df).filter(F.isnotnull("log_return"))
    pairs_df = compute_pairwise_correlations(
        returns_df, "asset", "trade_date", "log_return", min_common_days, threshold
    )
    return pairs_df.withColumnsRenamed({"first": "asset_a", "second": "asset_b"})


def find_correlated_groups(
    ticks_df: DataFrame, min_common_days: int = 20, threshold: float = 0.8
) -> DataFrame:
    """Group assets into connected components of correlations above ``threshold``, using the minimum asset name as ID."""
    edges_df = materialize(
        compute_return_correlations(ticks_df, min_common_days, threshold).select(
            "asset_a", "asset_b"
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("asset_a", "asset_b")).alias("asset")
    )
    non_root_members_df = connected_components(edges_df, "asset_a", "asset_b").toDF(
        "asset", "group_id"
    )
    group_sizes_df = non_root_members_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        ticks_df.select("asset")
        .distinct()
        .join(
            endpoints_df.groupBy("asset").agg(F.count("*").alias("links")),
            "asset",
            "left",
        )
        .join(non_root_members_df, "asset", "left")
        .withColumn("group_id", F.coalesce("group_id", "asset"))
        .join(group_sizes_df, "group_id", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("asset", "group_id", "group_size", "links")
    )
