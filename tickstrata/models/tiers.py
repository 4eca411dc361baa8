"""Cluster assets into tiers by volatility and trading volume. Input ticks must be in a single currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    previous_day_value,
    valid_volume,
)
from tickstrata.models.kmeans import fit_centres, nearest_centre
from tickstrata.operators.bars import sort_aggregate
from tickstrata.plans.gold import with_trade_date
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse

FEATURES = ("typical_move", "log_volume")
MIN_RETURNS = 3
_MODEL_SCHEMA = (
    "trait string, mean double, scale double, standardised_centres array<double>"
)


def build_asset_features(ticks: DataFrame) -> DataFrame:
    """Compute the mean absolute daily return and mean log volume of each asset with enough data for both."""
    daily_stats = sort_aggregate(
        with_trade_date(ticks),
        SERIES_DAY_KEYS,
        F.max(F.struct(*ORDER, "price"))["price"].alias("close"),
        F.sum(F.log(valid_volume())).alias("log_volumes"),
        F.count(valid_volume()).alias("volumes"),
    )
    return (
        daily_stats.withColumn(
            "move", F.abs(F.log(F.col("close") / previous_day_value("close")))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("move").alias("returns"),
            F.avg("move").alias("typical_move"),
            F.try_divide(F.sum("log_volumes"), F.sum("volumes")).alias("log_volume"),
        )
        .filter((F.col("returns") >= MIN_RETURNS) & F.isnotnull("log_volume"))
        .select("asset", *FEATURES)
    )


def cluster_into_tiers(
    warehouse: Warehouse, ticks: DataFrame, num_tiers: int = 4
) -> DataFrame:
    """Cluster assets with k-means on their standardised features; tier 0 is the least volatile.

    The scaling parameters and cluster centres are stored in ``models.asset_tiers``, one row per feature.
    """
    assets = materialize(build_asset_features(ticks))
    means, scales = assets.agg(
        F.array(*map(F.avg, FEATURES)),
        F.array(
            *[
                F.when(F.stddev_pop(feature) > 0, F.stddev_pop(feature)).otherwise(1.0)
                for feature in FEATURES
            ]
        ),
    ).collect()[0]
    model_rows, tier = [], F.lit(None).cast("int")
    if None not in means:
        standardised = {
            f"_{feature}": (F.col(feature) - mean) / scale
            for feature, mean, scale in zip(FEATURES, means, scales, strict=True)
        }
        assets = assets.withColumns(standardised)
        centres = fit_centres(assets, list(standardised), num_tiers)
        model_rows = list(zip(FEATURES, means, scales, centres.T.tolist(), strict=True))
        tier = nearest_centre(list(standardised), centres)["cluster"]
    warehouse.store(
        "models",
        "asset_tiers",
        literal_table(warehouse.spark, model_rows, _MODEL_SCHEMA),
    )
    return assets.select("asset", *FEATURES, tier.alias("cluster_id"))
