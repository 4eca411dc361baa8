"""The asset dimension of the gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.monitoring.freshness import classify_freshness


def build_asset_dimension(
    silver_df: DataFrame, listed_assets_df: DataFrame
) -> DataFrame:
    """Build one row per listed or quoted asset, with its coverage, freshness and a suggested name if misspelled.

    Freshness is based on the lag between the asset's latest ingestion time and that of the whole table.
    """
    coverage_df = (
        silver_df.filter(F.isnotnull("asset"))
        .groupBy("asset")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_distinct(F.col("event_time_aest").cast("date")).alias("trade_days"),
            F.min("event_time_aest").alias("first_event"),
            F.max("event_time_aest").alias("last_event"),
            F.max("_ingested_at_utc").alias("newest"),
        )
    )
    lag_micros = silver_df.agg(
        F.unix_micros(F.max("_ingested_at_utc"))
    ).scalar() - F.unix_micros("newest")
    listed_names_df = listed_assets_df.select(F.col("asset").alias("likely_asset"))
    normalized_name = F.when(F.isnull("listed"), F.lower(F.trim("asset")))
    return (
        coverage_df.join(
            listed_assets_df.withColumn("listed", F.lit(True)), "asset", "full"
        )
        .join(listed_names_df, normalized_name == F.col("likely_asset"), "left")
        .fillna({"listed": False, "tick_count": 0, "trade_days": 0})
        .select(
            "asset",
            "listed",
            "display_name",
            "likely_asset",
            "tick_count",
            "trade_days",
            "first_event",
            "last_event",
            classify_freshness(lag_micros, without_rows="never").alias("freshness"),
        )
    )
