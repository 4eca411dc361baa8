"""Reconciliation checks for duplicate deliveries, missed messages, late arrivals and gold table drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.functions.clock import local_date
from tickstrata.plans.gold import GOLD_KEY, GROUP, build_daily_facts, with_trade_date
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse


def find_duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Find messages ingested more than once and count their batches and distinct payloads.

    Deliveries are counted without reading payloads, which are then compared only for duplicates. Identical
    copies are collapsed before any shuffle by id, so a heavily duplicated message does not cause skew.
    """
    duplicates = materialize(
        bronze.groupBy("message_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("deliveries") > 1)
    )
    # Compare payloads by SHA-256 digest. Wrap it in a struct so a null payload also counts as a version.
    payload_hash = F.struct(F.unhex(F.sha2("raw_payload", 256))).alias("version")
    distinct_deliveries = bronze.select(
        "message_id", "_ingested_at", payload_hash
    ).distinct()
    return (
        distinct_deliveries.join(duplicates, "message_id", "left_semi")
        .groupBy("message_id")
        .agg(
            F.count_distinct("_ingested_at").alias("batches"),
            F.count_distinct("version").alias("payload_versions"),
        )
        .join(duplicates, "message_id")
        .select(
            "message_id",
            "deliveries",
            "batches",
            "payload_versions",
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def get_message_statuses(
    topic: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return each message id with its ``status`` and a presence flag for each layer.

    ``not_landed``: only on the topic. ``current``: silver has its latest delivery. ``pending``: the next
    incremental run will merge it. ``missed``: silver's high-water mark has passed it, so it will never be merged.
    """
    all_messages = (
        topic.select("message_id", F.lit(True).alias("published"))
        .unionByName(
            bronze.select("message_id", F.col("_ingested_at").alias("landed")),
            allowMissingColumns=True,
        )
        .unionByName(
            silver.select("message_id", F.col("_ingested_at_utc").alias("merged")),
            allowMissingColumns=True,
        )
    )
    published = F.col("published")
    landed = F.col("landed")
    merged = F.col("merged")
    high_water_mark = F.col("mark")
    status = (
        F.when(landed.isNull() & merged.isNull(), "not_landed")
        .when(landed.isNull() | (landed <= merged), "current")
        .when(high_water_mark.isNull() | (landed > high_water_mark), "pending")
        .otherwise("missed")
    )
    return (
        all_messages.groupBy("message_id")
        .agg(*[F.max(name).alias(name) for name in ("published", "landed", "merged")])
        .withColumn("mark", silver.agg(F.max("_ingested_at_utc")).scalar())
        .select(
            "message_id",
            status.alias("status"),
            published.isNotNull().alias("in_topic"),
            landed.isNotNull().alias("in_bronze"),
            merged.isNotNull().alias("in_silver"),
        )
    )


def reconcile_layers(
    warehouse: Warehouse, topic: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count messages by status and layer presence, and write the missed ids to ``audit.missed_messages``."""
    group_keys = ["status", "in_topic", "in_bronze", "in_silver"]
    is_missed = F.col("status") == "missed"
    # Keep one row per missed id and aggregate the rest, so one pass feeds both the summary and the audit table.
    counts = materialize(
        get_message_statuses(topic, bronze, silver)
        .groupBy(*group_keys, F.when(is_missed, F.col("message_id")).alias("missed_id"))
        .agg(
            F.count("*").alias("ids"),
            F.min("message_id").alias("least"),
            F.max("message_id").alias("greatest"),
        )
    )
    warehouse.store(
        "audit",
        "missed_messages",
        counts.filter(is_missed).select(F.col("missed_id").alias("message_id")),
    )
    return counts.groupBy(*group_keys).agg(
        F.sum("ids").alias("messages"),
        F.min("least").alias("least_id"),
        F.max("greatest").alias("greatest_id"),
    )


def summarize_late_arrivals(silver: DataFrame, feed: Feed = DEFAULT_FEED) -> DataFrame:
    """Count rows and completed gold groups by the number of local days from trade date to ingestion.

    A group is complete when its last row arrives. ``covered_share`` is the fraction of rows that a lookback of
    that many days would cover. Its unpartitioned window runs on the aggregated result, one row per ``days_late``.
    """
    days_late = F.datediff(
        local_date("_ingested_at_utc", feed.zone), "trade_date"
    ).alias("days_late")
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_trade_date(silver.filter(F.isnotnull("event_time_aest")))
        .groupBy(*GROUP, days_late)
        .count()
        .withColumn(
            "completes",
            F.col("days_late") == F.max("days_late").over(Window.partitionBy(*GROUP)),
        )
        .groupBy("days_late")
        .agg(
            F.sum("count").alias("ticks"),
            F.count_if("completes").alias("groups_completed"),
        )
        .select(
            "days_late",
            "ticks",
            (
                F.sum("ticks").over(cumulative_window)
                / F.sum("ticks").over(total_window)
            ).alias("covered_share"),
            "groups_completed",
        )
    )


def find_gold_drift(stored_gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Find groups absent from stored gold (``missing``) or whose tick count differs from a full refresh (``stale``)."""
    stored = stored_gold.select(
        *GOLD_KEY,
        F.col("tick_count").alias("stored_tick_count"),
        F.col("daily_close").alias("stored_close"),
    )
    return (
        build_daily_facts(silver)
        .join(stored, GOLD_KEY, "left")
        .filter(~F.col("tick_count").eqNullSafe(F.col("stored_tick_count")))
        .select(
            *GOLD_KEY,
            *GROUP,
            F.when(F.isnull("stored_tick_count"), "missing")
            .otherwise("stale")
            .alias("problem"),
            "stored_tick_count",
            F.col("tick_count").alias("full_tick_count"),
            "stored_close",
            F.col("daily_close").alias("full_close"),
        )
    )
