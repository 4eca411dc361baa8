"""Ingestion lag metrics: bronze freshness, message latency and subscription backlog.

The timelines aggregate bronze to one row per point of the requested time grid before sorting, so their
unpartitioned window is bounded by the grid size regardless of the table size.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_to,
    epoch_micros,
    floor_timestamp,
    seconds_between,
)
from tickstrata.operators.ranks import percentile_position, values_at_ranks
from tickstrata.plans.expectations import ERROR_AFTER, RECENCY_LIMIT, WARN_AFTER
from tickstrata.sources.literal import time_grid
from tickstrata.sources.scratch import materialize

LATENCY_PERCENTILES = (50, 95, 99)


def _exceeds(micros: Column, limit: timedelta) -> Column:
    return micros > limit // timedelta(microseconds=1)


def classify_freshness(age: Column, without_rows: str) -> Column:
    """Classify an age in microseconds as pass, warn or error, or as ``without_rows`` if it is null."""
    return (
        F.when(age.isNull(), without_rows)
        .when(_exceeds(age, ERROR_AFTER), "error")
        .when(_exceeds(age, WARN_AFTER), "warn")
        .otherwise("pass")
    )


def _next_grid_point(timestamp_column: str, start: datetime, step: int) -> Column:
    """Round a timestamp up to the time grid that begins at ``start``, in epoch microseconds."""
    origin = epoch_micros(start)
    return origin + F.greatest(
        ceil_to(F.unix_micros(timestamp_column) - origin, step), F.lit(0)
    )


def build_freshness_timeline(
    bronze: DataFrame, start: datetime, end: datetime, step: int = HOUR
) -> DataFrame:
    """Evaluate the recency and freshness checks as of every ``step`` from ``start`` to ``end``."""
    visible_at = _next_grid_point("_ingested_at", start, step)
    latest_ingestions = bronze.groupBy(visible_at.alias("at")).agg(
        F.max("_ingested_at").alias("last")
    )
    age = F.col("at") - F.unix_micros("newest")
    return (
        time_grid(bronze.sparkSession, start, end, step, "at")
        .join(latest_ingestions, "at", "left")
        .withColumn("newest", F.max("last").over(Window.orderBy("at")))
        .select(
            F.timestamp_micros("at").alias("as_of"),
            "newest",
            (age / SECOND).alias("age_seconds"),
            F.when(_exceeds(age, RECENCY_LIMIT), "fail")
            .otherwise("pass")
            .alias("recency"),
            classify_freshness(age, without_rows="error").alias("freshness"),
        )
    )


def get_first_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the publish and ingestion times of each message's first delivery."""
    return bronze.groupBy("message_id").agg(
        F.min_by("source_published_at", "_ingested_at").alias("published"),
        F.min("_ingested_at").alias("landed"),
    )


def compute_hourly_latency(bronze: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion latency, in seconds, per publish hour."""
    latency = seconds_between("published", "landed")
    hour = floor_timestamp("published", HOUR).alias("publish_hour")
    messages = materialize(
        get_first_deliveries(bronze).select(
            hour, latency.alias("latency"), "message_id"
        )
    )
    positions = {
        f"p{percentile}_seconds": percentile_position(percentile)
        for percentile in LATENCY_PERCENTILES
    }
    totals = messages.groupBy("publish_hour").agg(
        F.count("*").alias("messages"),
        F.max("latency").alias("max_seconds"),
        F.count_if(F.col("latency") > HOUR / SECOND).alias("over_one_hour"),
    )
    report = totals.join(
        values_at_ranks(messages, ["publish_hour"], "latency", "message_id", positions),
        "publish_hour",
    )
    return report.select(
        "publish_hour", "messages", *positions, "max_seconds", "over_one_hour"
    )


def build_backlog_timeline(
    bronze: DataFrame, start: datetime, end: datetime, step: int = MINUTE
) -> DataFrame:
    """At every ``step``, count the messages published but not yet ingested and report their oldest publish time.

    Messages are not exploded into one row per step. The count is a running sum of enqueue and dequeue events.
    When the backlog is non-empty, its oldest message is the oldest of all those dequeued later.
    """
    pending_intervals = get_first_deliveries(bronze).select(
        "published",
        _next_grid_point("published", start, step).alias("joins"),
        F.least(
            _next_grid_point("landed", start, step), F.lit(epoch_micros(end) + 1)
        ).alias("leaves"),
    )
    queue_events = F.stack(
        F.lit(2), "joins", F.lit(1), F.lit(None), "leaves", F.lit(-1), "published"
    )
    backlog_deltas = pending_intervals.filter(F.col("joins") < F.col("leaves")).select(
        queue_events.alias("at", "change", "leaver")
    )
    future_window = Window.orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    backlog_size = -F.coalesce(F.sum("change").over(future_window), F.lit(0))
    return (
        backlog_deltas.unionByName(
            time_grid(bronze.sparkSession, start, end, step, "at"),
            allowMissingColumns=True,
        )
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.min("leaver").alias("leaver"))
        .withColumns(
            {
                "waiting": backlog_size,
                "oldest_published_at": F.when(
                    backlog_size > 0, F.min("leaver").over(future_window)
                ),
            }
        )
        .filter(F.col("at") <= epoch_micros(end))
        .select(
            F.timestamp_micros("at").alias("as_of"), "waiting", "oldest_published_at"
        )
    )
