"""Sessionize messages to find the periods during which each asset was polled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.clock import MINUTE, utc_date
from tickstrata.operators.spans import bucket_spans, merge_spans
from tickstrata.sources.days import days_since
from tickstrata.sources.manifest import Step
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse
from tickstrata.streaming.unique import drain_deduplicated_messages


def stream_sessions(
    warehouse: Warehouse, topic: DataFrame, max_gap: int = 5 * MINUTE
) -> Table:
    """Maintain ``audit.feed_sessions``. A session ends after more than ``max_gap`` microseconds of inactivity.

    Each batch's sessions are merged with stored sessions within ``max_gap``, so a late message may bridge
    two. ``session_window`` would require a watermark and would sort a hot asset's messages in a single task.
    """
    sessions_table = warehouse.table("audit", "feed_sessions", utc_date("session_end"))

    def build_sessions(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["asset"], max_gap).select(
            "asset",
            F.timestamp_micros("first_at").alias("session_start"),
            F.timestamp_micros("last_at").alias("session_end"),
            F.col("rows").alias("messages"),
        )

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        span_columns = {
            "first_at": F.unix_micros("session_start"),
            "last_at": F.unix_micros("session_end"),
        }
        return build_sessions(
            sessions.withColumns(span_columns).withColumnRenamed("messages", "rows")
        )

    def process_batch(messages: DataFrame, step: Step) -> None:
        published_micros = F.unix_micros("source_published_at")
        lookback_date = messages.agg(
            utc_date(F.timestamp_micros(F.min(published_micros) - max_gap))
        ).scalar()
        spans = bucket_spans(
            messages.filter(F.isnotnull("asset")), ["asset"], published_micros, max_gap
        )
        sessions_table.fold(
            build_sessions(spans),
            ["asset"],
            merge_sessions,
            days=days_since(lookback_date),
            step=step,
        )

    drain_deduplicated_messages(warehouse, "feed_sessions", topic, process_batch)
    return sessions_table
