"""Quarantine invalid quotes and replay the repairable ones into silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, MAX_EPOCH_SECONDS, Feed
from tickstrata.functions.binding import prevent_pushdown
from tickstrata.functions.json_text import parse_object
from tickstrata.operators.matching import KeyBatch
from tickstrata.plans.messages import mark_listed, parse_messages
from tickstrata.plans.silver import build_silver_rows, silver_scope
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import SILVER_KEY, Warehouse

QUARANTINE_COLUMNS = ["primary_key", "message_id", "currency", "reason", "raw_payload"]
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def validate_messages(
    messages: DataFrame,
    listed_assets: DataFrame,
    feed: Feed = DEFAULT_FEED,
    is_excluded: Column | None = None,
) -> DataFrame:
    """Return silver rows with the first validation failure, if any, in ``reason``.

    ``raw_payload`` is retained only for invalid messages. Rows matching ``is_excluded`` are dropped rather
    than quarantined, since silver would not store them anyway.
    """

    def is_invalid_price(price: Column) -> Column:
        return price.isNull() | ~price.between(0, feed.max_price)

    message_reason = (
        F.when(~F.col("is_json"), "bad_json")
        .when(~F.col("has_data"), "no_data")
        .when(~F.col("listed"), "bad_asset")
        .when(F.isnull("source_timestamp"), "bad_time")
    )
    is_invalid = message_reason.isNotNull() | F.exists(
        F.array(*feed.price_fields), is_invalid_price
    )
    validated = mark_listed(messages, listed_assets).withColumns(
        {
            "reason": message_reason,
            "raw_payload": F.when(is_invalid, F.col("raw_payload")),
        }
    )
    rows = build_silver_rows(validated, feed, "reason", "raw_payload")
    rows = rows if is_excluded is None else rows.filter(~is_excluded)
    return rows.withColumn(
        "reason",
        F.coalesce("reason", F.when(is_invalid_price(F.col("price")), "bad_price")),
    )


def run_silver_with_quarantine(
    warehouse: Warehouse, bronze: DataFrame, listed_assets: DataFrame
) -> DataFrame:
    """Rebuild silver from valid rows and ``silver.quarantine`` from invalid rows; return the quarantined rows."""
    feed, is_excluded = silver_scope(warehouse)
    validated = materialize(
        validate_messages(
            parse_messages(bronze, feed.measure_fields),
            listed_assets,
            feed,
            is_excluded,
        )
    )
    warehouse.silver.replace(
        validated.filter(F.isnull("reason")).drop("reason", "raw_payload")
    )
    quarantined = validated.filter(F.isnotnull("reason")).select(
        *QUARANTINE_COLUMNS, "_ingested_at_utc"
    )
    return warehouse.store("silver", "quarantine", quarantined)


def parse_with_repairs(raw_messages: DataFrame, feed: Feed = DEFAULT_FEED) -> DataFrame:
    """Parse like ``parse_messages``, repairing three kinds of publisher error.

    Assets are trimmed and lowercased. Prices may be quoted JSON numbers. Unquoted timestamps are
    treated as milliseconds if too large for epoch seconds, and are truncated to whole seconds.
    """
    lenient_fields = ", ".join(
        [
            "source_timestamp: double",
            *[f"`{name}`: string" for name in feed.price_fields],
        ]
    )
    lenient_data = F.col("_loose")
    raw_timestamp = lenient_data["source_timestamp"]
    epoch_seconds = (
        F.when(raw_timestamp > MAX_EPOCH_SECONDS, raw_timestamp / 1000)
        .otherwise(raw_timestamp)
        .try_cast("bigint")
    )
    repairs = {
        "asset": F.lower(F.trim("asset")),
        "source_timestamp": F.when(
            epoch_seconds.between(0, MAX_EPOCH_SECONDS), epoch_seconds
        ),
        **{
            name: F.coalesce(
                name,
                F.when(
                    lenient_data[name].rlike(_JSON_NUMBER),
                    lenient_data[name].try_cast("double"),
                ),
            )
            for name in feed.price_fields
        },
    }
    return (
        parse_messages(raw_messages, feed.measure_fields)
        .withColumn(
            "_loose",
            prevent_pushdown(
                parse_object(F.col("raw_payload"), f"data: struct<{lenient_fields}>")[
                    "data"
                ]
            ),
        )
        .withColumns(repairs)
        .drop("_loose")
    )


def replay_quarantine(warehouse: Warehouse, listed_assets: DataFrame) -> DataFrame:
    """Move quarantined rows into silver if they pass validation after :func:`parse_with_repairs`.

    Returns every quarantined row with its ``old_reason`` and either its ``new_reason`` or its silver values.
    Rows are upserted into silver before being deleted from quarantine, so an interrupted run is safe to retry.
    Newer corrections in silver are not overwritten. Recovered rows of delisted assets are deleted from
    quarantine without being written to silver.
    """
    feed, is_excluded = silver_scope(warehouse)
    silver = warehouse.silver
    quarantine = warehouse.table("silver", "quarantine")
    quarantined = quarantine.read()
    raw_messages = quarantined.select(
        "message_id", "raw_payload", F.col("_ingested_at_utc").alias("_ingested_at")
    )
    validated = validate_messages(
        parse_with_repairs(raw_messages, feed), listed_assets, feed
    ).drop("raw_payload")
    replayed = materialize(
        validated.join(
            quarantined.select(*SILVER_KEY, F.col("reason").alias("old_reason")),
            SILVER_KEY,
        )
    )
    recovered = replayed.filter(F.isnull("reason")).drop("reason", "old_reason")
    if not recovered.isEmpty():
        silver.upsert_newer(recovered, SILVER_KEY, "_ingested_at_utc", gone=is_excluded)
        quarantine.upsert(quarantined.limit(0), SILVER_KEY, deletes=recovered)
    silver_rows = (
        KeyBatch(recovered.select(*SILVER_KEY), SILVER_KEY)
        .find_in(silver.read())
        .drop("message_id")
    )
    outcomes = replayed.select(
        *SILVER_KEY, "old_reason", F.col("reason").alias("new_reason")
    )
    return outcomes.join(silver_rows, SILVER_KEY, "left")
