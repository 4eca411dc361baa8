"""Parse price messages: ``{"metadata": {...}, "data": {"asset", prices, volumes, "source_timestamp"}}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import MAX_EPOCH_SECONDS, Feed
from tickstrata.functions.binding import prevent_pushdown
from tickstrata.functions.json_text import parse_object, string_at
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.operators.unpivot import unpivot_groups

METADATA_FIELDS = ("source", "environment", "ingested_at")


def decode_deliveries(topic: DataFrame) -> DataFrame:
    """Decode topic payloads as UTF-8 and convert publish times to timestamps. Invalid bytes become U+FFFD."""
    return topic.select(
        "message_id",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("raw_payload"),
        F.timestamp_millis("publish_timestamp_in_millis").alias("source_published_at"),
    )


def parse_messages(
    raw_messages: DataFrame,
    numeric_fields: Sequence[str] = (),
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Extract ``raw_payload`` fields into columns, parsing each payload once without failing on malformed input.

    Adds ``is_json``, ``has_data``, ``asset``, ``source_timestamp``, the data fields in ``numeric_fields`` and
    the string fields in ``metadata``. Fields that are missing or have the wrong type are null.
    """
    data_fields = [
        "asset: string",
        "source_timestamp: bigint",
        *[f"`{name}`: double" for name in numeric_fields],
    ]
    schema = f"data: struct<{', '.join(data_fields)}>"
    if metadata:
        schema += (
            f", metadata: struct<{', '.join(f'`{name}`: string' for name in metadata)}>"
        )
    payload = F.col("raw_payload")
    message = F.col("_message")
    data = message["data"]
    epoch_seconds = message["data"]["source_timestamp"]
    return (
        repartition_small_scan(raw_messages)
        .withColumn("_message", prevent_pushdown(parse_object(payload, schema)))
        .select(
            *raw_messages.columns,
            message.isNotNull().alias("is_json"),
            data.isNotNull().alias("has_data"),
            string_at(payload, message, "data", "asset").alias("asset"),
            F.when(epoch_seconds.between(0, MAX_EPOCH_SECONDS), epoch_seconds).alias(
                "source_timestamp"
            ),
            *[data[name].alias(name) for name in numeric_fields],
            *[
                string_at(payload, message, "metadata", name).alias(name)
                for name in metadata
            ],
        )
    )


def unpivot_currencies(messages: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot to one row per message and feed currency, with ``currency``, ``price`` and ``volume`` columns."""
    column_groups = {
        currency.code: (currency.price_field, currency.volume_field)
        for currency in feed.currencies
    }
    return unpivot_groups(messages, column_groups, "currency", ["price", "volume"])


def mark_listed(df: DataFrame, listed_assets: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true when the asset has an exact match in ``listed_assets``."""
    flags = listed_assets.select("asset", F.lit(True).alias("listed"))
    return df.join(flags, "asset", "left").withColumn(
        "listed", F.col("listed").isNotNull()
    )
