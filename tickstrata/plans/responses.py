"""Convert price API responses into quotes and messages.

A response body is ``{"<asset>": {"aud", "aud_24h_vol", "usd", "usd_24h_vol", "last_updated_at"}, ...}``. The
API sometimes returns numbers as strings, so plain decimal strings are coerced to numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.functions.binding import prevent_pushdown
from tickstrata.functions.clock import iso_utc
from tickstrata.functions.json_text import (
    finite,
    node_number,
    node_whole_number,
    read_members,
    read_records,
)
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.sources.manifest import Step
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse

# Price API field naming for a currency's volume and the quote timestamp.
VOLUME_SUFFIX = "_24h_vol"
TIME_KEY = "last_updated_at"
HTTP_OK = 200


def _service_keys(feed: Feed) -> dict[str, str]:
    """Map each message field name to its key in the API response."""
    price_keys = {
        currency.price_field: currency.code.lower() for currency in feed.currencies
    }
    volume_keys = {
        currency.volume_field: currency.code.lower() + VOLUME_SUFFIX
        for currency in feed.currencies
    }
    return {**price_keys, **volume_keys, "source_timestamp": TIME_KEY}


def body_entries(feed: Feed) -> Column:
    """Parse the response body into an asset-to-entry map; null if the poll failed or the body is not a JSON object.

    Read entries with :func:`entry_values`. Entries that are not JSON objects are null.
    """
    measure_keys = [key for key in _service_keys(feed).values() if key != TIME_KEY]

    def coerce_entry(_: Column, nodes: Column) -> Column:
        measures = [node_number(nodes[key]).alias(key) for key in measure_keys]
        return F.when(
            nodes.isNotNull(),
            F.struct(*measures, node_whole_number(nodes[TIME_KEY]).alias(TIME_KEY)),
        )

    body = F.col("body")
    typed_entries = read_records(
        body,
        ", ".join(
            [*[f"`{key}`: double" for key in measure_keys], f"{TIME_KEY}: bigint"]
        ),
    )
    entries = F.coalesce(
        typed_entries, F.transform_values(read_members(body)["objects"], coerce_entry)
    )
    return F.when(F.col("http_status") == HTTP_OK, entries)


def entry_values(entry: Column, feed: Feed) -> dict[str, Column]:
    """Extract an entry's values, keyed by message field name. Non-numeric values are null."""
    return {
        name: entry[key] if key == TIME_KEY else finite(entry[key])
        for name, key in _service_keys(feed).items()
    }


def validate_entries(responses: DataFrame, feed: Feed = DEFAULT_FEED) -> DataFrame:
    """Explode responses into one row per entry, with its values and a ``reason`` if it is rejected.

    A response with no entries produces a single rejected row.
    """
    values = entry_values(F.col("entry"), feed)
    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed_poll")
        .when(F.isnull("asset"), "unreadable_or_empty_body")
        .when(F.isnull("entry"), "entry_not_an_object")
    )
    for name, value in values.items():
        reason = reason.when(value.isNull(), f"no_{name}")
    return (
        repartition_small_scan(
            responses.drop("requested_assets", "requested_currencies"),
            splits_per_core=1,
        )
        .select(
            "*",
            F.posexplode_outer(body_entries(feed)).alias("entry_no", "asset", "entry"),
        )
        .withColumns({**values, "reason": reason})
        .drop("body", "entry")
    )


def quotes_in_any_currency(responses: DataFrame) -> DataFrame:
    """Return one row per poll, asset and three-letter currency with a price, including unrequested currencies."""
    fields = F.col("fields")
    currency_code = F.col("code")
    return (
        repartition_small_scan(
            responses.filter(F.col("http_status") == HTTP_OK), splits_per_core=1
        )
        .select(
            "poll_id",
            F.explode(read_members(F.col("body"))["objects"]).alias("asset", "fields"),
        )
        .withColumn("source_timestamp", node_whole_number(fields[TIME_KEY]))
        .select("*", F.explode(fields).alias("code", "quoted"))
        .filter(currency_code.rlike(r"\A[a-z]{3}\z"))
        .select(
            "poll_id",
            "asset",
            F.upper(currency_code).alias("currency"),
            prevent_pushdown(node_number(F.col("quoted"))).alias("price"),
            node_number(fields[F.concat(currency_code, F.lit(VOLUME_SUFFIX))]).alias(
                "volume"
            ),
            "source_timestamp",
        )
        .filter(F.isnotnull("price"))
    )


def message_payload(feed: Feed) -> Column:
    """Serialize a validated entry as a JSON message."""
    metadata = F.struct(
        F.lit(feed.source).alias("source"),
        iso_utc("polled_at").alias("ingested_at"),
        "environment",
    )
    data = F.struct("asset", *feed.measure_fields, "source_timestamp")
    return F.to_json(
        F.struct(metadata.alias("metadata"), data.alias("data")),
        {"ignoreNullFields": "false"},
    )


def with_publish_time(responses: DataFrame) -> DataFrame:
    """Add ``published_at``: the run timestamp, or the micro-batch timestamp when streaming."""
    return responses.withColumn("published_at", F.current_timestamp())


def publish_messages(
    warehouse: Warehouse, responses: DataFrame, topic_dir: str
) -> DataFrame:
    """Publish one new message per valid entry to a directory the ingest job can stream, and return the messages.

    Rejected responses and entries are appended to ``audit.rejected_responses`` with their reason.
    """
    return publish_timestamped_responses(
        warehouse, with_publish_time(responses), topic_dir
    )


def publish_timestamped_responses(
    warehouse: Warehouse, responses: DataFrame, topic_dir: str, step: Step | None = None
) -> DataFrame:
    """Publish like :func:`publish_messages`, for responses that already have ``published_at``.

    Message IDs combine the publish time, poll ID and entry position, so they are unique across runs
    and stable across retries.
    """
    feed = warehouse.feed
    is_valid = F.isnull("reason")
    payload = F.when(is_valid, message_payload(feed))
    entries = materialize(
        validate_entries(responses, feed).withColumn("payload", payload)
    )
    rejected = entries.filter(~is_valid).select(
        "poll_id", "polled_at", "asset", "reason"
    )
    warehouse.table("audit", "rejected_responses").append(rejected, step)
    entries.filter(is_valid).select(
        F.concat_ws("-", F.unix_micros("published_at"), "poll_id", "entry_no").alias(
            "message_id"
        ),
        F.col("payload").cast("binary"),
        F.unix_millis("published_at").alias("publish_timestamp_in_millis"),
    ).write.mode("append").parquet(topic_dir)
    return entries.filter(is_valid).select(
        "poll_id", "asset", *feed.measure_fields, "source_timestamp", "payload"
    )
