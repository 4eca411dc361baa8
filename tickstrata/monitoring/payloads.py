"""Raw feed inspection: topic previews and payload schema profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.functions.binding import prevent_pushdown
from tickstrata.functions.json_text import node_type, read_members
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.plans.messages import METADATA_FIELDS, decode_deliveries, parse_messages
from tickstrata.sources.scratch import materialize

# Number of recent deliveries that a preview initially scans per requested message.
INITIAL_SCAN_SIZE = 100


def get_latest_messages(
    topic: DataFrame, count: int = 5, feed: Feed = DEFAULT_FEED
) -> DataFrame:
    """Return the latest ``count`` price messages, with their metadata and their price in the feed's first currency.

    A cutoff is computed from the publish times alone, so that only recent payloads are read.
    Falls back to parsing the whole topic if these contain too few price messages.
    """
    publish_time = F.col("publish_timestamp_in_millis")
    (cutoff,) = (
        topic.orderBy(publish_time.desc())
        .limit(count * INITIAL_SCAN_SIZE)
        .agg(F.min(publish_time))
        .first()
    )
    preview = materialize(
        _take_latest_messages(topic.filter(publish_time >= cutoff), count, feed)
    )
    return (
        preview
        if preview.count() == count
        else _take_latest_messages(topic, count, feed)
    )


def _take_latest_messages(topic: DataFrame, count: int, feed: Feed) -> DataFrame:
    """Return the latest ``count`` messages, taking the top N per partition first to minimise the shuffle."""
    price_field = feed.price_fields[0]
    newest_first = [F.desc("source_published_at"), F.desc("message_id")]
    messages = parse_messages(
        decode_deliveries(topic), [price_field], METADATA_FIELDS
    ).filter(F.isnotnull("asset"))
    return (
        messages.withColumn("part", F.spark_partition_id())
        .withColumn(
            "place",
            F.dense_rank().over(Window.partitionBy("part").orderBy(*newest_first)),
        )
        .filter(F.col("place") <= count)
        .select(
            "source_published_at",
            "message_id",
            F.upper("asset").alias("asset"),
            price_field,
            *METADATA_FIELDS,
        )
        .distinct()
        .orderBy(*newest_first)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*newest_first)).alias("rank_no"), "*"
        )
        .drop("source_published_at")
    )


def profile_payload_fields(bronze: DataFrame) -> DataFrame:
    """Report the delivery count and first and last seen times per JSON path and type, up to two levels deep."""
    document = F.col("document")
    fields = F.col("fields")
    # Represent each top-level member as a null-key entry prepended to its own fields.
    parent_value = F.when(
        fields.isNull(), document["others"][F.col("member")]
    ).otherwise("{}")
    parent_entry = F.struct(
        F.lit(None).cast("string").alias("key"), parent_value.alias("value")
    )
    json_type = F.when(document.isNull(), "unreadable").otherwise(
        node_type(F.col("value"))
    )
    # Paths can collide only if a top-level key contains a dot. Group such payloads by hash to avoid double counting.
    dotted_payload_hash = F.when(
        F.array_join(F.map_keys(document["objects"]), "").contains("."),
        F.sha2("raw_payload", 256),
    )
    path = F.concat_ws(".", F.lit("$"), "member", "key")
    publish_time = F.col("source_published_at")
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        repartition_small_scan(bronze, splits_per_core=1)
        .withColumn("document", prevent_pushdown(read_members(F.col("raw_payload"))))
        .select(
            publish_time.alias("first_seen"),
            publish_time.alias("last_seen"),
            document,
            dotted_payload_hash.alias("dotted"),
        )
        .select("*", F.explode_outer(document["objects"]).alias("member", "fields"))
        .filter(document.isNull() | F.isnotnull("member"))
        .select(
            "*",
            F.inline(
                F.concat(
                    F.array(parent_entry), F.coalesce(F.map_entries(fields), F.array())
                )
            ),
        )
        .groupBy(path.alias("path"), json_type.alias("json_type"), "dotted", "member")
        .agg(F.count("*").alias("deliveries"), *time_range_aggs)
        .groupBy("path", "json_type", "dotted")
        .agg(F.max("deliveries").alias("deliveries"), *time_range_aggs)
        .groupBy("path", "json_type")
        .agg(F.sum("deliveries").alias("deliveries"), *time_range_aggs)
    )
