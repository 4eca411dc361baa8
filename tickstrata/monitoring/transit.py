"""How long things take on their way from the price service to bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import MAX_EPOCH_SECONDS
from tickstrata.functions.binding import prevent_pushdown
from tickstrata.functions.clock import seconds_between, utc_date
from tickstrata.functions.json_text import may_contain, parse_object, string_at
from tickstrata.operators.dedup import keep_earliest
from tickstrata.plans.messages import parse_messages

# The flag by which a test message on the topic tells itself from a price message.
PROBE_FLAG = "smoke_test"
# An ISO-8601 time with an offset. One without would be read in the session's zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d:\d\d)\z"
)


def compute_probe_latencies(bronze: DataFrame) -> DataFrame:
    """Every test message that reached bronze, with the seconds from sending to publishing and to landing.

    A probe is ``{"smoke_test": true, "id": <text>, "timestamp": <epoch seconds>}``.
    """
    text, probe = F.col("raw_payload"), F.col("probe")
    sent_at = F.when(
        probe["timestamp"].between(0, MAX_EPOCH_SECONDS),
        _epoch_to_timestamp(probe["timestamp"]),
    )
    probes = (
        bronze.filter(may_contain(text, PROBE_FLAG))
        .withColumn(
            "probe",
            prevent_pushdown(
                parse_object(
                    text, f"{PROBE_FLAG}: boolean, id: string, timestamp: double"
                )
            ),
        )
        .filter(probe[PROBE_FLAG])
        .withColumns({"probe_id": string_at(text, probe, "id"), "sent_at": sent_at})
    )
    return keep_earliest(probes, ["message_id"], ["_ingested_at"]).select(
        "message_id",
        "probe_id",
        "sent_at",
        seconds_between("sent_at", "source_published_at").alias("seconds_to_publish"),
        seconds_between("sent_at", "_ingested_at").alias("seconds_to_land"),
    )


def _epoch_to_timestamp(epoch_seconds: Column) -> Column:
    return F.timestamp_micros(F.floor(epoch_seconds * 1e6 + 0.5))


def compute_stage_latencies(bronze: DataFrame) -> DataFrame:
    """Per UTC date of landing, how long quotes spent in each stage, to show which one makes them stale.

    ``service`` runs from the quote to the poll, ``publisher`` from there to the topic, and ``subscription``
    from there to the first landing. A message counts in every stage whose two ends it tells.
    """
    polled_at = F.when(
        F.col("ingested_at").rlike(_ISO_TIMESTAMP_PATTERN),
        F.col("ingested_at").try_cast("timestamp"),
    )
    messages = parse_messages(bronze, metadata=["ingested_at"]).withColumns(
        {"quoted_at": F.timestamp_seconds("source_timestamp"), "polled_at": polled_at}
    )
    stages = {
        "service": seconds_between("quoted_at", "polled_at"),
        "publisher": seconds_between("polled_at", "source_published_at"),
        "subscription": seconds_between("source_published_at", "_ingested_at"),
    }
    return (
        keep_earliest(messages, ["message_id"], ["_ingested_at"])
        .withColumns({"ingest_date": utc_date("_ingested_at"), **stages})
        .unpivot("ingest_date", list(stages), "stage", "seconds")
        .groupBy("ingest_date", "stage")
        .agg(
            F.count("seconds").alias("messages"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.count_if(F.col("seconds") > 60).alias("over_one_minute"),
            F.count_if(F.col("seconds") > 3600).alias("over_one_hour"),
        )
    )
