"""Backfill of daily facts directly from archived responses, for the period before the topic existed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, MAX_EPOCH_SECONDS, Feed
from tickstrata.functions.clock import to_local_time
from tickstrata.plans.gold import GOLD_KEY, with_audit_timestamp, build_daily_facts
from tickstrata.plans.messages import unpivot_currencies
from tickstrata.plans.responses import validate_entries
from tickstrata.sources import schemas
from tickstrata.sources.streams import StreamSource
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

_ARCHIVE_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def archive_responses(responses_df: DataFrame, folder: str) -> None:
    """Append responses to an archive folder as JSON Lines files."""
    responses_df.write.mode("append").options(**_ARCHIVE_FORMAT).json(folder)


def read_response_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived responses. A malformed record fails the job rather than silently leaving a gap in history."""
    return spark.read.schema(schemas.RESPONSES).option("mode", "FAILFAST").json(folder)


def response_archive_source(folder: str) -> StreamSource:
    """Return a streaming source that reads responses as they are appended to an archive."""
    return StreamSource(folder, schemas.RESPONSES, "json", {"mode": "FAILFAST"})


def facts_from_responses(
    responses_df: DataFrame, feed: Feed = DEFAULT_FEED
) -> DataFrame:
    """Build gold rows from the valid entries. Entries have no message ID, so ``poll_id`` breaks timestamp ties."""
    quotes_df = (
        validate_entries(responses_df, feed)
        .filter(
            F.isnull("reason") & F.col("source_timestamp").between(0, MAX_EPOCH_SECONDS)
        )
        .withColumn(
            "event_time_aest",
            to_local_time(F.timestamp_seconds("source_timestamp"), feed.zone),
        )
    )
    return build_daily_facts(unpivot_currencies(quotes_df, feed), tie_break="poll_id")


def backfill_gold(warehouse: Warehouse, archive_folder: str) -> Table:
    """Upsert an archive's daily facts into gold. Reloading the same archive leaves all measures unchanged."""
    facts_df = facts_from_responses(
        read_response_archive(warehouse.spark, archive_folder), warehouse.feed
    )
    gold = warehouse.gold
    gold.upsert(with_audit_timestamp(facts_df), GOLD_KEY)
    return gold
