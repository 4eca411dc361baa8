"""Bronze to silver: deduplicate, parse, convert to local time and unpivot to one row per currency."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Currency, Feed
from tickstrata.functions.clock import utc_date, to_local_time
from tickstrata.operators.checks import Check, get_passing_rows
from tickstrata.operators.dedup import keep_latest
from tickstrata.plans.messages import unpivot_currencies, parse_messages
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize, scratch_scope
from tickstrata.sources.table import Observer, Table
from tickstrata.sources.warehouse import SILVER_KEY, Warehouse


def flatten(bronze: DataFrame, feed: Feed = DEFAULT_FEED) -> DataFrame:
    """Return silver rows for the latest delivery of each message. Malformed messages produce rows with nulls.

    Payloads are parsed before deduplication, so the shuffle moves a few numeric columns instead of raw text.
    """
    return build_silver_rows(parse_messages(bronze, feed.measure_fields), feed)


def build_silver_rows(messages: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Keep the latest parsed delivery per message ID and return the silver columns plus ``extra_cols``."""
    return unpivot_currencies(
        keep_latest(messages, ["message_id"], ["_ingested_at"]), feed
    ).select(
        F.concat("message_id", "currency").alias("primary_key"),
        "message_id",
        F.col("_ingested_at").alias("_ingested_at_utc"),
        "asset",
        to_local_time(F.timestamp_seconds("source_timestamp"), feed.zone).alias(
            "event_time_aest"
        ),
        "currency",
        "price",
        "volume",
        *extra_cols,
    )


def read_new_deliveries(
    warehouse: Warehouse,
    bronze: DataFrame | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read deliveries ingested after silver's high-water mark, or all of them if silver is missing or empty."""
    return _read_bronze_between(
        warehouse, bronze, warehouse.silver.greatest("_ingested_at_utc"), before
    )


def _read_bronze_between(
    warehouse: Warehouse,
    bronze: DataFrame | None,
    after: datetime | None,
    before: datetime | None,
) -> DataFrame:
    """Filter ``bronze`` by ingestion time. Defaults to the warehouse's bronze table, read with partition pruning."""
    start = F.lit(after).cast("timestamp")
    end = F.lit(before).cast("timestamp")
    ingested_at = F.col("_ingested_at")

    def day_filter(day: Column) -> Column:
        return (start.isNull() | (day >= utc_date(start))) & (
            end.isNull() | (day <= utc_date(end))
        )

    deliveries = warehouse.bronze.read(day_filter) if bronze is None else bronze
    return deliveries.filter(
        (start.isNull() | (ingested_at > start)) & (end.isNull() | (ingested_at < end))
    )


def silver_scope(warehouse: Warehouse) -> tuple[Feed, Column | None]:
    """Return the feed extended with its optional and added currencies, and a predicate for excluded rows.

    A row is excluded if it is in an optional currency and has no price, or if its asset is delisted. Excluded rows
    are not stored and delete any existing row with the same key. The predicate is ``None`` if no exclusions apply.
    """
    feed = warehouse.feed
    added_table = _added_currencies(warehouse)
    added = (
        [Currency(*row) for row in added_table.read().orderBy("code").collect()]
        if added_table.exists()
        else []
    )
    optional = {
        c.code: c
        for c in (*added, *feed.optional_currencies)
        if c.code not in feed.currency_codes
    }
    delisted_table = delisted_assets(warehouse)
    delisted = (
        [asset for (asset,) in delisted_table.read().collect()]
        if delisted_table.exists()
        else []
    )
    missing_price = F.col("currency").isin(list(optional)) & F.isnull("price")
    is_excluded = (
        missing_price | F.col("asset").isin(delisted).eqNullSafe(True)
        if optional or delisted
        else None
    )
    return replace(feed, currencies=(*feed.currencies, *optional.values())), is_excluded


def delisted_assets(warehouse: Warehouse) -> Table:
    """Return the table of ``asset`` names excluded from silver. Entries are added manually, so it stays small."""
    return warehouse.table("silver", "delisted_assets")


def run_silver(
    warehouse: Warehouse,
    bronze: DataFrame | None = None,
    *,
    before: datetime | None = None,
    full_refresh: bool = False,
    screen: Sequence[Check] = (),
    observers: Sequence[Observer] = (),
) -> Table:
    """Upsert new deliveries into silver, or rebuild it from all deliveries on a full refresh.

    ``bronze`` defaults to the warehouse's bronze table, and ``before`` is an exclusive ingestion time cutoff. Rows
    that fail a check in ``screen`` are dropped. ``observers`` are notified in addition to the warehouse's observers.
    """
    silver = warehouse.silver
    silver.observers += observers
    if full_refresh:
        deliveries = _read_bronze_between(warehouse, bronze, None, before)
    else:
        deliveries = read_new_deliveries(warehouse, bronze, before)
    feed, is_excluded = silver_scope(warehouse)
    df = flatten(deliveries, feed)
    if full_refresh or not silver.exists():
        silver.replace(
            get_passing_rows(
                df if is_excluded is None else df.filter(~is_excluded), screen
            )
        )
    elif is_excluded is None:
        silver.upsert(get_passing_rows(df, screen), SILVER_KEY)
    else:
        with scratch_scope():
            df = materialize(df)
            silver.upsert(
                get_passing_rows(df.filter(~is_excluded), screen),
                SILVER_KEY,
                deletes=df.filter(is_excluded),
            )
    return silver


def add_currency(warehouse: Warehouse, bronze: DataFrame, currency: Currency) -> Table:
    """Backfill silver with a ``currency`` row for every message whose latest delivery has a price in it.

    The currency is registered as optional first, so that subsequent runs keep its rows up to date.
    """
    currency_df = literal_table(
        warehouse.spark,
        [astuple(currency)],
        "code string, price_field string, volume_field string",
    )
    _added_currencies(warehouse).upsert(currency_df, ["code"])
    df = flatten(bronze, replace(warehouse.feed, currencies=(currency,))).filter(
        F.isnotnull("price")
    )
    silver, (_, is_excluded) = warehouse.silver, silver_scope(warehouse)
    silver.upsert(df if is_excluded is None else df.filter(~is_excluded), SILVER_KEY)
    return silver


def _added_currencies(warehouse: Warehouse) -> Table:
    return warehouse.table("silver", "added_currencies")
