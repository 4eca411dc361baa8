"""Incrementally update silver and gold from streams, with no high-water mark or lookback limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.keys import surrogate_key
from tickstrata.operators.bars import combine_bars
from tickstrata.operators.matching import KeyBatch, Lookup
from tickstrata.plans.gold import (
    FACT_COLUMNS,
    GOLD_KEY,
    GROUP,
    daily_bars,
    to_facts,
    with_trade_date,
)
from tickstrata.plans.silver import flatten, silver_scope
from tickstrata.sources.days import days_in
from tickstrata.sources.manifest import Step
from tickstrata.sources.scratch import materialize
from tickstrata.sources.streams import drain
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import SILVER_KEY, Warehouse


def stream_silver(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Merge a stream of bronze rows into silver.

    A row is only replaced by one ingested later, so the merge is idempotent and independent of batch order.
    """
    silver_table, (feed, excluded) = warehouse.silver, silver_scope(warehouse)

    def process_batch(batch: DataFrame, _: Step) -> None:
        if excluded is not None and silver_table.exists():
            batch = _drop_superseded(batch, silver_table.read())
        silver_table.upsert_newer(
            flatten(batch, feed), SILVER_KEY, "_ingested_at_utc", gone=excluded
        )

    drain(bronze, warehouse.checkpoint("silver"), process_batch)
    return silver_table


def _drop_superseded(deliveries: DataFrame, silver: DataFrame) -> DataFrame:
    """Drop deliveries whose message is already in silver with a later ingestion timestamp.

    A deleted row leaves no timestamp to compare against, so the message's remaining rows are used instead.
    """
    existing_rows = KeyBatch(deliveries.select("message_id"), ["message_id"]).find_in(
        silver
    )
    latest_ingestion = existing_rows.groupBy("message_id").agg(
        F.max("_ingested_at_utc").alias("_stored")
    )
    is_superseded = F.col("_stored") > F.col("_ingested_at")
    return (
        deliveries.join(latest_ingestion, "message_id", "left")
        .filter(~is_superseded.eqNullSafe(True))
        .drop("_stored")
    )


def _live_gold_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "live_prices", F.col("trade_date"))


def _facts_with_state(bars: DataFrame) -> DataFrame:
    return to_facts(bars, *[name for name in bars.columns if name not in FACT_COLUMNS])


def stream_gold(warehouse: Warehouse, silver: DataFrame) -> Table:
    """Incrementally aggregate new silver rows into ``gold.live_prices``, with no limit on lateness.

    Each row stores its bar's aggregation state alongside the gold columns, so a batch never rereads
    earlier ticks and scans only its own trade dates in gold.
    """
    gold_table = _live_gold_table(warehouse)

    def process_batch(batch: DataFrame, step: Step) -> None:
        updates = _facts_with_state(daily_bars(batch))
        gold_table.fold(
            updates,
            GOLD_KEY,
            lambda bars: _facts_with_state(combine_bars(bars, GROUP)),
            step=step,
        )

    # Column pruning cannot be pushed down from inside a batch, so drop unused columns from the stream.
    drain(
        silver.drop("primary_key", "_ingested_at_utc"),
        warehouse.checkpoint("gold", "live_prices"),
        process_batch,
    )
    return gold_table


def stream_gold_from_change_log(warehouse: Warehouse) -> Table:
    """Maintain ``gold.live_prices`` from silver's change log, including updates and deletes.

    A row cannot be retracted from an aggregated bar, so the affected groups are recomputed from silver.
    """
    gold_table = _live_gold_table(warehouse)

    def process_batch(changes: DataFrame, step: Step) -> None:
        affected_groups = Lookup(changes.distinct(), GROUP)
        days = days_in(affected_groups.rows, gold_table.day)
        ticks = affected_groups.join_to(
            with_trade_date(warehouse.silver.read(days)), "message_id", "left_semi"
        )
        facts = materialize(_facts_with_state(daily_bars(ticks)))
        keys_to_delete = affected_groups.rows.select(
            surrogate_key(*GROUP).alias(*GOLD_KEY)
        ).join(facts, GOLD_KEY, "left_anti")
        gold_table.upsert(facts, GOLD_KEY, deletes=keys_to_delete, days=days, step=step)

    changed_groups = with_trade_date(warehouse.silver_changes.stream()).select(*GROUP)
    drain(
        changed_groups,
        warehouse.checkpoint("gold", "live_prices_from_log"),
        process_batch,
    )
    return gold_table
