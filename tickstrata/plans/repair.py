"""Keep gold consistent with silver by recomputing every group a merge affects, regardless of age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.keys import surrogate_key
from tickstrata.operators.matching import Lookup
from tickstrata.plans.gold import (
    FACT_COLUMNS,
    GOLD_KEY,
    GROUP,
    MEASURES,
    with_audit_timestamp,
    build_daily_facts,
    with_trade_date,
)
from tickstrata.plans.silver import run_silver
from tickstrata.sources.days import days_in
from tickstrata.sources.manifest import Version
from tickstrata.sources.table import Change, Observer, Table
from tickstrata.sources.warehouse import Warehouse


class _AffectedGroupTracker(Observer):
    """Records the gold group keys of added and removed rows before each silver commit."""

    def __init__(self, pending: Table) -> None:
        self._pending = pending

    def before_commit(self, base: Version, change: Change) -> None:
        changed_rows = (
            change.added
            if change.removed is None
            else change.added.unionByName(change.removed)
        )
        self._pending.append(with_trade_date(changed_rows).select(*GROUP).distinct())


def merge_and_repair(
    warehouse: Warehouse, bronze: DataFrame | None = None
) -> DataFrame:
    """Merge new bronze rows into an existing silver table, repair gold, and return the changes to gold.

    A group is affected if it contains a merged row or contained a replaced row. Affected groups are recorded
    before the silver commit and cleared only after gold is updated, so an interrupted run is safe to retry.
    """
    pending = warehouse.table("audit", "groups_to_repair")
    run_silver(warehouse, bronze, observers=[_AffectedGroupTracker(pending)])
    changes = repair_gold(warehouse, pending.read())
    pending.clear()
    return changes


def repair_gold(warehouse: Warehouse, groups: DataFrame) -> DataFrame:
    """Recompute the given gold groups from silver and store the changes in ``gold.change_feed``."""
    gold = warehouse.gold
    affected = Lookup(groups.select(*GROUP).distinct(), GROUP)
    days = days_in(affected.rows, gold.day)
    new_facts = build_daily_facts(
        affected.join_to(
            with_trade_date(warehouse.silver.read(days)), "message_id", "left_semi"
        )
    )
    old_counts = gold.read(days).select(
        *GOLD_KEY, F.col("tick_count").alias("old_tick_count")
    )
    change_type = F.when(F.col("tick_count") == 0, "delete").when(
        F.col("old_tick_count") == 0, "insert"
    )
    changes = warehouse.store(
        "gold",
        "change_feed",
        affected.rows.withColumn(*GOLD_KEY, surrogate_key(*GROUP))
        .join(new_facts.select(*GOLD_KEY, *MEASURES), GOLD_KEY, "left")
        .join(old_counts, GOLD_KEY, "left")
        .fillna(0, ["tick_count", "old_tick_count"])
        .select(
            change_type.otherwise("update").alias("change_type"),
            *FACT_COLUMNS,
            "old_tick_count",
        ),
    )
    is_delete = F.col("change_type") == "delete"
    facts = with_audit_timestamp(changes.filter(~is_delete).select(*FACT_COLUMNS))
    gold.upsert(facts, GOLD_KEY, deletes=changes.filter(is_delete), days=days)
    return changes
