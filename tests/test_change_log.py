"""Tests for the silver change log: its contents, and crash recovery without lost or duplicate entries."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_bronze_df,
    crash_at_commit,
    payload,
    records,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tickstrata.plans.erase import erase_asset
from tickstrata.plans.silver import run_silver
from tickstrata.sources.change_log import NEW_ROW_CHANGE_TYPES, compute_changes
from tickstrata.sources.literal import literal_table


def replay_change_log(warehouse):
    """Reconstruct the silver rows from the change log alone, keyed by primary key."""
    rows_by_key = {}
    for entry in records(
        warehouse.silver_changes.read().orderBy(
            "version", F.col("change_type").isin(*NEW_ROW_CHANGE_TYPES)
        )
    ):
        _ = entry.pop("version")
        change_type = entry.pop("change_type")
        if change_type in NEW_ROW_CHANGE_TYPES:
            assert rows_by_key.setdefault(entry["primary_key"], entry) is entry
        else:
            assert rows_by_key.pop(entry["primary_key"]) == entry
    return rows_by_key


def read_silver_by_key(warehouse):
    return {row["primary_key"]: row for row in records(warehouse.silver.read())}


def test_only_changed_rows_are_logged(spark):
    unchanged_rows = [("null", None), ("nan", math.nan), (None, 1.0)]
    old_df = literal_table(
        spark,
        [*unchanged_rows, ("gone", 1.0), ("blanked", 2.0)],
        "id string, price double",
    )
    new_df = literal_table(
        spark,
        [*unchanged_rows, ("new", None), ("blanked", None)],
        "id string, price double",
    )
    assert to_sorted_tuples(compute_changes(old_df, new_df, ["id"])) == [
        ("delete", "gone", 1),
        ("insert", "new", None),
        ("update_after", "blanked", None),
        ("update_before", "blanked", 2),
    ]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_crash_recovery_does_not_lose_or_duplicate_entries(spark, warehouse, after):
    deliveries = [
        ("1", payload(usd=1), utc(2026, 3, 1)),
        ("1", payload(usd=2), utc(2026, 3, 2)),
    ]
    run_silver(warehouse, make_bronze_df(spark, deliveries[0]))
    initial_files = set(warehouse.silver_changes.read().inputFiles())
    with crash_at_commit("silver/prices", after):
        run_silver(warehouse, make_bronze_df(spark, *deliveries))
    assert set(warehouse.silver_changes.read().inputFiles()) == initial_files
    for _ in range(2):
        run_silver(
            warehouse,
            make_bronze_df(
                spark, *deliveries, ("2", payload("ethereum"), utc(2026, 3, 3))
            ),
        )
    assert (
        replay_change_log(warehouse) == read_silver_by_key(warehouse)
        and warehouse.silver_changes.read().count() == 2 + 4 + 2
    )
    with crash_at_commit("silver/prices", after):
        erase_asset(warehouse, "ethereum")
    erase_asset(warehouse, "ethereum")
    assert replay_change_log(warehouse) == read_silver_by_key(
        warehouse
    ) and initial_files < set(warehouse.silver_changes.read().inputFiles())


def test_rebuild_logs_changed_rows_and_compaction_logs_nothing(spark, warehouse):
    ticks = [tick(message_id, datetime(2026, 1, 1), 1.0) for message_id in range(3)]
    warehouse.silver.replace(make_silver_df(spark, *ticks[:2]))
    warehouse.silver.replace(make_silver_df(spark, *ticks[1:]))
    warehouse.silver.compact()
    assert to_sorted_tuples(
        warehouse.silver_changes.read().select("version", "change_type", "message_id")
    ) == [
        (1, "insert", "0"),
        (1, "insert", "1"),
        (2, "delete", "0"),
        (2, "insert", "2"),
    ]
