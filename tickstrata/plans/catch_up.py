"""Catch-up for missed nightly runs."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tickstrata.plans.gold import run_gold
from tickstrata.plans.silver import run_silver
from tickstrata.sources.manifest import Step
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

NIGHTLY_AT = time(2, 0)


def nightly_run_time(run_date: date, time_zone: str) -> datetime:
    """Return the scheduled UTC start for a local date, using the earlier instant if the local time is ambiguous."""
    return datetime.combine(run_date, NIGHTLY_AT, ZoneInfo(time_zone)).astimezone(UTC)


def replay_nightly_runs(
    warehouse: Warehouse, bronze: DataFrame | None, start_date: date, end_date: date
) -> Table:
    """Run silver and gold for each date in the inclusive range, using only data ingested before that night's run.

    Without ``bronze``, each run reads only the days it needs from the warehouse's bronze table. Gold rows are
    stamped with their run's scheduled time. A run is marked complete in the same commit that updates gold, so
    calling this again resumes from the first incomplete run.
    """
    gold = warehouse.gold
    for ordinal in range(start_date.toordinal(), end_date.toordinal() + 1):
        nightly_step = Step("nightly", ordinal)
        if not gold.has_applied(nightly_step):
            scheduled_at = nightly_run_time(
                date.fromordinal(ordinal), warehouse.feed.zone
            )
            run_silver(warehouse, bronze, before=scheduled_at)
            run_gold(warehouse, at=scheduled_at, step=nightly_step)
    return gold
