"""Aggregate silver into gold: daily OHLC and average prices per asset and currency."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.keys import surrogate_key
from tickstrata.operators.bars import bar_measures, make_bars
from tickstrata.sources.days import DayFilter, days_between, days_since
from tickstrata.sources.manifest import Step
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

GOLD_KEY = ["daily_summary_pk"]
GROUP = ["trade_date", "asset", "currency"]
MEASURES = [
    "daily_open",
    "daily_high",
    "daily_low",
    "daily_close",
    "daily_avg",
    "peak_24h_volume",
    "tick_count",
]
FACT_COLUMNS = [*GOLD_KEY, *GROUP, *MEASURES]
AUDIT_COLUMN = "_transformed_at_utc"
DEFAULT_LOOK_BACK_DAYS = 1


def with_trade_date(silver: DataFrame) -> DataFrame:
    """Add ``trade_date``, the local date of each quote."""
    return silver.withColumn("trade_date", F.col("event_time_aest").cast("date"))


def daily_bars(silver: DataFrame, tie_break: str = "message_id") -> DataFrame:
    """Aggregate to one bar per trade date, asset and currency. All rows are included, even those with null keys."""
    return make_bars(with_trade_date(silver), GROUP, ["event_time_aest", tie_break])


def to_facts(bars: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert daily bars to gold rows. Quotes with no event time can't be ordered, so their open and close are null."""
    facts = bars.select(
        surrogate_key(*GROUP).alias(*GOLD_KEY),
        *GROUP,
        *bar_measures("daily_{}"),
        *extra_columns,
    )
    has_date = F.isnotnull("trade_date")
    return facts.withColumns(
        {name: F.when(has_date, F.col(name)) for name in ("daily_open", "daily_close")}
    )


def build_daily_facts(silver: DataFrame, tie_break: str = "message_id") -> DataFrame:
    """Aggregate ``silver`` into gold rows, ordering quotes with the same event time by ``tie_break``."""
    return to_facts(daily_bars(silver, tie_break))


def with_audit_timestamp(facts: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the audit column recording when the rows were computed. Defaults to the current timestamp."""
    return facts.withColumn(
        AUDIT_COLUMN, F.current_timestamp() if at is None else F.lit(at)
    )


def _read_silver_days(
    warehouse: Warehouse, silver: DataFrame | None, days: DayFilter | None
) -> DataFrame:
    """Read ``silver``, or the warehouse's silver table if it is None, with an optional day filter."""
    if silver is None:
        return warehouse.silver.read(days)
    return silver if days is None else silver.filter(days(warehouse.silver.day))


def run_gold(
    warehouse: Warehouse,
    silver: DataFrame | None = None,
    *,
    full_refresh: bool = False,
    look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
    at: datetime | None = None,
    step: Step | None = None,
) -> Table:
    """Recompute and upsert gold from ``look_back_days`` before its latest trade date, or run a full refresh.

    ``silver`` defaults to the warehouse's silver table. If gold has no trade date yet, all rows are processed.
    Otherwise, late-arriving data is ignored for groups before the lookback window or with a null date.
    ``repair_gold`` and the streaming refresh do not have this limitation.
    """
    gold = warehouse.gold
    latest_date = None if full_refresh else gold.greatest("trade_date")
    days = (
        None
        if latest_date is None
        else days_since(latest_date - timedelta(days=look_back_days))
    )
    facts = with_audit_timestamp(
        build_daily_facts(_read_silver_days(warehouse, silver, days)), at
    )
    if full_refresh:
        gold.replace(facts, step)
    else:
        gold.upsert(facts, GOLD_KEY, days=days, step=step)
    return gold


def restate_range(
    warehouse: Warehouse,
    listed_assets: DataFrame,
    start_date: date,
    end_date: date,
    silver: DataFrame | None = None,
) -> Table:
    """Atomically overwrite an inclusive date range in gold, using only listed assets and in-range prices."""
    gold = warehouse.gold
    days = days_between(start_date, end_date)
    valid_ticks = _read_silver_days(warehouse, silver, days).filter(
        F.col("price").between(0, warehouse.feed.max_price)
    )
    facts = (
        build_daily_facts(valid_ticks)
        .join(listed_assets, "asset", "left_semi")
        .select(*FACT_COLUMNS)
    )
    gold.replace_days(with_audit_timestamp(facts), days)
    return gold
