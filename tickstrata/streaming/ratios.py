"""Compute each asset's per-minute price ratio to the lead asset from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import ORDER, EVENT_TIME_COLUMN
from tickstrata.functions.clock import MINUTE, floor_timestamp_ntz
from tickstrata.operators.bars import get_last_per_key
from tickstrata.sources.days import days_in
from tickstrata.sources.manifest import Step
from tickstrata.sources.scratch import materialize
from tickstrata.sources.streams import drain
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

RATIO_KEY = ["asset", "minute_start"]


def _minute_closes(rows: DataFrame) -> DataFrame:
    return get_last_per_key(rows, RATIO_KEY, ORDER, ["price"])


def _compute_ratios(closes: DataFrame, lead_asset: str) -> DataFrame:
    is_lead = F.col("asset") == lead_asset
    lead_closes = closes.filter(is_lead).select(
        "minute_start", F.col("price").alias("lead_close")
    )
    ratio = F.col("price") / F.col("lead_close")
    joined_closes = closes.filter(~is_lead).join(lead_closes, "minute_start")
    return joined_closes.select(
        *RATIO_KEY,
        F.col("price").alias("close_price"),
        "lead_close",
        ratio.alias("ratio"),
    )


def stream_ratios(
    warehouse: Warehouse, lead_ticks: DataFrame, other_ticks: DataFrame
) -> Table:
    """Maintain ``gold.minute_ratios`` from ticks for the lead asset and the other assets in a single currency.

    Either stream may run ahead and a late tick updates its minute, which a stream-stream join cannot express.
    Instead, both are merged into one table of minute closes, and ratios are recomputed for the affected minutes.
    """
    partition_date = F.col("minute_start").cast("date")
    closes_table = warehouse.table("gold", "minute_closes", partition_date)
    ratios_table = warehouse.table("gold", "minute_ratios", partition_date)

    def process_batch(batch: DataFrame, step: Step) -> None:
        batch_closes = materialize(_minute_closes(batch))
        days = days_in(batch_closes, partition_date)
        closes_table.fold(batch_closes, RATIO_KEY, _minute_closes, days=days, step=step)
        affected_closes = closes_table.read(days).join(
            batch_closes.select("minute_start").distinct(), "minute_start", "left_semi"
        )
        ratios_table.upsert(
            _compute_ratios(affected_closes, warehouse.feed.lead_asset),
            RATIO_KEY,
            days=days,
            step=step,
        )

    ticks = lead_ticks.unionByName(other_ticks).select(
        "asset",
        floor_timestamp_ntz(EVENT_TIME_COLUMN, MINUTE).alias("minute_start"),
        *ORDER,
        "price",
    )
    drain(ticks, warehouse.checkpoint("gold", "minute_ratios"), process_batch)
    return ratios_table
