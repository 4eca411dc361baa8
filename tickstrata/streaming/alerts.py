"""Alerts on large price moves, evaluated in ingestion order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    ORDER,
    SERIES_KEYS,
    EVENT_TIME_COLUMN,
    filter_valid_ticks,
)
from tickstrata.functions.clock import micros_to_ntz, ntz_to_micros
from tickstrata.operators.blocks import split_into_blocks
from tickstrata.sources.manifest import Step
from tickstrata.sources.scratch import materialize
from tickstrata.sources.streams import drain
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

DEFAULT_BAND = (0.95, 1.05)
ALERT_COLUMNS = [
    "primary_key",
    *SERIES_KEYS,
    EVENT_TIME_COLUMN,
    "previous_price",
    "price",
    "change_ratio",
]
_INGESTION_ORDER = ["_ingested_at_utc", *ORDER]


def _precedence() -> Column:
    """Return a sort key whose minimum is the last accepted tick: latest event time, then earliest ingestion."""
    return F.struct(
        (-ntz_to_micros(EVENT_TIME_COLUMN)).alias("age"),
        "_ingested_at_utc",
        "message_id",
        "price",
    )


def _alerts_and_block_ends(ticks_df: DataFrame, band: tuple[float, float]) -> DataFrame:
    """Return only the ticks that raise an alert or end a block, each with the ``last_accepted`` tick as of that row."""
    blocks = split_into_blocks(ticks_df, SERIES_KEYS, _INGESTION_ORDER)
    current_tick = _precedence()
    previous_tick = F.col("known")
    change_ratio = F.col("price") / previous_tick["price"]
    derived_columns = {
        "previous_price": previous_tick["price"],
        "change_ratio": change_ratio,
        "is_alert": (current_tick["age"] < previous_tick["age"])
        & ~change_ratio.between(*band),
        "ends_block": F.lead("price").over(blocks.within_block).isNull(),
    }
    return (
        blocks.with_least_before("known", current_tick)
        .withColumns(derived_columns)
        .filter(F.col("is_alert") | F.col("ends_block"))
        .select(
            *ALERT_COLUMNS,
            "is_alert",
            F.least(previous_tick, current_tick).alias("last_accepted"),
        )
    )


def stream_alerts(
    warehouse: Warehouse, silver: DataFrame, band: tuple[float, float] = DEFAULT_BAND
) -> Table:
    """Append to ``gold.move_alerts`` each accepted tick whose price ratio to the previous one is outside ``band``.

    ``silver`` must stream in ingestion order. A tick is accepted if it is newer than all earlier ticks in its
    series, so late and republished quotes raise no alerts. Each series' last accepted tick is kept in a state
    table; its ingestion time is null, so it sorts before the next batch. Per-key stateful operators are
    avoided because they would send a hot series' whole batch through one task.
    """
    alerts_table = warehouse.table(
        "gold", "move_alerts", F.col(EVENT_TIME_COLUMN).cast("date")
    )
    state_table = warehouse.table("audit", "move_alerts_last_prices")

    def process_batch(ticks_df: DataFrame, step: Step) -> None:
        if state_table.exists():
            ticks_df = ticks_df.unionByName(
                state_table.read(), allowMissingColumns=True
            )
        flagged_df = materialize(_alerts_and_block_ends(ticks_df, band))
        alerts_table.append(
            flagged_df.filter(F.col("is_alert")).select(*ALERT_COLUMNS), step
        )
        latest_df = flagged_df.groupBy(*SERIES_KEYS).agg(
            F.min("last_accepted").alias("tick")
        )
        state_table.replace(
            latest_df.select(
                *SERIES_KEYS,
                micros_to_ntz(-F.col("tick.age")).alias(EVENT_TIME_COLUMN),
                "tick.price",
            ),
            step,
        )

    drain(
        filter_valid_ticks(silver, warehouse.feed).drop("volume"),
        warehouse.checkpoint("gold", "move_alerts"),
        process_batch,
    )
    return alerts_table
