"""Delete a delisted asset from the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickstrata.plans.silver import delisted_assets
from tickstrata.sources.literal import literal_table
from tickstrata.sources.warehouse import Warehouse


def erase_asset(warehouse: Warehouse, asset: str) -> None:
    """Delete rows that exactly match ``asset`` from silver and gold, rewriting only the affected files.

    Deleting from silver first stops a gold run from restoring the asset. An interrupted run is safe to retry.
    Bronze retains the raw messages, so a full refresh restores the asset; :func:`delist_asset` prevents that.
    """
    for table in (warehouse.silver, warehouse.gold):
        table.delete_where(F.col("asset") == asset)


def delist_asset(warehouse: Warehouse, asset: str) -> None:
    """Erase an asset and exclude it from silver. Each silver job applies the exclusion from its next start."""
    delisted_assets(warehouse).upsert(
        literal_table(warehouse.spark, [(asset,)], "asset string"), ["asset"]
    )
    erase_asset(warehouse, asset)


def relist_asset(warehouse: Warehouse, asset: str) -> None:
    """Allow an asset's new messages into silver again. Run a full refresh to restore its history from bronze."""
    delisted_assets(warehouse).delete_where(F.col("asset") == asset)
