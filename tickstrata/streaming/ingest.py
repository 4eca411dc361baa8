"""Ingest messages from the topic into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.plans.messages import decode_deliveries
from tickstrata.sources.streams import LandingTable, StreamSource
from tickstrata.sources.warehouse import Warehouse


def to_bronze(topic: DataFrame) -> DataFrame:
    """Decode deliveries and add the batch's ingestion timestamp, without parsing payloads or dropping rows."""
    return decode_deliveries(topic).withColumn("_ingested_at", F.current_timestamp())


def run_bronze(warehouse: Warehouse, source: StreamSource) -> LandingTable:
    """Append all deliveries not yet ingested to the environment's bronze table, then stop.

    Writes are exactly-once, even if the previous run failed between writing a batch and committing it.
    """
    bronze_table = warehouse.bronze
    bronze_table.land(to_bronze(source.open(warehouse.spark)))
    return bronze_table
