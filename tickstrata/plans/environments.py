"""Build separate dev, test and prd layers from one shared feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.json_text import may_contain
from tickstrata.plans.gold import run_gold
from tickstrata.plans.messages import parse_messages
from tickstrata.plans.silver import run_silver
from tickstrata.sources.warehouse import DEFAULT_ENVIRONMENT, ENVIRONMENTS, Warehouse


def filter_by_environment(raw_messages: DataFrame, environment: str) -> DataFrame:
    """Filter messages by the environment in their metadata. Missing or unknown values map to the default."""
    payload = F.col("raw_payload")
    message_env = F.col("environment")
    if environment != DEFAULT_ENVIRONMENT:
        raw_messages = raw_messages.filter(may_contain(payload, environment))
    target_env = F.when(message_env.isin(*ENVIRONMENTS), message_env).otherwise(
        DEFAULT_ENVIRONMENT
    )
    return (
        parse_messages(raw_messages, metadata=["environment"])
        .filter(target_env == environment)
        .select(*raw_messages.columns)
    )


def build_environment(warehouse: Warehouse, raw_messages: DataFrame) -> None:
    """Ingest this environment's rows from a bronze stream, then update its silver and gold tables."""
    warehouse.bronze.land(filter_by_environment(raw_messages, warehouse.environment))
    run_silver(warehouse)
    run_gold(warehouse)


def count_layer_rows(warehouse: Warehouse) -> DataFrame:
    """Return the table name and row count of each layer."""

    def count_rows(layer: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(warehouse.environment).alias("environment"),
            F.lit(layer).alias("layer"),
            F.lit(warehouse.table_name(layer)).alias("table_name"),
            F.count("*").alias("row_count"),
        )

    bronze = warehouse.bronze.read()
    silver = warehouse.silver.read()
    gold = warehouse.gold.read()
    return (
        count_rows("bronze", bronze)
        .union(count_rows("silver", silver))
        .union(count_rows("gold", gold))
    )
