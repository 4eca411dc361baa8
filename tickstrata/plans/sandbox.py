"""Create stratified samples and full catalog copies of silver for exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.operators.dedup import top_per_key
from tickstrata.sources.catalog import overwrite_table, table_location
from tickstrata.sources.scratch import materialize


def balanced_sample(
    silver: DataFrame, messages_per_asset: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``messages_per_asset`` messages for each asset and return all their rows.

    Stratifying by asset gives rare and frequent assets equal weight. Messages with the lowest seeded ID
    hashes are selected, so the sample does not depend on row order or partitioning. Messages with a
    null asset form their own stratum.
    """
    messages = silver.groupBy("message_id").agg(F.min("asset").alias("asset"))
    sampled = top_per_key(
        messages,
        ["asset"],
        [F.xxhash64(F.lit(seed), "message_id"), "message_id"],
        messages_per_asset,
        "_draw",
    )
    return silver.join(
        materialize(sampled.select("message_id")), "message_id", "left_semi"
    ).select(*silver.columns)


def copy_to_schemas(df: DataFrame, name: str, external_root: str) -> dict[str, str]:
    """Overwrite ``bronze.<name>``, stored under ``external_root``, and the managed table ``sandbox.<name>``."""
    return {
        "bronze": overwrite_table(df, "bronze", name, external_root),
        "sandbox": overwrite_table(df, "sandbox", name),
    }


def describe_copy(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Read a catalog copy of silver by name and return its summary statistics, location and run metadata."""
    return spark.table(table).agg(
        F.lit(schema).alias("schema_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("asset").alias("asset_count"),
        F.max("_ingested_at_utc").alias("newest"),
        F.lit(table_location(spark, table)).alias("location"),
        F.current_user().alias("run_user"),
        F.current_catalog().alias("run_catalog"),
        F.current_timestamp().alias("run_at"),
    )


def verify_storage(silver: DataFrame, name: str, external_root: str) -> DataFrame:
    """Verify the storage configuration by copying silver to an external and a managed schema and describing both."""
    tables = copy_to_schemas(silver, name, external_root)
    external, managed = (
        describe_copy(silver.sparkSession, schema, table)
        for schema, table in tables.items()
    )
    return external.union(managed)
