"""Spark catalog helpers that let users and tools query tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(
    df: DataFrame, schema: str, name: str, storage_root: str | None = None
) -> str:
    """Create or overwrite ``schema.name`` and return the qualified table name.

    Creates an external table under ``storage_root`` if given, and a managed table otherwise.
    """
    df.sparkSession.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", {"schema": schema}
    )
    writer = df.write.format("parquet").mode("overwrite")
    if storage_root is not None:
        writer = writer.option("path", f"{storage_root}/{schema}/{name}")
    writer.saveAsTable(f"{schema}.{name}")
    return f"{schema}.{name}"


def table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location from the catalog."""
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table})
    return details.filter(F.col("col_name") == "Location").collect()[-1]["data_type"]
