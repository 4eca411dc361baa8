"""A verified archive of bronze, partitioned by ingestion date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.clock import utc_date
from tickstrata.sources import schemas
from tickstrata.sources.files import staging_name
from tickstrata.sources.warehouse import Warehouse

ARCHIVE = "bronze"
_SCHEMA = f"{schemas.BRONZE}, ingest_date date"


class ArchiveMismatchError(RuntimeError):
    """Raised when a staged partition's row count does not match bronze."""


def archive_bronze(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Archive every UTC ingestion date in ``bronze``, which must contain all rows for those dates.

    The archive is a plain Parquet dataset, ``archive/bronze/ingest_date=...``. Staged partitions replace existing
    ones only after their row counts are verified, so a failed copy never overwrites a good one. Other
    partitions are left untouched.
    """
    archive_root = warehouse.folder("archive")
    staging_dir = staging_name()
    dated_df = bronze.withColumn("ingest_date", utc_date("_ingested_at"))
    # Bronze files are written in ingestion order, so each covers few dates and no shuffle is needed.
    dated_df.write.partitionBy("ingest_date").parquet(
        f"{archive_root.path}/{staging_dir}"
    )

    staged_counts = _rows_per_date(
        warehouse.spark.read.schema(_SCHEMA).parquet(
            f"{archive_root.path}/{staging_dir}"
        )
    )
    mismatched_dates = sorted(
        {day for day, _ in staged_counts.items() ^ _rows_per_date(dated_df).items()}
    )
    if mismatched_dates:
        raise ArchiveMismatchError(
            f"row counts differ from bronze on {', '.join(map(str, mismatched_dates))}"
        )
    archive_root.make(ARCHIVE)
    for partition in archive_root.names(staging_dir):
        archive_root.swap_in(f"{staging_dir}/{partition}", f"{ARCHIVE}/{partition}")


def _rows_per_date(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("ingest_date").count().collect())


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archived rows, including the ``ingest_date`` partition column."""
    return warehouse.spark.read.schema(_SCHEMA).parquet(
        warehouse.location("archive", ARCHIVE)
    )


def archive_inventory(archive_df: DataFrame) -> DataFrame:
    """Summarize deliveries, distinct messages, null payloads, payload bytes and ingestion time range per date."""
    return archive_df.groupBy("ingest_date").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_if(F.isnull("raw_payload")).alias("null_payloads"),
        F.coalesce(F.sum(F.octet_length("raw_payload")), F.lit(0)).alias(
            "payload_bytes"
        ),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
