"""Export daily prices for reporting tools as CSV files partitioned by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.plans.gold import build_daily_facts
from tickstrata.sources.files import staging_name
from tickstrata.sources.warehouse import Warehouse

EXPORT = "daily_prices"
_SCHEMA_FILE = "_schema.sql"
# RFC 4180 quoting. Null is written as an empty field and an empty string as "".
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def pivot_daily_prices(
    ticks: DataFrame, listed_assets: DataFrame, feed: Feed = DEFAULT_FEED
) -> DataFrame:
    """Pivot to one row per trade date and asset, with its display name and each currency's close and average."""
    pivot_columns = {
        f"{measure}_{code.lower()}": F.max(
            F.when(F.col("currency") == code, F.col(f"daily_{measure}"))
        )
        for measure in ("close", "avg")
        for code in feed.currency_codes
    }
    return (
        build_daily_facts(ticks.filter(F.col("currency").isin(feed.currency_codes)))
        .groupBy("trade_date", "asset")
        .agg(*[expr.alias(name) for name, expr in pivot_columns.items()])
        .join(listed_assets, "asset", "left")
        .select("trade_date", "asset", "display_name", *pivot_columns)
    )


def export_report(warehouse: Warehouse, report: DataFrame) -> str:
    """Write the report to a staging directory, swap it in once complete, and return the stable export path."""
    exports = warehouse.folder("exports")
    staging_dir = staging_name()
    with_month = report.withColumn(
        "month", F.substring(F.col("trade_date").cast("string"), 1, 7)
    )
    with_month.hint("rebalance", "month").write.partitionBy("month").options(
        **_CSV
    ).csv(f"{exports.path}/{staging_dir}")
    exports.create_text(f"{staging_dir}/{_SCHEMA_FILE}", report.schema.toDDL())
    exports.swap_in(staging_dir, EXPORT)
    return f"{exports.path}/{EXPORT}"


def read_report(warehouse: Warehouse) -> DataFrame:
    """Read the current export using its saved schema."""
    exports = warehouse.folder("exports")
    schema = StructType.fromDDL(exports.read_text(f"{EXPORT}/{_SCHEMA_FILE}"))
    # Spark reads any string equal to ``nullValue`` as null, even if quoted, so use a sentinel that matches no data.
    reader = warehouse.spark.read.schema(schema).options(
        **_CSV, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.csv(f"{exports.path}/{EXPORT}").select(*schema.names)
