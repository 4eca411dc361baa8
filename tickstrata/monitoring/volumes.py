"""Column profiling, row count anomaly detection and sketch-based estimates."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tickstrata import tuning
from tickstrata.functions.clock import utc_date
from tickstrata.operators.skew import MAX_PIECES
from tickstrata.plans.messages import parse_messages
from tickstrata.sources.scratch import materialize
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7
# Log2 of the number of hashes per sketch: 128 KB a day for a standard error of 0.8%.
SKETCH_LOG_ENTRIES = 14

_CHUNKS_PER_PARTITION = 10
# A value that fills a chunk is sampled 16 times on average, with a 1 in 10,000 chance of fewer than 4.
_DRAWS_PER_PIECE, _FREQUENT_DRAWS = 16, 4


def profile_columns(df: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Compute null count, exact distinct count, top frequency and numeric min/max per column and non-null ``period``.

    Each column is aggregated separately, and the partition count scales with the row count to bound the values
    per task. Sampling only identifies frequent values, which are pre-aggregated before the shuffle to avoid
    skew; every row is still counted. ``df`` is scanned more than once.
    """
    row_count = df.count()
    chunk_size = max(tuning.block_rows(df.sparkSession), row_count // MAX_PIECES)
    num_partitions = row_count // (_CHUNKS_PER_PARTITION * chunk_size) + 1
    hot_keys = F.broadcast(_find_frequent_values(df, period, chunk_size))
    counts = reduce(
        DataFrame.union,
        [
            _count_values(df, period, field, hot_keys, num_partitions)
            for field in df.schema
        ],
    )
    occurrences = F.col("occurrences")
    has_value = F.col("has_value")
    return counts.groupBy(F.col("period").alias(period_name), "column_name").agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(occurrences)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, occurrences).otherwise(0)).alias("top_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def _value_hash(period: Column, column_name: str) -> Column:
    return F.xxhash64(F.lit(column_name), period, column_name)


def _find_frequent_values(df: DataFrame, period: Column, chunk_size: int) -> DataFrame:
    """Return the ``value_hash`` of sampled values that may occur ``chunk_size`` times in one column and period."""
    sample = df.sample(min(1.0, _DRAWS_PER_PIECE / chunk_size), seed=0)
    hashes = F.explode(F.array(*[_value_hash(period, name) for name in df.columns]))
    sample_counts = (
        sample.select(hashes.alias("value_hash")).groupBy("value_hash").count()
    )
    return materialize(
        sample_counts.filter(F.col("count") >= _FREQUENT_DRAWS).drop("count")
    )


def _count_values(
    df: DataFrame,
    period: Column,
    field: StructField,
    hot_keys: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Count the ``occurrences`` of each value in a column, including null, per ``period``."""
    group_keys = ["period", "value"]
    values = df.select(period, field.name, _value_hash(period, field.name)).toDF(
        *group_keys, "value_hash"
    )
    frequent_values = values.join(hot_keys, "value_hash", "left_semi")
    rare_values = values.join(hot_keys, "value_hash", "left_anti").repartition(
        num_partitions, *group_keys
    )
    null_col = F.lit(None).cast("double")
    number = (
        F.nanvl(F.col("value").cast("double"), null_col)
        if isinstance(field.dataType, NumericType)
        else null_col
    )
    counts = (
        frequent_values.groupBy(*group_keys)
        .count()
        .union(rare_values.groupBy(*group_keys).count())
    )
    return counts.select(
        "period",
        F.lit(field.name).alias("column_name"),
        F.col("count").alias("occurrences"),
        F.isnotnull("value").alias("has_value"),
        number.alias("number"),
    )


def profile_by_month(silver: DataFrame) -> DataFrame:
    """Profile the silver columns by UTC ingestion month."""
    return profile_columns(
        silver, F.trunc(utc_date("_ingested_at_utc"), "month"), "ingest_month"
    )


def find_row_count_anomalies(
    silver: DataFrame, factor: int = 4, min_prior_rows: int = 14
) -> DataFrame:
    """Find dates when an asset's row count is more than ``factor`` times above or below its prior-week daily mean.

    Each daily count is exploded across the next seven dates, which also creates rows for dates with no data.
    """
    ingest_date = utc_date("_ingested_at_utc")
    count, day_offset = F.col("count"), F.col("ahead")
    day_rows = F.col("row_count")
    prior_rows = F.col("prior_week_rows")
    return (
        silver.filter(F.isnotnull("asset"))
        .groupBy("asset", ingest_date.alias("landed_on"))
        .count()
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK))))
        .groupBy("asset", F.date_add("landed_on", day_offset).alias("ingest_date"))
        .agg(
            F.sum(F.when(day_offset == 0, count).otherwise(0)).alias("row_count"),
            F.sum(F.when(day_offset > 0, count).otherwise(0)).alias("prior_week_rows"),
        )
        .filter(
            (prior_rows >= min_prior_rows)
            & (F.col("ingest_date") <= silver.agg(F.max(ingest_date)).scalar())
        )
        .withColumn(
            "kind",
            F.when(day_rows * DAYS_PER_WEEK * factor < prior_rows, "drop").when(
                day_rows * DAYS_PER_WEEK > prior_rows * factor, "surge"
            ),
        )
        .filter(F.isnotnull("kind"))
    )


def update_daily_sketches(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Upsert a sketch of message ids per ingestion date. ``bronze`` must contain all rows for each date it covers.

    Uses theta sketches, whose unions are unaffected by row order or duplicates.
    """
    sketch_table = warehouse.table("audit", "message_sketches")
    daily_sketches = bronze.groupBy(utc_date("_ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("deliveries"),
        F.theta_sketch_agg(F.xxhash64("message_id"), SKETCH_LOG_ENTRIES).alias(
            "sketch"
        ),
    )
    sketch_table.upsert(daily_sketches, ["ingest_date"])
    return sketch_table


def estimate_distinct_messages(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct message counts per date from the stored sketches alone."""
    window = Window.orderBy(F.unix_date("ingest_date"))
    frame_starts = {
        "messages_day": 0,
        "messages_7d": 1 - DAYS_PER_WEEK,
        "messages_to_date": Window.unboundedPreceding,
    }
    union = F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES)
    estimates = {
        name: F.theta_sketch_estimate(union.over(window.rangeBetween(start, 0)))
        for name, start in frame_starts.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def find_frequent_assets(
    bronze: DataFrame, min_share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find all assets with at least ``min_share`` of deliveries, excluding any below ``min_share - max_error``.

    Runs in one pass using a frequent-items sketch, whose count error is at most ``3.5 / sketch_size`` of the total.
    """
    sketch_size = math.ceil(4 * 3.5 / max_error)
    threshold = min_share - max_error / 2
    top_assets = F.call_function(
        "approx_top_k",
        F.col("asset"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(sketch_size),
    )
    return (
        parse_messages(bronze)
        .filter(F.isnotnull("asset"))
        .agg(top_assets.alias("frequent"), F.count("*").alias("total_deliveries"))
        .select(
            F.inline("frequent").alias("asset", "estimated_deliveries"),
            "total_deliveries",
        )
        .filter(F.col("estimated_deliveries") >= threshold * F.col("total_deliveries"))
    )
