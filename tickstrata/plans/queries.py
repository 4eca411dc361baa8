"""Standalone batch jobs. Each reads a data directory, runs in a temporary warehouse and returns its result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata import config
from tickstrata.analytics.ticks import filter_valid_ticks
from tickstrata.feed import Currency, Feed
from tickstrata.functions.clock import local_date
from tickstrata.operators.checks import run_checks
from tickstrata.operators.parallelism import run_concurrently
from tickstrata.plans import (
    archive,
    backfill,
    environments,
    expectations,
    export,
    gold,
    quarantine,
    responses,
    silver,
)
from tickstrata.plans.build import run_all_layers, run_build, store_silver_failures
from tickstrata.plans.catch_up import replay_nightly_runs
from tickstrata.plans.dimension import build_asset_dimension
from tickstrata.plans.erase import delist_asset, erase_asset
from tickstrata.plans.repair import merge_and_repair
from tickstrata.plans.sandbox import balanced_sample
from tickstrata.sources import datasets
from tickstrata.sources.replay import replay
from tickstrata.sources.streams import StreamSource, drain
from tickstrata.sources.views import describe_by_name
from tickstrata.sources.warehouse import ENVIRONMENTS, Warehouse
from tickstrata.streaming.publisher import stream_messages

FIRST_GOLD_RUN = datetime(2026, 2, 10, tzinfo=UTC)
BUILD_TIME = datetime(2026, 4, 7, tzinfo=UTC)
LATE_BUILD_TIME = datetime(2026, 4, 7, 14, tzinfo=UTC)
EARLIER_SILVER_RUNS = (
    datetime(2026, 3, 25, tzinfo=UTC),
    datetime(2026, 4, 5, tzinfo=UTC),
)


def build_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per valid entry in the archived responses."""
    warehouse = Warehouse.temporary(spark)
    return responses.publish_messages(
        warehouse, datasets.responses(spark, data_dir), f"{warehouse.root}/topic"
    )


def all_currency_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and volumes for every currency in the responses."""
    return responses.quotes_in_any_currency(datasets.responses(spark, data_dir))


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all bronze rows."""
    return silver.run_silver(
        Warehouse.temporary(spark), datasets.bronze(spark, data_dir), full_refresh=True
    ).read()


def _warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.silver.adopt(datasets.silver(spark, data_dir))
    return warehouse


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze rows past the high-water mark into the existing silver table."""
    warehouse = _warehouse_with_silver(spark, data_dir)
    return silver.run_silver(warehouse, datasets.bronze(spark, data_dir)).read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows with their rejection reason and raw payload."""
    bronze = datasets.bronze(spark, data_dir)
    listed_assets = datasets.listed_assets(spark, data_dir)
    quarantined = quarantine.run_silver_with_quarantine(
        Warehouse.temporary(spark), bronze, listed_assets
    )
    return quarantined.select(*quarantine.QUARANTINE_COLUMNS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined payloads with repairs and return the outcome for each row."""
    warehouse = Warehouse.temporary(spark)
    listed_assets = datasets.listed_assets(spark, data_dir)
    quarantine.run_silver_with_quarantine(
        warehouse, datasets.bronze(spark, data_dir), listed_assets
    )
    return quarantine.replay_quarantine(warehouse, listed_assets)


def silver_change_log(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_SILVER_RUNS,
    optional_currency: str = "EUR",
) -> DataFrame:
    """Return the inserts, updates and deletes from a series of silver runs, streamed from the change log."""
    feed = Feed(optional_currencies=(Currency.named(optional_currency),))
    bronze = datasets.bronze(spark, data_dir)
    warehouse = replace(
        _warehouse_with_silver(spark, data_dir), feed=feed, logs_changes=True
    )
    run_no = (
        (F.col("version") - warehouse.silver.manifest.current().number)
        .cast("int")
        .alias("run_no")
    )
    for snapshot in (
        *(bronze.filter(F.col("_ingested_at") < cutoff) for cutoff in earlier_runs),
        bronze,
    ):
        silver.run_silver(warehouse, snapshot)
    sink = warehouse.table("audit", "received_changes")
    drain(
        warehouse.silver_changes.stream(),
        warehouse.checkpoint("audit", "received_changes"),
        sink.append,
    )
    return sink.read().select(run_no, "*").drop("version")


def silver_erase_asset(
    spark: SparkSession, data_dir: str, asset: str = "brulumrild-token"
) -> DataFrame:
    """Erase an asset from silver and gold and return the remaining rows of both."""
    warehouse = _warehouse_with_silver(spark, data_dir)
    gold.run_gold(warehouse)
    erase_asset(warehouse, asset)

    def select_output(
        layer: str,
        df: DataFrame,
        key_column: str,
        price_column: str,
        *extra_columns: str,
    ) -> DataFrame:
        id_columns = [F.lit(layer).alias("layer"), F.col(key_column).alias("row_key")]
        return df.select(
            *id_columns,
            "asset",
            "currency",
            "trade_date",
            F.col(price_column).alias("price"),
            *extra_columns,
        )

    ticks = select_output(
        "silver", gold.with_trade_date(warehouse.silver.read()), "primary_key", "price"
    )
    facts = select_output(
        "gold", warehouse.gold.read(), "daily_summary_pk", "daily_close", "tick_count"
    )
    return ticks.unionByName(facts, allowMissingColumns=True)


def silver_delist_asset(
    spark: SparkSession, data_dir: str, asset: str = "ethereum"
) -> DataFrame:
    """Delist an asset, merge new bronze rows that still include it, and return silver."""
    warehouse = _warehouse_with_silver(spark, data_dir)
    delist_asset(warehouse, asset)
    return silver.run_silver(warehouse, datasets.bronze(spark, data_dir)).read()


def silver_add_currency(
    spark: SparkSession, data_dir: str, currency_code: str = "EUR"
) -> DataFrame:
    """Backfill an additional currency from bronze into silver without a full refresh."""
    warehouse = Warehouse.temporary(spark)
    bronze = datasets.bronze(spark, data_dir)
    silver.run_silver(warehouse, bronze)
    return silver.add_currency(warehouse, bronze, Currency.named(currency_code)).read()


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each silver data quality check."""
    return run_checks(
        datasets.silver(spark, data_dir), expectations.build_silver_checks()
    ).to_frame(spark)


def silver_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level failures for each silver data quality check."""
    return store_silver_failures(_warehouse_with_silver(spark, data_dir))


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily OHLC and average prices from all silver rows."""
    return gold.run_gold(
        Warehouse.temporary(spark), datasets.silver(spark, data_dir), full_refresh=True
    ).read()


def _warehouse_with_gold(ticks: DataFrame, as_of: datetime) -> Warehouse:
    warehouse = Warehouse.temporary(ticks.sparkSession)
    gold.run_gold(warehouse, ticks.filter(F.col("_ingested_at_utc") < as_of))
    return warehouse


def gold_incremental_merge(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_GOLD_RUN
) -> DataFrame:
    """Build gold as of ``first_run``, then update it with one incremental run."""
    ticks = datasets.silver(spark, data_dir)
    return gold.run_gold(_warehouse_with_gold(ticks, first_run), ticks).read()


def gold_restate_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 1, 26),
    end_date: date = date(2026, 2, 8),
) -> DataFrame:
    """Build an earlier snapshot of gold, then restate a date range from cleaned ticks."""
    ticks = datasets.silver(spark, data_dir)
    listed_assets = datasets.listed_assets(spark, data_dir)
    table = gold.restate_range(
        _warehouse_with_gold(ticks, FIRST_GOLD_RUN),
        listed_assets,
        start_date,
        end_date,
        ticks,
    )
    is_restated = F.coalesce(
        F.col("trade_date").between(start_date, end_date), F.lit(False)
    )
    return table.read().select(*gold.FACT_COLUMNS, is_restated.alias("restated"))


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold inserts, updates and deletes caused by merging bronze into silver."""
    warehouse = _warehouse_with_silver(spark, data_dir)
    gold.run_gold(warehouse)
    return merge_and_repair(warehouse, datasets.bronze(spark, data_dir))


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each gold data quality check."""
    return run_checks(
        gold_full_refresh(spark, data_dir), expectations.build_gold_checks()
    ).to_frame(spark)


def daily_build(
    spark: SparkSession, data_dir: str, as_of: datetime = BUILD_TIME
) -> DataFrame:
    """Return the stage results of two builds: one that keeps all rows and one that filters out invalid rows."""
    bronze = datasets.bronze(spark, data_dir)

    def run_variant(variant: str) -> DataFrame:
        result = run_build(
            Warehouse.temporary(spark), as_of, bronze, screened=variant == "screened"
        )
        return result.to_frame(spark).select(F.lit(variant).alias("build"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, run_variant, ["raw", "screened"])
    )


def check_file_build(
    spark: SparkSession, data_dir: str, as_of: datetime = LATE_BUILD_TIME
) -> DataFrame:
    """Return the check results of two builds that differ only in their check file."""
    bronze = datasets.bronze(spark, data_dir)
    tables = {"listed_assets": datasets.listed_assets(spark, data_dir)}
    check_files = {
        "standard": config.STANDARD_CHECKS_PATH,
        "edited": config.LENIENT_CHECKS_PATH,
    }

    def run_with_check_file(name: str) -> DataFrame:
        result = run_build(
            Warehouse.temporary(spark),
            as_of,
            bronze,
            check_file=check_files[name],
            tables=tables,
        )
        return result.findings_frame(spark).select(F.lit(name).alias("check_file"), "*")

    check_results = reduce(
        DataFrame.union, run_concurrently(spark, run_with_check_file, list(check_files))
    )
    return check_results.withColumn(
        "failures", F.when(F.col("layer") != "bronze", F.col("failures"))
    )


def catalog_publish(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_SILVER_RUNS[-1]
) -> DataFrame:
    """Describe each layer by its catalog name from a separate session after each of two runs."""
    warehouse = replace(Warehouse.temporary(spark), catalog_prefix="scratch_")
    reader_session = spark.newSession()
    report = warehouse.table("audit", "published")
    batch_index = (F.col("_ingested_at") >= first_run).cast("int")
    for run_no, stream in enumerate(
        replay(datasets.bronze(spark, data_dir), batch_index, even_if_empty=(0, 1)),
        start=1,
    ):
        warehouse.bronze.land(stream)
        silver.run_silver(warehouse)
        gold.run_gold(warehouse)
        summaries = [
            describe_by_name(reader_session, warehouse.catalog_name(layer)).select(
                F.lit(layer).alias("layer"), "*"
            )
            for layer in ("bronze", "silver", "gold")
        ]
        report.append(
            reduce(DataFrame.union, summaries).select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    return report.read()


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic through all layers in one run and return gold."""
    warehouse = Warehouse.temporary(spark)
    run_all_layers(warehouse, datasets.topic_source(data_dir))
    return warehouse.gold.read()


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived responses, process them through all layers and return the daily facts."""
    warehouse = Warehouse.temporary(spark)
    topic = StreamSource(f"{warehouse.root}/topic")
    stream_messages(
        warehouse, datasets.responses_source(data_dir).open(spark), topic.path
    )
    run_all_layers(warehouse, topic)
    return warehouse.gold.read().select(*gold.FACT_COLUMNS)


def nightly_schedule_replay(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 4, 4),
    end_date: date = date(2026, 4, 8),
) -> DataFrame:
    """Replay a series of nightly runs and return gold with the date each row was last computed."""
    warehouse = Warehouse.temporary(spark)
    table = replay_nightly_runs(
        warehouse, datasets.bronze(spark, data_dir), start_date, end_date
    )
    return table.read().select(
        *gold.FACT_COLUMNS,
        local_date(gold.AUDIT_COLUMN, warehouse.feed.zone).alias("last_run"),
    )


def environment_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dev, test and prd from one feed and return the row count of each layer."""
    base_warehouse = Warehouse.temporary(spark)

    def build_and_count(environment: str) -> DataFrame:
        warehouse = replace(base_warehouse, environment=environment)
        environments.build_environment(
            warehouse, datasets.bronze_source(data_dir).open(spark)
        )
        return environments.count_layer_rows(warehouse)

    return reduce(
        DataFrame.union, run_concurrently(spark, build_and_count, ENVIRONMENTS)
    )


def response_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily facts from a JSON Lines archive of the responses."""
    warehouse = Warehouse.temporary(spark)
    archive_dir = f"{warehouse.root}/response_archive"
    backfill.archive_responses(datasets.responses(spark, data_dir), archive_dir)
    return (
        backfill.backfill_gold(warehouse, archive_dir).read().select(*gold.FACT_COLUMNS)
    )


def bronze_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bronze by day, read the archive back and return its inventory."""
    warehouse = Warehouse.temporary(spark)
    archive.archive_bronze(warehouse, datasets.bronze(spark, data_dir))
    return archive.archive_inventory(archive.read_archive(warehouse))


def report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily prices in both currencies to CSV partitioned by month, then read them back."""
    warehouse = Warehouse.temporary(spark)
    ticks = filter_valid_ticks(datasets.silver(spark, data_dir))
    export.export_report(
        warehouse,
        export.pivot_daily_prices(ticks, datasets.listed_assets(spark, data_dir)),
    )
    return export.read_report(warehouse)


def asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension with each asset's coverage, freshness and best-matching listed name."""
    assets = build_asset_dimension(
        datasets.silver(spark, data_dir), datasets.listed_assets(spark, data_dir)
    )
    return Warehouse.temporary(spark).store("gold", "assets", assets)


def sandbox_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of complete messages, with the same sample size per asset."""
    return Warehouse.temporary(spark).store(
        "sandbox", "prices", balanced_sample(datasets.silver(spark, data_dir))
    )
