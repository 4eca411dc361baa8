"""Command-line interface with one subcommand per scheduled job. A job exits with status 1 if its checks fail."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata import config
from tickstrata.analytics.ticks import filter_base_currency_ticks, filter_valid_ticks
from tickstrata.catalogue import discover_queries
from tickstrata.feed import DEFAULT_FEED, Currency, Feed
from tickstrata.monitoring.freshness import build_freshness_timeline
from tickstrata.monitoring.payloads import get_latest_messages
from tickstrata.monitoring.reconciliation import reconcile_layers
from tickstrata.operators.checks import run_checks
from tickstrata.plans.archive import archive_bronze
from tickstrata.plans.backfill import (
    backfill_gold,
    read_response_archive,
    response_archive_source,
)
from tickstrata.plans.build import (
    read_bronze_for_checks,
    resolve_checks,
    run_all_layers,
    run_build,
    store_silver_failures,
)
from tickstrata.plans.catch_up import replay_nightly_runs
from tickstrata.plans.dimension import build_asset_dimension
from tickstrata.plans.environments import build_environment
from tickstrata.plans.erase import delist_asset, erase_asset, relist_asset
from tickstrata.plans.export import export_report, pivot_daily_prices
from tickstrata.plans.gold import DEFAULT_LOOK_BACK_DAYS, restate_range, run_gold
from tickstrata.plans.quarantine import replay_quarantine, run_silver_with_quarantine
from tickstrata.plans.repair import merge_and_repair
from tickstrata.plans.responses import publish_messages
from tickstrata.plans.sandbox import balanced_sample, verify_storage
from tickstrata.plans.silver import add_currency, run_silver
from tickstrata.reports import REPORTS, run_report
from tickstrata.session import get_spark
from tickstrata.sources import schemas
from tickstrata.sources.change_log import NEW_ROW_CHANGE_TYPES
from tickstrata.sources.days import days_between
from tickstrata.sources.streams import StreamSource
from tickstrata.sources.views import describe_by_name
from tickstrata.sources.warehouse import DEFAULT_ENVIRONMENT, ENVIRONMENTS, Warehouse
from tickstrata.streaming.alerts import stream_alerts
from tickstrata.streaming.candles import stream_candles
from tickstrata.streaming.ingest import run_bronze
from tickstrata.streaming.latest import stream_latest
from tickstrata.streaming.layers import (
    stream_gold_from_change_log,
    stream_gold,
    stream_silver,
)
from tickstrata.streaming.publisher import stream_messages
from tickstrata.streaming.quality import stream_quality
from tickstrata.streaming.ratios import stream_ratios
from tickstrata.streaming.sessions import stream_sessions
from tickstrata.streaming.unique import stream_unique


def _stream_unique_against_bronze(warehouse: Warehouse, topic: DataFrame) -> None:
    stream_unique(warehouse, topic, warehouse.bronze.read())


def _stream_lead_ratios(warehouse: Warehouse, silver: DataFrame) -> None:
    ticks = filter_base_currency_ticks(silver, warehouse.feed)
    is_lead = ticks["asset"] == warehouse.feed.lead_asset
    stream_ratios(warehouse, ticks.filter(is_lead), ticks.filter(~is_lead))


TOPIC_STREAMS = {
    "candles": stream_candles,
    "latest": stream_latest,
    "sessions": stream_sessions,
    "unique": _stream_unique_against_bronze,
}
TICK_STREAMS = {
    "gold": stream_gold,
    "alerts": stream_alerts,
    "ratios": _stream_lead_ratios,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_REPEATED_KEY_VALUE_ARG = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

ARGUMENTS = {
    "--master": {
        "help": "Spark master, such as local[8]; leave out under spark-submit"
    },
    "--root": {"required": True, "help": "folder of the warehouse"},
    "--env": {"choices": ENVIRONMENTS, "default": DEFAULT_ENVIRONMENT},
    "--catalog-prefix": {
        "default": "",
        "help": "put before the catalog names <env>_<layer>.prices",
    },
    "--descriptions": {
        "default": config.DESCRIPTIONS_PATH,
        "help": "TOML file that describes the layers in the catalog",
    },
    "--zone": {"default": DEFAULT_FEED.zone, "help": "time zone of the trade dates"},
    "--currencies": {"nargs": "+", "default": DEFAULT_FEED.currency_codes},
    "--optional-currencies": {
        "nargs": "+",
        "default": [],
        "help": "currencies that get a row only if quoted",
    },
    "--accepted-assets": {"nargs": "+", "default": DEFAULT_FEED.accepted_assets},
    "--max-price": {"type": float, "default": DEFAULT_FEED.max_price},
    "--lead-asset": {"default": DEFAULT_FEED.lead_asset},
    "--base-currency": {"default": DEFAULT_FEED.base_currency},
    "--topic": {"help": "folder of topic files; leave out for a connector"},
    "--format": {
        "default": "parquet",
        "help": "file format of the topic, or a connector's name",
    },
    "--option": {**_REPEATED_KEY_VALUE_ARG, "help": "option of the stream reader"},
    "--column": {
        **_REPEATED_KEY_VALUE_ARG,
        "help": "topic column as an SQL expression over a connector's columns",
    },
    "--responses": {
        "required": True,
        "help": "folder of archived responses, as JSON lines",
    },
    "--listed": {"required": True, "help": "Parquet table of listed assets"},
    "--checks": {"help": "TOML file of data tests, to use in place of the feed's own"},
    "--table": {
        **_REPEATED_KEY_VALUE_ARG,
        "help": "name and Parquet path of a table that the check file refers to",
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild instead of merging"},
    "--screened": {
        "action": "store_true",
        "help": "keep rows that fail a check out of silver",
    },
    "--look-back-days": {"type": int, "default": DEFAULT_LOOK_BACK_DAYS},
    "--as-of": {
        "type": _parse_timestamp,
        "help": "ISO time, UTC unless it has an offset; default now",
    },
    "--first": {"type": date.fromisoformat, "required": True, "help": "first date"},
    "--last": {"type": date.fromisoformat, "required": True, "help": "last date"},
    "--price-field": {"help": "default price_<code>"},
    "--volume-field": {"help": "default volume_<code>"},
    "--data": {"required": True, "help": "folder of the datasets"},
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "topic_folder": {"help": "folder of the topic's messages, as Parquet"},
    "asset": {"help": "the asset's name, compared exactly"},
    "code": {"help": "currency code"},
    "topic_table": {"choices": TOPIC_STREAMS},
    "tick_table": {"choices": TICK_STREAMS},
    "tick_folder": {
        "nargs": "?",
        "help": "folder in which new silver rows arrive; default silver's change log",
    },
    "feed_folder": {
        "help": "folder in which the bronze rows of all environments arrive, as Parquet"
    },
    "report": {"choices": REPORTS},
    "statement": {"help": "SQL over the views <layer>_<name>, such as gold_prices"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
}
CURRENCY_ARGS = ("--currencies", "--optional-currencies", "--base-currency")
FEED_ARGS = (
    "--zone",
    *CURRENCY_ARGS,
    "--accepted-assets",
    "--max-price",
    "--lead-asset",
)
WAREHOUSE_ARGS = (
    "--master",
    "--root",
    "--env",
    "--catalog-prefix",
    "--descriptions",
    *FEED_ARGS,
)
CHECK_ARGS = ("--checks", "--table")
TOPIC_ARGS = ("--topic", "--format", "--option", "--column")


def _create_warehouse(args: Namespace) -> Warehouse:
    feed = Feed(
        zone=args.zone,
        currencies=tuple(map(Currency.named, args.currencies)),
        accepted_assets=tuple(args.accepted_assets),
        lead_asset=args.lead_asset,
        base_currency=args.base_currency,
        max_price=args.max_price,
        optional_currencies=tuple(map(Currency.named, args.optional_currencies)),
    )
    return Warehouse(
        get_spark(args.master),
        args.root,
        args.env,
        feed,
        args.catalog_prefix,
        args.descriptions,
    )


def _create_topic_source(args: Namespace) -> StreamSource:
    schema = schemas.TOPIC if args.topic else None
    return StreamSource(
        args.topic, schema, args.format, dict(args.option), dict(args.column)
    )


def _read_topic(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(schemas.TOPIC).parquet(args.topic_folder)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _listed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(schemas.LISTED_ASSETS).parquet(args.listed)


def _read_tables(warehouse: Warehouse, args: Namespace) -> dict[str, DataFrame]:
    return {name: warehouse.spark.read.parquet(path) for name, path in args.table}


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """publish all archived responses to a topic directory as new messages"""
    publish_messages(
        warehouse,
        read_response_archive(warehouse.spark, args.responses),
        args.topic_folder,
    )


def _stream_publish(warehouse: Warehouse, args: Namespace) -> None:
    """publish the responses that were archived since the last run"""
    stream_messages(
        warehouse,
        response_archive_source(args.responses).open(warehouse.spark),
        args.topic_folder,
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """ingest all available topic messages into bronze"""
    run_bronze(warehouse, _create_topic_source(args))


def _silver(warehouse: Warehouse, args: Namespace) -> None:
    """merge new bronze rows into silver"""
    run_silver(warehouse, full_refresh=args.full_refresh)


def _gold(warehouse: Warehouse, args: Namespace) -> None:
    """refresh the daily facts in gold"""
    run_gold(
        warehouse, full_refresh=args.full_refresh, look_back_days=args.look_back_days
    )


def _build(warehouse: Warehouse, args: Namespace) -> bool:
    """validate the source, then build and validate silver and gold in order; stop if a check fails"""
    as_of = args.as_of or datetime.now(UTC)
    options = {"full_refresh": args.full_refresh, "screened": args.screened}
    result = run_build(
        warehouse,
        as_of,
        check_file=args.checks,
        tables=_read_tables(warehouse, args),
        **options,
    )
    result.to_frame(warehouse.spark).show()
    for (layer, check_name), check_result in result.findings.items():
        if check_result.failures:
            print(
                f"{check_result.status}: {layer}.{check_name} ({check_result.failures})"
            )
    return result.failed


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """run the pipeline from the topic through bronze, silver and gold; checks are reported but non-blocking"""
    run_all_layers(warehouse, _create_topic_source(args)).to_frame(
        warehouse.spark
    ).show()


def _check_freshness(warehouse: Warehouse, args: Namespace) -> bool:
    """report the age of the latest bronze row, or run only the bronze checks from a check file"""
    as_of = args.as_of or datetime.now(UTC)
    if args.checks:
        checks = resolve_checks(
            warehouse, as_of, args.checks, _read_tables(warehouse, args)
        ).bronze
        report = run_checks(read_bronze_for_checks(warehouse, checks), checks)
        report.to_frame(warehouse.spark).show(truncate=False)
        return not report.passed
    status = build_freshness_timeline(
        warehouse.bronze.last_day(as_of), as_of, as_of
    ).collect()[0]
    print(
        f"freshness: {status.freshness}, recency: {status.recency}, age in seconds: {status.age_seconds}"
    )
    return status.freshness == "error"


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """replay missed nightly runs in order"""
    replay_nightly_runs(warehouse, None, args.first, args.last)


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """merge new bronze rows into silver and recompute only the affected gold groups"""
    merge_and_repair(warehouse).groupBy("change_type").count().show()


def _restate(warehouse: Warehouse, args: Namespace) -> None:
    """recompute a date range from cleaned ticks and overwrite it in gold"""
    restate_range(warehouse, _listed(warehouse, args), args.first, args.last)


def _quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """rebuild silver from valid rows and quarantine the rest"""
    quarantined = run_silver_with_quarantine(
        warehouse, warehouse.bronze.read(), _listed(warehouse, args)
    )
    quarantined.groupBy("reason").count().show()


def _replay_quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """move the quarantined rows that can be repaired into silver"""
    replay_quarantine(warehouse, _listed(warehouse, args)).groupBy(
        "old_reason", "new_reason"
    ).count().show()


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """remove an asset from silver and gold"""
    erase_asset(warehouse, args.asset)


def _delist(warehouse: Warehouse, args: Namespace) -> None:
    """remove an asset from silver and gold, and exclude it from future runs"""
    delist_asset(warehouse, args.asset)


def _relist(warehouse: Warehouse, args: Namespace) -> None:
    """include a previously delisted asset in future runs"""
    relist_asset(warehouse, args.asset)


def _add_currency(warehouse: Warehouse, args: Namespace) -> None:
    """backfill a currency into silver from bronze, and include it in future runs"""
    defaults = Currency.named(args.code)
    currency = Currency(
        defaults.code,
        args.price_field or defaults.price_field,
        args.volume_field or defaults.volume_field,
    )
    # Including later deliveries would advance the high-water mark past messages that have not been merged yet.
    is_merged = F.col("_ingested_at") <= F.lit(
        warehouse.silver.greatest("_ingested_at_utc")
    )
    add_currency(warehouse, warehouse.bronze.read().filter(is_merged), currency)


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """upsert daily facts from archived responses into gold"""
    backfill_gold(warehouse, args.responses)


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """copy a range of bronze ingestion dates to the archive and verify the copy"""
    archive_bronze(
        warehouse, warehouse.bronze.read(days_between(args.first, args.last))
    )


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """export daily prices as CSV partitioned by month and print the output path"""
    ticks = filter_valid_ticks(warehouse.silver.read(), warehouse.feed)
    print(
        export_report(
            warehouse,
            pivot_daily_prices(ticks, _listed(warehouse, args), warehouse.feed),
        )
    )


def _stream_silver(warehouse: Warehouse, args: Namespace) -> None:
    """merge bronze into silver as a stream, without a high-water mark"""
    stream_silver(warehouse, warehouse.bronze.stream())


def _stream_quality(warehouse: Warehouse, args: Namespace) -> None:
    """count invalid deliveries in bronze over a one-hour sliding window"""
    stream_quality(warehouse, warehouse.bronze.stream(), _listed(warehouse, args))


def _stream_from_topic(warehouse: Warehouse, args: Namespace) -> None:
    """update a streaming table directly from the topic"""
    TOPIC_STREAMS[args.topic_table](
        warehouse, _create_topic_source(args).open(warehouse.spark)
    )


def _stream_from_ticks(warehouse: Warehouse, args: Namespace) -> None:
    """update a streaming table from the silver change log or a directory of new silver rows"""
    if args.tick_folder:
        TICK_STREAMS[args.tick_table](
            warehouse,
            StreamSource(args.tick_folder, schemas.SILVER).open(warehouse.spark),
        )
    elif args.tick_table == "gold":
        stream_gold_from_change_log(warehouse)
    else:
        new_rows = warehouse.silver_changes.stream().filter(
            F.col("change_type").isin(*NEW_ROW_CHANGE_TYPES)
        )
        TICK_STREAMS[args.tick_table](
            warehouse, new_rows.drop("version", "change_type")
        )


def _route(warehouse: Warehouse, args: Namespace) -> None:
    """ingest this environment's rows from a shared feed and refresh its silver and gold tables"""
    build_environment(
        warehouse, StreamSource(args.feed_folder, schemas.BRONZE).open(warehouse.spark)
    )


def _check_storage(warehouse: Warehouse, args: Namespace) -> None:
    """copy silver to an external and a managed catalog table, and summarize their contents and locations"""
    verify_storage(
        warehouse.silver.read(), "storage_check", warehouse.location("catalog")
    ).show(truncate=False)


def _publish_catalog(warehouse: Warehouse, args: Namespace) -> None:
    """republish the layers to the catalog and show their metadata"""
    warehouse.publish_layers()
    for table_name in filter(
        warehouse.spark.catalog.tableExists,
        map(warehouse.catalog_name, ("bronze", "silver", "gold")),
    ):
        describe_by_name(warehouse.spark, table_name).drop("table_description").show(
            truncate=False
        )


def _store_failures(warehouse: Warehouse, args: Namespace) -> None:
    """store row-level check failures for silver"""
    checks = resolve_checks(
        warehouse, datetime.now(UTC), args.checks, _read_tables(warehouse, args)
    ).silver
    store_silver_failures(warehouse, checks).groupBy("check_name").count().show(
        truncate=False
    )


def _rebuild_dimension(warehouse: Warehouse, args: Namespace) -> None:
    """rebuild the asset dimension"""
    warehouse.store(
        "gold",
        "assets",
        build_asset_dimension(warehouse.silver.read(), _listed(warehouse, args)),
    )


def _sample(warehouse: Warehouse, args: Namespace) -> None:
    """overwrite the sandbox table with a balanced sample of silver"""
    warehouse.store("sandbox", "prices", balanced_sample(warehouse.silver.read()))


def _preview(warehouse: Warehouse, args: Namespace) -> None:
    """show the latest price messages in a topic directory without ingesting them"""
    get_latest_messages(_read_topic(warehouse, args), feed=warehouse.feed).show(
        truncate=40
    )


def _reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """reconcile all messages across the topic, bronze and silver"""
    reconcile_layers(
        warehouse,
        _read_topic(warehouse, args),
        warehouse.bronze.read(),
        warehouse.silver.read(),
    ).show()


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """compact silver and gold files, and print the unreferenced directories"""
    for table in (warehouse.silver, warehouse.gold):
        if table.exists():
            table.compact()
            print(*table.manifest.unreferenced(), sep="\n")


def _build_report(warehouse: Warehouse, args: Namespace) -> None:
    """compute a report or model from the layers and store it as reports.<report>"""
    run_report(warehouse, args.report).show(truncate=40)


def _run_sql(warehouse: Warehouse, args: Namespace) -> None:
    """run a SQL statement against the warehouse tables"""
    warehouse.register_views()
    if not warehouse.spark.catalog.tableExists(warehouse.catalog_name("bronze")):
        warehouse.publish_layers()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _run_query(args: Namespace) -> None:
    """run a named query against a data directory"""
    _write_or_show(
        discover_queries()[args.name](get_spark(args.master), args.data), args
    )


def _list_queries(args: Namespace) -> None:
    """list the named queries"""
    for name, query in discover_queries().items():
        print(f"{name:26} {query.__doc__}")


JOBS = {
    "publish": (_publish, "--responses", "topic_folder"),
    "stream-publish": (_stream_publish, "--responses", "topic_folder"),
    "ingest": (_ingest, *TOPIC_ARGS),
    "silver": (_silver, "--full-refresh"),
    "gold": (_gold, "--full-refresh", "--look-back-days"),
    "build": (_build, "--as-of", "--full-refresh", "--screened", *CHECK_ARGS),
    "run": (_run, *TOPIC_ARGS),
    "freshness": (_check_freshness, "--as-of", *CHECK_ARGS),
    "catch-up": (_catch_up, "--first", "--last"),
    "repair": (_repair,),
    "restate": (_restate, "--first", "--last", "--listed"),
    "quarantine": (_quarantine, "--listed"),
    "replay-quarantine": (_replay_quarantine, "--listed"),
    "erase": (_erase, "asset"),
    "delist": (_delist, "asset"),
    "relist": (_relist, "asset"),
    "add-currency": (_add_currency, "code", "--price-field", "--volume-field"),
    "backfill": (_backfill, "--responses"),
    "archive": (_archive, "--first", "--last"),
    "export": (_export, "--listed"),
    "stream-silver": (_stream_silver,),
    "stream-quality": (_stream_quality, "--listed"),
    "live": (_stream_from_topic, "topic_table", *TOPIC_ARGS),
    "live-ticks": (_stream_from_ticks, "tick_table", "tick_folder"),
    "route": (_route, "feed_folder"),
    "check-storage": (_check_storage,),
    "catalog": (_publish_catalog,),
    "failures": (_store_failures, *CHECK_ARGS),
    "dimension": (_rebuild_dimension, "--listed"),
    "sample": (_sample,),
    "preview": (_preview, "topic_folder"),
    "reconcile": (_reconcile, "topic_folder"),
    "compact": (_compact,),
    "report": (_build_report, "report"),
    "sql": (_run_sql, "statement", "--output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    warehouse_commands = {name: (*job, *WAREHOUSE_ARGS) for name, job in JOBS.items()}
    dataset_commands = {
        "query": (_run_query, "name", "--data", "--output", "--master"),
        "list": (_list_queries,),
    }
    for name, (handler, *arguments) in (warehouse_commands | dataset_commands).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    failed = (
        args.run(_create_warehouse(args), args)
        if args.command in JOBS
        else args.run(args)
    )
    return 1 if failed else 0
