"""Streaming tests: restarts, crash recovery, late data and duplicate deliveries."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_tables_equal,
    crash_at_commit,
    payload,
    records,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tickstrata import Currency, Feed, tuning
from tickstrata.plans.build import run_all_layers
from tickstrata.plans.erase import delist_asset
from tickstrata.plans.gold import FACT_COLUMNS, build_daily_facts
from tickstrata.sources import schemas
from tickstrata.sources.literal import literal_table
from tickstrata.sources.streams import StreamSource
from tickstrata.streaming.alerts import stream_alerts
from tickstrata.streaming.candles import candle_prices, stream_candles
from tickstrata.streaming.ingest import run_bronze
from tickstrata.streaming.latest import stream_latest
from tickstrata.streaming.layers import stream_gold, stream_silver
from tickstrata.streaming.publisher import stream_messages
from tickstrata.streaming.quality import stream_quality
from tickstrata.streaming.ratios import stream_ratios
from tickstrata.streaming.sessions import stream_sessions
from tickstrata.streaming.unique import stream_unique

MIDNIGHT = int(utc(2026, 4, 7).timestamp())


class StreamInputFolder:
    """A folder-backed streaming source that tests append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.source = StreamSource(str(folder), schema)

    def __call__(self, *rows):
        """Append ``rows``, if any, as a single Parquet file and return the streaming DataFrame."""
        if rows:
            batch_df = literal_table(self.spark, rows, self.source.schema).coalesce(1)
            batch_df.write.mode("append").parquet(self.source.path)
        return self.source.open(self.spark)


@pytest.fixture
def topic(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "topic", schemas.TOPIC)


@pytest.fixture
def bronze(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "bronze", schemas.BRONZE)


@pytest.fixture
def silver(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "silver", schemas.SILVER)


def message(message_id, offset_seconds, usd=100.0, age=0):
    """Build a message with only a USD price, published ``offset_seconds`` after midnight."""
    payload_json = payload(aud=None, usd=usd, seconds=MIDNIGHT + offset_seconds - age)
    return message_id, payload_json.encode(), (MIDNIGHT + offset_seconds) * 1000


def test_publisher_replays_only_last_batch_unchanged_after_crash(
    spark, warehouse, topic, tmp_path
):
    def make_response(poll_id):
        entry = {
            "aud": 3,
            "aud_24h_vol": 30,
            "usd": poll_id,
            "usd_24h_vol": 20,
            "last_updated_at": MIDNIGHT + poll_id,
        }
        return (
            poll_id,
            utc(2026, 4, 7),
            "prd",
            "bitcoin",
            "aud,usd",
            200,
            json.dumps({"bitcoin": entry, "empty": {}}),
        )

    polls = StreamInputFolder(spark, tmp_path / "polls", schemas.RESPONSES)
    for poll_id in (1, 2):
        stream_messages(warehouse, polls(make_response(poll_id)), topic.source.path)
    Path(warehouse.checkpoint("topic"), "commits", "1").unlink()
    stream_messages(warehouse, polls(), topic.source.path)

    first, second, replayed = to_sorted_tuples(spark.read.parquet(topic.source.path))
    assert first != second == replayed
    assert warehouse.table("audit", "rejected_responses").read().count() == 2


def test_bronze_ingests_exactly_once_across_reruns_and_crashes(warehouse, topic):
    topic(message("1", 0), message("1", 0))
    initial_rows = records(run_bronze(warehouse, topic.source).read())
    assert records(run_bronze(warehouse, topic.source).read()) == initial_rows
    assert [row["source_published_at"] for row in initial_rows] == [utc(2026, 4, 7)] * 2

    topic(("2", b"\xff", 0))
    table = run_bronze(warehouse, topic.source)
    # Simulate a crash after the batch's files were written, but before the sink or checkpoint log recorded them.
    Path(table.checkpoint, "commits", "1").unlink()
    Path(table.location, "_spark_metadata", "1").unlink()
    assert records(table.read()) == initial_rows
    run_bronze(warehouse, topic.source)
    # Simulate a crash between the sink commit and the checkpoint commit.
    Path(table.checkpoint, "commits", "1").unlink()
    ingested_rows = to_sorted_tuples(run_bronze(warehouse, topic.source).read())
    assert [row[0] for row in ingested_rows] == ["1", "1", "2"] and ingested_rows[2][
        1
    ] == "�"
    assert replace(warehouse, environment="prd").bronze.read().count() == 0


def test_backlog_is_drained_in_bounded_batches(spark, warehouse, topic):
    for i in range(3):
        topic(message(str(i), i))
    spark.conf.set(tuning.BATCH_BYTES, 1)
    try:
        table = run_bronze(warehouse, topic.source)
    finally:
        spark.conf.unset(tuning.BATCH_BYTES)
    assert [row[0] for row in to_sorted_tuples(table.read())] == ["0", "1", "2"]
    assert len(list(Path(table.checkpoint, "commits").glob("[0-9]"))) == 3


def test_connector_columns_are_mapped_to_topic_schema(warehouse):
    columns = {
        "message_id": "string(value)",
        "payload": "binary('{}')",
        "publish_timestamp_in_millis": "value",
    }
    source = StreamSource(
        schema=None,
        format="rate-micro-batch",
        options={"rowsPerBatch": "3"},
        columns=columns,
    )
    assert [
        row[:2] for row in to_sorted_tuples(run_bronze(warehouse, source).read())
    ] == [("0", "{}"), ("1", "{}"), ("2", "{}")]


def test_rerun_recovers_from_crash_between_layers(warehouse, topic):
    topic(message("1", 0, usd=5), message("1", 0, usd=5), message("2", 9, usd=7))
    with crash_at_commit("gold/prices"):
        run_all_layers(warehouse, topic.source)
    assert (
        run_all_layers(warehouse, topic.source).stages["gold_checks"].failed_checks == 2
    )
    gold_df = warehouse.gold.read().select("currency", "daily_close", "tick_count")
    assert to_sorted_tuples(gold_df) == [("AUD", None, 2), ("USD", 7, 2)]


def test_silver_keeps_latest_delivery_regardless_of_batch_order(warehouse, bronze):
    def make_delivery(message_id, day):
        return message_id, payload(usd=day), utc(2026, 3, day), utc(2026, 3, day)

    stream_silver(warehouse, bronze(make_delivery("1", 5), make_delivery("2", 5)))
    with crash_at_commit("silver/prices", after=True):
        stream_silver(
            warehouse,
            bronze(make_delivery("1", 4), make_delivery("2", 6), make_delivery("3", 1)),
        )
    usd_df = stream_silver(warehouse, bronze()).read().filter("currency = 'USD'")
    assert to_sorted_tuples(usd_df.select("message_id", "price")) == [
        ("1", 5),
        ("2", 6),
        ("3", 1),
    ]


def test_removed_optional_price_stays_deleted_regardless_of_batch_order(
    warehouse, bronze
):
    def make_delivery(message_id, day, **eur_fields):
        return message_id, payload(**eur_fields), utc(2026, 3, day), utc(2026, 3, day)

    warehouse = replace(
        warehouse, feed=Feed(optional_currencies=(Currency.named("EUR"),))
    )
    stream_silver(
        warehouse,
        bronze(
            make_delivery("1", 1, price_eur=1),
            make_delivery("2", 2),
            make_delivery("3", 1),
        ),
    )
    second_batch = (
        make_delivery("1", 2),
        make_delivery("2", 1, price_eur=1),
        make_delivery("3", 2, price_eur=3),
    )
    table = stream_silver(warehouse, bronze(*second_batch))
    assert to_sorted_tuples(
        table.read().filter("currency = 'EUR'").select("message_id", "price")
    ) == [("3", 3)]


def test_silver_stream_excludes_delisted_assets(warehouse, bronze):
    def make_delivery(message_id, day, asset):
        return message_id, payload(asset), utc(2026, 3, day), utc(2026, 3, day)

    delist_asset(warehouse, "gone")
    stream_silver(
        warehouse,
        bronze(
            make_delivery("1", 1, "gone"),
            make_delivery("2", 1, "stays"),
            make_delivery("3", 2, "stays"),
        ),
    )
    table = stream_silver(
        warehouse,
        bronze(
            make_delivery("2", 2, "gone"),
            make_delivery("3", 1, "gone"),
            make_delivery("4", 1, None),
        ),
    )
    assert to_sorted_tuples(
        table.read().filter("currency = 'USD'").select("message_id", "asset")
    ) == [("3", "stays"), ("4", None)]


def test_gold_counts_replayed_batch_once_and_includes_late_rows(
    spark, warehouse, silver
):
    on_time_ticks = [
        tick(1, datetime(2026, 1, 1, 12), 2.0),
        tick(2, datetime(2026, 3, 1), 9.0),
        tick(3, None, 1.0),
    ]
    late_ticks = [tick(4, datetime(2026, 1, 1, 6), None), tick(5, None, 3.0)]
    stream_gold(warehouse, silver(*on_time_ticks))
    with crash_at_commit("gold/live_prices", after=True):
        stream_gold(warehouse, silver(*late_ticks))
    gold_df = stream_gold(warehouse, silver()).read()
    assert_tables_equal(
        gold_df.select(*FACT_COLUMNS),
        build_daily_facts(make_silver_df(spark, *on_time_ticks, *late_ticks)),
    )


def test_redeliveries_are_deduplicated_after_restart(spark, warehouse, topic):
    ingested_ids_df = literal_table(spark, [("landed",)], "message_id string")
    stream_unique(
        warehouse,
        topic(message("old", -(10**7)), message("new", 0), message("landed", 0)),
        ingested_ids_df,
    )
    with crash_at_commit("bronze/unique_messages", after=True):
        stream_unique(
            warehouse,
            topic(message("old", -(10**7)), *[message("older", -(10**8))] * 2),
            ingested_ids_df,
        )
    assert [
        row[0]
        for row in to_sorted_tuples(
            stream_unique(warehouse, topic(), ingested_ids_df).read()
        )
    ] == ["new", "old", "older"]


@pytest.mark.parametrize(
    "table", ["audit/stale_ticks", "gold/hourly_candles", "audit/hourly_candles_seen"]
)
def test_candles_count_each_message_once_after_crash_at_any_commit(
    warehouse, topic, table
):
    stream_candles(warehouse, topic(message("1", 60, usd=5)))
    with crash_at_commit(table, after=True):
        fresh = message("2", 3600, usd=3, age=3600)
        stale = message("3", 3602, age=3601)
        stream_candles(warehouse, topic(message("1", 60, usd=5), fresh, stale))
    candles_df = candle_prices(stream_candles(warehouse, topic()).read())
    assert to_sorted_tuples(candles_df) == [
        ("bitcoin", "USD", utc(2026, 4, 7), 3, 5, 3, 5, 2)
    ]
    assert to_sorted_tuples(
        warehouse.table("audit", "stale_ticks").read().select("message_id")
    ) == [("3",)]


def test_older_quote_does_not_overwrite_latest(warehouse, topic):
    stream_latest(warehouse, topic(message("1", 60, usd=5)))
    latest_table = stream_latest(warehouse, topic(message("2", 90, usd=7, age=31)))
    assert to_sorted_tuples(latest_table.read().select("message_id", "price")) == [
        ("1", 5)
    ]


@pytest.mark.parametrize("table", ["gold/move_alerts", "audit/move_alerts_last_prices"])
def test_alerts_persist_last_price_and_fire_once(warehouse, silver, table):
    def make_quote(message_id, hour, price, ingest_day):
        return tick(
            message_id,
            datetime(2026, 1, 1, hour),
            price,
            landed=utc(2026, 1, ingest_day),
        )

    stream_alerts(warehouse, silver(make_quote(1, 5, 100.0, 1)))
    with crash_at_commit(table, after=True):
        stream_alerts(
            warehouse,
            silver(
                make_quote("late", 4, 1.0, 2),
                make_quote("again", 5, 1.0, 2),
                make_quote(2, 6, 110.0, 2),
            ),
        )
    alerts_df = stream_alerts(
        warehouse, silver(make_quote(3, 7, 112.0, 3), make_quote(4, 8, 56.0, 3))
    ).read()
    assert to_sorted_tuples(alerts_df.select("primary_key", "previous_price")) == [
        ("2USD", 100),
        ("4USD", 112),
    ]


def test_late_message_merges_two_sessions_across_midnight(warehouse, topic):
    isolated_messages = (
        message("0", -(10**6)),
        message("1", -200),
        message("2", 400),
        message("3", 701),
    )
    sessions_table = stream_sessions(warehouse, topic(*isolated_messages))
    assert sessions_table.read().count() == 4
    with crash_at_commit("audit/feed_sessions", after=True):
        stream_sessions(warehouse, topic(message("bridge", 100), message("2", 400)))
    session_rows = sorted(to_sorted_tuples(stream_sessions(warehouse, topic()).read()))
    assert [row[3] for row in session_rows] == [1, 3, 1]
    assert session_rows[1][1:3] == (
        utc(2026, 4, 6, 23, 56, 40),
        utc(2026, 4, 7, 0, 6, 40),
    )


def test_quality_windows_count_replayed_batch_once(spark, warehouse, bronze):
    listed_assets_df = literal_table(spark, [("bitcoin", None)], schemas.LISTED_ASSETS)
    ts = utc(2026, 3, 1)
    table = stream_quality(
        warehouse,
        bronze(*[("good", payload(), ts, ts)] * 19, ("bad", None, ts, ts)),
        listed_assets_df,
    )
    assert [row[1:] for row in to_sorted_tuples(table.read())] == [
        (20, 1, 0, 0, False)
    ] * 4
    with crash_at_commit("audit/delivery_quality", after=True):
        stream_quality(
            warehouse,
            bronze(("alien", payload("dogecoin", usd=-1), ts, ts)),
            listed_assets_df,
        )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            stream_quality(warehouse, bronze(), listed_assets_df).read()
        )
    ] == [(21, 1, 1, 0, True)] * 4


def test_late_tick_in_either_stream_updates_minute_ratio(
    spark, warehouse, silver, tmp_path
):
    def make_quote(asset, offset_seconds, price):
        return tick(
            f"{asset}{offset_seconds}",
            datetime(2026, 1, 1, 0, *divmod(offset_seconds, 60)),
            price,
            asset,
        )

    def collect_ratios(*streams):
        return [
            row[-1]
            for row in to_sorted_tuples(stream_ratios(warehouse, *streams).read())
        ]

    lead = StreamInputFolder(spark, tmp_path / "lead", schemas.SILVER)
    assert (
        collect_ratios(
            lead(), silver(make_quote("coin", 10, 6.0), make_quote("coin", 70, 1.0))
        )
        == []
    )
    assert collect_ratios(lead(make_quote("bitcoin", 20, 2.0)), silver()) == [3.0]
    assert collect_ratios(
        lead(make_quote("bitcoin", 5, 9.0)), silver(make_quote("coin", 59, 8.0))
    ) == [4.0]
