"""Test the silver and gold transformations and their incremental runs on handwritten rows."""

import hashlib
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_bronze_df,
    crash_at_commit,
    payload,
    records,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tickstrata import Currency, Feed
from tickstrata.plans.catch_up import nightly_run_time, replay_nightly_runs
from tickstrata.plans.erase import delist_asset, erase_asset, relist_asset
from tickstrata.plans.gold import (
    AUDIT_COLUMN,
    restate_range,
    run_gold,
    build_daily_facts,
)
from tickstrata.plans.quarantine import replay_quarantine, run_silver_with_quarantine
from tickstrata.plans.repair import merge_and_repair
from tickstrata.plans.silver import add_currency, flatten, run_silver
from tickstrata.sources import schemas
from tickstrata.sources.literal import literal_table


def noon_epoch_seconds(day):
    """Return the epoch seconds for 12:00 Melbourne time on the given day of March 2026."""
    return int(utc(2026, 3, day, 1).timestamp())


@pytest.fixture
def listed(spark):
    return literal_table(spark, [("bitcoin", "Bitcoin")], schemas.LISTED_ASSETS)


def test_flatten_keeps_latest_delivery_with_one_row_per_currency(spark):
    early, late = utc(2026, 3, 1), utc(2026, 3, 2)
    redelivery = ("1", payload(), late)
    bronze = make_bronze_df(
        spark,
        ("1", payload(usd=1), early),
        redelivery,
        redelivery,
        ("2", "oops", early),
    )
    event_time = datetime(2026, 2, 27, 0, 15, 52)
    assert to_sorted_tuples(flatten(bronze)) == [
        ("1AUD", "1", late, "bitcoin", event_time, "AUD", 150.0, 15.0),
        ("1USD", "1", late, "bitcoin", event_time, "USD", 100.0, 10.0),
        ("2AUD", "2", early, None, None, "AUD", None, None),
        ("2USD", "2", early, None, None, "USD", None, None),
    ]


def test_local_time_follows_daylight_saving(spark):
    timestamps = [
        utc(2025, 10, 4, 15, 59),
        utc(2025, 10, 4, 16),
        utc(2026, 4, 4, 15, 30),
        utc(2026, 4, 4, 16, 30),
    ]
    bronze = make_bronze_df(
        spark,
        *[(str(ts), payload(seconds=int(ts.timestamp())), ts) for ts in timestamps],
    )
    local_times = [
        row[4].strftime("%H:%M")
        for row in to_sorted_tuples(flatten(bronze).filter("currency = 'USD'"))
    ]
    assert local_times == ["01:59", "03:00", "02:30", "02:30"]


def test_time_zone_and_currencies_are_configurable(spark):
    feed = Feed(zone="Asia/Tokyo", currencies=(Currency("JPY", "yen", "yen_traded"),))
    bronze = make_bronze_df(
        spark, ("1", payload(seconds=0, yen=7, yen_traded=70), utc(2026, 3, 1))
    )
    (row,) = records(flatten(bronze, feed))
    assert (
        row["primary_key"],
        row["event_time_aest"].hour,
        row["price"],
        row["volume"],
    ) == ("1JPY", 9, 7, 70)


def test_open_and_close_order_by_time_then_string_id_including_null_prices(spark):
    open_time = datetime(2026, 1, 5)
    close_time = datetime(2026, 1, 5, 23, 59, 59)
    opening_ticks = tick(9, open_time, 1.0), tick(10, open_time, None)
    silver = make_silver_df(
        spark,
        *opening_ticks,
        tick(100, close_time, 8.0),
        tick(99, close_time, 3.0, volume=4.0),
    )
    key = hashlib.md5(b"2026-01-05-bitcoin-USD").hexdigest()
    assert to_sorted_tuples(build_daily_facts(silver)) == [
        (key, date(2026, 1, 5), "bitcoin", "USD", None, 8.0, 1.0, 3.0, 4.0, 4.0, 4)
    ]


def test_incremental_silver_matches_full_refresh_after_crash(spark, warehouse):
    deliveries = [(str(i % 5), payload(usd=i), utc(2026, 3, 1, i)) for i in range(8)]
    run_silver(warehouse, make_bronze_df(spark))
    run_silver(warehouse, make_bronze_df(spark, *deliveries[:4]))
    snapshot = warehouse.silver.read().toArrow()
    bronze = make_bronze_df(spark, *deliveries)
    with crash_at_commit("silver/prices"):
        run_silver(warehouse, bronze)
    assert_tables_equal(warehouse.silver.read(), snapshot)
    for _ in range(2):
        assert_tables_equal(run_silver(warehouse, bronze).read(), flatten(bronze))


def test_rows_at_watermark_are_skipped_until_full_refresh(spark, warehouse):
    watermark = utc(2026, 3, 1, 0, 0, 0, 1)
    run_silver(warehouse, make_bronze_df(spark, ("1", payload(), watermark)))
    bronze = make_bronze_df(
        spark,
        ("2", payload(), watermark),
        ("3", payload(), utc(2026, 3, 1, 0, 0, 0, 2)),
    )
    assert {
        row[1] for row in to_sorted_tuples(run_silver(warehouse, bronze).read())
    } == {"1", "3"}
    assert {
        row[1]
        for row in to_sorted_tuples(
            run_silver(warehouse, bronze, full_refresh=True).read()
        )
    } == {"2", "3"}


def test_lookback_window_controls_which_late_rows_reach_gold(spark, warehouse):
    def run_and_count_ticks(**options):
        counts = dict(
            to_sorted_tuples(
                run_gold(warehouse, **options).read().select("trade_date", "tick_count")
            )
        )
        return [counts[time and time.date()] for time in times]

    times = [datetime(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 3), None]
    warehouse.silver.replace(
        make_silver_df(spark, *[tick(f"a{time}", time, 1.0) for time in times])
    )
    assert run_and_count_ticks() == [1, 1, 1, 1]
    warehouse.silver.append(
        make_silver_df(spark, *[tick(f"b{time}", time, 1.0) for time in times])
    )
    assert run_and_count_ticks() == [1, 2, 2, 1]
    assert run_and_count_ticks(look_back_days=2) == [2, 2, 2, 1]
    assert run_and_count_ticks(full_refresh=True) == [2, 2, 2, 2]


def test_repair_retry_updates_gold_after_failed_gold_commit(spark, warehouse):
    first_batch = [
        (message_id, payload(seconds=noon_epoch_seconds(day)), utc(2026, 3, 9))
        for message_id, day in (("1", 1), ("2", 2), ("3", 9))
    ]
    second_batch = [
        (message_id, payload(seconds=noon_epoch_seconds(day)), utc(2026, 3, 10))
        for message_id, day in (("1", 2), ("4", 3))
    ]
    run_silver(warehouse, make_bronze_df(spark, *first_batch))
    run_gold(warehouse, at=utc(2026, 3, 9))
    bronze = make_bronze_df(spark, *first_batch, *second_batch)
    with crash_at_commit("gold/prices"):
        merge_and_repair(warehouse, bronze)
    changes = merge_and_repair(warehouse, bronze).filter("currency = 'USD'")
    assert to_sorted_tuples(changes.select(F.day("trade_date"), "change_type")) == [
        (1, "delete"),
        (2, "update"),
        (3, "insert"),
    ]
    gold = warehouse.gold.read()
    assert_tables_equal(gold.drop(AUDIT_COLUMN), build_daily_facts(flatten(bronze)))
    assert {
        row["trade_date"].day
        for row in records(gold)
        if row[AUDIT_COLUMN] == utc(2026, 3, 9)
    } == {9}


def test_restate_range_is_idempotent(spark, warehouse, listed):
    days = [datetime(2026, 1, day) for day in (1, 2, 2, 3)]
    warehouse.silver.replace(
        make_silver_df(spark, *map(tick, "abcd", days, [-1.0, -1.0, 5.0, 600000.0]))
    )
    run_gold(warehouse)
    for _ in range(2):
        gold = restate_range(
            warehouse, listed, date(2026, 1, 2), date(2026, 1, 3)
        ).read()
        assert to_sorted_tuples(gold.select(F.day("trade_date"), "daily_low")) == [
            (1, -1.0),
            (2, 5.0),
        ]


def test_split_into_valid_and_quarantined_rows_is_idempotent(spark, warehouse, listed):
    payloads = {
        "good": payload(),
        "half": payload(aud=-1),
        "alien": payload("dogecoin"),
        "broken": "{",
    }
    bronze = make_bronze_df(
        spark,
        *[(message_id, text, utc(2026, 3, 1)) for message_id, text in payloads.items()],
    )
    for _ in range(2):
        quarantined_df = run_silver_with_quarantine(warehouse, bronze, listed)
    assert [row[0] for row in to_sorted_tuples(warehouse.silver.read())] == [
        "goodAUD",
        "goodUSD",
        "halfUSD",
    ]
    assert [row[0] for row in to_sorted_tuples(quarantined_df)] == [
        "alienAUD",
        "alienUSD",
        "brokenAUD",
        "brokenUSD",
        "halfAUD",
    ]


def test_add_currency_does_not_rewrite_existing_files(spark, warehouse):
    bronze = make_bronze_df(
        spark,
        ("1", payload(price_eur=90), utc(2026, 3, 1)),
        ("2", payload(), utc(2026, 3, 2)),
    )
    original_files = set(run_silver(warehouse, bronze).read().inputFiles())
    for _ in range(2):
        silver = add_currency(warehouse, bronze, Currency.named("eur")).read()
    assert [row[0] for row in to_sorted_tuples(silver)] == [
        "1AUD",
        "1EUR",
        "1USD",
        "2AUD",
        "2USD",
    ]
    assert original_files < set(silver.inputFiles())


def test_subsequent_runs_update_added_currency(spark, warehouse):
    def run_and_get_eur_rows(**options):
        silver = run_silver(warehouse, bronze, **options).read()
        return to_sorted_tuples(
            silver.filter("currency = 'EUR'").select("asset", "price")
        )

    first_batch = [
        (message_id, payload(price_eur=1), utc(2026, 3, 1))
        for message_id in ("corrected", "withdrawn")
    ]
    updates = {
        "corrected": payload("ethereum", price_eur=2),
        "withdrawn": payload(),
        "new": payload("x", price_eur=3),
    }
    bronze = make_bronze_df(
        spark,
        *first_batch,
        *[(message_id, text, utc(2026, 3, 2)) for message_id, text in updates.items()],
    )
    run_silver(warehouse, make_bronze_df(spark, *first_batch))
    add_currency(warehouse, make_bronze_df(spark, *first_batch), Currency.named("EUR"))
    assert (
        run_and_get_eur_rows()
        == run_and_get_eur_rows(full_refresh=True)
        == [("ethereum", 2), ("x", 3)]
    )


def test_interrupted_quarantine_replay_loses_no_rows(spark, warehouse, listed):
    payloads = {
        "padded": payload(" Bitcoin "),
        "quoted": payload(aud="1.5e2", usd="+100"),
        "millis": payload(seconds=1772111752999),
        "alien": payload("Dogecoin", seconds=1.5),
    }
    bronze = make_bronze_df(
        spark,
        *[(message_id, text, utc(2026, 3, 1)) for message_id, text in payloads.items()],
    )
    run_silver_with_quarantine(warehouse, bronze, listed)
    run_silver(
        warehouse,
        make_bronze_df(spark, ("padded", payload(aud=7, usd=7), utc(2026, 3, 2))),
    )
    with crash_at_commit("silver/quarantine"):
        replay_quarantine(warehouse, listed)
    assert replay_quarantine(warehouse, listed).count() == 8
    tables = warehouse.silver, warehouse.table("silver", "quarantine")
    versions = [table.manifest.current() for table in tables]
    assert to_sorted_tuples(
        replay_quarantine(warehouse, listed).select(
            "primary_key", "new_reason", "price"
        )
    ) == [
        ("alienAUD", "bad_asset", None),
        ("alienUSD", "bad_asset", None),
        ("quotedUSD", "bad_price", None),
    ]
    assert [table.manifest.current() for table in tables] == versions
    expected_prices = {
        "millisAUD": 150,
        "millisUSD": 100,
        "paddedAUD": 7,
        "paddedUSD": 7,
        "quotedAUD": 150,
    }
    assert to_sorted_tuples(
        warehouse.silver.read().select("primary_key", "price", "event_time_aest")
    ) == [
        (key, price, datetime(2026, 2, 27, 0, 15, 52))
        for key, price in expected_prices.items()
    ]


def test_erase_asset_rewrites_only_affected_files_and_is_idempotent(spark, warehouse):
    def get_data_files():
        return {
            file
            for table in (warehouse.silver, warehouse.gold)
            for file in table.read().inputFiles()
        }

    time = datetime(2026, 1, 1)
    retained_ticks = [
        tick(i, time, 1.0, asset)
        for i, asset in enumerate(["Gone", "gone ", None, "stays"])
    ]
    warehouse.silver.append(make_silver_df(spark, *retained_ticks[:2]))
    unaffected_files = set(warehouse.silver.read().inputFiles())
    ticks_to_erase = tick("a", time, 2.0, "gone"), tick("b", None, None, "gone")
    warehouse.silver.append(make_silver_df(spark, *retained_ticks[2:], *ticks_to_erase))
    run_gold(warehouse)
    with crash_at_commit("gold/prices"):
        erase_asset(warehouse, "gone")
    assert warehouse.gold.read().count() == 6
    erase_asset(warehouse, "gone")
    assert_tables_equal(warehouse.silver.read(), make_silver_df(spark, *retained_ticks))
    assert_tables_equal(
        warehouse.gold.read().drop(AUDIT_COLUMN),
        build_daily_facts(warehouse.silver.read()),
    )
    files_after_erase = get_data_files()
    erase_asset(warehouse, "gone")
    assert unaffected_files < files_after_erase == get_data_files()


def test_delisted_asset_is_excluded_from_silver_until_relisted(spark, warehouse):
    def get_message_ids():
        return {
            message_id
            for (message_id,) in to_sorted_tuples(
                warehouse.silver.read().select("message_id")
            )
        }

    early, late = utc(2026, 3, 1), utc(2026, 3, 2)
    first_batch = [
        ("1", payload(asset="gone"), early),
        ("2", payload(), early),
        ("3", payload(), early),
    ]
    second_batch = [
        ("2", payload(asset="gone"), late),
        ("4", payload(asset="gone"), late),
        ("5", "oops", late),
    ]
    bronze = make_bronze_df(
        spark, *first_batch, *second_batch, ("6", payload(asset="Gone"), late)
    )
    run_silver(warehouse, make_bronze_df(spark, *first_batch))
    delist_asset(warehouse, "gone")
    assert get_message_ids() == {"2", "3"}
    for full_refresh in (False, True):
        run_silver(warehouse, bronze, full_refresh=full_refresh)
        assert get_message_ids() == {"3", "5", "6"}
    add_currency(warehouse, bronze, Currency("USN", "price_usd", "volume_usd"))
    assert get_message_ids() == {"3", "5", "6"}
    relist_asset(warehouse, "gone")
    run_silver(warehouse, bronze, full_refresh=True)
    assert get_message_ids() == set("123456")


def test_quarantine_replay_excludes_delisted_assets_from_silver(
    spark, warehouse, listed
):
    bronze = make_bronze_df(
        spark,
        ("1", payload(), utc(2026, 3, 1)),
        ("2", payload(asset=" Bitcoin"), utc(2026, 3, 1)),
    )
    delist_asset(warehouse, "bitcoin")
    assert run_silver_with_quarantine(warehouse, bronze, listed).count() == 2
    replay_quarantine(warehouse, listed)
    assert (
        warehouse.silver.read().isEmpty()
        and warehouse.table("silver", "quarantine").read().isEmpty()
    )


def test_nightly_run_uses_first_occurrence_of_ambiguous_dst_hour():
    run_times = [
        nightly_run_time(date(2026, 4, day), "Australia/Melbourne") for day in (4, 5, 6)
    ]
    assert run_times == [utc(2026, 4, 3, 15), utc(2026, 4, 4, 15), utc(2026, 4, 5, 16)]


def test_backfill_resumes_from_first_incomplete_nightly_run(spark, warehouse):
    bronze = make_bronze_df(
        spark,
        *[
            (str(day), payload(seconds=noon_epoch_seconds(day)), utc(2026, 3, day, 2))
            for day in (1, 5, 6)
        ],
    )
    replay_nightly_runs(warehouse, bronze, date(2026, 3, 6), date(2026, 3, 6))
    with crash_at_commit("gold/prices"):
        replay_nightly_runs(warehouse, bronze, date(2026, 3, 6), date(2026, 3, 7))
    gold = replay_nightly_runs(warehouse, bronze, date(2026, 3, 6), date(2026, 3, 7))
    audit_timestamps = {
        row["trade_date"].day: row[AUDIT_COLUMN] for row in records(gold.read())
    }
    assert audit_timestamps == {
        1: utc(2026, 3, 5, 15),
        5: utc(2026, 3, 6, 15),
        6: utc(2026, 3, 6, 15),
    }
    assert gold.manifest.current().number == 2


def test_table_names_and_checkpoint_paths_depend_on_environment(warehouse):
    production = replace(warehouse, environment="prd")
    assert [warehouse.table_name(" gold "), production.table_name(None, "x")] == [
        "dev.gold.prices",
        "prd.default.x",
    ]
    assert production.checkpoint("bronze") != warehouse.checkpoint("bronze")
    with pytest.raises(ValueError, match="environment"):
        replace(warehouse, environment="prod")
