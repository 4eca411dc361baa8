"""Tests for the warehouse's file-based inputs and outputs: messages, archives, exports and catalog tables."""

import csv
import json
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.odd_feed import EDGE_CASE_NAMES
from tests.support import (
    assert_tables_equal,
    make_bronze_df,
    records,
    run_sql,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tickstrata.plans import archive, backfill, export, responses, sandbox
from tickstrata.plans.gold import AUDIT_COLUMN
from tickstrata.plans.sql import PRICE_MESSAGE_VALUES
from tickstrata.sources import datasets, schemas
from tickstrata.sources.literal import literal_table
from tickstrata.sources.streams import StreamSource
from tickstrata.streaming.ingest import run_bronze


def test_published_messages_match_source_entries_and_can_be_ingested(
    spark, warehouse, odd_dir, tmp_path
):
    responses_df = datasets.responses(spark, odd_dir)
    published_df = responses.publish_messages(
        warehouse, responses_df, str(tmp_path / "topic")
    )
    assert_tables_equal(
        published_df.drop("payload"), run_sql(PRICE_MESSAGE_VALUES, odd_dir)
    )

    polls_by_id = {poll["poll_id"]: poll for poll in records(responses_df)}
    messages = records(published_df)
    for row in messages:
        poll, message = polls_by_id[row["poll_id"]], json.loads(row["payload"])
        assert message["data"] == {
            name: row[name] for name in row.keys() - {"poll_id", "payload"}
        }
        polled_at = poll["polled_at"].isoformat(timespec="microseconds")
        metadata = {
            "source": "quotefeed",
            "ingested_at": polled_at,
            "environment": poll["environment"],
        }
        assert message["metadata"] == metadata

    bronze_rows = records(
        run_bronze(warehouse, StreamSource(str(tmp_path / "topic"))).read()
    )
    assert sorted(row["raw_payload"] for row in bronze_rows) == sorted(
        row["payload"] for row in messages
    )
    assert len({row["message_id"] for row in bronze_rows}) == len(messages)

    rejected_rows = records(warehouse.table("audit", "rejected_responses").read())
    assert {row["poll_id"] for row in messages + rejected_rows} == polls_by_id.keys()
    reasons = {row["reason"] for row in rejected_rows}
    assert {
        "failed_poll",
        "unreadable_or_empty_body",
        "entry_not_an_object",
        "no_price_usd",
    } <= reasons


@pytest.mark.parametrize("neighbour", ["{}", '{"usd": "n/a"}', "7"])
def test_entry_parsing_is_independent_of_sibling_entries(spark, neighbour):
    common_fields = '"aud": 3, "aud_24h_vol": 1e-9, "usd_24h_vol": 2, "last_updated_at": 9007199254740993'
    body = f'{{"a": {{"usd": 1, {common_fields}, "usd": 5}}, "b": {{"usd": 1, {common_fields}, "usd": null}}, "c": {neighbour}}}'
    responses_df = literal_table(
        spark,
        [(1, utc(2026, 1, 1), "prd", "a,b,c", "aud,usd", 200, body)],
        schemas.RESPONSES,
    )
    entries_df = responses.validate_entries(responses_df).filter("asset < 'c'")
    assert to_sorted_tuples(
        entries_df.select(
            "asset", "price_usd", "volume_aud", "source_timestamp", "reason"
        )
    ) == [
        ("a", 5, 1e-9, 9007199254740993, None),
        ("b", None, 1e-9, 9007199254740993, "no_price_usd"),
    ]


@pytest.mark.parametrize("neighbour", ["{}", '{"usd": "n/a"}'])
@pytest.mark.parametrize(
    "price",
    ["1e999", "-" + "9" * 400, "9" * 1200],
    ids=["exponent", "long", "overlong"],
)
def test_double_overflow_rejects_only_affected_entry(spark, neighbour, price):
    common_fields = '"usd": 1, "aud_24h_vol": 1, "usd_24h_vol": 2, "last_updated_at": 3'
    body = f'{{"a": {{"aud": {price}, {common_fields}}}, "b": {{"aud": 1e308, {common_fields}}}, "c": {neighbour}}}'
    responses_df = literal_table(
        spark,
        [(1, utc(2026, 1, 1), "prd", "a,b,c", "aud,usd", 200, body)],
        schemas.RESPONSES,
    )
    entries_df = (
        responses.validate_entries(responses_df)
        .filter("asset < 'c'")
        .select("asset", "price_aud", "reason")
    )
    assert to_sorted_tuples(entries_df) == [
        ("a", None, "no_price_aud"),
        ("b", 1e308, None),
    ]


def test_backfill_from_archive_is_idempotent(spark, warehouse, sample_dir, tmp_path):
    archive_path = str(tmp_path / "archive")
    responses_df = datasets.responses(spark, sample_dir)
    backfill.archive_responses(responses_df, archive_path)
    assert_tables_equal(
        backfill.read_response_archive(spark, archive_path), responses_df
    )
    first_run_df, second_run_df = (
        backfill.backfill_gold(warehouse, archive_path).read().drop(AUDIT_COLUMN)
        for _ in range(2)
    )
    assert_tables_equal(first_run_df, second_run_df)


def test_rearchiving_overwrites_only_affected_date_partition(spark, warehouse):
    first_delivery = ("1", None, utc(2026, 3, 1, 23, 59))
    second_delivery = ("2", "é", utc(2026, 3, 2))
    archive.archive_bronze(
        warehouse, make_bronze_df(spark, first_delivery, second_delivery)
    )
    initial_files = set(archive.read_archive(warehouse).inputFiles())
    archive.archive_bronze(
        warehouse, make_bronze_df(spark, second_delivery, second_delivery)
    )
    archived_df = archive.read_archive(warehouse)
    assert_tables_equal(
        archived_df.drop("ingest_date"),
        make_bronze_df(spark, first_delivery, second_delivery, second_delivery),
    )
    assert {
        Path(file).parent.name for file in initial_files & set(archived_df.inputFiles())
    } == {"ingest_date=2026-03-01"}
    assert_tables_equal(
        spark.read.parquet(f"{warehouse.root}/dev/archive/bronze"), archived_df
    )


def test_row_count_mismatch_raises_and_preserves_existing_archive(spark, warehouse):
    delivery = ("1", "", utc(2026, 3, 1))
    archive.archive_bronze(warehouse, make_bronze_df(spark, delivery))
    mismatched_counts = [{date(2026, 3, 1): 1}, {date(2026, 3, 1): 2}]
    with mock.patch.object(
        archive, "_rows_per_date", side_effect=mismatched_counts
    ), pytest.raises(archive.ArchiveMismatchError):
        archive.archive_bronze(warehouse, make_bronze_df(spark, delivery, delivery))
    assert spark.read.parquet(f"{warehouse.root}/dev/archive/bronze").count() == 1


def test_export_round_trips_and_overwrites_previous_export(spark, warehouse):
    schema = "trade_date date, asset string, display_name string, close_usd double"
    first_export_path = export.export_report(
        warehouse, literal_table(spark, [(date(2020, 1, 1), "old", None, 1.0)], schema)
    )
    names = [
        None,
        *EDGE_CASE_NAMES,
        '"',
        '""',
        '",',
        "\n",
        "\r",
        "\t",
        "#",
        "﻿",
        "\x00",
        "x" * 70_000,
    ]
    small_price = 1.2345678901234567e-9
    rows = [
        (date(2026, 1 + i % 2, 28), name, name, small_price if i % 3 else None)
        for i, name in enumerate(names)
    ]
    report_df = literal_table(spark, rows, schema)
    export_path = Path(export.export_report(warehouse, report_df))
    assert (
        export_path
        == Path(first_export_path)
        == Path(warehouse.root, "dev/exports/daily_prices")
    )
    assert to_sorted_tuples(export.read_report(warehouse)) == to_sorted_tuples(
        report_df
    )
    assert sorted(
        partition_dir.name for partition_dir in export_path.glob("month=*")
    ) == ["month=2026-01", "month=2026-02"]
    exported_assets = []
    for csv_path in export_path.glob("*/*.csv"):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            exported_assets += [row["asset"] for row in csv.DictReader(csv_file)]
    assert sorted(exported_assets) == sorted(name or "" for name in names)


def test_external_and_managed_tables_are_overwritten_at_expected_locations(
    spark, tmp_path
):
    external_root = str(tmp_path / "external")
    sandbox.copy_to_schemas(spark.range(3), "prices", external_root)
    silver_df = make_silver_df(
        spark, tick(1, datetime(2026, 1, 1), 1.0), tick(2, None, None, asset=None)
    )
    external, managed = to_sorted_tuples(
        sandbox.verify_storage(silver_df, "prices", external_root)
    )
    assert [external[:4], managed[:4]] == [
        (schema, 2, 1, utc(2026, 3, 1)) for schema in ("bronze", "sandbox")
    ]
    assert external_root in external[4] and external_root not in managed[4]
    assert None not in external + managed
