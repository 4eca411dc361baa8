"""Tests for reading the warehouse layers through the catalog from another Spark session."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import (
    assert_tables_equal,
    make_bronze_df,
    payload,
    records,
    run_sql,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tickstrata import Warehouse
from tickstrata.plans.build import run_build
from tickstrata.plans.erase import erase_asset
from tickstrata.plans.queries import catalog_publish
from tickstrata.sources import schemas, views
from tickstrata.sources.literal import literal_table
from tickstrata.sources.views import describe_by_name


def test_catalog_views_reflect_upserts_full_refreshes_and_deletes(spark, warehouse):
    reader_session = spark.newSession()
    now = utc(2026, 3, 1, 12)
    deliveries = [
        ("1", payload(usd=1), utc(2026, 3, 1, 11, 30)),
        ("1", payload(usd=2), now),
    ]
    for delivery_count, full_refresh, expected_close in (
        (1, False, 1),
        (2, False, 2),
        (1, True, 1),
    ):
        assert not run_build(
            warehouse,
            now,
            make_bronze_df(spark, *deliveries[:delivery_count]),
            full_refresh=full_refresh,
        ).failed
        assert to_sorted_tuples(
            reader_session.sql(
                "SELECT daily_close FROM dev_gold.prices WHERE currency = 'USD'"
            )
        ) == [(expected_close,)]
        assert_tables_equal(
            reader_session.table("dev_silver.prices"), warehouse.silver.read()
        )
    erase_asset(warehouse, "bitcoin")
    assert_tables_equal(
        reader_session.table("dev_gold.prices"), literal_table(spark, [], schemas.GOLD)
    )
    assert not reader_session.catalog.getTable("dev_gold.prices").isTemporary


@pytest.mark.parametrize("separate_reads", [0, 16])
def test_view_reads_managed_and_external_files_with_special_characters_in_paths(
    spark, tmp_path, monkeypatch, separate_reads
):
    monkeypatch.setattr(views, "MOST_SEPARATE_READS", separate_reads)
    warehouse = Warehouse(spark, str(tmp_path / "it's a `ware`, 100% house"))
    external_path = str(tmp_path / "a,b c")
    for message_id in range(3):
        make_silver_df(spark, tick(message_id, datetime(2026, 1, 1), 1.0)).coalesce(
            1
        ).write.mode("append").parquet(external_path)
    warehouse.silver.adopt(spark.read.parquet(external_path))
    for message_id in (1, 7):
        warehouse.silver.upsert(
            make_silver_df(spark, tick(message_id, None, 2.0)), ["primary_key"]
        )
    assert to_sorted_tuples(spark.table("dev_silver.prices").select("price")) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_catalog_descriptions_are_updated_from_config_file(spark, warehouse, tmp_path):
    descriptions_path = tmp_path / "descriptions.toml"
    warehouse = replace(
        warehouse, environment="test", descriptions=str(descriptions_path)
    )
    for description in ("First words", 'Jo\'s "prices" in ${currency} \\ é'):
        descriptions_path.write_text(
            f"[silver]\ndescription = '''{description}'''\ncolumns.price = '''{description}'''",
            encoding="utf-8",
        )
        warehouse.silver.append(make_silver_df(spark, tick(description, None, None)))
        column_metadata = {
            row["column_name"]: row
            for row in records(describe_by_name(spark, "test_silver.prices"))
        }
        assert (
            column_metadata["price"]["table_description"]
            == column_metadata["price"]["column_description"]
            == description
        )
        assert (
            column_metadata["asset"]["column_description"] is None
            and column_metadata["price"]["value_count"] == 0
        )


def test_all_layers_are_published_with_complete_data_and_descriptions_after_each_run(
    spark, odd_dir
):
    catalog_rows = records(catalog_publish(spark, odd_dir))
    assert len(catalog_rows) == 48 and all(
        row["table_description"] and row["column_description"] for row in catalog_rows
    )
    counts = {
        (row["run_no"], row["layer"], row["column_name"]): (
            row["row_count"],
            row["value_count"],
        )
        for row in catalog_rows
    }
    for run_no, cutoff in ((1, "2026-04-05 00:00:00+00"), (2, "infinity")):
        query = f"""SELECT count(*), count(raw_payload), 2 * count(DISTINCT message_id) FROM bronze_messages
                        WHERE _ingested_at < TIMESTAMPTZ '{cutoff}'"""
        ((delivery_count, payload_count, key_count),) = to_sorted_tuples(
            run_sql(query, odd_dir)
        )
        assert counts[run_no, "bronze", "raw_payload"] == (
            delivery_count,
            payload_count,
        )
        assert counts[run_no, "silver", "primary_key"] == (key_count, key_count)
    assert (
        0
        < counts[1, "gold", "daily_summary_pk"][0]
        < counts[2, "gold", "daily_summary_pk"][0]
    )
