"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import records, to_sorted_tuples
from tickstrata.analytics.averages import BAND_QUANTILES, compute_monthly_quantiles
from tickstrata.monitoring.volumes import (
    estimate_distinct_messages,
    find_frequent_assets,
    update_daily_sketches,
)
from tickstrata.plans.sandbox import balanced_sample


def test_monthly_quantiles_are_observed_prices_within_rank_tolerance(spark):
    ticks_df = spark.range(30_000, numPartitions=5).selectExpr(
        "if(id < 3, string(id), 'hot') AS asset",
        "'USD' AS currency",
        "TIMESTAMP_NTZ '2026-01-31 23:59:59' AS event_time_aest",
        "if(id % 5 = 0, 7, exp(pmod(hash(id), 10000) / 1000)) AS price",
    )
    prices_by_asset = defaultdict(list)
    for row in records(ticks_df.orderBy("price")):
        prices_by_asset[row["asset"]].append(row["price"])
    bands = records(compute_monthly_quantiles(ticks_df))
    assert {band["asset"]: band["tick_count"] for band in bands} == {
        asset: len(prices) for asset, prices in prices_by_asset.items()
    }
    for band in bands:
        sorted_prices = prices_by_asset[band["asset"]]
        for name, quantile in BAND_QUANTILES.items():
            lower_rank = bisect_left(sorted_prices, band[name])
            upper_rank = bisect_right(sorted_prices, band[name])
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * len(sorted_prices)
                and upper_rank >= (quantile - 0.01) * len(sorted_prices)
            )


def test_distinct_count_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, warehouse
):
    days = [0, 1, 2, 7, 8, 20]
    bronze_df = spark.range(40_000).select(F.explode(F.lit(days)).alias("day"), "id")
    bronze_df = bronze_df.selectExpr(
        "string(id + 10000 * day) AS message_id",
        "timestamp_seconds(86400 * day) AS _ingested_at",
    )

    def compute_estimates(df):
        return sorted(
            to_sorted_tuples(
                estimate_distinct_messages(update_daily_sketches(warehouse, df).read())
            )
        )

    def count_exact_distinct(first_day, last_day):
        return len(
            {
                i + 10_000 * day
                for day in days
                if first_day <= day <= last_day
                for i in range(40_000)
            }
        )

    estimates = compute_estimates(bronze_df)
    estimates_with_duplicates = compute_estimates(
        bronze_df.union(bronze_df).repartition(7)
    )
    for day, row in zip(days, estimates, strict=True):
        assert row[1:] == pytest.approx(
            (
                40_000,
                40_000,
                count_exact_distinct(day - 6, day),
                count_exact_distinct(0, day),
            ),
            rel=0.03,
        )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_frequent_assets_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    asset_expr = """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 320 THEN ''
                    WHEN id % 1000 < 334 THEN 'cool' ELSE string(id) END"""
    payload_expr = f"to_json(map('data', map('asset', {asset_expr})))"
    bronze_df = spark.range(50_000, numPartitions=4).selectExpr(
        f"{payload_expr} AS raw_payload"
    )
    frequent_assets = to_sorted_tuples(find_frequent_assets(bronze_df))
    assert frequent_assets == [
        ("", pytest.approx(1000, abs=250), 50_000),
        ("hot", pytest.approx(15_000, abs=250), 50_000),
    ]


def test_sample_is_stratified_uniform_deterministic_and_keeps_whole_messages(spark):
    silver_df = spark.range(6000).selectExpr(
        "string(id DIV 2) AS message_id",
        "CASE WHEN id < 20 THEN 'rare' WHEN id >= 1000 AND id % 2 = 0 THEN 'hot' END AS asset",
    )
    sample = to_sorted_tuples(balanced_sample(silver_df))
    rows_per_message = Counter(int(message_id) for message_id, _ in sample)
    assert set(rows_per_message.values()) == {2}
    assert Counter(
        bisect_right([10, 500], message_id) for message_id in rows_per_message
    ) == {0: 10, 1: 200, 2: 200}
    assert sum(
        500 <= message_id < 1750 for message_id in rows_per_message
    ) == pytest.approx(100, abs=25)
    assert (
        to_sorted_tuples(balanced_sample(silver_df.repartition(5)))
        == sample
        != to_sorted_tuples(balanced_sample(silver_df, seed=1))
    )
