"""Compare each query with its reference SQL, where one exists, on the sample data plus edge-case rows."""

import pytest

from tests.support import assert_tables_equal, run_sql, to_sorted_tuples
from tickstrata.catalogue import PACKAGES, discover_queries, import_package_module

RUN_TIME_COLUMNS = ("_transformed_at_utc", "_ingested_at")
NEAR_ZERO_RESULTS = {
    "rolling_daily_statistics",
    "return_correlations",
    "daily_range_forecast",
}
SKEW_HANDLING_QUERIES = [
    "clipped_daily_average",
    "correlated_asset_groups",
    "cross_rates",
    "currency_mismatches",
    "daily_close_revisions",
    "duplicate_deliveries",
    "exponential_averages",
    "gold_change_feed",
    "ingest_latency",
    "latest_prices",
    "max_drawdown",
    "poll_outages",
    "price_spikes",
    "quarantine_replay",
    "return_correlations",
    "rolling_24h_range",
    "significant_moves",
    "silver_change_log",
    "stream_move_alerts",
    "stream_silver_merge",
    "stream_unique_messages",
    "time_weighted_average",
    "unchanged_price_runs",
]

QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): statement
    for package in PACKAGES
    for name, statement in vars(import_package_module(package, "sql")).items()
    if name.isupper() and name.lower() in QUERIES
}


def assert_query_matches_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    timestamp_cols = [
        column for column in RUN_TIME_COLUMNS if column in actual.column_names
    ]
    assert all(actual[column].null_count == 0 for column in timestamp_cols)
    tolerance = 1e-9 if name in NEAR_ZERO_RESULTS else 0.0
    assert_tables_equal(
        actual.drop_columns(timestamp_cols),
        run_sql(STATEMENTS[name], data_dir),
        tolerance,
    )
    return actual


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert len(assert_query_matches_sql(spark, odd_dir, name)) > 0


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_query_matches_sql_with_skew_handling_forced(spark, odd_dir, as_if_huge, name):
    assert_query_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_datasets(spark, empty_dir, name):
    if name in STATEMENTS:
        assert_query_matches_sql(spark, empty_dir, name)
    elif name == "catalog_publish":
        assert (
            to_sorted_tuples(
                QUERIES[name](spark, empty_dir).select("row_count", "value_count")
            )
            == [(0, 0)] * 48
        )
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
