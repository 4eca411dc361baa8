"""Tests for data quality checks and how they gate the build."""

import math
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import make_bronze_df, payload, to_sorted_tuples, utc
from tickstrata.operators import checks
from tickstrata.plans.build import run_build
from tickstrata.plans.check_file import CheckFileError
from tickstrata.sources.literal import literal_table

NOW = utc(2026, 3, 1, 12)


def test_each_check_type_reports_failure_count(spark):
    rows = [("a", 0.0, 1.0), ("a", 10.0, 1.0), ("a", 10.5, 20.0), ("B", math.nan, None)]
    rows += [(None, None, 1.0), (None, -1.0, 1.0)]
    df = literal_table(spark, rows, "id string, low double, high double")
    quality_checks = [
        checks.UniqueCheck("unique", "id"),
        checks.not_null("has id", "id"),
        checks.accepted_values("accepted", "id", ["a", "b"]),
        checks.between("range.closed", "low", 0, 10),
        checks.between("range.open", "low", low=0),
        checks.expression_is_true("ordered", "high >= low"),
        checks.expression_is_true("fine", "high > 0"),
    ]
    report = checks.run_checks(df, quality_checks)
    assert list(report.failures.values()) == [1, 2, 1, 3, 2, 1, 0]
    assert not report.passed and "fine" not in report.failed
    assert to_sorted_tuples(checks.get_passing_rows(df, quality_checks)) == [
        ("a", 0.0, 1.0)
    ]
    with pytest.raises(ValueError, match="distinct"):
        checks.run_checks(df, quality_checks * 2)


def test_recency_passes_at_threshold_and_on_empty_table(spark):
    hour = timedelta(hours=1)
    thresholds = {"at": hour, "past": hour - hour.resolution}
    recency_checks = [
        checks.RecencyCheck(name, "_ingested_at", max_age, NOW)
        for name, max_age in thresholds.items()
    ]
    assert checks.run_checks(
        make_bronze_df(spark, ("1", "", NOW - hour)), recency_checks
    ).failed == ["past"]
    assert checks.run_checks(make_bronze_df(spark), recency_checks).passed


def statuses(result):
    return [stage.status for stage in result.stages.values()]


def test_stale_source_stops_build_before_silver(spark, warehouse):
    result = run_build(
        warehouse, NOW, make_bronze_df(spark, ("1", payload(), utc(2026, 3, 1)))
    )
    assert result.failed and statuses(result) == ["fail"] + ["skipped"] * 4
    assert not warehouse.silver.exists()


def test_failed_silver_check_keeps_silver_write_and_leaves_gold_unchanged(
    spark, warehouse
):
    valid_message = ("1", payload(), NOW - timedelta(minutes=1))
    unlisted_message = ("2", payload("dogecoin"), NOW)
    assert not run_build(warehouse, NOW, make_bronze_df(spark, valid_message)).failed
    result = run_build(
        warehouse, NOW, make_bronze_df(spark, valid_message, unlisted_message)
    )
    assert statuses(result) == ["pass", "pass", "fail", "skipped", "skipped"]
    assert result.stages["silver"].row_count == 2
    assert (warehouse.silver.read().count(), warehouse.gold.read().count()) == (4, 2)
    audit_df = warehouse.table("audit", "check_results").read()
    assert audit_df.count() == (1 + 7 + 9) + (1 + 7)
    assert to_sorted_tuples(audit_df.filter("status = 'fail'")) == [
        ("asset_accepted", 2, "fail", "dev.silver.prices", NOW)
    ]


def test_failing_rows_are_reported_once_per_check(spark):
    df = literal_table(
        spark,
        [("a", -1.0), ("a", 1.0), ("b", None), (None, 2.0)],
        "id string, price double",
    )
    quality_checks = [
        checks.UniqueCheck("unique", "id"),
        checks.not_null("has id", "id"),
        checks.between("positive", "price", 0),
    ]
    assert to_sorted_tuples(checks.get_failing_rows(df, quality_checks)) == [
        ("a", -1.0, "positive"),
        ("a", -1.0, "unique"),
        ("a", 1.0, "unique"),
        (None, 2.0, "has id"),
    ]


def test_freshness_warns_before_failing_and_fails_on_empty_table(spark):
    check = checks.FreshnessCheck(
        "fresh", "_ingested_at", timedelta(hours=12), timedelta(hours=24), NOW
    )
    bronze_dfs = [
        make_bronze_df(spark, ("1", "", NOW - timedelta(hours=age)))
        for age in (12, 12.1, 24, 24.1)
    ]
    actual_statuses = [
        checks.run_checks(df, [check]).statuses["fresh"]
        for df in (*bronze_dfs, make_bronze_df(spark))
    ]
    assert actual_statuses == ["pass", "warn", "warn", "fail", "fail"]


def test_accepted_values_check_uses_reference_table(spark):
    df = literal_table(
        spark, [(1, "a"), (2, "x"), (3, "x"), (4, None)], "id int, asset string"
    )
    check = checks.AcceptedValuesCheck(
        "listed",
        "asset",
        literal_table(spark, [("a",), ("a",), (None,)], "name string"),
    )
    assert checks.run_checks(df, [check]).failures == {"listed": 2}
    assert to_sorted_tuples(checks.get_passing_rows(df, [check])) == [
        (1, "a"),
        (4, None),
    ]
    assert to_sorted_tuples(checks.get_failing_rows(df, [check]).select("id")) == [
        (2,),
        (3,),
    ]
    warn_check = replace(check, severity="warn")
    assert (
        checks.run_checks(df, [warn_check]).passed
        and checks.get_passing_rows(df, [warn_check]).count() == 4
    )


def test_build_uses_only_checks_and_severities_from_check_file(
    spark, warehouse, tmp_path
):
    (tmp_path / "checks.toml").write_text("""
        silver.cheap = { kind = "between", column = "price", high = 120, severity = "warn" }
        gold.busy = { kind = "expression", condition = "tick_count > 1" }
        """)
    stale_unlisted_df = make_bronze_df(
        spark, ("1", payload("dogecoin"), utc(2020, 1, 1))
    )
    result = run_build(
        warehouse, NOW, stale_unlisted_df, check_file=str(tmp_path / "checks.toml")
    )
    assert result.findings == {
        ("silver", "cheap"): (1, "warn"),
        ("gold", "busy"): (2, "fail"),
    }
    assert (
        result.failed and warehouse.table("audit", "check_results").read().count() == 2
    )


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        ('gold.a = { kind = "uniq", column = "asset" }', "unknown kind"),
        ('gold.a = { kind = "unique", column = "price" }', "price"),
        (
            'gold.a = { kind = "expression", condition = "daily_hihg > 0" }',
            "daily_hihg",
        ),
        ('silver.a = { kind = "between", column = "price", max = 1 }', "max"),
        (
            'silver.a = { kind = "not_null", column = "price", severity = "mild" }',
            "unknown severity",
        ),
        (
            'silver.a = { kind = "listed_in", column = "asset", table = "nowhere", field = "asset" }',
            "nowhere",
        ),
        ('silver.a = { column = "asset" }', "kind"),
        ('platinum.a = { kind = "unique", column = "asset" }', "unknown layers"),
    ],
)
def test_invalid_check_file_is_rejected_before_any_write(
    spark, warehouse, tmp_path, declaration, complaint
):
    (tmp_path / "checks.toml").write_text(declaration)
    with pytest.raises(CheckFileError, match=complaint):
        run_build(
            warehouse,
            NOW,
            make_bronze_df(spark, ("1", payload(), NOW)),
            check_file=str(tmp_path / "checks.toml"),
        )
    assert not Path(warehouse.root).exists()
