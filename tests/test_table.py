"""Tests for atomic, incremental table writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tickstrata.sources.days import days_between, days_in, days_since
from tickstrata.sources.literal import literal_table
from tickstrata.sources.manifest import Step
from tickstrata.sources.table import Table

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
FRIDAY = date(2026, 1, 9)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), F.col("day"))


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(
        spark, values, "id string, day date, amount bigint"
    )


def test_upsert_replaces_inserts_and_deletes(table, rows):
    table.upsert(
        rows(("a", MONDAY, 1), ("b", MONDAY, 2), ("c", None, 3), (None, MONDAY, 4)),
        ["id"],
    )
    table.upsert(
        rows(("a", FRIDAY, None), ("d", MONDAY, 5), (None, None, 6)),
        ["id"],
        deletes=rows(("b", None, None)),
    )
    assert to_sorted_tuples(table.read()) == [
        ("a", FRIDAY, None),
        ("c", None, 3),
        ("d", MONDAY, 5),
        (None, None, 6),
    ]
    assert table.last_written().count() == 3


def test_upsert_rewrites_only_files_with_matching_keys(spark, table, rows):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    try:
        table.replace(rows(*[(str(i), MONDAY, i) for i in range(8)]))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    original_files = set(table.read().inputFiles())
    for key in "03":
        table.upsert(rows((key, MONDAY, 100)), ["id"])
    assert (
        len(original_files),
        len(original_files & set(table.read().inputFiles())),
    ) == (4, 2)
    assert [amount for _, _, amount in to_sorted_tuples(table.read())] == [
        100,
        1,
        2,
        100,
        4,
        5,
        6,
        7,
    ]
    table.compact()
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 8)


def test_failed_write_does_not_affect_table_or_readers(table, rows):
    table.replace(rows(("a", MONDAY, 1)))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="more than one incoming row"):
        table.upsert(rows(("a", MONDAY, 2), ("a", MONDAY, 3)), ["id"])
    with pytest.raises(ValueError, match="holds"):
        table.append(rows(("b", MONDAY, 2)).withColumn("extra", F.lit(1)))
    assert to_sorted_tuples(table.read()) == [("a", MONDAY, 1)]
    assert table.manifest.unreferenced()
    table.replace(rows(("z", FRIDAY, 9)))
    assert to_sorted_tuples(snapshot_df) == [("a", MONDAY, 1)]


def test_second_concurrent_writer_fails(table, rows):
    base_version = table.manifest.current()
    table.replace(rows(("a", MONDAY, 1)))
    with pytest.raises(FileExistsError):
        table.manifest.publish(base_version, [])


def test_step_is_idempotent_per_writer(table, rows):
    def sum_amounts(df):
        return df.groupBy("id", "day").agg(F.sum("amount").alias("amount"))

    for step in (
        Step("first", 0),
        Step("first", 1),
        Step("first", 1),
        Step("first", 0),
        Step("second", 0),
    ):
        table.fold(rows(("a", MONDAY, 1)), ["id"], sum_amounts, step=step)
    assert to_sorted_tuples(table.read()) == [("a", MONDAY, 3)]


def test_replace_days_preserves_other_days_and_null_dates(table, rows):
    table.replace(
        rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", FRIDAY, 3), ("d", None, 4))
    )
    table.replace_days(
        rows(("e", TUESDAY, 5), ("outside", FRIDAY, 6)), days_between(MONDAY, TUESDAY)
    )
    assert to_sorted_tuples(table.read()) == [
        ("c", FRIDAY, 3),
        ("d", None, 4),
        ("e", TUESDAY, 5),
    ]
    assert to_sorted_tuples(table.read(days_since(FRIDAY))) == [("c", FRIDAY, 3)]


def test_greatest_returns_none_for_missing_or_empty_table(table, rows):
    assert table.greatest("day") is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", MONDAY, 1)))
    assert table.greatest("day") == MONDAY
    table.clear()
    assert table.greatest("day") is None


def test_days_in_selects_only_days_present_in_batch(table, rows):
    table.replace(
        rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", FRIDAY, 3), ("d", None, 4))
    )

    def read_ids(*dates):
        batch_df = rows(*[("any", day, 0) for day in dates])
        return "".join(
            row[0] for row in to_sorted_tuples(table.read(days_in(batch_df, table.day)))
        )

    assert [read_ids(MONDAY, FRIDAY), read_ids(None, TUESDAY), read_ids()] == [
        "ac",
        "bd",
        "",
    ]


def test_adopted_files_are_copy_on_write(spark, table, rows, tmp_path):
    source_dir = tmp_path / "100% foreign"
    for row in (("a", MONDAY, 1), ("b", FRIDAY, 2)):
        rows(row, (f"{row[0]}2", TUESDAY, 0)).coalesce(1).write.mode("append").parquet(
            str(source_dir)
        )
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}
    table.adopt(spark.read.parquet(str(source_dir)))
    assert to_sorted_tuples(table.read(days_since(FRIDAY))) == [("b", FRIDAY, 2)]

    table.upsert(rows(("a", FRIDAY, 9)), ["id"])
    assert to_sorted_tuples(table.read()) == [
        ("a", FRIDAY, 9),
        ("a2", TUESDAY, 0),
        ("b", FRIDAY, 2),
        ("b2", TUESDAY, 0),
    ]
    assert sum("foreign" in file for file in table.read().inputFiles()) == 1
    assert {
        file: file.read_bytes() for file in source_dir.iterdir()
    } == original_contents
    assert table.manifest.unreferenced() == []


def test_upsert_newer_applies_only_strictly_newer_rows_above_broadcast_threshold(
    table, rows, as_if_huge
):
    table.upsert_newer(
        rows(("a", TUESDAY, 1), ("b", TUESDAY, 1), ("c", TUESDAY, 1)), ["id"], "day"
    )
    table.upsert_newer(
        rows(("a", MONDAY, 2), ("b", TUESDAY, 2), ("c", FRIDAY, 2), ("d", MONDAY, 2)),
        ["id"],
        "day",
    )
    assert to_sorted_tuples(table.read()) == [
        ("a", TUESDAY, 1),
        ("b", TUESDAY, 1),
        ("c", FRIDAY, 2),
        ("d", MONDAY, 2),
    ]


def test_greatest_includes_older_files(table, rows):
    for day, expected_max in (
        (TUESDAY, TUESDAY),
        (MONDAY, TUESDAY),
        (None, TUESDAY),
        (FRIDAY, FRIDAY),
    ):
        table.append(rows(("a", day, 1)))
        assert table.greatest("day") == expected_max


def test_upsert_matches_null_keys_and_rejects_duplicates_above_broadcast_threshold(
    table, rows, as_if_huge
):
    table.replace(rows(("a", MONDAY, 1), ("é", MONDAY, 1), (None, MONDAY, 1)))
    table.upsert(rows((None, MONDAY, 2), ("é", MONDAY, 2)), ["id"])
    assert to_sorted_tuples(table.read().drop("day")) == [("a", 1), ("é", 2), (None, 2)]
    with pytest.raises(Exception, match="more than one incoming row"):
        table.upsert(rows(("a", MONDAY, 2), ("a", MONDAY, 3)), ["id"])
