"""Physical plan tests: scan pruning, shuffles and broadcasts."""

import re
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_bronze_df,
    payload,
    run_sql,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tests.test_queries_match_sql import QUERIES, STATEMENTS
from tickstrata import tuning
from tickstrata.operators.matching import KeyBatch, Lookup
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.operators.skew import SALT, GroupStats, salted_join
from tickstrata.plans import expectations
from tickstrata.plans.build import read_bronze_for_checks
from tickstrata.plans.environments import build_environment
from tickstrata.plans.gold import run_gold, build_daily_facts
from tickstrata.plans.repair import merge_and_repair
from tickstrata.plans.silver import flatten, read_new_deliveries
from tickstrata.reports import REPORTS
from tickstrata.sources import datasets, schemas, scratch, table
from tickstrata.sources.days import days_since
from tickstrata.sources.streams import StreamSource
from tickstrata.sources.warehouse import Warehouse
from tickstrata.streaming.layers import stream_gold
from tickstrata.streaming.queries import stream_unique_messages


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    """Return a warehouse with the bronze, silver and gold layers built."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")), "prd")
    build_environment(warehouse, datasets.bronze_source(sample_dir).open(spark))
    return warehouse


def count_operators(plan):
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def test_silver_drops_payloads_and_duplicates_before_single_shuffle(built, plan_of):
    plan = plan_of(flatten(built.bronze.read()))
    assert (
        count_operators(plan)["Exchange"],
        count_operators(plan)["WindowGroupLimit"],
    ) == (1, 2)
    assert "raw_payload" not in re.search(r"\) Exchange\nInput.*", plan).group()
    assert "source_published_at" not in plan


def test_gold_partially_aggregates_before_single_shuffle(built, plan_of):
    plan = plan_of(build_daily_facts(built.silver.read()))
    assert count_operators(plan)["Exchange"] == 1
    assert "partial_min" in plan and "primary_key" not in plan


def test_incremental_reads_skip_older_days(built, plan_of):
    assert re.search(
        r"PartitionFilters: .*ingest_date#\d+ >= 2026-",
        plan_of(read_new_deliveries(built)),
    )
    recent_df = built.silver.read(days_since(date(2026, 4, 1)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_day,2026-04-01\)", plan_of(recent_df)
    )


def test_bronze_freshness_check_reads_one_partition(built, plan_of):
    latest_df = read_bronze_for_checks(
        built, expectations.build_bronze_checks(utc(2026, 5, 1))
    )
    assert re.search(
        r"PartitionFilters: .*ingest_date#\d+ >= (2026-..-..)\), \(ingest_date#\d+ <= \1",
        plan_of(latest_df),
    )
    for cutoff, pruned_df in (
        (utc(2100, 1, 1), latest_df),
        (utc(2026, 3, 20), built.bronze.last_day(utc(2026, 3, 20))),
    ):
        full_df = built.bronze.read().filter(F.col("_ingested_at") <= cutoff)
        assert to_sorted_tuples(
            pruned_df.agg(F.max("_ingested_at"))
        ) == to_sorted_tuples(full_df.agg(F.max("_ingested_at")))


@pytest.mark.parametrize("bound", [0, 10**6])
def test_merge_scans_target_keys_once_and_filters_before_shuffle(
    spark, warehouse, as_if_huge, bound
):
    spark.conf.set(tuning.BROADCAST_BYTES, bound)
    warehouse.silver.replace(
        make_silver_df(spark, *[tick(i, datetime(2026, 1, 1), 1.0) for i in range(9)])
    )
    run_gold(warehouse)
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return scratch.materialize(df)

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with mock.patch.object(table, "materialize", record_plan_and_materialize):
        merge_and_repair(
            warehouse,
            make_bronze_df(
                spark,
                *[(message_id, payload(), utc(2026, 4, 1)) for message_id in "35"],
            ),
        )
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    (key_lookup_plan,) = [plan for plan in plans if "primary_key" in plan]
    plan_through_scan = key_lookup_plan[
        : key_lookup_plan.index("\n", key_lookup_plan.index("FileScan"))
    ]
    assert (
        "GreaterThanOrEqual(primary_key,3AUD), LessThanOrEqual(primary_key,5USD)"
        in plan_through_scan
    )
    assert plan_through_scan.rfind("Exchange") < plan_through_scan.rindex(
        "BroadcastHashJoin"
    )


def test_static_bronze_ids_are_materialized_once_and_filtered_by_range(
    spark, sample_dir, plan_of
):
    with mock.patch.object(
        table.Table, "append", autospec=True, side_effect=table.Table.append
    ) as append_spy:
        stream_unique_messages(spark, sample_dir)
    plans = [plan_of(call.args[1]) for call in append_spy.call_args_list]
    assert len(plans) == 3 and not any("bronze_messages" in plan for plan in plans)
    assert all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(message_id,", plan)
        for plan in plans
    )


def test_bloom_filter_keeps_all_batch_keys_with_few_false_positives(spark, as_if_huge):
    target_df = spark.range(100_000)
    batch = KeyBatch(target_df.filter("id % 100 = 0"), ["id"])
    assert (
        batch.find_in(target_df).count()
        == 1000
        <= batch._through_bloom_filter(target_df).count()
        < 1100
    )


def test_gold_stream_scans_only_days_in_batch(spark, warehouse, tmp_path, plan_of):
    source = StreamSource(str(tmp_path / "ticks"), schemas.SILVER)
    with mock.patch.object(table, "_files", side_effect=table._files) as files_spy:
        for day in (1, 9):
            make_silver_df(spark, tick(day, datetime(2026, 1, day), 1.0)).write.mode(
                "append"
            ).parquet(source.path)
            stream_gold(warehouse, source.open(spark))
    assert re.search(
        r"PushedFilters: .*EqualTo\(_day,2026-01-09\)",
        plan_of(files_spy.call_args.args[0]),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    built, empty_dir, plan_of, name
):
    report_df = REPORTS[name](built)
    assert not count_operators(plan_of(report_df)).keys() & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
    assert name in QUERIES
    if name in STATEMENTS:
        assert report_df.columns == run_sql(STATEMENTS[name], empty_dir).column_names


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, as_if_huge):
    lookup = Lookup(
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000)), ["id"]
    )
    for threshold, expected_broadcasts in ((200_000, 1), (100_000, 0)):
        spark.conf.set(tuning.BROADCAST_BYTES, threshold)
        joined_df = lookup.join_to(spark.range(1000), "id")
        assert (
            count_operators(plan_of(joined_df))["BroadcastExchange"],
            joined_df.count(),
        ) == (expected_broadcasts, 100)


def test_only_hot_keys_are_salted(spark, as_if_huge):
    spark.conf.set(tuning.BLOCK_ROWS, 100)
    df = spark.range(3000).withColumn(
        "name", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
    )
    salted_df, replicated_df = GroupStats(df, ["name"]).salted(
        df.select("name").distinct(), "id"
    )
    assert max(Counter(to_sorted_tuples(salted_df.select("name", SALT))).values()) < 150
    assert (
        replicated_df.count(),
        salted_df.join(replicated_df, ["name", SALT]).count(),
    ) == (50 + 10, 3000)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_broadcasts_only_hot_keys(spark, plan_of, request, how):
    spark.conf.set(tuning.BLOCK_ROWS, 100)
    request.addfinalizer(lambda: spark.conf.unset(tuning.BLOCK_ROWS))
    left_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 50 END AS name"
    )
    right_df = spark.range(80).selectExpr("id AS label", "nullif(id % 40, 0) AS name")
    joined_df = salted_join(left_df, right_df, ["name"], "id", how)
    expected_df = left_df.join(right_df, "name", how)
    assert joined_df.columns == expected_df.columns and Counter(
        joined_df.collect()
    ) == Counter(expected_df.collect())
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan_of(joined_df))
    assert {tuple(re.findall(r"(\w+)#", broadcast)) for broadcast in broadcasts} == {
        ("_other_name", "_salts")
    }


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    single_partition_df = spark.range(10, numPartitions=1)
    multi_partition_df = spark.range(10, numPartitions=5)
    assert (
        repartition_small_scan(single_partition_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(multi_partition_df) is multi_partition_df


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf = {}
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_root(cluster_spark)
    cluster_spark.conf = {scratch.CHECKPOINT_DIR: "hdfs:///shared"}
    assert scratch.shared_root(cluster_spark) == "hdfs:///shared"


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = scratch.scratch_folder(spark)
    with scratch.scratch_scope():
        outer_dir = scratch.scratch_folder(spark)
        with scratch.scratch_scope():
            inner_dir = scratch.scratch_folder(spark)
        assert outer_dir.exists() and not inner_dir.exists()
    assert (
        unscoped_dir.exists()
        and not outer_dir.exists()
        and scratch.scratch_folder(spark).exists()
    )
