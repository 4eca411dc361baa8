"""Column profiling tests: exact counts and bounded partition sizes."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tickstrata.monitoring.volumes import profile_columns
from tickstrata.sources.literal import literal_table


@pytest.mark.parametrize("rows", [1_200_000, 12_200_000])
def test_distinct_counts_use_bounded_partition_size(spark, capsys, rows):
    profile_columns(spark.range(rows), F.col("id") % 2, "period").explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert partition_counts == [str(math.ceil(rows / 500_000))]


def test_frequent_and_rare_values_are_each_counted_once(spark, as_if_huge):
    prices = [0.0] * 30 + [
        -0.0,
        math.nan,
        -math.nan,
        None,
        -math.inf,
        *map(float, range(1, 101)),
    ]
    rows = [
        (0, price, "hot" if i % 3 else f"rare{i}") for i, price in enumerate(prices)
    ]
    rows += [(1, 0.0, None), (1, -0.0, None), (1, math.nan, None)]
    profile_df = profile_columns(
        literal_table(spark, rows, "day int, price double, value string"),
        F.col("day"),
        "period",
    )
    assert to_sorted_tuples(profile_df) == [
        (0, "day", 135, 0, 1, 135, 0.0, 0.0),
        (0, "price", 135, 1, 103, 31, -math.inf, 100.0),
        (0, "value", 135, 0, 46, 90, None, None),
        (1, "day", 3, 0, 1, 3, 1.0, 1.0),
        (1, "price", 3, 0, 2, 2, 0.0, 0.0),
        (1, "value", 3, 3, 0, 0, None, None),
    ]
