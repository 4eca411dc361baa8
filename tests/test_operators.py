"""Compare the skew-resistant operators with sequential reference implementations."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_silver_df, tick, to_sorted_tuples, utc
from tickstrata import tuning
from tickstrata.analytics.history import build_close_revision_history
from tickstrata.operators import skew
from tickstrata.operators.blocks import BLOCK_COLUMN, split_into_blocks, with_neighbours
from tickstrata.operators.clipping import sigma_clip
from tickstrata.operators.components import connected_components
from tickstrata.operators.deadband import apply_deadband_filter
from tickstrata.operators.ranks import medians
from tickstrata.operators.runs import equal_value_runs
from tickstrata.sources.literal import literal_table


def generate_random_walks():
    rng = random.Random(5)

    def generate_walk(*factors):
        return list(
            itertools.accumulate(
                rng.choices(factors, k=600), lambda value, factor: value * factor
            )
        )

    return {
        "flat": generate_walk(1.0),
        "rising": generate_walk(1.0007),
        "falling": generate_walk(0.9993),
        "calm": generate_walk(1.0, 1.0, 1.0, 1.0, 1.002, 0.998),
        "wild": generate_walk(1.0, 1.008, 0.992, 1.03, 0.97),
        "on the edge": rng.choices([100.0, 101.0, 99.0, 101.01, 98.99], k=600),
        "single": [1.0],
    }


def make_series_df(spark, series):
    rows = [
        (name, i, value)
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return literal_table(spark, rows[::-1], "name string, at int, value double")


@pytest.fixture(params=[1, 50, 10_000])
def block_rows(spark, request):
    spark.conf.set(tuning.BLOCK_ROWS, request.param)
    yield request.param
    spark.conf.unset(tuning.BLOCK_ROWS)


@pytest.mark.parametrize("block_rows", [1000], indirect=True)
def test_hot_key_splits_evenly_despite_tied_timestamps(spark, block_rows):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS name",
        "if(id % 2 = 0, 0, id) AS at",
        "string(id) AS id",
    )
    assignments = sorted(
        to_sorted_tuples(
            split_into_blocks(skewed_df, ["name"], ["at", "id"]).rows.select(
                "name", "at", "id", BLOCK_COLUMN
            )
        )
    )
    blocks = [(name, block) for name, _, _, block in assignments]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < 2.5 * block_rows
    assert {block for name, block in blocks if name != -1} == {0}


def test_lag_and_lead_work_across_block_boundaries(spark, block_rows):
    def build_lag_lead_columns(window):
        return {
            "back": F.lag("at", 3).over(window),
            "ahead": F.lead("at", 3).over(window),
        }

    expected = [
        (
            name,
            i,
            value,
            i - 3 if i >= 3 else None,
            i + 3 if i + 3 < len(values) else None,
        )
        for name, values in sorted(generate_random_walks().items())
        for i, value in enumerate(values)
    ]
    assert (
        sorted(
            to_sorted_tuples(
                with_neighbours(
                    make_series_df(spark, generate_random_walks()),
                    ["name"],
                    ["at"],
                    3,
                    build_lag_lead_columns,
                )
            )
        )
        == expected
    )


def test_medians_are_exact(spark, block_rows):
    expected = [
        (name, np.median(values))
        for name, values in sorted(generate_random_walks().items())
    ]
    assert (
        to_sorted_tuples(
            medians(
                make_series_df(spark, generate_random_walks()),
                ["name"],
                "value",
                "at",
                "median",
            )
        )
        == expected
    )


def test_deadband_filter_matches_sequential_scan(spark, block_rows):
    expected = []
    for name, values in generate_random_walks().items():
        retained = []
        for i, value in enumerate(values):
            if (
                not retained
                or value / retained[-1][2] > 1.01
                or value / retained[-1][2] < 0.99
            ):
                retained.append((name, i, value, len(retained) + 1))
        expected += retained
    filtered_df = apply_deadband_filter(
        make_series_df(spark, generate_random_walks()),
        ["name"],
        ["at"],
        "value",
        (0.99, 1.01),
        "number",
    )
    assert sorted(to_sorted_tuples(filtered_df)) == sorted(expected)


def test_equal_value_runs_match_itertools_groupby(spark, block_rows):
    expected = []
    for name, values in generate_random_walks().items():
        end = 0
        for run_number, (value, run) in enumerate(itertools.groupby(values), start=1):
            start, end = end, end + len(list(run))
            expected.append(
                (
                    name,
                    run_number,
                    value,
                    start,
                    end - 1,
                    end if end < len(values) else None,
                    end - start,
                )
            )
    assert sorted(
        to_sorted_tuples(
            equal_value_runs(
                make_series_df(spark, generate_random_walks()),
                ["name"],
                ["at"],
                "value",
            )
        )
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("block_rows", "max_pieces"),
    [(20, skew.MAX_PIECES), (10_000, skew.MAX_PIECES), (20, 4)],
    indirect=["block_rows"],
)
def test_sigma_clip_iterates_until_convergence(
    spark, block_rows, max_pieces, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_PIECES", max_pieces)
    series = {
        "equal": [0.1] * 30,
        "ladder": [1.0, 1.1] * 20 + [10.0**power for power in range(1, 7)],
        "single": [2.0],
        "stuck but for spikes": [5.0] * 300 + [1e-9, 4e5, 4e5],
        "with heavy tails": (
            1000 + np.random.default_rng(4).standard_cauchy(700).clip(-999)
        ).tolist(),
    }
    expected = []
    for name, values in sorted(series.items()):
        inliers, iterations = np.array(values), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean())
            > 3 * inliers.std() + 1e-9 * inliers.mean()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stats = inliers.max(), inliers.min(), pytest.approx(inliers.mean())
        expected.append(
            (name, iterations, len(inliers), len(values) - len(inliers), *stats)
        )
    assert expected[1][1] == 6
    assert (
        to_sorted_tuples(
            sigma_clip(make_series_df(spark, series), ["name"], "value", "at", 3.0)
        )
        == expected
    )


def test_close_revision_history_with_distinct_ingestion_time_per_tick(
    spark, block_rows
):
    rng = random.Random(3)
    start = datetime(2026, 1, 1)
    quotes = [
        (start + timedelta(seconds=i + rng.randrange(30)), rng.choice([1.0, 2.0]))
        for i in range(600)
    ]
    ingestion_times = [
        utc(2026, 1, 2) + timedelta(seconds=i) for i in range(len(quotes))
    ]
    ticks = [
        tick(f"{i:03}", *quote, landed=ingestion_times[i])
        for i, quote in enumerate(quotes)
    ]
    latest_quotes = itertools.accumulate(
        ((time, i, price) for i, (time, price) in enumerate(quotes)), max
    )
    runs = itertools.groupby(
        zip(ingestion_times, latest_quotes), key=lambda pair: pair[1][2]
    )
    closes, known_from = zip(*[(close, next(run)[0]) for close, run in runs])
    actual_df = build_close_revision_history(make_silver_df(spark, *ticks)).select(
        "version", "daily_close", "known_from", "known_to"
    )
    assert sorted(to_sorted_tuples(actual_df)) == list(
        zip(itertools.count(1), closes, known_from, [*known_from[1:], None])
    )


@pytest.mark.parametrize("block_rows", [50, 10_000], indirect=True)
def test_connected_components_handles_long_chains_stars_and_cycles(spark, block_rows):
    nodes = random.Random(2).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *itertools.pairwise(cycle * 2),
    ]
    actual_df = connected_components(
        literal_table(spark, edges, "a int, b int"), "a", "b"
    ).orderBy(F.col("node"))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert actual_df.collect() == sorted(expected)
