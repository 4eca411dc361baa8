"""Validate the models against brute-force reference implementations and on held-out data."""

import itertools
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from time import thread_time
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_tables_equal,
    records,
    run_sql,
    make_silver_df,
    tick,
    to_sorted_tuples,
    utc,
)
from tickstrata.analytics.ticks import (
    SERIES_KEYS,
    filter_base_currency_ticks,
    compute_daily_closes,
    filter_valid_ticks,
)
from tickstrata.models import linear, sql, volatility
from tickstrata.models.factors import compute_explained_variance
from tickstrata.models.forecasts import classify_directions, forecast_ranges
from tickstrata.models.kmeans import fit_centres
from tickstrata.models.tick_scores import score_ticks
from tickstrata.models.tiers import FEATURES, cluster_into_tiers
from tickstrata.models.volatility import (
    backtest,
    fit_volatility,
    forecast_risk,
    walk_forward,
)
from tickstrata.monitoring.quotes import find_price_spikes
from tickstrata.sources import datasets
from tickstrata.sources.literal import literal_table
from tickstrata.sources.sql import USD_RETURNS

START = datetime(2026, 1, 1, 12)
CUT_OFF = date(2026, 2, 15)


@pytest.fixture
def odd_ticks(spark, odd_dir):
    return filter_base_currency_ticks(datasets.silver(spark, odd_dir))


def make_daily_ticks(spark, returns):
    """Build a silver DataFrame with one asset per row of ``returns`` and one tick per asset per day."""
    prices = np.exp(np.cumsum(np.pad(returns, [(0, 0), (1, 0)]), axis=1))
    rows = [
        tick(idx, START + timedelta(days=idx[1]), price, f"{idx[0]:04}")
        for idx, price in np.ndenumerate(prices)
    ]
    return make_silver_df(spark, *rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, 3), (2, 5, 1)],
        [(x, 3 * x + 1, x * x) for x in range(9)],
        [(0.2, x, x) for x in range(9)],
    ],
)
def test_least_squares_returns_no_weights_when_rank_deficient(spark, rows):
    assert (
        linear.fit_least_squares(
            literal_table(spark, rows, "a double, b double, y double"), ["a", "b"], "y"
        )
        == {}
    )


def test_logistic_fit_requires_both_classes_and_handles_separable_data(spark):
    examples = literal_table(spark, [(-2.0, False), (2.0, True)], "a double, y boolean")
    assert linear.fit_logistic(examples.where("y"), ["a"], "y", 0.005) == {}
    weight = linear.fit_logistic(examples, ["a"], "y", 0.005)["a"]
    assert 0.01 * weight == pytest.approx(2 / (1 + math.exp(2 * weight)), abs=1e-12)


def test_range_forecasts_outperform_naive_baseline(spark, warehouse):
    rng = np.random.default_rng(0)
    rows = [
        tick((asset, day, price), START + timedelta(days=day), price, str(asset))
        for asset, day in itertools.product(range(1, 11), range(70))
        for price in (1.0, math.exp(asset * 0.01 * rng.uniform(0.5, 1.5)))
    ]
    forecast_ranges(warehouse, make_silver_df(spark, *rows), CUT_OFF)
    ((example_count, error, naive_error),) = to_sorted_tuples(
        warehouse.table("models", "daily_range_evaluation").read()
    )
    assert example_count == 250 and error < 0.85 * naive_error


def test_direction_probabilities_match_gradient_descent(warehouse, odd_dir, odd_ticks):
    examples = (
        run_sql(sql.DIRECTION_EXAMPLES, odd_dir)
        .to_pandas()
        .sort_values(["asset", "trade_date"])
    )
    features = examples.assign(one=1.0)[["one", "own_move", "market_move"]].to_numpy()
    labels = examples.went_up.to_numpy()
    is_train = (examples.trade_date < CUT_OFF).to_numpy()
    weights = np.zeros(3)
    for _ in range(20_000):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights -= (probs - labels)[is_train] @ features[is_train] / is_train.sum() + [
            0,
            0.01,
            0.01,
        ] * weights

    scored = (
        classify_directions(warehouse, odd_ticks, CUT_OFF)
        .toPandas()
        .sort_values(["asset", "trade_date"])
    )
    assert scored.went_up.tolist() == labels[~is_train].tolist()
    assert scored.probability_up.tolist() == pytest.approx(probs[~is_train], abs=1e-10)
    losses = [
        -np.log(np.where(labels, prob, 1 - prob))[~is_train].mean()
        for prob in (probs, labels[is_train].mean())
    ]
    assert to_sorted_tuples(
        warehouse.table("models", "direction_evaluation").read()
    ) == [pytest.approx((len(scored), *losses))]


def test_tiers_are_deterministic_and_assign_assets_to_nearest_centroid(
    warehouse, odd_dir, odd_ticks
):
    tiers = cluster_into_tiers(warehouse, odd_ticks)
    assert_tables_equal(tiers.drop("cluster_id"), run_sql(sql.ASSET_TRAITS, odd_dir))
    assert_tables_equal(cluster_into_tiers(warehouse, odd_ticks.repartition(5)), tiers)
    tiers_pdf = tiers.toPandas()
    features = tiers_pdf[list(FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(tiers_pdf.cluster_id).mean().to_numpy()
    nearest = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert nearest.tolist() == tiers_pdf.cluster_id.tolist()
    model = records(warehouse.table("models", "asset_tiers").read())
    stored_centroids = {row["trait"]: row["standardised_centres"] for row in model}
    assert len(centroids) == 4 and np.allclose(
        [stored_centroids[feature] for feature in FEATURES], centroids.T
    )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(3).standard_t(1.5, (8, 2)).tolist(),
        [(0.01 + 1e-4 * i, 0.01) for i in range(4)] + [(9.0, 9.0)] * 2,
        [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)],
    ],
)
def test_kmeans_inertia_is_close_to_brute_force_optimum(spark, points):
    centroids = fit_centres(
        literal_table(spark, points, "x double, y double"), ["x", "y"], 4
    )
    points = np.array(points)
    assignments = (
        np.array([0, *rest])
        for rest in itertools.product(range(4), repeat=len(points) - 1)
    )
    min_inertia = min(
        sum(
            points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
            for cluster in set(labels)
        )
        for labels in assignments
    )
    assert len(centroids) == min(4, len(np.unique(points, axis=0)))
    assert ((points[:, None] - centroids) ** 2).sum(axis=2).min(
        axis=1
    ).sum() <= 1.01 * min_inertia


def test_explained_variance_matches_full_svd(warehouse, odd_dir, odd_ticks):
    returns = run_sql(f"FROM {USD_RETURNS}", odd_dir).to_pandas()
    matrix = returns.pivot(index="trade_date", columns="asset", values="log_return")
    matrix = matrix.loc[:, (matrix.count() >= 5) & (matrix.abs().sum() > 0)].fillna(0)
    matrix /= np.linalg.norm(matrix, axis=0)
    expected = (np.linalg.svd(matrix)[0][:, :3].T @ matrix) ** 2
    actual = to_sorted_tuples(compute_explained_variance(warehouse, odd_ticks))
    assert len(actual) == expected.size
    for asset, factor, *actual_ratios in actual:
        assert actual_ratios == pytest.approx(
            [expected[asset][factor - 1], expected.loc[factor - 1].mean()], abs=1e-9
        )
    assert warehouse.table("models", "market_factors").read().count() >= 3 * 59


def test_factor_count_does_not_exceed_matrix_rank(spark, warehouse):
    ticks = make_daily_ticks(
        spark, np.outer([1, 2, -3, 0], [0.01, -0.02, 0.03, 0.01, 0.02])
    )
    approx_one = pytest.approx(1)
    assert to_sorted_tuples(compute_explained_variance(warehouse, ticks)) == [
        (f"000{i}", 1, approx_one, approx_one) for i in range(3)
    ]


def test_flags_only_injected_anomalies_with_correct_reasons(spark, warehouse):
    rng, rows = np.random.default_rng(1), []
    anomalies = {("calm", 50): "price_move", ("calm", 110): "exchange_rate"}
    anomalies |= {("wild", 80): "volume", ("wild", 140): "delay"}
    for asset, step_size in (("calm", 0.0005), ("wild", 0.03)):
        for minute, price in enumerate(
            np.exp(np.cumsum(rng.normal(0, step_size, 300)))
        ):
            anomaly = anomalies.get((asset, minute))
            time = START + timedelta(minutes=minute)
            # The same 5% jump is anomalous for the low-volatility asset but normal for the high-volatility one.
            usd = price * (1.05 if minute == 50 else 1)
            aud = usd * (
                1.53 if anomaly == "exchange_rate" else rng.normal(1.5, 0.0003)
            )
            volume = rng.uniform(95, 105) * (30 if anomaly == "volume" else 1)
            delay_minutes = -30 if anomaly == "delay" else rng.uniform(1, 10)
            ingested_at = utc(*time.timetuple()[:5]) + timedelta(
                hours=-11, minutes=delay_minutes
            )
            for currency, quoted_price in (("AUD", aud), ("USD", usd)):
                rows.append(
                    tick(
                        f"{asset}{minute}",
                        time,
                        quoted_price,
                        asset,
                        currency,
                        volume,
                        ingested_at,
                    )
                )
    rows += [
        tick("no-price", START, None),
        tick("nan", START, math.nan),
        tick("no-time", None, 1.0),
    ]
    rows += [
        tick("alone", START, 1.0, "lonely", volume=None, landed=utc(2026, 1, 1, 1, 5))
    ]

    scored = records(score_ticks(warehouse, make_silver_df(spark, *rows)))
    assert sorted(row["primary_key"] for row in scored) == sorted(
        row[0] for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in scored)
    expected = {
        f"{asset}{minute}": reason for (asset, minute), reason in anomalies.items()
    }
    expected |= dict.fromkeys(["no-price", "nan", "no-time"], "unusable")
    assert {
        row["primary_key"][:-3]: row["reason"] for row in scored if row["needs_review"]
    } == expected


def test_price_move_score_accounts_for_elapsed_time(spark, warehouse):
    rng = np.random.default_rng(6)
    minutes = [*range(200), 30_000, 60_000, 90_000, 120_000, 150_000]
    prices = np.exp(np.cumsum(rng.normal(0, 0.0005, len(minutes))))
    prices[[100, 202]] *= 1.1
    times = [START + timedelta(minutes=minute) for minute in minutes]
    rows = [
        tick(
            i,
            time,
            prices[i],
            landed=time.replace(tzinfo=ZoneInfo(warehouse.feed.zone))
            + timedelta(minutes=5),
        )
        for i, time in enumerate(times)
    ]
    flagged_df = score_ticks(warehouse, make_silver_df(spark, *rows)).where(
        "needs_review"
    )
    assert to_sorted_tuples(flagged_df.select("primary_key", "reason")) == [
        ("100USD", "price_move")
    ]


def test_gaussian_returns_yield_light_tails_and_near_gaussian_intervals(
    spark, warehouse
):
    returns = np.random.default_rng(5).normal(0, 0.02, (40, 250))
    models = forecast_risk(warehouse, make_daily_ticks(spark, returns)).toPandas()
    assert models.degrees_of_freedom.median() == 30
    assert np.log(models.high_99 / models.last_close).median() == pytest.approx(
        2.576 * 0.02, rel=0.06
    )


def test_forecasts_track_true_volatility_and_cover_held_out_closes(spark, warehouse):
    rng, variance, returns = np.random.default_rng(2), np.full(150, 4e-4), []
    for _ in range(250):
        returns.append(np.sqrt(variance / 2) * rng.standard_t(4, len(variance)))
        variance = 4e-4 * 0.05 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    models = (
        forecast_risk(warehouse, make_daily_ticks(spark, np.transpose(returns)))
        .toPandas()
        .sort_values("asset")
    )

    def mean_abs_log_error(column):
        return np.abs(np.log(models[column] / np.sqrt(variance))).mean()

    assert mean_abs_log_error("forecast_volatility") < 0.5 * mean_abs_log_error(
        "long_run_volatility"
    )
    closes = models.last_close.to_numpy() * np.exp(
        np.sqrt(variance / 2) * rng.standard_t(4, (200, len(variance)))
    )
    for level, tolerance in ((95, 0.015), (99, 0.005)):
        covered = (models[f"low_{level}"].to_numpy() <= closes) & (
            closes <= models[f"high_{level}"].to_numpy()
        )
        assert covered.mean() == pytest.approx(level / 100, abs=tolerance)


def test_every_series_is_modelled_with_shrinkage_towards_market_volatility(
    spark, warehouse
):
    flat_ticks = [
        tick(f"f{day}", START + timedelta(days=day), 1.0, "flat") for day in range(49)
    ]
    sparse_ticks = [
        tick(f"s{day}", START + timedelta(days=day), math.exp(0.1 * day), "short")
        for day in (0, 1, 5)
    ]
    market_df = make_daily_ticks(spark, np.tile([0.02, -0.02], (5, 30)))
    ticks = market_df.unionByName(
        make_silver_df(
            spark, *flat_ticks, *sparse_ticks, tick("once", START, 1.0, "once")
        )
    )
    models = forecast_risk(warehouse, ticks)
    assert to_sorted_tuples(models.select(*SERIES_KEYS)) == to_sorted_tuples(
        ticks.select(*SERIES_KEYS).distinct()
    )
    assert to_sorted_tuples(
        models.where("asset > 'a'").select(
            "asset", "returns", "forecast_date", "long_run_volatility"
        )
    ) == [
        ("flat", 48, date(2026, 2, 19), pytest.approx(0.004)),
        ("once", 0, date(2026, 1, 2), pytest.approx(0.02)),
        (
            "short",
            2,
            date(2026, 1, 7),
            pytest.approx(math.sqrt((0.1**2 + 0.2**2 + 2 * 0.02**2) / 4)),
        ),
    ]
    assert all(
        None not in row.values() and row["low_99"] < row["last_close"]
        for row in records(models)
    )


def test_single_close_yields_row_with_null_volatility(spark, warehouse):
    models = forecast_risk(warehouse, make_silver_df(spark, tick("once", START, 1.0)))
    assert to_sorted_tuples(
        models.select("asset", "returns", "forecast_volatility", "low_95")
    ) == [("bitcoin", 0, None, None)]


def test_forecasts_every_series_in_edge_case_dataset(spark, warehouse, odd_dir):
    ticks = filter_valid_ticks(datasets.silver(spark, odd_dir))
    models = forecast_risk(warehouse, ticks).where(
        "forecast_volatility > 0 AND NOT isnan(forecast_volatility)"
    )
    assert to_sorted_tuples(models.select(*SERIES_KEYS)) == to_sorted_tuples(
        ticks.select(*SERIES_KEYS).distinct()
    )


def test_prediction_intervals_cover_held_out_closes_in_tick_history(spark, sample_dir):
    ticks = filter_valid_ticks(
        datasets.tick_history(spark, str(Path(sample_dir).with_name("sf0.01")))
    )
    totals = backtest(ticks, origins=40).toPandas().sum(numeric_only=True)
    assert totals.forecasts > 300
    assert totals.within_95 / totals.forecasts == pytest.approx(0.95, abs=0.03)
    assert (
        totals.within_99 / totals.forecasts > 0.97
        and totals.losses_beyond_risk / totals.forecasts < 0.03
    )


def test_backtest_scores_every_close_after_first_return_despite_gaps(spark):
    ticks = [
        tick(day, START + timedelta(days=day), 1 + day % 2 / 50)
        for day in range(61)
        if day != 50
    ]
    assert to_sorted_tuples(
        backtest(make_silver_df(spark, *ticks)).select("forecasts", "within_99")
    ) == [(58, 58)]


def test_walk_forward_matches_fit_on_prior_closes_only(spark):
    prices = np.exp(
        np.cumsum(np.random.default_rng(7).standard_t(4, (3, 90)) / 50, axis=1)
    )
    days = {
        "gaps": [day for day in range(90) if day % 9],
        "late": range(69, 90),
        "stopped": range(30),
    }
    rows = [
        tick(
            f"{asset}{day}",
            START + timedelta(days=day),
            prices[asset_index, day],
            asset,
        )
        for asset_index, asset in enumerate(days)
        for day in days[asset]
    ]
    closes = compute_daily_closes(make_silver_df(spark, *rows))
    forecast_date = (START + timedelta(days=70)).date()
    expected_df = fit_volatility(closes.where(f"trade_date < '{forecast_date}'")).where(
        f"forecast_date = '{forecast_date}'"
    )
    columns = "last_close", "degrees_of_freedom", "forecast_volatility"
    actual = to_sorted_tuples(
        walk_forward(closes).where(f"trade_date = '{forecast_date}'").select(*columns)
    )
    assert len(actual) == 2 and actual == [
        pytest.approx(row, rel=1e-9)
        for row in to_sorted_tuples(expected_df.select(*columns))
    ]


def make_points_array(days, returns):
    return pa.StructArray.from_arrays(
        [pa.array(days, pa.int32()), pa.array(returns, pa.float64())], ["day", "change"]
    )


@pytest.mark.parametrize(
    "sizes",
    [
        np.full(200, 0.02),
        np.repeat([0, 1e-15, 300, 0.01], 50),
        1e-12 * 1.15 ** np.arange(200),
        np.zeros(200),
    ],
    ids=["steady", "jumping", "growing", "flat"],
)
def test_expanding_window_likelihood_matches_prefix_fit_under_variance_drift(sizes):
    rng = np.random.default_rng(3)
    days = np.cumsum(rng.choice([1, 1, 1, 4], len(sizes)))
    returns = sizes * rng.standard_t(4, len(sizes))
    expanding_fits = volatility._evaluate_expanding_windows(
        make_points_array(days, returns), days + 1
    )
    for length in (1, 16, 17, 33, 51, 100, 101, 160, 200):
        prefix = {
            "points": pa.ListArray.from_arrays(
                [0, length], make_points_array(days, returns)
            ),
            "forecast_date": [days[length - 1] + 1],
            "mean_square": [np.mean(returns[:length] ** 2)],
        }
        prefix_fit = volatility._evaluate_grid(pa.record_batch(prefix))
        assert expanding_fits.likelihood[length - 1] == pytest.approx(
            prefix_fit.likelihood[0], rel=0, abs=1e-9
        )


def test_expanding_window_runtime_is_subquadratic_in_series_length():
    def measure_cpu_seconds(length):
        points = make_points_array(
            range(length), np.random.default_rng(5).normal(0, 0.02, length)
        )
        start_time = thread_time()
        volatility._evaluate_expanding_windows(points, np.arange(length))
        return thread_time() - start_time

    short_runtime, long_runtime = (
        min(measure_cpu_seconds(length) for _ in range(3)) for length in (150, 16 * 150)
    )
    assert long_runtime < 4 * 16 * short_runtime


def test_score_ticks_has_high_spike_recall_and_low_flag_rate(
    spark, warehouse, sample_dir
):
    silver = datasets.silver(spark, str(Path(sample_dir).with_name("sf0.1")))
    valid_df = (
        score_ticks(warehouse, silver)
        .where("reason <> 'unusable'")
        .select("primary_key", "needs_review")
    )
    flags_by_key = dict(zip(*valid_df.toArrow().to_pydict().values()))
    assert (
        np.mean(
            [
                flags_by_key[key]
                for (key,) in to_sorted_tuples(
                    find_price_spikes(filter_valid_ticks(silver)).select("primary_key")
                )
            ]
        )
        >= 0.9
    )
    assert np.mean(list(flags_by_key.values())) < 0.01
