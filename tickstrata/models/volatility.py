"""Per-series GARCH(1,1) volatility models (Bollerslev, 1986 and 1987).

Next-day variance is ``long_run_variance * (1 - alpha - beta) + alpha * return ** 2 + beta * variance``.
Returns are Student-t with fitted degrees of freedom, as some have heavier tails than a normal distribution.

The same estimator handles series of any length. Market-wide returns act as a prior, so a long series is
dominated by its own data, while a series with a single close gets the market model. Each series is one
row of daily returns, bounded in size by the number of calendar days, and each task fits many series at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.analytics.ticks import (
    SERIES_KEYS,
    calendar_day_window,
    compute_daily_closes,
)
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import Warehouse

# Candidate grid: degrees of freedom crossed with (alpha, persistence = alpha + beta), where (0, 0) is constant variance.
DEGREES_OF_FREEDOM = (4, 8, 30)
ALPHA_GRID = (0.02, 0.04, 0.06, 0.09, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5)
PERSISTENCE_GRID = (0.3, 0.5, 0.65, 0.75, 0.82, 0.88, 0.92, 0.95, 0.97, 0.99)
GARCH_PARAM_GRID = [
    (0.0, 0.0),
    *(
        (alpha, persistence)
        for alpha in ALPHA_GRID
        for persistence in PERSISTENCE_GRID
        if alpha <= persistence
    ),
]
# Strength of the market prior, in pseudo-observations, for the candidate weights and for the variance level.
SHAPE_PRIOR_RETURNS = 200
LEVEL_PRIOR_RETURNS = 2
INTERVAL_LEVELS = (95, 99)

_SERIES_PER_PASS = 256
# This many variance ratios can be multiplied within the range of a double, so each block needs only one logarithm.
_RETURNS_PER_PRODUCT = 16
# Enough nodes to interpolate a log variance to rounding error, within a factor of e of a given mean square.
_CHEBYSHEV_NODES = chebpts1(16)
_INVERSE_VANDERMONDE = np.linalg.inv(
    chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1)
)
_FITTED_PARAMS = ("alpha", "beta", "degrees_of_freedom", "variance_ratio")


def fit_volatility(closes: DataFrame) -> DataFrame:
    """Fit one model per series in ``closes`` and forecast volatility for the day after its last close.

    Multi-day returns are divided by the square root of the gap in days. Parameters and forecasts are
    likelihood-weighted means over the candidates. Volatilities are null only if no series has two closes.
    """
    series = materialize(_aggregate_series(closes)).repartition(*SERIES_KEYS)
    num_returns = F.col("returns")
    sum_of_squares = F.col("returns") * F.coalesce("mean_square", F.lit(0.0))
    market_variance = series.agg(
        F.percentile_approx(F.when(num_returns > 0, F.col("mean_square")), 0.5)
    ).first()[0]

    def estimate_volatility(series_squares: Column) -> Column:
        prior_squares = LEVEL_PRIOR_RETURNS * F.lit(market_variance).cast("double")
        return F.sqrt(
            (series_squares + prior_squares) / (num_returns + LEVEL_PRIOR_RETURNS)
        )

    schema = ", ".join(
        [
            series.drop("points").schema.toDDL(),
            *[f"{name} double" for name in _FITTED_PARAMS],
        ]
    )
    return (
        series.mapInArrow(
            partial(_fit_batches, prior=_compute_market_prior(series)), schema
        )
        .withColumn("long_run_volatility", estimate_volatility(sum_of_squares))
        .withColumn(
            "forecast_volatility",
            estimate_volatility(sum_of_squares * F.col("variance_ratio")),
        )
        .drop("mean_square", "variance_ratio")
    )


def with_intervals(models: DataFrame) -> DataFrame:
    """Add prediction intervals and value at risk for each model's next close.

    ``low_<n>`` and ``high_<n>`` bound the n% prediction interval. ``value_at_risk_99`` is the one-day loss,
    as a fraction of position value, that is exceeded with 1% probability.
    """

    def growth_factor(probability: float) -> Column:
        fitted_dof = F.col("degrees_of_freedom")
        quantiles = [
            F.when(fitted_dof == dof, _student_t_quantile(probability, dof))
            for dof in DEGREES_OF_FREEDOM
        ]
        return F.exp(F.coalesce(*quantiles) * F.col("forecast_volatility"))

    bounds = {f"low_{level}": 0.5 - level / 200 for level in reversed(INTERVAL_LEVELS)}
    bounds |= {f"high_{level}": 0.5 + level / 200 for level in INTERVAL_LEVELS}
    intervals = {
        name: F.col("last_close") * growth_factor(probability)
        for name, probability in bounds.items()
    }
    return models.withColumns(
        {**intervals, "value_at_risk_99": 1 - growth_factor(0.01)}
    )


def forecast_risk(warehouse: Warehouse, ticks: DataFrame) -> DataFrame:
    """Fit and store the models in ``models.volatility``, and forecast each series' next close."""
    return with_intervals(
        warehouse.store(
            "models", "volatility", fit_volatility(compute_daily_closes(ticks))
        )
    )


def walk_forward(closes: DataFrame) -> DataFrame:
    """Return every close after a series' first, with the forecast of a model fitted on all earlier dates.

    The market prior also uses only earlier dates. After a gap, the forecast volatility covers the whole gap.
    It is null until at least one series has two earlier closes.
    """
    closes = materialize(closes)
    series = materialize(_aggregate_series(closes)).repartition(
        closes.sparkSession.sparkContext.defaultParallelism, *SERIES_KEYS
    )
    days = np.sort(
        closes.select(F.unix_date("trade_date")).distinct().toArrow()[0].to_numpy()
    )
    partial_sums = series.mapInArrow(
        partial(_sum_daily_likelihoods, days=days),
        "cell long, likelihood double, returns long",
    )
    mean_log_likelihoods = (
        partial_sums.groupBy("cell")
        .agg(F.try_divide(F.sum("likelihood"), F.sum("returns")))
        .toArrow()
    )
    priors = np.zeros((len(days), len(DEGREES_OF_FREEDOM), len(GARCH_PARAM_GRID)))
    priors.flat[mean_log_likelihoods[0].to_numpy()] = (
        SHAPE_PRIOR_RETURNS * mean_log_likelihoods[1].fill_null(0).to_numpy()
    )

    model_fields = "day int, returns long, mean_square double, degrees_of_freedom double, variance_ratio double"
    schema = f"{series.select(*SERIES_KEYS).schema.toDDL()}, {model_fields}"
    models = materialize(
        series.mapInArrow(partial(_fit_daily_models, days=days, priors=priors), schema)
    )
    market_variances = (
        models.filter("returns > 0")
        .groupBy("day")
        .agg(F.percentile_approx("mean_square", 0.5).alias("usual"))
    )
    series_squares = F.col("returns") * F.col("mean_square") * F.col("variance_ratio")
    variance = (series_squares + LEVEL_PRIOR_RETURNS * F.col("usual")) / (
        F.col("returns") + LEVEL_PRIOR_RETURNS
    )
    day = F.unix_date("trade_date")
    lag_columns = {
        "gap": day - F.lag(day).over(calendar_day_window()),
        "last_close": F.lag("daily_close").over(calendar_day_window()),
    }
    return (
        closes.withColumns({"day": day, **lag_columns})
        .filter(F.isnotnull("last_close"))
        .join(models, [*SERIES_KEYS, "day"])
        .join(F.broadcast(market_variances), "day", "left")
        .withColumn("forecast_volatility", F.sqrt(variance * F.col("gap")))
        .select(
            *closes.columns, "last_close", "degrees_of_freedom", "forecast_volatility"
        )
    )


def backtest(ticks: DataFrame, origins: int | None = None) -> DataFrame:
    """Report out-of-sample interval coverage and value-at-risk breaches as counts per series.

    All :func:`walk_forward` forecasts are evaluated, or only the latest ``origins`` per series if given.
    """
    forecasts = with_intervals(walk_forward(compute_daily_closes(ticks))).filter(
        F.isnotnull("forecast_volatility")
    )
    if origins is not None:
        recency_rank = F.row_number().over(
            calendar_day_window().orderBy(F.desc("trade_date"))
        )
        forecasts = forecasts.withColumn("age", recency_rank).filter(
            F.col("age") <= origins
        )
    close = F.col("daily_close")
    return forecasts.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("forecasts"),
        *[
            F.count_if(
                close.between(F.col(f"low_{level}"), F.col(f"high_{level}"))
            ).alias(f"within_{level}")
            for level in INTERVAL_LEVELS
        ],
        F.count_if(1 - close / F.col("last_close") > F.col("value_at_risk_99")).alias(
            "losses_beyond_risk"
        ),
    )


def _aggregate_series(closes: DataFrame) -> DataFrame:
    day = F.unix_date("trade_date")
    log_close = F.log("daily_close")
    scaled_return = (log_close - F.lag(log_close).over(calendar_day_window())) / F.sqrt(
        day - F.lag(day).over(calendar_day_window())
    )
    point = F.when(F.isnotnull("change"), F.struct(day.alias("day"), "change"))
    return (
        closes.withColumn("change", scaled_return)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.date_add(F.max("trade_date"), 1).alias("forecast_date"),
            F.max_by("daily_close", "trade_date").alias("last_close"),
            F.count("change").alias("returns"),
            F.avg(F.col("change") ** 2).alias("mean_square"),
            F.sort_array(F.collect_list(point)).alias("points"),
        )
    )


def _compute_market_prior(series: DataFrame) -> np.ndarray:
    """Compute the log prior from pooled market returns, with shape (degrees of freedom, GARCH parameters)."""
    partial_sums = series.mapInArrow(
        _sum_batch_likelihoods, "candidate long, likelihood double, returns long"
    )
    mean_log_likelihoods = partial_sums.groupBy("candidate").agg(
        F.try_divide(F.sum("likelihood"), F.sum("returns"))
    )
    prior = np.zeros((len(DEGREES_OF_FREEDOM), len(GARCH_PARAM_GRID)))
    for candidate, log_likelihood in mean_log_likelihoods.collect():
        prior.flat[candidate] = SHAPE_PRIOR_RETURNS * (log_likelihood or 0.0)
    return prior


def _student_t_log_density(squared_value: np.ndarray, dof: int) -> np.ndarray:
    """Return the log density of a unit-variance Student's t distribution, given the squared value."""
    constant = (
        math.lgamma((dof + 1) / 2)
        - math.lgamma(dof / 2)
        - math.log(math.pi * (dof - 2)) / 2
    )
    return constant - (dof + 1) / 2 * np.log1p(squared_value / (dof - 2))


def _student_t_quantile(probability: float, dof: int) -> float:
    """Return a unit-variance Student's t quantile by numerically integrating the density from 0."""
    edges, step = np.linspace(0, 20, 20_001, retstep=True)
    cumulative_mass = (
        np.cumsum(np.exp(_student_t_log_density((edges[1:] - step / 2) ** 2, dof)))
        * step
    )
    return math.copysign(
        np.interp(abs(probability - 0.5), cumulative_mass, edges[1:]), probability - 0.5
    )


class _GridResult(NamedTuple):
    """Grid evaluation results for a batch of ``series``, with variances relative to each series' mean square.

    ``likelihood`` has shape (series, degrees of freedom, GARCH parameters) and ``next_variance`` has shape
    (series, GARCH parameters). Constant series are uninformative, so ``telling_returns`` does not count their returns.
    """

    series: pa.RecordBatch
    likelihood: np.ndarray
    next_variance: np.ndarray
    telling_returns: int


def _iter_grid_results(batches: Iterator[pa.RecordBatch]) -> Iterator[_GridResult]:
    for batch in batches:
        yield from (
            _evaluate_grid(batch.slice(offset, _SERIES_PER_PASS))
            for offset in range(0, len(batch), _SERIES_PER_PASS)
        )


def _evaluate_grid(series: pa.RecordBatch) -> _GridResult:
    lengths = pc.list_value_length(series["points"]).to_numpy()
    points = series["points"].flatten()
    is_observed = np.arange(lengths.max() + 1) < lengths[:, None]
    # Pad rows with the forecast date so that the last step projects the variance to that date.
    days = np.repeat(
        series["forecast_date"].cast(pa.int32()).to_numpy()[:, None],
        is_observed.shape[1],
        axis=1,
    )
    returns = np.zeros(is_observed.shape)
    days[is_observed], returns[is_observed] = (
        points.field("day").to_numpy(),
        points.field("change").to_numpy(),
    )
    mean_square = series["mean_square"].fill_null(0).to_numpy()[:, None]
    days_to_next = np.diff(days)
    is_informative = is_observed & (mean_square > 0)

    alpha, persistence = np.array(GARCH_PARAM_GRID).T
    variance = np.ones((len(series), len(GARCH_PARAM_GRID)))
    log_likelihood = np.zeros(
        (len(series), len(DEGREES_OF_FREEDOM), len(GARCH_PARAM_GRID))
    )
    for step, is_active in enumerate(is_informative.T[:-1]):
        squared_return, current_variance = (
            returns[is_active, step, None] ** 2 / mean_square[is_active],
            variance[is_active],
        )
        log_densities = np.stack(
            [
                _student_t_log_density(squared_return / current_variance, dof)
                for dof in DEGREES_OF_FREEDOM
            ],
            axis=1,
        )
        log_likelihood[is_active] += (
            log_densities - np.log(current_variance)[:, None] / 2
        )
        excess_variance = alpha * (squared_return - 1) + (persistence - alpha) * (
            current_variance - 1
        )
        variance[is_active] = 1 + excess_variance * persistence ** (
            days_to_next[is_active, step, None] - 1
        )
    return _GridResult(series, log_likelihood, variance, int(is_informative.sum()))


def _sum_batch_likelihoods(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for result in _iter_grid_results(batches):
        log_likelihood_sums = result.likelihood.sum(axis=0).ravel()
        num_returns = np.full(len(log_likelihood_sums), result.telling_returns)
        yield pa.record_batch(
            {
                "candidate": np.arange(len(log_likelihood_sums)),
                "likelihood": log_likelihood_sums,
                "returns": num_returns,
            }
        )


def _compute_posterior(log_posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's GARCH parameter weights and most probable degrees of freedom from its unnormalised log posterior."""
    posterior = np.exp(log_posterior - log_posterior.max(axis=(1, 2), keepdims=True))
    posterior /= posterior.sum(axis=(1, 2), keepdims=True)
    return (
        posterior.sum(axis=1),
        np.array(DEGREES_OF_FREEDOM, float)[posterior.sum(axis=2).argmax(axis=1)],
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], prior: np.ndarray
) -> Iterator[pa.RecordBatch]:
    alpha, persistence = np.array(GARCH_PARAM_GRID).T
    for result in _iter_grid_results(batches):
        weights, dof = _compute_posterior(result.likelihood + prior)
        estimates = (
            weights @ alpha,
            weights @ (persistence - alpha),
            dof,
            (weights * result.next_variance).sum(1),
        )
        fitted = result.series.drop_columns("points")
        for name, values in zip(_FITTED_PARAMS, estimates, strict=True):
            fitted = fitted.append_column(name, pa.array(values))
        yield fitted


class _WalkForwardResult(NamedTuple):
    """Grid evaluation results for one series, with one row per day based only on earlier returns."""

    returns: np.ndarray
    mean_square: np.ndarray
    likelihood: np.ndarray
    next_variance: np.ndarray


def _evaluate_expanding_windows(
    points: pa.StructArray, days: np.ndarray
) -> _WalkForwardResult:
    """Evaluate the grid on every expanding window of a series, each normalised by its own mean square.

    The normalised variance is ``level + shocks / mean_square``, so a single recursion covers all windows.
    """
    observed_days = points.field("day").to_numpy()
    squared_returns = points.field("change").to_numpy() ** 2
    mean_square = np.append(
        0.0, np.cumsum(squared_returns) / np.arange(1, len(squared_returns) + 1)
    )
    inv_mean_square = np.divide(
        1, mean_square, out=np.zeros_like(mean_square), where=mean_square > 0
    )
    level, shocks = _compute_variance_components(
        squared_returns, np.diff(observed_days, append=observed_days[-1:] + 1)
    )

    # The log density needs log(variance) and, for each dof, log(variance + squared return / (dof - 2)).
    dof_grid = np.array(DEGREES_OF_FREEDOM)[:, None]
    tail_terms = squared_returns[:, None, None] * np.vstack([[0.0], 1 / (dof_grid - 2)])
    log_sums = _cumulative_log_sums(
        level[:-1, None], shocks[:-1, None] + tail_terms, inv_mean_square[1:]
    )
    constants = np.array(
        [
            [_student_t_log_density(0.0, dof)] * len(GARCH_PARAM_GRID)
            for dof in DEGREES_OF_FREEDOM
        ]
    )
    log_likelihood = np.arange(len(level))[:, None, None] * constants
    log_likelihood[1:] += (
        dof_grid / 2 * log_sums[:, :1] - (dof_grid + 1) / 2 * log_sums[:, 1:]
    )
    log_likelihood[mean_square == 0] = 0
    num_returns = np.searchsorted(observed_days, days)
    return _WalkForwardResult(
        num_returns,
        mean_square[num_returns],
        log_likelihood[num_returns],
        (level + shocks * inv_mean_square[:, None])[num_returns],
    )


def _compute_variance_components(
    squared_returns: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``level`` and ``shocks`` per GARCH parameter pair, before each return and after the last."""
    alpha, persistence = np.array(GARCH_PARAM_GRID).T
    unique_gaps, gap_indices = np.unique(gaps, return_inverse=True)
    decay = (persistence ** (unique_gaps[:, None] - 1))[gap_indices]
    level = np.vstack([np.ones_like(alpha), 1 - persistence * decay])
    shocks = np.vstack([np.zeros_like(alpha), alpha * squared_returns[:, None] * decay])
    components = np.stack([level, shocks], axis=1)
    for previous, current, decayed_beta in zip(
        components, components[1:], (persistence - alpha) * decay
    ):
        current += decayed_beta * previous
    return components[:, 0], components[:, 1]


def _cumulative_log_sums(
    intercept: np.ndarray, slope: np.ndarray, inv_mean_square: np.ndarray
) -> np.ndarray:
    """For each return ``k``, sum ``log(intercept[t] + slope[t] * inv_mean_square[k])`` over all ``t <= k``.

    Terms in the same block as ``k`` are multiplied directly. The sum over all earlier blocks is a smooth function
    of ``log(inv_mean_square)``, so it is accumulated at the Chebyshev nodes of each occupied band and interpolated.
    This makes the cost linear rather than quadratic in the number of returns.
    """
    coefficients = np.stack(np.broadcast_arrays(intercept, slope), axis=1).reshape(
        len(slope), 2, math.prod(slope.shape[1:])
    )
    blocks = [
        slice(start, start + _RETURNS_PER_PRODUCT)
        for start in range(0, len(coefficients), _RETURNS_PER_PRODUCT)
    ]
    sums = np.empty_like(coefficients[:, 0])
    for block in blocks:
        factors = (
            np.vander(inv_mean_square[block], 2, increasing=True) @ coefficients[block]
        )
        factors[np.tri(len(factors), k=-1, dtype=bool)] = 1
        sums[block] = np.log(factors.prod(axis=0))
    for indices, nodes, weights in _iter_interpolation_bands(inv_mean_square):
        node_sums = 0.0
        node_basis = np.vander(nodes, 2, increasing=True)
        for previous_block, block in pairwise(
            blocks[: indices[-1] // _RETURNS_PER_PRODUCT + 1]
        ):
            node_sums += np.log(
                (node_basis @ coefficients[previous_block]).prod(axis=0)
            )
            in_block = slice(*np.searchsorted(indices, [block.start, block.stop]))
            sums[indices[in_block]] += weights[in_block] @ node_sums
    return sums.reshape(slope.shape)


def _iter_interpolation_bands(
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split the positive ``values`` into log-scale bands and yield each band's indices, nodes and interpolation weights."""
    indices = np.flatnonzero(values > 0)
    while indices.size:
        log_values = np.log(values[indices])
        centre = log_values.min() + 1
        in_band = log_values <= log_values.min() + 2
        yield indices[in_band], np.exp(centre + _CHEBYSHEV_NODES), chebvander(
            log_values[in_band] - centre, len(_CHEBYSHEV_NODES) - 1
        ) @ _INVERSE_VANDERMONDE
        indices = indices[~in_band]


def _sum_daily_likelihoods(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[pa.RecordBatch]:
    log_likelihood_sums = np.zeros(
        (len(days), len(DEGREES_OF_FREEDOM), len(GARCH_PARAM_GRID))
    )
    num_returns = np.zeros(log_likelihood_sums.shape, np.int64)
    for result in (
        _evaluate_expanding_windows(points.values, days)
        for batch in batches
        for points in batch["points"]
    ):
        log_likelihood_sums += result.likelihood
        num_returns += (result.returns * (result.mean_square > 0))[:, None, None]
    yield pa.record_batch(
        {
            "cell": np.arange(log_likelihood_sums.size),
            "likelihood": log_likelihood_sums.ravel(),
            "returns": num_returns.ravel(),
        }
    )


def _fit_daily_models(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, priors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, points in enumerate(batch["points"]):
            result = _evaluate_expanding_windows(points.values, days)
            weights, dof = _compute_posterior(result.likelihood + priors)
            keys = {
                name: pa.repeat(batch[name][row_index], len(days))
                for name in SERIES_KEYS
            }
            window_stats = {
                "day": days,
                "returns": result.returns,
                "mean_square": result.mean_square,
            }
            fitted = {
                "degrees_of_freedom": dof,
                "variance_ratio": (weights * result.next_variance).sum(axis=1),
            }
            yield pa.record_batch(keys | window_stats | fitted)
