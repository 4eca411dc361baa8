"""Linear and logistic regression for a small number of features, fitted to full precision.

Each pass over the training data is a single aggregation that returns a few summary statistics. Unlike a
general-purpose iterative solver, this detects a non-unique solution instead of returning an arbitrary one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.sources.literal import literal_table
from tickstrata.sources.table import Table

INTERCEPT = "intercept"
_SINGULARITY_TOLERANCE = 1e-13
_CONVERGENCE_TOLERANCE = 1e-7

# One weight per feature plus the intercept; empty if there is no unique solution.
Weights = dict[str, float]


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Weights:
    """Fit ordinary least squares with an intercept, using means and covariances."""
    columns = [*features, label_col]
    count, means, covariances = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *[F.covar_pop(left, right) for left, right in product(features, columns)]
        ),
    ).collect()[0]
    if count <= len(features):
        return {}
    moments = np.reshape(covariances, (len(features), len(columns)))
    feature_cov = moments[:, :-1]
    feature_means = np.array(means[:-1])
    if np.linalg.eigvalsh(feature_cov)[0] <= _SINGULARITY_TOLERANCE * (
        feature_cov.trace() + feature_means @ feature_means
    ):
        return {}
    slopes = np.linalg.solve(feature_cov, moments[:, -1])
    return {
        INTERCEPT: float(means[-1] - slopes @ feature_means),
        **dict(zip(features, slopes.tolist(), strict=True)),
    }


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str, l2_penalty: float
) -> Weights:
    """Minimise mean log loss plus ``l2_penalty`` times the squared feature weights, using damped Newton steps.

    A minimum exists only if the boolean ``label_col`` contains both classes.
    """
    terms = [INTERCEPT, *features]
    inputs = [F.lit(1.0), *map(F.col, features)]
    ridge = np.diag([0.0] + [2 * l2_penalty] * len(features))
    target = F.col(label_col).cast("double")
    margin = F.col("_margin")
    probability = sigmoid(margin)
    agg_exprs = [
        F.avg(target),
        F.avg(log_loss(margin, F.col(label_col))),
        F.array(*[F.avg((probability - target) * x) for x in inputs]),
        F.array(
            *[
                F.avg(probability * (1 - probability) * left * right)
                for left, right in product(inputs, inputs)
            ]
        ),
    ]

    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    while True:
        trial_weights = weights - step
        scored_df = train_df.withColumn(
            "_margin",
            linear_score(dict(zip(terms, trial_weights.tolist(), strict=True))),
        )
        base_rate, loss, gradient, hessian = scored_df.agg(*agg_exprs).collect()[0]
        if base_rate in (None, 0.0, 1.0):
            return {}
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss + _SINGULARITY_TOLERANCE:
            step = step / 2
        else:
            weights, best_loss = trial_weights, loss
            step = np.linalg.solve(
                np.reshape(hessian, ridge.shape) + ridge, gradient + ridge @ weights
            )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return dict(zip(terms, (weights - step).tolist(), strict=True))


def linear_score(weights: Weights) -> Column:
    """Return the intercept plus the weighted sum of a row's features, or null if ``weights`` is empty."""
    if not weights:
        return F.lit(None).cast("double")
    products = [
        F.col(term) * weight for term, weight in weights.items() if term != INTERCEPT
    ]
    return sum(products, F.lit(weights[INTERCEPT]))


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's score to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true label, avoiding overflow."""
    error_logit = F.when(label, -margin).otherwise(margin)
    return F.log1p(F.exp(-F.abs(error_logit))) + (error_logit + F.abs(error_logit)) / 2


def store_weights(table: Table, weights: Weights) -> None:
    """Overwrite ``table`` with the model weights, one row per term."""
    table.replace(
        literal_table(table.spark, list(weights.items()), "term string, weight double")
    )


def load_weights(table: Table) -> Weights:
    """Load the model weights from ``table``."""
    return dict(sorted(table.read().collect()))
