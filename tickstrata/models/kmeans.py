"""Deterministic k-means for a small number of standardised columns.

A single random initialisation often converges to a poor local optimum when there are outliers, and its result
depends on the partitioning. Multiple initialisations are therefore run on a histogram of the points, whose size
is bounded by its grid. The best result is refined on the full dataset, with one aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Histogram cell width near the mean; cells widen towards the tails. A standardised value is at most the square
# root of the number of points, so a column has fewer than 600 cells even for a trillion points.
CELL_WIDTH = 0.05
NUM_STARTS = 40
CONVERGENCE_TOLERANCE = 1e-6


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to a row's nearest centre and that centre's ``cluster`` index."""

    def build_distance_struct(cluster: int, centre: list[float]) -> Column:
        distance = sum(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(columns, centre, strict=True)
        )
        return F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))

    return F.array_min(
        F.array(
            *[
                build_distance_struct(cluster, centre)
                for cluster, centre in enumerate(centres.tolist())
            ]
        )
    )


def fit_centres(points_df: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Return ``k`` centres in ascending order, or one per distinct point if fewer. The input must not be empty."""
    cells = [
        F.floor(F.asinh(name) / CELL_WIDTH).alias(f"_cell_{name}") for name in columns
    ]
    histogram_df = points_df.groupBy(*cells).agg(F.count("*"), *map(F.avg, columns))
    cell_stats = np.array(sorted(histogram_df.collect()), dtype=float)[
        :, len(columns) :
    ]
    centres = _select_initial_centres(cell_stats[:, 1:], cell_stats[:, 0], k)
    while True:
        clusters_df = (
            points_df.withColumn("_nearest", nearest_centre(columns, centres))
            .groupBy("_nearest.cluster")
            .agg(
                F.array(*map(F.avg, columns)),
                F.max(F.struct("_nearest.distance", F.array(*columns))),
            )
        )
        _, means, farthest_points = zip(*sorted(clusters_df.collect()), strict=True)
        new_centres, (distance, outlier) = np.array(means), max(farthest_points)
        if (
            len(new_centres) == len(centres)
            and np.abs(new_centres - centres).max() <= CONVERGENCE_TOLERANCE
        ):
            if len(new_centres) == k or distance <= CONVERGENCE_TOLERANCE**4:
                return new_centres[np.lexsort(new_centres.T[::-1])]
            new_centres = np.vstack([new_centres, outlier])
        centres = new_centres


def _select_initial_centres(
    cells: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    candidates = (
        _run_lloyd_iterations(
            cells,
            counts,
            _init_kmeans_plus_plus(cells, counts, min(k, len(cells)), rng),
        )
        for _ in range(NUM_STARTS)
    )
    return min(
        candidates,
        key=lambda centres: counts @ _squared_distances(cells, centres).min(axis=1),
    )


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centres) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    cells: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres from weighted cells using k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices: list[int] = []
    for _ in range(k):
        weights = counts * (
            _squared_distances(cells, cells[centre_indices]).min(axis=1)
            if centre_indices
            else 1.0
        )
        centre_indices.append(rng.choice(len(cells), p=weights / weights.sum()))
    return cells[centre_indices]


def _run_lloyd_iterations(
    cells: np.ndarray, counts: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    while True:
        labels = _squared_distances(cells, centres).argmin(axis=1)
        new_centres = np.array(
            [
                np.average(cells[labels == i], 0, counts[labels == i])
                for i in np.unique(labels)
            ]
        )
        if (
            new_centres.shape == centres.shape
            and np.abs(new_centres - centres).max() <= CONVERGENCE_TOLERANCE
        ):
            return new_centres
        centres = new_centres
