"""Planar k-means over all points in a DataFrame.

MLlib's estimator fits one model at a time and does not accept initial centres. Here each pass over the
points updates any number of models, so restarts and consecutive values of k share their passes. Only
initialisation uses a bounded summary; every iteration and every comparison of fits uses all points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skytally.functions.geometry import has_position
from skytally.kernels.centres import (
    init_kmeans_plus_plus,
    has_converged,
    update_centres,
    compute_cluster_stats,
)
from skytally.models.clustering import Clustering
from skytally.operators.points import PointSet, point_set, streamed_points

MAX_ITERATIONS = 40

# A fit has converged when updating its centres would reduce its cost by less than this fraction.
TOLERANCE = 1e-4

_SUMMARY_POINTS_PER_CENTRE = 32
_MIN_SUMMARY_POINTS = 2048


@dataclass(frozen=True, eq=False)
class Fit:
    """A clustering and its exact per-cluster statistics over a set of points, from :func:`compute_cluster_stats`."""

    model: Clustering
    tallies: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.tallies[:, 0]

    @property
    def means(self) -> np.ndarray:
        return update_centres(self.model.centres, self.tallies)

    @property
    def costs(self) -> np.ndarray:
        return self.tallies[:, 3]

    @property
    def n_points(self) -> int:
        return int(self.sizes.sum())

    @property
    def sse(self) -> float:
        """The sum of squared distances from the points to their nearest centres."""
        return float(self.costs.sum())

    @property
    def rms(self) -> float:
        """The root mean squared distance (not the mean distance)."""
        return math.sqrt(self.sse / self.n_points) if self.n_points else 0.0

    def clusters(self) -> list[tuple[int, float, float, int, float]]:
        """Return the label, longitude, latitude, point count and cost of each cluster."""
        rows = zip(
            self.model.centres.tolist(),
            self.sizes.tolist(),
            self.costs.tolist(),
            strict=True,
        )
        return [
            (label, *centre, int(size), cost)
            for label, (centre, size, cost) in enumerate(rows)
        ]


def evaluate(points: PointSet, models: Sequence[Clustering]) -> list[Fit]:
    """Assign points to their nearest centres and compute cluster statistics for all models in a single pass."""
    model_centres = [model.centres for model in models]
    if points.is_empty:
        stacked = np.zeros((sum(map(len, model_centres)), 4))
    else:
        stacked = points.sum(
            lambda block: np.vstack(
                [compute_cluster_stats(block, c) for c in model_centres]
            )
        )
    model_stats = np.split(stacked, np.cumsum([model.k for model in models])[:-1])
    return [Fit(model, stats) for model, stats in zip(models, model_stats, strict=True)]


def refine(
    points: PointSet,
    models: Sequence[Clustering],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Fit]:
    """Run Lloyd's algorithm from each model. Labels are preserved, and empty clusters keep their centres.

    With ``tolerance`` 0, a fit stops early only when its centres no longer change.
    """
    fits = evaluate(points, models)
    for _ in range(max_iterations):
        unconverged = [
            i
            for i, fit in enumerate(fits)
            if not has_converged(fit.model.centres, fit.tallies, tolerance)
        ]
        if not unconverged:
            break
        updated_fits = evaluate(
            points, [Clustering(fits[index].means) for index in unconverged]
        )
        for index, fit in zip(unconverged, updated_fits, strict=True):
            fits[index] = fit
    return fits


class CentroidInitializer:
    """Samples initial models of up to ``max_k`` centres from a shared summary of the points, using k-means++."""

    def __init__(self, points: PointSet, max_k: int, seed: int):
        summary_size = max(_MIN_SUMMARY_POINTS, _SUMMARY_POINTS_PER_CENTRE * max_k)
        self._summary = None if points.is_empty else points.summary(summary_size)
        self._random = np.random.default_rng(seed)

    def draw(self, k: int) -> Clustering:
        """Sample the initial centres for one restart. Fewer than ``k`` distinct points give fewer centres."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        if self._summary is None:
            return Clustering(np.empty((0, 2)))
        return Clustering(init_kmeans_plus_plus(self._summary, k, self._random))


def fit_restarts(
    df: DataFrame,
    k: int,
    starts: int = 5,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> list[Fit]:
    """Fit ``k`` clusters to the rows with a position, returning one fit per random initialisation."""
    with point_set(df) as points:
        initializer = CentroidInitializer(points, k, seed)
        return refine(
            points, [initializer.draw(k) for _ in range(starts)], max_iterations
        )


def best_of(fits: Sequence[Fit]) -> Fit:
    """Return the fit with the lowest SSE, preferring the first on ties."""
    return min(fits, key=lambda fit: fit.sse)


def fit_kmeans(
    df: DataFrame,
    k: int,
    starts: int = 5,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> Fit:
    """Return the best fit across restarts. Its ``model`` can be used to label other DataFrames."""
    return best_of(fit_restarts(df, k, starts, max_iterations, seed))


def refine_clustering(
    df: DataFrame, model: Clustering, max_iterations: int = MAX_ITERATIONS
) -> Fit:
    """Warm-start k-means on new rows from an existing model, preserving cluster labels."""
    with point_set(df) as points:
        return refine(points, [model], max_iterations, tolerance=0.0)[0]


def fit_on_sample(
    df: DataFrame,
    k: int,
    min_fraction: float = 0.01,
    min_rows: int = 5000,
    starts: int = 10,
    seed: int = 0,
) -> tuple[Fit, int]:
    """Fit on a random sample and select the restart with the lowest cost on the full dataset.

    Returns that fit, with exact statistics over the full dataset, and the sample size.
    """
    points = df.filter(has_position())
    fraction = min(1.0, max(min_fraction, min_rows / max(1, points.count())))
    fits = fit_restarts(
        points.sample(fraction=fraction, seed=seed), k, starts, seed=seed
    )
    return (
        best_of(evaluate(streamed_points(points), [fit.model for fit in fits])),
        fits[0].n_points,
    )
