"""Silhouette scores, computed in two passes without pairwise comparisons of points."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from skytally.kernels.centres import (
    condense,
    nearest,
    iter_point_slices,
    squared_distances,
)
from skytally.models.clustering import Clustering
from skytally.operators.kmeans import Fit, evaluate
from skytally.operators.points import point_set
from skytally.sources.workspace import create_local_dataframe

_REPRESENTATIVES_PER_CLUSTER = 256


def _scores(distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute silhouette scores from a matrix of mean distances with one row per cluster and one column per point."""
    own_cluster_index = (labels, np.arange(len(labels)))
    cluster_size = sizes[labels]
    intra_dist = (
        distances[own_cluster_index] * cluster_size / np.maximum(cluster_size - 1, 1)
    )
    distances[own_cluster_index] = np.inf
    inter_dist = distances.min(axis=0)
    with np.errstate(invalid="ignore"):
        return np.where(
            cluster_size > 1,
            np.nan_to_num(
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
            ),
            0.0,
        )


def _moments(fit: Fit) -> tuple[np.ndarray, ...]:
    """Return cluster centres, sizes, means and variances. Empty clusters are treated as infinitely distant."""
    mean_costs = np.divide(
        fit.costs, fit.sizes, out=np.full(fit.model.k, np.inf), where=fit.sizes > 0
    )
    variances = np.maximum(
        mean_costs - np.square(fit.means - fit.model.centres).sum(axis=1), 0
    )
    return fit.model.centres, fit.sizes, fit.means, variances


def _squared_score_sums(
    block: np.ndarray, moments: tuple[np.ndarray, ...]
) -> np.ndarray:
    centres, sizes, means, variances = moments
    labels, _ = nearest(block, centres)
    scores = [
        _scores(
            squared_distances(block[:, chunk], means) + variances[:, None],
            labels[chunk],
            sizes,
        )
        for chunk in iter_point_slices(len(labels), len(centres))
    ]
    return np.bincount(labels, block[2] * np.concatenate(scores), len(centres))


def squared_silhouettes(df: DataFrame, models: Mapping[str, Clustering]) -> DataFrame:
    """Compute each model's exact squared Euclidean silhouette, per non-empty cluster and overall.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
    cluster's variance. The silhouette is undefined for a single cluster and is returned as null.
    """
    rows = []
    with point_set(df) as points:
        if not points.is_empty:
            fits = evaluate(points, list(models.values()))
            model_moments = [_moments(fit) for fit in fits]
            sums = points.sum(
                lambda block: np.concatenate(
                    [_squared_score_sums(block, moments) for moments in model_moments]
                )
            )
            sums_by_model = np.split(
                sums.ravel(), np.cumsum([fit.model.k for fit in fits])[:-1]
            )
            for name, fit, score_sums in zip(models, fits, sums_by_model, strict=True):
                clusters = _mean_scores(fit.sizes, score_sums)
                model_score = (
                    float(score_sums.sum() / fit.n_points)
                    if len(clusters) > 1
                    else None
                )
                rows += [(name, *cluster, model_score) for cluster in clusters]
    schema = "model string, label int, n_points bigint, silhouette double, model_silhouette double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def _mean_scores(
    sizes: np.ndarray, score_sums: np.ndarray
) -> list[tuple[int, int, float | None]]:
    non_empty_labels = np.flatnonzero(sizes).tolist()
    return [
        (
            label,
            int(sizes[label]),
            (
                float(score_sums[label] / sizes[label])
                if len(non_empty_labels) > 1
                else None
            ),
        )
        for label in non_empty_labels
    ]


def _build_representatives(labeled_blocks: Sequence[np.ndarray]) -> np.ndarray:
    """Reduce each cluster to weighted representative points. The fourth row of each block holds the labels."""
    points = np.hstack(labeled_blocks)
    summaries = []
    for label in np.unique(points[3]):
        summary = condense(
            points[:3, points[3] == label],
            _REPRESENTATIVES_PER_CLUSTER,
            plain_distance=True,
        )
        summaries.append(np.vstack([summary, np.full(summary.shape[1], label)]))
    return np.hstack(summaries)


def _euclidean_score_sums(
    centres: np.ndarray, stand_ins: np.ndarray, sizes: np.ndarray, block: np.ndarray
) -> np.ndarray:
    labels, _ = nearest(block, centres)
    clusters = {
        label: stand_ins[:3, stand_ins[3] == label] for label in np.flatnonzero(sizes)
    }
    scores = []
    for chunk in iter_point_slices(len(labels), _REPRESENTATIVES_PER_CLUSTER):
        distances = np.full((len(centres), len(labels[chunk])), np.inf)
        for label, cluster in clusters.items():
            representative_distances = np.sqrt(
                squared_distances(block[:, chunk], cluster[:2].T)
            )
            distances[label] = cluster[2] @ representative_distances / sizes[label]
        scores.append(_scores(distances, labels[chunk], sizes))
    return np.bincount(labels, block[2] * np.concatenate(scores), len(centres))


def estimate_euclidean_silhouettes(df: DataFrame, model: Clustering) -> DataFrame:
    """Estimate the standard Euclidean silhouette of each non-empty cluster.

    Every point is scored, with distances measured to a few hundred weighted representatives per cluster.
    This keeps the error near 0.001 and is exact for small clusters.
    """
    rows, centres = [], model.centres
    with point_set(df) as points:
        if not points.is_empty:
            representatives = points.reduce(
                lambda block: _build_representatives(
                    [np.vstack([block, nearest(block, centres)[0]])]
                ),
                _build_representatives,
            )
            sizes = np.bincount(
                representatives[3].astype(int), representatives[2], model.k
            )
            rows = _mean_scores(
                sizes,
                points.sum(
                    partial(_euclidean_score_sums, centres, representatives, sizes)
                ).ravel(),
            )
    return create_local_dataframe(
        df.sparkSession, rows, "label int, n_points bigint, silhouette double"
    )
