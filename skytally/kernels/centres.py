"""K-means assignment, summarisation and initialisation for a block of weighted points.

A block is an array of three rows: longitudes, latitudes and weights. Centres are an array of shape (k, 2).
"""

import math
from collections.abc import Iterator

import numpy as np

_DISTANCES_PER_BATCH = 2**16

# Distances are clipped to this value when choosing cells and initial centres, so that their squares stay finite.
_MAX_COORDINATE = 1e100


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per centre and one column per point."""
    with np.errstate(over="ignore", invalid="ignore"):
        dx, dy = points[0] - centres[:, :1], points[1] - centres[:, 1:]
        dx *= dx
        dy *= dy
        dx += dy
    return dx


def iter_point_slices(n_points: int, n_centres: int) -> Iterator[slice]:
    """Yield slices of the points whose distance matrices fit in the CPU cache."""
    batch_size = max(256, _DISTANCES_PER_BATCH // n_centres)
    return (
        slice(start, start + batch_size) for start in range(0, n_points, batch_size)
    )


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it. Ties go to the lowest index."""
    labels = np.empty(points.shape[1], np.intp)
    distances = np.empty(points.shape[1])
    for batch in iter_point_slices(points.shape[1], len(centres)):
        matrix = squared_distances(points[:, batch], centres)
        distances[batch] = matrix.min(axis=0)
        labels[batch] = (matrix == distances[batch]).argmax(axis=0)
    return labels, distances


def compute_cluster_stats(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of x, y and squared distance to the centre."""
    labels, distances = nearest(points, centres)
    x, y, weights = points
    sums = [
        np.bincount(labels, weights * value, len(centres))
        for value in (1.0, x, y, distances)
    ]
    return np.column_stack(sums)


def update_centres(centres: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Return each cluster's weighted mean. Centres of empty or zero-cost clusters are left exactly unchanged."""
    return np.divide(
        stats[:, 1:3], stats[:, :1], out=centres.copy(), where=stats[:, 3:] > 0
    )


def condense(points: np.ndarray, size: int, plain_distance: bool = False) -> np.ndarray:
    """Summarise a block as at most ``size`` weighted means by repeatedly splitting the cells with the highest loss.

    Loss is based on squared distance, or on unsquared distance if ``plain_distance`` is set. Distant outliers
    get their own cells, and a block with few distinct points is reproduced exactly.
    """
    coords, weights = points[:2], points[2]
    cell_ids, n_cells = np.zeros(len(weights), np.intp), 1
    while True:
        # Offsets from an anchor point in the cell are exactly zero when all points in the cell coincide.
        anchors = np.empty(n_cells, np.intp)
        anchors[cell_ids] = np.arange(len(cell_ids))
        offsets = np.clip(
            coords - coords.take(anchors[cell_ids], axis=1),
            -_MAX_COORDINATE,
            _MAX_COORDINATE,
        )
        cell_weights = np.bincount(cell_ids, weights)
        mean_offsets = np.array(
            [np.bincount(cell_ids, weights * axis) / cell_weights for axis in offsets]
        )
        offsets -= mean_offsets.take(cell_ids, axis=1)
        sse = np.array(
            [np.bincount(cell_ids, weights * axis * axis) for axis in offsets]
        )
        loss = (
            np.sqrt(cell_weights * sse.sum(axis=0))
            if plain_distance
            else sse.sum(axis=0)
        )

        candidates = np.argsort(-loss)[: size - n_cells]
        should_split = np.zeros(n_cells, bool)
        should_split[candidates] = loss[candidates] > loss.mean() / 2
        in_upper_half = should_split[cell_ids] & (
            np.where((sse[0] >= sse[1])[cell_ids], *offsets) > 0
        )
        child_ids = 2 * cell_ids + in_upper_half
        dense_ranks = np.cumsum(np.bincount(child_ids) > 0)
        if dense_ranks[-1] == n_cells:
            return np.vstack([coords[:, anchors] + mean_offsets, cell_weights])
        cell_ids, n_cells = dense_ranks[child_ids] - 1, dense_ranks[-1]


def init_kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007), sorted west to east.

    Stops early when no distinct points remain.
    """
    coords, weights = points[:2].T, points[2]
    centre_indices = []
    distances = _MAX_COORDINATE**2
    sampling_weights = weights
    n_trials = 1
    while len(centre_indices) < k and sampling_weights.any():
        cumulative = np.cumsum(sampling_weights)
        candidates = np.searchsorted(
            cumulative / cumulative[-1], rng.random(n_trials), side="right"
        )
        candidate_distances = np.minimum(
            distances, squared_distances(points, coords[candidates])
        )
        best = (candidate_distances * weights).sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        distances = candidate_distances[best]
        sampling_weights = weights * distances
        n_trials = 2 + int(math.log(k))
    return np.array(sorted(coords[centre_indices].tolist()))


def has_converged(centres: np.ndarray, stats: np.ndarray, tolerance: float) -> bool:
    """Return whether the relative cost reduction from updating the centres would be at most ``tolerance``."""
    cost_reduction = (
        stats[:, 0] * np.square(update_centres(centres, stats) - centres).sum(axis=1)
    ).sum()
    return cost_reduction <= tolerance * stats[:, 3].sum()
