"""Batched nearest-neighbour candidate search over bounding boxes or individual sites."""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 2**16


def kd_tree_order(sites: np.ndarray) -> np.ndarray:
    """Return the site (column) indices in k-d tree order, repeatedly splitting each node along its wider axis."""
    order = np.arange(sites.shape[1])
    n_sites = sites.shape[1]
    for size in (2**level for level in range((n_sites - 1).bit_length(), 1, -1)):
        coords = sites[:, order]
        starts = np.arange(0, n_sites, size)
        nodes = np.arange(n_sites) // size
        widths = np.maximum.reduceat(coords / 2, starts, axis=1) - np.minimum.reduceat(
            coords / 2, starts, axis=1
        )
        order = order[
            np.lexsort(
                [coords[widths.argmax(axis=0)[nodes], np.arange(n_sites)], nodes]
            )
        ]
    return order


class BoundingBoxTree:
    """A binary bounding volume hierarchy over non-empty boxes. A single site is a zero-size box."""

    def __init__(self, mins: np.ndarray, maxes: np.ndarray):
        self._levels = [(mins, maxes)]
        while mins.shape[1] > 1:
            starts = np.arange(0, mins.shape[1], 2)
            mins = np.minimum.reduceat(mins, starts, axis=1)
            maxes = np.maximum.reduceat(maxes, starts, axis=1)
            self._levels.insert(0, (mins, maxes))

    def nearest(
        self, points: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (point indices, box indices, squared distances) for all boxes that may contain a point's nearest site.

        A box is pruned if it lies beyond the radius, or beyond the farthest corner of another box.
        """
        upper_bounds = np.full(points.shape[1], radius**2)
        stack = [
            (0, np.arange(len(upper_bounds)), np.zeros(len(upper_bounds), np.intp))
        ]
        while stack:
            level, query_ids, nodes = stack.pop()
            with np.errstate(over="ignore"):
                low_delta, high_delta = (
                    corners[:, nodes] - points[:, query_ids]
                    for corners in self._levels[level]
                )
                min_sq_dist = np.square(
                    np.maximum(np.maximum(low_delta, -high_delta), 0)
                ).sum(axis=0)
                np.minimum.at(
                    upper_bounds,
                    query_ids,
                    np.square(np.maximum(-low_delta, high_delta)).sum(axis=0),
                )
            is_candidate = min_sq_dist <= upper_bounds[query_ids]
            if level + 1 == len(self._levels):
                yield query_ids[is_candidate], nodes[is_candidate], min_sq_dist[
                    is_candidate
                ]
                continue
            query_ids, nodes = (
                np.repeat(query_ids[is_candidate], 2),
                (2 * nodes[is_candidate, None] + [0, 1]).ravel(),
            )
            valid = np.flatnonzero(nodes < self._levels[level + 1][0].shape[1])
            batches = (
                valid[start : start + _PAIRS_PER_BATCH]
                for start in range(0, len(valid), _PAIRS_PER_BATCH)
            )
            stack += [(level + 1, query_ids[batch], nodes[batch]) for batch in batches]
