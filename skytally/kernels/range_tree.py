"""Weighted range counting over points, without materializing the neighbour pairs."""

import math
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 16
_BOXES_PER_BATCH = 2**14
_LEAVES_PER_BATCH = 2**10


class Reach(NamedTuple):
    """Inclusive limits within which two points are neighbours.

    ``marks`` holds the maximum difference for each integer attribute, and ``radius`` the maximum planar distance.
    """

    marks: np.ndarray
    radius: float

    def in_units(self, attrs: np.ndarray, coords: np.ndarray) -> np.ndarray:
        """Scale each axis by its threshold, so an exact-match axis is the widest whenever its values differ."""
        scales = np.maximum([*self.marks, self.radius, self.radius], 1e-30)[:, None]
        return np.vstack([attrs, np.clip(coords, -1e100, 1e100)]) / scales


class Boxes(NamedTuple):
    """Bounding boxes and weights of tree nodes, one column per node."""

    low_mark: np.ndarray
    high_mark: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray

    def take(self, nodes: np.ndarray) -> "Boxes":
        return Boxes(*(values.take(nodes, axis=-1) for values in self))

    def parents(self) -> "Boxes":
        """Merge each pair of consecutive boxes into a parent box."""
        reducers = zip(
            (np.minimum, np.maximum, np.minimum, np.maximum, np.add), self, strict=True
        )
        return Boxes(
            *(
                reducer(values[..., ::2], values[..., 1::2])
                for reducer, values in reducers
            )
        )

    def overlap(
        self, other: "Boxes", thresholds: Reach
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare boxes column-wise, returning whether all their point pairs are in range and whether any may be."""
        tol = thresholds.marks[:, None]
        gap_above = other.low - self.high
        gap_below = self.low - other.high
        contained = (other.low_mark + tol >= self.high_mark) & (
            other.high_mark - tol <= self.low_mark
        )
        overlaps = (other.high_mark + tol >= self.low_mark) & (
            other.low_mark - tol <= self.high_mark
        )
        max_sq_dist = np.square(np.minimum(gap_above, gap_below)).sum(axis=0)
        min_sq_dist = np.square(np.maximum(np.maximum(gap_above, gap_below), 0)).sum(
            axis=0
        )
        return contained.all(axis=0) & (
            max_sq_dist <= thresholds.radius**2
        ), overlaps.all(axis=0) & (min_sq_dist <= thresholds.radius**2)


def _build_leaves(scaled_points: np.ndarray) -> np.ndarray:
    """Split points (columns) along their widest axis until they fit in leaves. Return one row of indices per leaf.

    Leaves are padded to equal size with indices past the last point, which wrap around to the first points.
    """
    n_points = scaled_points.shape[1]
    depth = (math.ceil(n_points / _LEAF_SIZE) - 1).bit_length()
    nodes = np.arange(math.ceil(n_points / 2**depth) * 2**depth)[None]
    for _ in range(depth):
        size = nodes.shape[1]
        samples = scaled_points.take(
            nodes[:, :: max(1, size // _LEAF_SIZE)].T, axis=1, mode="wrap"
        )
        split_values = scaled_points[
            np.ptp(samples, axis=1).argmax(axis=0)[:, None], nodes % n_points
        ]
        nodes = np.take_along_axis(
            nodes, split_values.argpartition(size // 2, axis=1), axis=1
        ).reshape(-1, size // 2)
    return nodes


class RangeTree:
    """A balanced k-d tree over points with integer ``attrs`` and planar ``coords``, one row per axis."""

    def __init__(
        self,
        attrs: np.ndarray,
        coords: np.ndarray,
        weights: np.ndarray,
        thresholds: Reach,
    ):
        self._reach, self._size = thresholds, len(weights)
        leaves = _build_leaves(thresholds.in_units(attrs, coords))
        self._numbers = leaves.ravel()

        # The last axis of these arrays indexes the leaves. Padding points have zero weight.
        self._marks, self._places = (
            values.take(leaves.T, axis=1, mode="wrap") for values in (attrs, coords)
        )
        self._weights = np.append(weights, 0).take(leaves.T, mode="clip")
        bounds = (
            reducer(values, axis=1)
            for values in (self._marks, self._places)
            for reducer in (np.min, np.max)
        )
        self._levels = [Boxes(*bounds, self._weights.sum(axis=0))]
        while len(self._levels[0].weight) > 1:
            self._levels.insert(0, self._levels[0].parents())

    def count(self, queries: "RangeTree") -> np.ndarray:
        """Return the total weight of this tree's points in range of each point in ``queries``.

        A node entirely in range of a query leaf is counted in one step, regardless of its size.
        Individual points are compared only at the boundary of the search range.
        """
        totals = np.zeros_like(queries._weights.T)
        query_boxes = queries._levels[-1]
        stack = [(0, np.arange(len(totals)), np.zeros(len(totals), np.intp))]
        while stack:
            level, leaves, nodes = stack.pop()
            if level == len(self._levels):
                np.add.at(totals, leaves, self._compare_sites(queries, leaves, nodes))
                continue
            boxes = self._levels[level].take(nodes)
            contained, overlaps = query_boxes.take(leaves).overlap(boxes, self._reach)
            np.add.at(totals, leaves[contained], boxes.weight[contained, None])
            leaves, nodes, step = (
                leaves[overlaps & ~contained],
                nodes[overlaps & ~contained],
                _LEAVES_PER_BATCH,
            )
            if level + 1 < len(self._levels):
                leaves, nodes, step = (
                    np.repeat(leaves, 2),
                    (2 * nodes[:, None] + [0, 1]).ravel(),
                    _BOXES_PER_BATCH,
                )
            stack += [
                (level + 1, leaves[i : i + step], nodes[i : i + step])
                for i in range(0, len(leaves), step)
            ]
        return totals.ravel()[queries._numbers.argsort()[: queries._size]]

    def _compare_sites(
        self, queries: "RangeTree", leaves: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compare paired query and tree leaves point by point, returning the weight in range of each query point."""
        offsets = (
            queries._places.take(leaves, axis=2)[:, :, None]
            - self._places.take(nodes, axis=2)[:, None]
        )
        offsets *= offsets
        in_range = offsets[0] + offsets[1] <= self._reach.radius**2
        for query_attr, tree_attr, tol in zip(
            queries._marks, self._marks, self._reach.marks, strict=True
        ):
            left = query_attr.take(leaves, axis=1)[:, None]
            right = tree_attr.take(nodes, axis=1)
            in_range &= (
                (left >= right - tol) & (left <= right + tol) if tol else left == right
            )
        return np.einsum("qsp,sp->pq", in_range, self._weights.take(nodes, axis=1))
