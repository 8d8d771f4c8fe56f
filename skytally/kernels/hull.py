"""Convex hull of a block of points. Exact orientation tests make the result independent of partitioning."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

# For valid geographic coordinates, rounding cannot flip the sign of a cross product above this magnitude.
_CROSS_PRODUCT_EPSILON = 1e-9


def _cross(origin, first, second):
    return (first[0] - origin[0]) * (second[1] - origin[1]) - (first[1] - origin[1]) * (
        second[0] - origin[0]
    )


def _turns_left(*points: list[float]) -> bool:
    cross = _cross(*points)
    return (
        cross
        if abs(cross) > _CROSS_PRODUCT_EPSILON
        else _cross(*([*map(Fraction, point)] for point in points))
    ) > 0


def _drop_interior_points(points: np.ndarray) -> np.ndarray:
    """Drop points well inside the polygon formed by the extreme points in 16 directions (Akl and Toussaint, 1978)."""
    angles = np.linspace(0, 2 * np.pi, 16, endpoint=False)
    extremes = [
        *dict.fromkeys(
            (np.cos(angle) * points[0] + np.sin(angle) * points[1]).argmax()
            for angle in angles
        )
    ]
    edges = pairwise(points[:, [*extremes, extremes[0]]].T)
    return points[
        :,
        ~np.logical_and.reduce(
            [
                _cross(start, end, points) > _CROSS_PRODUCT_EPSILON
                for start, end in edges
            ]
        ),
    ]


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Compute the convex hull with Andrew's monotone chain algorithm.

    Returns one column per vertex, ordered counter-clockwise from the westernmost vertex (southernmost on ties).
    """
    sorted_points = np.unique(_drop_interior_points(points).T + 0.0, axis=0).tolist()
    vertices = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while len(chain) > 1 and not _turns_left(*chain[-2:], point):
                chain.pop()
            chain.append(point)
        vertices += chain[:-1]
    return np.transpose(vertices or sorted_points)


def area(vertices: np.ndarray) -> float:
    """Compute the area of a convex polygon by fan triangulation from its first vertex."""
    return float(
        np.abs(_cross(vertices[:, 0], vertices[:, :-1], vertices[:, 1:])).sum() / 2
    )
