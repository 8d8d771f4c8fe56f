"""Coordinate expressions. Degrees are treated as planar coordinates, always in (longitude, latitude) order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.numbers import is_finite

AXES = ("longitude", "latitude")


def has_position() -> Column:
    """Return whether both coordinates are finite. Zero and out-of-range coordinates are accepted."""
    return is_finite(F.col("longitude")) & is_finite(F.col("latitude"))


def has_valid_coordinates() -> Column:
    """Return whether longitude is in [-180, 180] and latitude is in [-90, 90]."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def grid_cell(cell_size: float) -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` for valid coordinates, using square cells of ``cell_size`` degrees."""
    return [
        F.floor(F.col(axis) / cell_size).cast("int").alias(name)
        for axis, name in zip(AXES, ("cell_x", "cell_y"), strict=True)
    ]


def squared_length(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy
