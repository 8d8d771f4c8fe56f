"""Convex hulls of clusters. Merging partial hulls gives the hull of all points, so only vertices are shuffled."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_valid_coordinates
from skytally.kernels.centres import nearest
from skytally.kernels.hull import area, convex_hull
from skytally.models.clustering import Clustering
from skytally.operators.points import weighted_blocks, weighted_positions
from skytally.sources.locations import Location

_MERGE_TASKS_PER_LABEL = 256
_MAX_EXPORTED_VERTICES = 1_000_000
_VERTICES_SCHEMA = "label int, corner_no int, longitude double, latitude double, area double, n_points long"


def _build_hull_table(label: int, points: np.ndarray, n_points: int) -> pa.Table:
    vertices = convex_hull(points)
    n_vertices = vertices.shape[1]
    key_columns = {
        "label": np.full(n_vertices, label, np.int32),
        "corner_no": np.arange(n_vertices, dtype=np.int32),
    }
    stat_columns = {
        "area": np.full(n_vertices, area(vertices)),
        "n_points": np.full(n_vertices, n_points),
    }
    return pa.table(key_columns | dict(zip(AXES, vertices, strict=True)) | stat_columns)


def _merge_hulls(outlines: pa.Table) -> pa.Table:
    n_points = (
        outlines["n_points"].to_numpy()[outlines["corner_no"].to_numpy() == 0].sum()
    )
    return _build_hull_table(
        outlines["label"][0].as_py(),
        np.vstack([outlines[axis] for axis in AXES]),
        n_points,
    )


def outlines(df: DataFrame, model: Clustering) -> DataFrame:
    """Return one row per vertex of each cluster's convex hull, with the hull's area and point count.

    Invalid coordinates are ignored. A single position yields one vertex, and collinear positions yield two endpoints.
    """
    centres = model.centres

    def compute_partial_hulls(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in weighted_blocks(batches):
            labels, _ = nearest(block, centres)
            for label in np.unique(labels):
                members = block[:, labels == label]
                yield from _build_hull_table(
                    label, members[:2], int(members[2].sum())
                ).to_batches()

    partial_hulls = weighted_positions(df.filter(has_valid_coordinates())).mapInArrow(
        compute_partial_hulls, _VERTICES_SCHEMA
    )
    salted_groups = partial_hulls.withColumn(
        "share", F.spark_partition_id() % _MERGE_TASKS_PER_LABEL
    ).groupBy("label", "share")
    return (
        salted_groups.applyInArrow(_merge_hulls, _VERTICES_SCHEMA)
        .groupBy("label")
        .applyInArrow(_merge_hulls, _VERTICES_SCHEMA)
    )


def write_geojson(vertices: DataFrame, path: str) -> None:
    """Write hulls to a new GeoJSON file: a Polygon per cluster, or a LineString or Point for degenerate hulls."""
    rows = sorted(vertices.take(_MAX_EXPORTED_VERTICES + 1))
    rings = {}
    if len(rows) > _MAX_EXPORTED_VERTICES:
        raise ValueError(
            f"More than {_MAX_EXPORTED_VERTICES} corners are too many for one map file"
        )
    for label, _, x, y, hull_area, n_points in rows:
        rings.setdefault((label, hull_area, n_points), []).append([x, y])

    def build_feature(properties: tuple, ring: list) -> dict:
        degenerate_geometries = {1: ("Point", ring[0]), 2: ("LineString", ring)}
        geometry_type, coordinates = degenerate_geometries.get(
            len(ring), ("Polygon", [ring + ring[:1]])
        )
        return {
            "type": "Feature",
            "properties": dict(
                zip(("label", "area", "n_points"), properties, strict=True)
            ),
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }

    collection = {
        "type": "FeatureCollection",
        "features": [build_feature(*hull) for hull in rings.items()],
    }
    Location(vertices.sparkSession, path).write_json(collection)
