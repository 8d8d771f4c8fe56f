"""Detect arbitrarily shaped hotspots as connected components of grid cells that are dense with observations."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geometry import has_valid_coordinates, grid_cell
from skytally.sources.workspace import materialize

# Links are undirected, so only four of a cell's eight neighbours are needed.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_INITIAL_TILE_SIDE = 128
_TILE_GROWTH_FACTOR = 16


def _merge_components(links: pa.Table) -> pa.Table:
    """Map each component ID in one tile's links to the smallest ID connected to it."""
    component_ids, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(component_ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"old": component_ids, "new": component_ids[root]})


def _remap_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    joined = df.join(id_mapping.withColumnRenamed("old", id_col), id_col, "left")
    return joined.withColumn(id_col, F.coalesce("new", id_col)).drop("new")


class _Grid:
    """Assigns cell IDs in (cell_x, cell_y) order, with padding so that neighbour offsets never wrap around."""

    def __init__(self, degrees: float):
        self._origin = math.ceil(180 / degrees) + 1
        self.side = 2 * self._origin + 1

    def number(self, x: Column, y: Column) -> Column:
        return (x.cast("long") + self._origin) * self.side + y + self._origin

    def cell(self, id_col: str) -> list[Column]:
        return [(index - self._origin).cast("int") for index in self.tile(id_col, 1)]

    def tile(self, id_col: str, tile_side: int) -> list[Column]:
        return [
            F.expr(f"({id_col} {operator} {self.side}) div {tile_side}")
            for operator in ("div", "%")
        ]


def _with_components(cells: DataFrame, grid: _Grid) -> DataFrame:
    """Add ``group``, the smallest cell ID in each cell's connected component.

    Links are resolved within small tiles first, then those crossing tile boundaries in progressively larger tiles.
    The number of passes therefore depends on the grid size, not the component diameter: two for 0.25-degree cells.
    """
    id_offsets = F.lit([dx * grid.side + dy for dx, dy in _NEIGHBOUR_OFFSETS])
    links = (
        cells.select(
            F.col("number").alias("start"), F.explode(id_offsets).alias("step")
        )
        .select("start", (F.col("start") + F.col("step")).alias("stop"))
        .join(cells.select(F.col("number").alias("stop")), "stop", "left_semi")
        .withColumns({"a": F.col("start"), "b": F.col("stop")})
    )
    cells = cells.withColumn("group", F.col("number"))
    tile_side = _INITIAL_TILE_SIDE
    while True:
        tiled_links = links.withColumn("tile", F.array(*grid.tile("start", tile_side)))
        is_same_tile = F.col("tile") == F.array(*grid.tile("stop", tile_side))
        mapping = (
            tiled_links.filter(is_same_tile)
            .groupBy("tile")
            .applyInArrow(_merge_components, "old long, new long")
        )
        if tile_side >= grid.side:
            return _remap_ids(cells, "group", mapping)
        mapping = materialize(mapping)
        cells = _remap_ids(cells, "group", mapping)
        links = _remap_ids(
            _remap_ids(tiled_links.filter(~is_same_tile), "a", mapping), "b", mapping
        )
        tile_side *= _TILE_GROWTH_FACTOR


def find_hotspots(
    df: DataFrame, degrees: float = 0.25, min_points: int = 3
) -> DataFrame:
    """Return one row per dense cell, with its hotspot's lowest-ID cell, cell count and row count.

    Cells that share an edge or a corner belong to the same hotspot. After the initial aggregation, all work is
    bounded by the grid size.
    """
    grid = _Grid(degrees)
    dense_cells = materialize(
        df.filter(has_valid_coordinates())
        .groupBy(*grid_cell(degrees))
        .agg(F.count("*").alias("n_points"))
        .filter(F.col("n_points") >= min_points)
        .withColumn("number", grid.number(F.col("cell_x"), F.col("cell_y")))
    )
    hotspot_window, (hotspot_x, hotspot_y) = Window.partitionBy("group"), grid.cell(
        "group"
    )
    return _with_components(dense_cells, grid).select(
        "cell_x",
        "cell_y",
        "n_points",
        hotspot_x.alias("hotspot_x"),
        hotspot_y.alias("hotspot_y"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("n_points").over(hotspot_window).alias("hotspot_points"),
    )
