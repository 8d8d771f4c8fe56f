"""Group reports into sightings: connected components of reports that are close in both space and time.

Points are bucketed into grid cells small enough that all points in a cell are connected, so only edges between cells
are needed. Cells are shuffled to slightly overlapping tiles, whose size is bounded by the grid, and merged into local
components (the ``part`` column) by comparing their first and last points. Cell pairs are never shuffled. Two local
components belong to the same sighting if they share a cell, or if their bounding boxes are inconclusive and a neighbour
count finds points of one within range of the other. Counting avoids a pairwise join of points.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_position
from skytally.functions.times import MICROS_PER_MINUTE
from skytally.kernels.range_tree import Boxes, Reach
from skytally.operators.components import connected_components, build_spanning_stars
from skytally.operators.joins import lookup_join
from skytally.operators.neighbours import sum_neighbour_weights
from skytally.operators.ordering import with_row_index
from skytally.sources.workspace import materialize, scratch_tables

_POINT_COLUMNS = ("_micros", *AXES)
_CELL_COLUMNS = ("_slot", "_cell_x", "_cell_y")
_TILE_COLUMNS = ("tile_slot", "tile_x", "tile_y")
_EXTENT_FIELDS = ("last", "low", "high")

# Measured in cells per axis. Tiles overlap by the maximum distance between two directly connected cells.
_TILE_SIZE = (32, 64, 64)
_OVERLAP = (1, 3, 3)
_PADDED_SIZE = tuple(
    size + 2 * overlap for size, overlap in zip(_TILE_SIZE, _OVERLAP, strict=True)
)

_COMPONENTS_SCHEMA = "_slot long, _cell_x double, _cell_y double, _n long, cell long, at_home boolean, part long, near array<long>"


def _floor_to_grid(position: Column, step: float) -> Column:
    """Round down to a multiple of ``step``, a power of two. Very large values are already exact multiples."""
    return F.when(
        F.abs(position) < step * 2.0**52, F.floor(position / step) * step
    ).otherwise(position)


def _aggregate_cells(points: DataFrame) -> DataFrame:
    """Return each non-empty cell with its first point, point count and ``extent`` (null if all points coincide)."""
    point = F.struct(*_POINT_COLUMNS)
    low, high = (
        F.struct(*(agg_fn(axis).alias(axis) for axis in _POINT_COLUMNS))
        for agg_fn in (F.min, F.max)
    )
    aggregates = (
        F.min(point).alias("first"),
        F.max(point).alias("last"),
        low.alias("low"),
        high.alias("high"),
    )
    cells = points.groupBy(*_CELL_COLUMNS).agg(*aggregates, F.count("*").alias("_n"))
    return cells.select(
        *_CELL_COLUMNS,
        "first.*",
        "_n",
        F.when(F.expr("first != last"), F.struct(*_EXTENT_FIELDS)).alias("extent"),
    )


def _assign_tiles(cells: DataFrame, cell_size: float) -> DataFrame:
    """Assign each cell to its primary tile (``at_home``) and all overlapping tiles; ``place`` is its index in each."""
    tile_keys = []
    local_index = F.lit(0)
    is_primary = F.lit(True)
    axes = zip(
        _CELL_COLUMNS,
        _TILE_COLUMNS,
        (1, cell_size, cell_size),
        _TILE_SIZE,
        _OVERLAP,
        _PADDED_SIZE,
        strict=True,
    )
    for axis, tile_column, unit, size, overlap, padded_size in axes:
        tile_origin = _floor_to_grid(F.col(axis), size * unit)
        tile_shift = F.col(f"back{axis}")
        offset = ((F.col(axis) - tile_origin) / unit).cast("int")
        cells = cells.withColumn(
            f"back{axis}",
            F.explode(F.sequence(F.lit(0), (offset < overlap).cast("int"))),
        )
        tile_keys.append((tile_origin - tile_shift * size * unit).alias(tile_column))
        local_index = local_index * padded_size + offset + tile_shift * size
        is_primary = is_primary & (tile_shift == 0)
    return cells.select(
        *tile_keys,
        local_index.alias("place"),
        is_primary.alias("at_home"),
        *_CELL_COLUMNS,
        "_n",
        "cell",
        *_POINT_COLUMNS,
        "extent",
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch tile-sorted rows so that no tile spans batches, yielding each batch with its rows' tile indices."""
    pending = []
    for batch in filter(len, batches):
        cells = pa.concat_batches([*pending, batch])
        tile_keys = np.vstack([cells[name].to_numpy() for name in _TILE_COLUMNS])
        tile_ids = np.append(
            0, (tile_keys[:, 1:] != tile_keys[:, :-1]).any(axis=0).cumsum()
        )
        if last_tile_start := np.searchsorted(tile_ids, tile_ids[-1]):
            yield cells[:last_tile_start], tile_ids[:last_tile_start]
        pending = [cells[last_tile_start:]]
    for cells in pending:
        yield cells, np.zeros(len(cells), np.int64)


def _bounding_boxes(cells: pa.RecordBatch, low_column: str, high_column: str) -> Boxes:
    """Build a bounding box for each cell from two of its point columns."""
    bounds = [
        [cells[name].field(axis).to_numpy() for axis in _POINT_COLUMNS]
        for name in (low_column, high_column)
    ]
    return Boxes(
        *(bound[0][None] for bound in bounds),
        *(np.vstack(bound[1:]) for bound in bounds),
        cells["_n"].to_numpy(),
    )


def _iter_candidate_pairs(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield candidate cell pairs from sorted indices into padded tiles, one grid offset at a time, nearest first."""
    _, width, height = _PADDED_SIZE
    offsets = product(*(range(-overlap, overlap + 1) for overlap in _OVERLAP))
    for dt, dx, dy in sorted(offsets, key=lambda offset: math.hypot(*offset)):
        if (key_offset := (dt * width + dx) * height + dy) > 0:
            target_rows = np.searchsorted(keys, keys + key_offset)
            source_rows = np.flatnonzero(
                keys.take(target_rows, mode="clip") == keys + key_offset
            )
            yield np.vstack([source_rows, target_rows[source_rows]])


def _find_local_components(
    cells: pa.RecordBatch, tile_ids: np.ndarray, reach: Reach
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root row of each cell's local component, and the unresolved row pairs between components."""
    boxes = _bounding_boxes(cells, "low", "high")
    endpoints = [_bounding_boxes(cells, name, name) for name in ("first", "last")]
    roots, unresolved = np.arange(len(cells)), []
    for pairs in _iter_candidate_pairs(
        tile_ids * math.prod(_PADDED_SIZE) + cells["place"].to_numpy()
    ):
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[:, boxes.take(pairs[0]).overlap(boxes.take(pairs[1]), reach)[1]]
        endpoint_pairs = product(
            *([endpoint.take(rows) for endpoint in endpoints] for rows in pairs)
        )
        is_connected = np.any(
            [left.overlap(right, reach)[0] for left, right in endpoint_pairs], axis=0
        )
        old_roots, new_roots = build_spanning_stars(*roots[pairs[:, is_connected]])
        roots[old_roots] = new_roots
        roots = roots[roots]
        unresolved.append(pairs[:, ~is_connected])
    pairs = np.hstack(unresolved)
    return roots, pairs[:, roots[pairs[0]] != roots[pairs[1]]]


def _label_tile_components(
    reach: Reach, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, tile_ids in _rebatch_by_tile(batches):
        roots, unresolved = _find_local_components(cells, tile_ids, reach)
        min_cell_ids = cells["cell"].to_numpy().copy()
        np.minimum.at(min_cell_ids, roots, cells["cell"].to_numpy())
        component_ids = min_cell_ids[roots]
        source_rows, candidate_ids = np.unique(
            [unresolved.ravel(), component_ids[unresolved[::-1].ravel()]], axis=1
        )
        offsets = np.searchsorted(source_rows, np.arange(len(cells) + 1))
        component_columns = {
            "part": component_ids,
            "near": pa.ListArray.from_arrays(offsets.astype(np.int32), candidate_ids),
        }
        keep_mask = (
            np.asarray(cells["at_home"])
            | (np.bincount(roots)[roots] > 1)
            | (np.diff(offsets) > 0)
        )
        passthrough_columns = {
            name: cells[name] for name in (*_CELL_COLUMNS, "_n", "cell", "at_home")
        }
        yield pa.record_batch(passthrough_columns | component_columns).filter(keep_mask)


def _parts(cells: DataFrame, cell_size: float, reach: Reach) -> DataFrame:
    """Return, per tile and cell, its local component (``part``) and other components it may connect to (``near``).

    A component is identified by its minimum cell ID.
    """
    first_point = F.struct(*_POINT_COLUMNS)
    extent = (
        F.coalesce(f"extent.{name}", first_point).alias(name) for name in _EXTENT_FIELDS
    )
    return (
        _assign_tiles(cells, cell_size)
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS, "place")
        .select(
            *_TILE_COLUMNS,
            "place",
            *_CELL_COLUMNS,
            "_n",
            "cell",
            "at_home",
            first_point.alias("first"),
            *extent,
        )
        .mapInArrow(partial(_label_tile_components, reach), _COMPONENTS_SCHEMA)
    )


def _find_cross_tile_edges(local_components: DataFrame) -> DataFrame:
    """Return edges between local components in different tiles that share a cell."""
    replicas = local_components.filter("NOT at_home").selectExpr(
        "cell", "part AS other"
    )
    pairs = (
        local_components.filter("at_home")
        .join(replicas, "cell")
        .filter("part != other")
    )
    return pairs.selectExpr(
        "greatest(part, other) AS node", "least(part, other) AS neighbour"
    )


def _verify_candidate_edges(
    local_components: DataFrame, points: DataFrame, reach: Reach, store: Callable
) -> DataFrame:
    """Return the candidate edges where a point in one component is within ``reach`` of a point in the other."""
    candidates = local_components.select(
        *_CELL_COLUMNS, "_n", "part", F.explode("near").alias("other")
    )
    candidates_by_cell = store(
        candidates.groupBy(*_CELL_COLUMNS, "_n").agg(
            F.collect_set(F.struct("part", "other")).alias("sides")
        )
    )
    candidate_points = lookup_join(
        points.select(*_CELL_COLUMNS, *_POINT_COLUMNS),
        candidates_by_cell,
        _CELL_COLUMNS,
        "_n",
        candidates_by_cell.count(),
    ).select(*_POINT_COLUMNS, F.inline("sides"))
    edge_keys = "greatest(part, other) AS per_id", "least(part, other) AS id"
    edge_points = candidate_points.selectExpr(
        *edge_keys, "_micros AS micros", *AXES, "bigint(part < other) AS weight"
    ).distinct()
    neighbour_sums, _ = sum_neighbour_weights(edge_points, reach, store)
    return neighbour_sums.filter("weight = 0").selectExpr(
        "per_id AS node", "id AS neighbour"
    )


def _number_components(
    cells: DataFrame, n_cells: int, edges: DataFrame, store: Callable
) -> DataFrame:
    """Assign each cell its global component's ``sighting_no``. A component's minimum cell holds its first point."""
    joined = cells.join(
        connected_components(edges, store).withColumnRenamed("node", "part"),
        "part",
        "left",
    )
    members = store(
        joined.select(
            *_CELL_COLUMNS, "_n", F.coalesce("component", "part").alias("component")
        )
    )
    component_sizes = store(
        members.groupBy("component").agg(F.count("*").alias("size"))
    )
    sighting_numbers = store(
        with_row_index(component_sizes, ["component"], "sighting_no")
    )
    return lookup_join(
        members, sighting_numbers, ["component"], "size", n_cells
    ).select(*_CELL_COLUMNS, "_n", "sighting_no")


def with_sighting_numbers(
    df: DataFrame, minutes: int = 60, radius: float = 0.5
) -> DataFrame:
    """Keep rows with a ``ts`` and a position, and add a zero-based ``sighting_no`` ordered by first point."""
    if minutes <= 0 or radius <= 0:
        raise ValueError("Both the minutes and the radius must be positive")
    # Use a power-of-two cell size so that cell assignment has no rounding error. The radius is then longer than
    # a cell's diagonal and shorter than three cell widths.
    micros = minutes * MICROS_PER_MINUTE
    cell_size = 2.0 ** math.floor(math.log2(radius / 1.5))
    cell_origin = [_floor_to_grid(F.col(axis), cell_size) for axis in AXES]
    reach = Reach(np.array([micros]), radius)
    points = df.filter(F.col("ts").isNotNull() & has_position()).withColumn(
        "_micros", F.unix_micros("ts")
    )
    time_bucket = F.expr(f"(_micros - pmod(_micros, {micros})) div {micros}")
    points = points.withColumns(
        dict(zip(_CELL_COLUMNS, [time_bucket, *cell_origin], strict=True))
    )
    coordinates = points.select(
        *_CELL_COLUMNS, "_micros", *(F.col(axis).cast("double") for axis in AXES)
    )

    with scratch_tables(df.sparkSession) as store:
        cells = store(_aggregate_cells(coordinates))
        n_cells = cells.count()
        local_components = store(
            _parts(with_row_index(cells, _POINT_COLUMNS, "cell"), cell_size, reach)
        )
        verified_edges = _verify_candidate_edges(
            local_components,
            coordinates,
            Reach(np.array([0, 0, micros]), radius),
            store,
        )
        edges = _find_cross_tile_edges(local_components).unionByName(verified_edges)
        sighting_numbers = materialize(
            _number_components(
                local_components.filter("at_home"), n_cells, edges, store
            )
        )
    return lookup_join(points, sighting_numbers, _CELL_COLUMNS, "_n", n_cells).select(
        *df.columns, "sighting_no"
    )


def summarise_sightings(points: DataFrame) -> DataFrame:
    """Return the time span, point count, distinct ID count and mean position for each ``sighting_no``."""
    return points.groupBy("sighting_no").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_points"),
        F.count_distinct("id").alias("n_ids"),
        *(F.avg(axis).alias(f"mean_{axis}") for axis in AXES),
    )
