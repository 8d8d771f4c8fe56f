"""How many other reports lie close to each observation in both place and time.

No pairs of rows are joined. Rows are merged into weighted sites, and the sites are cut into equal, compact blocks
by time and place. A block that lies wholly within a site's reach counts by its total weight. The site travels only
to the blocks that the edge of its reach crosses, where it streams past an index of that block.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_position
from skytally.functions.times import MICROS_PER_MINUTE
from skytally.kernels.block_tree import BlockBoundsTree
from skytally.kernels.range_tree import Boxes, RangeTree, Reach
from skytally.operators.blocks import assign_spatial_blocks
from skytally.operators.joins import lookup_join
from skytally.sources.workspace import materialize, scratch_tables

_VISITING_BATCHES_AT_ONCE = 25

# Sites count each other only within a scope: (0, 0) holds all rows, and (1, id) the rows of a repeated id.
_SCOPE = ("per_id", "id")
_MARKS = (*_SCOPE, "micros")
_SITE = (*_MARKS, *AXES, "weight")
_ROUTED = (
    "per_id long, id long, micros long, longitude double, latitude double, weight long, "
    "block int, at_home boolean, found long"
)


def _to_site_arrays(
    sites: pa.RecordBatch | pa.Table, prefix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """The marks and the places, one row per axis."""
    return tuple(
        np.vstack([sites[prefix + name].to_numpy() for name in names])
        for names in (_MARKS, AXES)
    )


def _build_range_tree(sites: pa.RecordBatch, reach: Reach) -> RangeTree:
    return RangeTree(*_to_site_arrays(sites), sites["weight"].to_numpy(), reach)


def _with_neighbour_weights(
    sites: pa.RecordBatch, in_block: np.ndarray
) -> pa.RecordBatch:
    found = sites["found"].to_numpy() + in_block
    return sites.select(_SITE).append_column("found", pa.array(found)).filter(found > 0)


def _count_in_block(
    reach: Reach, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the block's own sites, which come first, and count them for every site of the task."""
    pieces = (
        batch.filter(pc.equal(batch["at_home"], at_home))
        for batch in batches
        for at_home in (True, False)
    )
    residents = None
    for at_home, group in groupby(
        filter(len, pieces), key=lambda piece: piece["at_home"][0].as_py()
    ):
        if at_home:
            sites = pa.concat_batches(group)
            residents = _build_range_tree(sites, reach)
            yield _with_neighbour_weights(sites, residents.count(residents))
        elif residents:
            for visitors in map(
                pa.concat_batches, batched(group, _VISITING_BATCHES_AT_ONCE)
            ):
                yield _with_neighbour_weights(
                    visitors, residents.count(_build_range_tree(visitors, reach))
                )


def _routed(blocks: DataFrame, depth: int, reach: Reach) -> DataFrame:
    """Each site ``at_home``, with the weight ``found`` in whole blocks, and once more for each block it must visit."""
    bounds = (
        bound(name).alias(f"{bound.__name__}_{name}")
        for name in (*_MARKS, *AXES)
        for bound in (F.min, F.max)
    )
    extents = (
        blocks.groupBy("block")
        .agg(*bounds, F.sum("weight").alias("weight"))
        .toArrow()
        .sort_by("block")
    )
    (low_marks, lows), (high_marks, highs) = _to_site_arrays(
        extents, "min_"
    ), _to_site_arrays(extents, "max_")
    boxes = Boxes(low_marks, high_marks, lows, highs, extents["weight"].to_numpy())
    tree = BlockBoundsTree(extents["block"].to_numpy(), boxes, depth)

    def addressed(
        sites: pa.RecordBatch, to: np.ndarray, at_home: bool, found: np.ndarray
    ) -> pa.RecordBatch:
        address = {"block": to, "at_home": np.full(len(to), at_home), "found": found}
        return pa.record_batch({name: sites[name] for name in _SITE} | address)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (marks, places), homes, found = (
                _to_site_arrays(batch),
                batch["block"].to_numpy(),
                np.zeros(len(batch), np.int64),
            )
            as_boxes = Boxes(marks, marks, places, places, batch["weight"].to_numpy())
            for visitors, visited in tree.visits(as_boxes, homes, reach, found):
                yield addressed(
                    batch.take(visitors),
                    visited,
                    False,
                    np.zeros(len(visited), np.int64),
                )
            yield addressed(batch, homes, True, found)

    return blocks.mapInArrow(route, _ROUTED)


def sum_neighbour_weights(
    sites: DataFrame, reach: Reach, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Distinct sites with ``found``, the weight within reach in the same scope (their own too), and their number."""
    sites = store(sites)
    n_sites = sites.count()
    if not n_sites:
        return sites.withColumn("found", F.col("weight")), 0
    blocks, depth = assign_spatial_blocks(
        sites, n_sites, lambda rows: reach.in_units(*_to_site_arrays(rows))
    )
    counts = (
        _routed(store(blocks), depth, reach)
        .repartitionById(2**depth, "block")
        .sortWithinPartitions(F.desc("at_home"))
        .mapInArrow(
            partial(_count_in_block, reach),
            sites.withColumn("found", F.col("weight")).schema,
        )
        .groupBy(*_SITE)
        .agg(F.sum("found").alias("found"))
    )
    return counts, n_sites


def with_nearby_counts(
    df: DataFrame, minutes: int = 60, radius: float = 0.5
) -> DataFrame:
    """For rows with a ``ts`` and a position, add ``n_nearby``: the exact number of close rows with another ``id``.

    That is the number of all close rows, less the number of close rows with the same id.
    """
    if minutes <= 0 or radius <= 0:
        raise ValueError("Both the minutes and the radius must be positive")
    points = df.filter(F.col("ts").isNotNull() & has_position()).withColumn(
        "micros", F.unix_micros("ts")
    )
    spot = ["micros", *AXES]
    weight = F.count("*").alias("weight")

    ids = points.filter(F.col("id").isNotNull()).groupBy("id").agg(weight)
    repeated_ids = ids.filter(F.col("weight") > 1).withColumn(
        "per_id", F.lit(1).cast("long")
    )
    of_repeated_ids = lookup_join(
        points.select("id", *spot), repeated_ids, ["id"], "weight"
    ).filter(F.col("per_id") == 1)
    of_all = points.select(
        F.lit(0).alias("per_id"), F.lit(0).cast("long").alias("id"), *spot
    )
    sites = of_all.unionByName(of_repeated_ids).groupBy(*_MARKS, *AXES).agg(weight)
    with scratch_tables(df.sparkSession) as store:
        counts, n_sites = sum_neighbour_weights(
            sites, Reach(np.array([0, 0, minutes * MICROS_PER_MINUTE]), radius), store
        )
        counts = materialize(counts)

    everyone = counts.filter(F.col("per_id") == 0).select(
        *spot, "weight", F.col("found").alias("_all")
    )
    same_id = counts.filter(F.col("per_id") == 1).select(
        "id", *spot, "weight", F.col("found").alias("_own")
    )
    counted = lookup_join(
        lookup_join(points, everyone, spot, "weight", n_sites),
        same_id,
        ["id", *spot],
        "weight",
        n_sites,
    )
    return counted.select(
        *df.columns, (F.col("_all") - F.coalesce("_own", F.lit(1))).alias("n_nearby")
    )
