"""Nearest-neighbour imputation of missing values from donor rows (rows that have a value).

Distinct donor positions are partitioned into compact, equal-sized blocks. Each query position is routed only to the
blocks that could contain its nearest donor, which avoids a pairwise join even in dense areas.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.aggregates import most_frequent
from skytally.functions.geometry import AXES, has_position
from skytally.kernels.nearest_sites import BoundingBoxTree, kd_tree_order
from skytally.operators.blocks import assign_spatial_blocks
from skytally.operators.joins import lookup_join
from skytally.sources.workspace import materialize, scratch_tables

_MATCH_SCHEMA = "longitude double, latitude double, n_rows long, donor_x double, donor_y double, squared double"


def _places(
    batch: pa.RecordBatch | pa.Table, columns: Iterable[str] = AXES
) -> np.ndarray:
    return np.vstack([batch[name].to_numpy() for name in columns])


def _find_nearest_donors(
    queries: DataFrame, sites: DataFrame, radius: float, checkpoint: Callable
) -> DataFrame:
    """Match each query position to its nearest donor ``sites`` within ``radius``, including ties."""
    blocks, depth = assign_spatial_blocks(
        sites, sites.count(), lambda batch: np.clip(_places(batch), -1e100, 1e100)
    )
    blocks = checkpoint(blocks)
    extents = (
        blocks.groupBy("block")
        .agg(*(agg_func(axis) for agg_func in (F.min, F.max) for axis in AXES))
        .toArrow()
    )
    block_ids, *bounds = (
        column.to_numpy() for column in extents.sort_by("block").columns
    )
    block_tree = BoundingBoxTree(np.vstack(bounds[:2]), np.vstack(bounds[2:]))

    def route_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(block_ids) else ():
            for query_indices, block_indices, _ in block_tree.nearest(
                _places(batch), radius
            ):
                yield batch.take(query_indices).append_column(
                    "block", pa.array(block_ids[block_indices])
                )

    def search_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donor_chunks, donor_tree = [], None
        for batch in batches:
            donor_chunks.append(_places(batch.filter(batch["n_rows"].is_null())))
            if len(query_batch := batch.drop_null()):
                if donor_tree is None:
                    donors = np.hstack(donor_chunks)[
                        :, kd_tree_order(np.hstack(donor_chunks))
                    ]
                    donor_tree = BoundingBoxTree(donors, donors)
                for (
                    query_indices,
                    donor_indices,
                    squared_distances,
                ) in donor_tree.nearest(_places(query_batch), radius):
                    query_columns = (
                        query_batch.take(query_indices)
                        .select([*AXES, "n_rows"])
                        .columns
                    )
                    yield pa.record_batch(
                        [*query_columns, *donors[:, donor_indices], squared_distances],
                        field_names,
                    )

    field_names = [field.split()[0] for field in _MATCH_SCHEMA.split(",")]
    routed_queries = queries.mapInArrow(
        route_to_blocks, "longitude double, latitude double, n_rows long, block int"
    )
    matches = (
        routed_queries.unionByName(blocks, allowMissingColumns=True)
        .repartitionById(2**depth, "block")
        .sortWithinPartitions(F.col("n_rows").isNotNull())
        .mapInArrow(search_block, _MATCH_SCHEMA)
    )
    min_squared_distance = F.min("squared").over(Window.partitionBy(*AXES))
    return matches.withColumn("smallest", min_squared_distance).filter(
        "squared = smallest"
    )


def fill_from_nearest(df: DataFrame, column: str, radius: float = 0.5) -> DataFrame:
    """Impute null, empty or space-only values in a string column, adding ``status`` and ``distance`` columns.

    A row with a location takes the most frequent value among its nearest donors within ``radius`` (ties go to the
    lowest value) and is marked ``filled``. Other rows are ``given`` or ``unknown``. Position (0, 0) counts as missing.
    """
    if not 0 <= radius < math.inf:
        raise ValueError("The radius must be finite and not negative")
    has_value = F.coalesce(F.trim(column) != "", F.lit(False))
    has_coords = has_position() & ((F.col("longitude") != 0) | (F.col("latitude") != 0))
    with scratch_tables(df.sparkSession) as checkpoint:
        counts = checkpoint(
            df.filter(has_coords)
            .groupBy(*AXES, F.when(has_value, F.col(column)).alias("value"))
            .count()
        )
        donors = counts.dropna().toDF("donor_x", "donor_y", "value", "count")
        queries = counts.filter("value IS NULL").select(
            *AXES, F.col("count").alias("n_rows")
        )
        nearest = _find_nearest_donors(
            queries,
            checkpoint(counts.dropna().select(*AXES).distinct()),
            radius,
            checkpoint,
        )
        votes = (
            nearest.join(donors, ["donor_x", "donor_y"])
            .groupBy(*AXES, "n_rows", "squared", "value")
            .sum("count")
        )
        fill_values = votes.groupBy(
            *AXES,
            F.col("n_rows").alias("_n_rows"),
            F.sqrt("squared").alias("_distance"),
        )
        fill_values = materialize(
            fill_values.agg(most_frequent("value", "sum(count)").alias("_fill"))
        )
    status = (
        F.when(has_value, "given")
        .when(F.col("_fill").isNotNull(), "filled")
        .otherwise("unknown")
    )
    output_columns = {
        column: F.when(has_value, F.col(column)).otherwise(F.col("_fill")),
        "status": status,
        "distance": F.when(~has_value, F.col("_distance")),
    }
    # Rows that have a value or lack a location bypass the join, as their positions may be heavily skewed.
    needs_fill = ~has_value & has_coords
    joined = lookup_join(
        df.filter(needs_fill), fill_values, AXES, "_n_rows", fill_values.count()
    )
    all_rows = df.filter(~needs_fill).unionByName(joined, allowMissingColumns=True)
    return all_rows.withColumns(output_columns).drop("_fill", "_distance")
