"""Partition distinct sites into compact, equal-sized spatial blocks that each fit in one task."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.kernels.block_tree import KDTreePartitioner
from skytally.operators.ordering import MAX_BLOCKS

_SITES_PER_BLOCK = 250_000
_SMALLEST_BLOCK = 1_000
_SAMPLES_PER_BLOCK = 32


def assign_spatial_blocks(
    sites: DataFrame,
    n_sites: int,
    get_coordinates: Callable[[pa.RecordBatch | pa.Table], np.ndarray],
) -> tuple[DataFrame, int]:
    """Return the sites with a ``block`` column identifying their k-d tree leaf, along with the tree depth.

    The tree is built from a sample whose size depends on the number of blocks, not the number of sites.
    """
    parallel_blocks = min(
        2 * sites.sparkSession.sparkContext.defaultParallelism,
        n_sites // _SMALLEST_BLOCK,
    )
    depth = math.ceil(
        math.log2(min(MAX_BLOCKS, max(1, parallel_blocks, n_sites / _SITES_PER_BLOCK)))
    )
    single_block_df = sites.withColumn("block", F.lit(0))
    if depth == 0:
        return single_block_df, 0
    sample = sites.sample(
        fraction=min(1.0, _SAMPLES_PER_BLOCK * (2**depth + 100) / n_sites), seed=0
    ).toArrow()
    partitioner = KDTreePartitioner(get_coordinates(sample), depth)

    def add_block_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "block", pa.array(partitioner.blocks(get_coordinates(batch)))
            )

    return sites.mapInArrow(add_block_ids, single_block_df.schema), depth
