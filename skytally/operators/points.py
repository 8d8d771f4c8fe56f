"""Positions packed into NumPy blocks on the executors for efficient repeated scans."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_position
from skytally.kernels.centres import condense
from skytally.sources.workspace import cached

_ROWS_PER_BLOCK = 200_000

# Number of partial results merged at each node of the tree reduction, on an executor or the driver.
_FAN_IN = 64

_MATRIX_SCHEMA = "height int, cells binary"


def _to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    cells = np.asarray(matrix, np.float64).tobytes()
    return pa.record_batch(
        {"height": pa.array([len(matrix)], pa.int32()), "cells": pa.array([cells])}
    )


def _decode_matrix(height: int, cells: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(cells).reshape(height, -1)


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for height, cells in zip(batch["height"], batch["cells"], strict=True):
            yield _decode_matrix(height.as_py(), cells.as_buffer())


def weighted_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Pack a task's (longitude, latitude, weight) rows into bounded blocks, summing weights by position in each."""

    def aggregate_weights(buffered: list[pa.RecordBatch]) -> np.ndarray:
        x, y, weight = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        # Adding zero normalises -0.0 to 0.0.
        table = pa.table({"x": x + 0.0, "y": y + 0.0, "weight": weight})
        sums = table.group_by(["x", "y"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        return np.vstack([sums[name].to_numpy() for name in ("x", "y", "weight_sum")])

    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_BLOCK:
            yield aggregate_weights(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield aggregate_weights(buffered)


def weighted_positions(df: DataFrame) -> DataFrame:
    """Return the finite positions as (longitude, latitude, weight) rows, each with weight 1."""
    return df.filter(has_position()).select(
        *(F.col(axis).cast("double") for axis in AXES), F.lit(1.0).alias("weight")
    )


class PointSet:
    """Blocks of weighted points. Blocks stay in their input partitions, so no position becomes a hot key."""

    def __init__(self, blocks: DataFrame, n_partitions: int):
        """``n_partitions`` is an upper bound on the number of non-empty partitions, and must be 0 if there are none."""
        self._blocks, self._n_parts = blocks, n_partitions

    @property
    def is_empty(self) -> bool:
        return self._n_parts == 0

    def reduce(
        self,
        map_fn: Callable[[np.ndarray], np.ndarray],
        merge_fn: Callable[[Sequence[np.ndarray]], np.ndarray],
    ) -> np.ndarray:
        """Map each block to a small matrix with ``map_fn`` and tree-reduce with ``merge_fn``, in a single pass."""

        def reduce_partition(
            transform: Callable, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            acc = []
            for group in batched(map(transform, _iter_matrices(batches)), _FAN_IN):
                acc = [merge_fn([*acc, *group])]
            return map(_to_batch, acc)

        partials, max_partials = (
            self._blocks.mapInArrow(partial(reduce_partition, map_fn), _MATRIX_SCHEMA),
            self._n_parts,
        )
        while max_partials > _FAN_IN:
            max_partials = math.ceil(max_partials / _FAN_IN)
            partials = partials.repartition(max_partials).mapInArrow(
                partial(reduce_partition, np.asarray), _MATRIX_SCHEMA
            )
        return merge_fn([_decode_matrix(*row) for row in sorted(partials.collect())])

    def sum(self, map_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the fixed-shape matrices that ``map_fn`` returns for each block."""
        return self.reduce(map_fn, partial(np.sum, axis=0))

    def summary(self, size: int) -> np.ndarray:
        """Return one block of at most ``size`` weighted points that approximates the full set."""

        def merge_summaries(summaries: Sequence[np.ndarray]) -> np.ndarray:
            return (
                summaries[0]
                if len(summaries) == 1
                else condense(np.hstack(summaries), size)
            )

        return self.reduce(partial(condense, size=size), merge_summaries)


def _pack_points(df: DataFrame) -> DataFrame:
    return weighted_positions(df).mapInArrow(
        lambda batches: map(_to_batch, weighted_blocks(batches)), _MATRIX_SCHEMA
    )


@contextmanager
def point_set(df: DataFrame) -> Iterator[PointSet]:
    """Cache the finite positions of ``df`` for the duration of the ``with`` block."""
    with cached(_pack_points(df)) as blocks:
        yield PointSet(blocks, blocks.count())


def streamed_points(df: DataFrame) -> PointSet:
    """Return the finite positions of ``df`` as an uncached point set, intended for a single pass."""
    valid_df = df.filter(has_position())
    return PointSet(
        _pack_points(valid_df),
        0 if valid_df.isEmpty() else valid_df.rdd.getNumPartitions(),
    )
