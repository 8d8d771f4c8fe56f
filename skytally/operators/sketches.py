"""Single-pass approximate aggregations in which each task emits only a small sketch."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_position
from skytally.models.clustering import Clustering
from skytally.operators.points import weighted_blocks, weighted_positions
from skytally.sources.workspace import materialize

# Sentinel label for the row that aggregates all clusters.
ALL_LABELS = -1

PERCENTILES = (1, 25, 50, 75, 90, 99)

# Theta sketches of 2**14 entries are exact up to that size and have a standard error of 0.8% beyond it.
_SKETCH_SIZE_LOG2 = 14

# Cap the number of scan tasks, since all sketches for a label are merged in a single task.
_MAX_SKETCHING_TASKS = 10_000


def _with_overall_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.explode(F.array("label", F.lit(ALL_LABELS))))


def quantiles_by_label(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per label and overall. Each is an observed value with rank error at most n/``accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    features = [
        F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(name, quantiles, accuracy).alias("estimates"),
        )
        for name in columns
    ]
    return (
        _with_overall_label(df.coalesce(_MAX_SKETCHING_TASKS))
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"), F.array(*features).alias("features"))
        .select("label", "n_rows", F.inline("features"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("position")])
        .select("label", "feature", "percentile", "n_rows", "estimate")
    )


def distinct_counts(df: DataFrame, model: Clustering) -> DataFrame:
    """Return exact point counts and approximate distinct position and ID counts, per cluster and overall."""
    keys = {"n_positions": F.xxhash64(*AXES), "n_ids": F.col("id")}
    sketches = (
        model.assign_points(df.coalesce(_MAX_SKETCHING_TASKS))
        .groupBy("label")
        .agg(
            F.count("*").alias("n_points"),
            *(
                F.theta_sketch_agg(key, _SKETCH_SIZE_LOG2).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    return (
        _with_overall_label(sketches)
        .groupBy("label")
        .agg(
            F.sum("n_points").alias("n_points"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_SIZE_LOG2)
                ).alias(name)
                for name in keys
            ),
        )
    )


def _find_local_heavy_hitters(
    error: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's frequent positions, plus one row with NaN coordinates that holds the remaining weight."""
    for block in weighted_blocks(batches):
        is_frequent = block[2] > error * block[2].sum()
        x, y, weight = np.column_stack(
            [block[:, is_frequent], [np.nan, np.nan, block[2, ~is_frequent].sum()]]
        )
        yield pa.record_batch(
            {"longitude": x, "latitude": y, "weight": weight.astype(np.int64)}
        )


def frequent_positions(
    df: DataFrame, min_support: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return all positions with a relative frequency of at least ``min_support``, and none below ``min_support - error``.

    Uses lossy counting: each block emits only positions whose local frequency exceeds ``error``, so a count
    is underestimated by at most ``error`` times the total point count, regardless of input order.
    """
    counts = materialize(
        weighted_positions(df)
        .mapInArrow(
            partial(_find_local_heavy_hitters, error),
            "longitude double, latitude double, weight long",
        )
        .groupBy(*AXES)
        .agg(F.sum("weight").alias("estimated_points"))
    )
    return (
        counts.filter(has_position())
        .withColumn("total_points", counts.agg(F.sum("estimated_points")).scalar())
        .filter(
            F.col("estimated_points") >= (min_support - error) * F.col("total_points")
        )
    )
