"""Fit one small k-means model per group, for any number of groups of any size.

Summaries are used only for initialisation; every iteration and the selection of the best restart use all of a group's
points. A group that fits in one task is fitted locally. For larger groups the centres are stored in a table, and each
iteration is a join and an aggregation.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.geometry import AXES, has_position, squared_length
from skytally.kernels.centres import (
    condense,
    init_kmeans_plus_plus,
    has_converged,
    update_centres,
    compute_cluster_stats,
)
from skytally.models.clustering import Clustering
from skytally.operators.joins import lookup_join
from skytally.operators.kmeans import MAX_ITERATIONS, TOLERANCE, Fit, best_of
from skytally.sources.workspace import materialize, scratch_tables

_POINT_COLUMNS = (*AXES, "weight")
_POSITIONS_PER_TASK = 200_000
_SUMMARY_POINTS = 4096
_TRIES = 4
_CLUSTER = "label int, longitude double, latitude double, n_points long, sse double"


def _block(points: pa.Table) -> np.ndarray:
    return np.vstack([points[name].to_numpy() for name in _POINT_COLUMNS])


def _summarise(points: pa.Table) -> pa.Table:
    summary = condense(_block(points), _SUMMARY_POINTS)
    group_columns = {
        name: points[name][: summary.shape[1]] for name in ("group", "n_positions")
    }
    return pa.table(group_columns | dict(zip(_POINT_COLUMNS, summary, strict=True)))


def _init_centres(points: np.ndarray, k: int, seed: int) -> list[np.ndarray]:
    summary = condense(points, _SUMMARY_POINTS)
    rng = np.random.default_rng(seed)
    return [init_kmeans_plus_plus(summary, k, rng) for _ in range(_TRIES)]


def _schema_with_group(positions: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [positions.schema["group"], *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def _fit_within_tasks(
    positions: DataFrame, k: int, max_iterations: int, seed: int
) -> DataFrame:
    def run_lloyd(points: np.ndarray, centres: np.ndarray) -> Fit:
        stats = compute_cluster_stats(points, centres)
        for _ in range(max_iterations):
            if has_converged(centres, stats, TOLERANCE):
                break
            centres = update_centres(centres, stats)
            stats = compute_cluster_stats(points, centres)
        return Fit(Clustering(centres), stats)

    def fit_group(group: pa.Table) -> pa.Table:
        points = _block(group.sort_by([(axis, "ascending") for axis in AXES]))
        clusters = best_of(
            [run_lloyd(points, centres) for centres in _init_centres(points, k, seed)]
        ).clusters()
        labels, *value_columns = map(list, zip(*clusters, strict=True))
        return pa.table(
            [
                group["group"][: len(labels)],
                pa.array(labels, pa.int32()),
                *value_columns,
            ],
            column_names,
        )

    schema = _schema_with_group(positions, _CLUSTER)
    column_names = schema.names
    return positions.groupBy("group").applyInArrow(fit_group, schema)


def _init_large_group_centres(
    positions: DataFrame, max_group_size: int, k: int, seed: int
) -> DataFrame:
    """Return initial centres per group and ``attempt``, summarising shards repeatedly until a group fits one task."""
    points = positions
    positions_per_shard = _POSITIONS_PER_TASK
    while positions_per_shard < max_group_size:
        shard = F.pmod(
            F.xxhash64(*AXES), F.ceil(F.col("n_positions") / F.lit(positions_per_shard))
        )
        sharded = points.withColumn("shard", shard).groupBy("group", "shard")
        points = sharded.applyInArrow(_summarise, positions.schema.toNullable())
        positions_per_shard *= math.ceil(_POSITIONS_PER_TASK / _SUMMARY_POINTS)

    def init_group_centres(group: pa.Table) -> pa.Table:
        initial_centres = [
            centres.tolist() for centres in _init_centres(_block(group), k, seed)
        ]
        return group.select(["group", "n_positions"])[:1].append_column(
            "seeds", [[initial_centres]]
        )

    schema = _schema_with_group(
        positions, "n_positions long, seeds array<array<array<double>>>"
    )
    group_centres = points.groupBy("group").applyInArrow(init_group_centres, schema)
    return group_centres.select(
        "group", "n_positions", F.posexplode("seeds").alias("attempt", "centres")
    )


def _evaluate(
    positions: DataFrame, models: DataFrame, n_models: int, k: int
) -> DataFrame:
    """Run one iteration, returning exact ``clusters`` stats, updated ``centres`` and a ``done`` flag per group."""
    x, y, weight, centres = (F.col(name) for name in (*_POINT_COLUMNS, "centres"))
    distances = F.array(
        *(
            squared_length(x - F.get(centres, i)[0], y - F.get(centres, i)[1])
            for i in range(k)
        )
    )
    assignments = (
        lookup_join(positions, models, ["group"], "n_positions", n_models)
        .filter(centres.isNotNull())
        .withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "label", (F.array_position("distances", F.col("distance")) - 1).cast("int")
        )
        .drop("centres", "distances")
    )
    all_centres = models.select("group", F.posexplode(centres).alias("label", "centre"))
    centre, mean = F.col("centre"), F.col("mean")
    clusters = (
        assignments.unionByName(all_centres, allowMissingColumns=True)
        .groupBy("group", "label")
        .agg(
            F.max(centre[0]).alias("longitude"),
            F.max(centre[1]).alias("latitude"),
            F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("n_points"),
            F.coalesce(F.sum(weight * F.col("distance")), F.lit(0.0)).alias("sse"),
            F.array(
                F.sum(weight * x) / F.sum(weight), F.sum(weight * y) / F.sum(weight)
            ).alias("mean"),
            F.count(weight).alias("n_positions"),
        )
        .withColumn(
            "mean", F.when(F.col("n_points") > 0, mean).otherwise(F.array(x, y))
        )
    )
    sse_reduction = F.sum(F.col("n_points") * squared_length(mean[0] - x, mean[1] - y))
    return (
        clusters.groupBy("group")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("label", *AXES, "n_points", "sse", "mean"))
            ).alias("clusters"),
            F.sum("n_positions").alias("n_positions"),
            ((F.sum("sse") == 0) | (sse_reduction <= TOLERANCE * F.sum("sse"))).alias(
                "done"
            ),
        )
        .withColumn("centres", F.col("clusters.mean"))
    )


def _fit_across_tasks(
    positions: DataFrame,
    seeds: DataFrame,
    k: int,
    max_iterations: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Iterate all restarts of all groups together, skipping converged ones, and return each group's best fit."""
    model_key = F.struct("group", "attempt").alias("group")
    done = F.col("done")
    n_models = seeds.count()
    attempts = positions.withColumn(
        "attempt", F.explode(F.lit([*range(_TRIES)]))
    ).select(model_key, *_POINT_COLUMNS)
    fits = store(
        _evaluate(
            attempts, seeds.select(model_key, "centres", "n_positions"), n_models, k
        )
    )
    with ExitStack() as scratch_stack:
        for _ in range(max_iterations):
            if fits.filter(~done).isEmpty():
                break
            # Keep converged attempts with null centres so that the lookup join can still detect them as hot keys.
            models = fits.select(
                "group", F.when(~done, F.col("centres")).alias("centres"), "n_positions"
            )
            # Drop the previous iteration's scratch table as soon as the new one is written.
            with scratch_stack.pop_all():
                write_scratch = scratch_stack.enter_context(
                    scratch_tables(positions.sparkSession)
                )
                fits = write_scratch(
                    fits.filter(done).unionByName(
                        _evaluate(attempts, models, n_models, k)
                    )
                )
        sort_key = F.expr(
            "struct(aggregate(clusters.sse, 0D, (total, sse) -> total + sse), group.attempt)"
        )
        best = fits.groupBy(F.col("group.group").alias("group")).agg(
            F.min_by("clusters", sort_key).alias("clusters")
        )
        return store(best.select("group", F.inline("clusters")).drop("mean"))


def fit_per_group(
    df: DataFrame, by: str, k: int, max_iterations: int = MAX_ITERATIONS, seed: int = 0
) -> DataFrame:
    """Fit ``k`` clusters to each non-null group's positions and return each cluster's centre, point count and SSE.

    A group with ``k`` or fewer distinct positions uses those positions as its centres.
    """
    with scratch_tables(df.sparkSession) as store:
        positions = store(
            df.filter(F.col(by).isNotNull() & has_position())
            .groupBy(F.col(by).alias("group"), *AXES)
            .agg(F.count("*").cast("double").alias("weight"))
        )
        group_sizes = (
            positions.groupBy("group").count().withColumn("n_positions", F.col("count"))
        )
        large_groups = store(group_sizes.filter(F.col("count") > _POSITIONS_PER_TASK))
        n_large_groups, max_group_size = large_groups.agg(
            F.count("*"), F.max("count")
        ).first()
        with_group_size = lookup_join(
            positions, large_groups, ["group"], "count", n_large_groups
        )
        clusters = _fit_within_tasks(
            with_group_size.filter("n_positions IS NULL"), k, max_iterations, seed
        )
        if n_large_groups:
            large_group_positions = with_group_size.filter("n_positions IS NOT NULL")
            seeds = store(
                _init_large_group_centres(
                    large_group_positions, max_group_size, k, seed
                )
            )
            clusters = clusters.unionByName(
                _fit_across_tasks(
                    large_group_positions, seeds, k, max_iterations, store
                )
            )
        return materialize(clusters.withColumnRenamed("group", by))
