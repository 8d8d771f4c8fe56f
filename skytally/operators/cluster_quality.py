"""Clustering quality metrics: costs, residuals, outliers, drift and agreement."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.evaluation import evaluate_once
from skytally.functions.geometry import AXES, has_position, squared_length
from skytally.functions.times import utc_date
from skytally.models.clustering import Clustering
from skytally.sources.workspace import create_local_dataframe

_MAX_LABEL_PAIRS = 1_000_000


def costs(df: DataFrame, models: Mapping[str, Clustering]) -> DataFrame:
    """Compute each model's SSE, MSE and RMS distance to the nearest centre in a single scan."""
    distances = df.filter(has_position()).select(
        *(
            model.nearest_squared_distance().alias(f"d{i}")
            for i, model in enumerate(models.values())
        )
    )
    model_metrics = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(model.k).alias("k"),
            F.count("*").alias("n_points"),
            F.coalesce(F.sum(f"d{i}"), F.lit(0.0)).alias("sse"),
        )
        for i, (name, model) in enumerate(models.items())
    ]
    return (
        distances.agg(F.array(*model_metrics).alias("models"))
        .select(F.inline("models"))
        .withColumn("mse", F.try_divide("sse", "n_points"))
        .withColumn("rms", F.sqrt("mse"))
    )


def with_residuals(labeled: DataFrame, model: Clustering) -> DataFrame:
    """Keep rows with a position and a known stored label, adding its centre and the residual (centre - position)."""
    return (
        model.join_centres(labeled.filter(has_position()))
        .withColumns(
            {f"d_{axis}": F.col(f"centre_{axis}") - F.col(axis) for axis in AXES}
        )
        .withColumn(
            "squared_distance",
            squared_length(F.col("d_longitude"), F.col("d_latitude")),
        )
    )


def unpivot_coordinates(labeled: DataFrame, model: Clustering) -> DataFrame:
    """Unpivot point and centre coordinates to one row per axis: ``pos`` 0 for longitude and 1 for latitude."""
    point = F.array(*AXES)
    centre = F.array(*(f"centre_{axis}" for axis in AXES))
    return (
        model.join_centres(labeled.filter(has_position()))
        .select(
            "id",
            "label",
            centre.alias("centre"),
            F.posexplode(point).alias("pos", "point_value"),
        )
        .withColumn("centre_value", F.col("centre")[F.col("pos")])
        .drop("centre")
    )


def find_label_errors(labeled: DataFrame, model: Clustering) -> DataFrame:
    """Return rows whose stored label is null, unknown to the model, unverifiable, or not the nearest centre's."""
    stored_label = F.col("stored_label")
    nearest_label = F.col("nearest_label")
    error = (
        F.when(stored_label.isNull(), "no_label")
        .when(~stored_label.between(0, model.k - 1), "unknown_label")
        .when(nearest_label.isNull(), "no_position")
        .when(stored_label != nearest_label, "not_nearest")
    )
    return (
        labeled.withColumnRenamed("label", "stored_label")
        .select(
            "id",
            stored_label,
            evaluate_once([model.nearest_label().alias("nearest_label")]),
        )
        .withColumn("problem", error)
        .filter(F.col("problem").isNotNull())
    )


def find_farthest_positions(
    df: DataFrame, model: Clustering, top_n: int = 20
) -> DataFrame:
    """Return each cluster's ``top_n`` distinct positions farthest from its centre, ranked by distance.

    Spark applies the rank limit in each task before the shuffle, so no task receives all rows of a large cluster.
    """
    aggregates = F.count("*").alias("n_points"), F.min("id").alias("first_id")
    positions = df.filter(has_position()).groupBy(*AXES).agg(*aggregates)
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("distance"), *AXES)
    )
    return (
        with_residuals(model.assign_points(positions), model)
        .withColumn("distance", F.sqrt("squared_distance"))
        .select(
            "label",
            rank.alias("outlier_rank"),
            *AXES,
            "distance",
            "n_points",
            "first_id",
        )
        .filter(F.col("outlier_rank") <= top_n)
    )


def find_swapped_coordinates(
    df: DataFrame, model: Clustering, factor: float = 5.0
) -> DataFrame:
    """Return rows that would be over ``factor`` times closer to a centre with longitude and latitude swapped."""
    swapped_columns = {"longitude": F.col("latitude"), "latitude": F.col("longitude")}
    distance = F.sqrt(model.nearest_squared_distance())
    return (
        df.filter(has_position())
        .withColumn("distance", distance)
        .withColumns(swapped_columns)
        .withColumn("swapped_distance", distance)
        .withColumns(swapped_columns)
        .select(
            *df.columns, evaluate_once([F.col("distance"), F.col("swapped_distance")])
        )
        .filter(F.col("distance") > factor * F.col("swapped_distance"))
    )


def compute_yearly_drift(df: DataFrame, model: Clustering) -> DataFrame:
    """Compute the mean position, its distance from the centre and the points' RMS distance per cluster and year."""
    yearly_stats = (
        model.assign_points(df.filter(F.col("ts").isNotNull()))
        .withColumn("squared_distance", model.nearest_squared_distance())
        .groupBy("label", F.year(utc_date(F.col("ts"))).alias("year"))
        .agg(
            F.count("*").alias("n_points"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in AXES),
            F.sqrt(F.avg("squared_distance")).alias("rms"),
        )
    )
    drift = F.sqrt(
        squared_length(
            *(F.col(f"mean_{axis}") - F.col(f"centre_{axis}") for axis in AXES)
        )
    )
    return model.join_centres(yearly_stats).select(
        "label",
        "year",
        "n_points",
        "mean_longitude",
        "mean_latitude",
        drift.alias("drift"),
        "rms",
    )


def _count_pairs(group_sizes: Iterable[int]) -> int:
    return sum(math.comb(size, 2) for size in group_sizes)


def agreement(df: DataFrame, old: Clustering, new: Clustering) -> DataFrame:
    """Return the contingency table of two models' cluster assignments, with the adjusted Rand index.

    The table has at most one row per label pair. The index is computed from it on the driver using
    Python integers, because point pair counts can overflow 64 bits.
    """
    if old.k * new.k > _MAX_LABEL_PAIRS:
        raise ValueError(
            f"Comparing {old.k} with {new.k} clusters could give more than {_MAX_LABEL_PAIRS} rows"
        )
    labels = df.filter(has_position()).select(
        old.nearest_label().alias("old"), new.nearest_label().alias("new")
    )
    contingency = labels.groupBy("old", "new").count().collect()
    old_sizes, new_sizes = Counter(), Counter()
    for old_label, new_label, size in contingency:
        old_sizes[old_label] += size
        new_sizes[new_label] += size

    shared_pairs = _count_pairs(size for _, _, size in contingency)
    total_pairs = _count_pairs([old_sizes.total()])
    old_pairs = _count_pairs(old_sizes.values())
    new_pairs = _count_pairs(new_sizes.values())
    denominator = (old_pairs + new_pairs) * total_pairs - 2 * old_pairs * new_pairs
    adjusted_rand = (
        2 * (shared_pairs * total_pairs - old_pairs * new_pairs) / denominator
        if denominator
        else 1.0
    )
    rows = [
        (*cell, cell["count"] / old_sizes[cell["old"]], adjusted_rand)
        for cell in contingency
    ]
    schema = "old_label int, new_label int, n_points bigint, share_of_old double, adjusted_rand double"
    return create_local_dataframe(df.sparkSession, rows, schema)
