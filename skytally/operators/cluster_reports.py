"""Cluster reports: profiles, monthly time series and map grids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.aggregates import most_frequent, total
from skytally.functions.geometry import has_valid_coordinates, grid_cell
from skytally.functions.numbers import is_finite
from skytally.functions.text import empty_to_null
from skytally.functions.times import utc_date
from skytally.models.clustering import Clustering
from skytally.operators.medians import exact_medians
from skytally.sources.workspace import materialize

_EXTENT_AGGREGATES = {
    "min_longitude": (F.min, "longitude"),
    "max_longitude": (F.max, "longitude"),
    "min_latitude": (F.min, "latitude"),
    "max_latitude": (F.max, "latitude"),
    "first_ts": (F.min, "ts"),
    "last_ts": (F.max, "ts"),
}


def get_cluster_members(labeled: DataFrame, label: int) -> DataFrame:
    """Return the id and position of every row whose stored label is ``label``."""
    return labeled.filter(F.col("label") == label).select("id", "latitude", "longitude")


def profile_clusters(df: DataFrame, model: Clustering) -> DataFrame:
    """Return each cluster's size, bounding box, time range, exact median duration and most frequent shape.

    Empty clusters are included. Rows are read and labelled once, then counted by shape and by duration in a
    single aggregation.
    """
    duration = F.col("duration")
    points = model.assign_points(df).withColumns(
        {
            "shape": empty_to_null(F.col("shape")),
            "value": F.when(is_finite(duration) & (duration != 0), duration),
        }
    )
    counts = materialize(
        points.groupingSets(
            [["label", "shape"], ["label", "value"]], "label", "shape", "value"
        ).agg(
            (F.grouping("value") == 1).alias("of_shape"),
            F.count("*").alias("count"),
            *(
                agg_func(source).alias(name)
                for name, (agg_func, source) in _EXTENT_AGGREGATES.items()
            ),
        )
    )
    shapes = counts.filter("of_shape")
    durations = counts.filter("value IS NOT NULL").select("label", "value", "count")
    return (
        shapes.unionByName(exact_medians(durations, "label"), allowMissingColumns=True)
        .unionByName(
            model.table(df.sparkSession).select("label"), allowMissingColumns=True
        )
        .groupBy("label")
        .agg(
            total("count").alias("n_points"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in _EXTENT_AGGREGATES.items()
            ),
            F.max("median").alias("median_duration"),
            most_frequent("shape", "count").alias("top_shape"),
        )
    )


def compute_monthly_activity(
    df: DataFrame, model: Clustering, trailing_months: int = 12
) -> DataFrame:
    """Count points per cluster and UTC month, zero-filling empty months, and add a trailing mean."""
    counts = (
        model.assign_points(df.filter(F.col("ts").isNotNull()))
        .groupBy("label", F.trunc(utc_date(F.col("ts")), "month").alias("month_start"))
        .count()
    )
    month_offsets = F.sequence(F.lit(0), F.months_between("last", "first").cast("int"))
    # Referencing the count makes this branch reuse the aggregation's shuffle instead of rescanning the input.
    calendar = (
        counts.filter(F.col("count") > 0)
        .agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
        .select("first", F.explode(month_offsets).alias("months"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(model.k - 1))).alias("label"),
            F.add_months("first", "months").alias("month_start"),
        )
    )
    trailing_window = (
        Window.partitionBy("label")
        .orderBy("month_start")
        .rowsBetween(1 - trailing_months, 0)
    )
    return (
        counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("label", "month_start")
        .agg(total("count").alias("n_points"))
        .withColumn("trailing_mean", F.avg("n_points").over(trailing_window))
    )


def build_map_grid(
    df: DataFrame, model: Clustering, finest_degrees: float = 0.25, zoom_levels: int = 3
) -> DataFrame:
    """Return grid cells with their counts and dominant cluster. Each zoom level divides the cell width by four.

    Rows are counted once at the finest level, then rolled up to the coarser levels.
    """
    cell_counts = (
        model.assign(df.filter(has_valid_coordinates()))
        .groupBy(*grid_cell(finest_degrees), "label")
        .count()
    )
    cells = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            *(
                F.shiftright(name, 2 * (zoom_levels - 1 - zoom)).alias(name)
                for name in ("cell_x", "cell_y")
            ),
        )
        for zoom in range(zoom_levels)
    ]
    return (
        cell_counts.select(F.inline(F.array(*cells)), "label", "count")
        .groupBy("zoom", "cell_x", "cell_y", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("zoom", "cell_x", "cell_y")
        .agg(
            F.sum("count").alias("n_points"),
            F.count("*").cast("int").alias("n_clusters"),
            most_frequent("label", "count").alias("top_label"),
            F.max("count").alias("top_points"),
        )
    )
