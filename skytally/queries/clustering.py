"""Queries that fit, save and apply clustering models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import has_text
from skytally.models.clustering import Clustering
from skytally.operators.cleaning import DEFAULT_CLUSTERS
from skytally.operators.grouped_kmeans import fit_per_group
from skytally.operators.hotspots import find_hotspots
from skytally.operators.k_search import search_k
from skytally.operators.kmeans import (
    best_of,
    fit_kmeans,
    fit_on_sample,
    fit_restarts,
    refine_clustering,
)
from skytally.plans.clustering import (
    FINE_KS,
    LABELED_SCHEMA,
    cluster_csv,
    cluster_in_place,
)
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.csv_files import read_typed_csv
from skytally.sources.tables import SCHEMAS
from skytally.sources.workspace import scratch_path, create_local_dataframe

_CENTRE_SCHEMA = "label int, longitude double, latitude double"


def _save_model(spark: SparkSession, model: Clustering, path: str | None = None) -> str:
    path = path or scratch_path(spark, "model")
    model.save(spark, path)
    return path


def cluster_observations(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Clean the raw CSV, compute time gaps, fit ten clusters and return each row with its centroid."""
    output_dir = output_path or scratch_path(spark, "clusters")
    cluster_csv(spark, inputs.as_csv(spark, data_dir, "raw_observations"), output_dir)
    labeled_df = read_typed_csv(spark, f"{output_dir}/labeled", LABELED_SCHEMA).drop(
        "prediction"
    )
    return Clustering.load(spark, f"{output_dir}/model").join_centres(
        labeled_df, how="left"
    )


def cluster_file_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search k from 70 to 100, label a CSV of typed observations in place and return its rows with their centroids."""
    path = inputs.as_csv(spark, data_dir, "typed_observations")
    selected = cluster_in_place(spark, path).chosen
    labeled_df = read_typed_csv(
        spark, path, f"{SCHEMAS['typed_observations']}, cluster int"
    )
    return selected.fit.model.join_centres(labeled_df, "cluster", "left").withColumn(
        "k", F.lit(selected.k)
    )


def kmeans_fit(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit ten clusters with five random restarts to show sensitivity to initialisation, and save the best model."""
    fits = fit_restarts(inputs.typed(spark, data_dir), DEFAULT_CLUSTERS, starts=5)
    best_fit = best_of(fits)
    _save_model(spark, best_fit.model, output_path)
    rows = [
        (restart_index, label, x, y, n_points, fit.sse, fit is best_fit)
        for restart_index, fit in enumerate(fits)
        for label, x, y, n_points, _ in fit.clusters()
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"start_no int, {_CENTRE_SCHEMA}, n_points bigint, sse double, is_best boolean",
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters and return each typed observation's coordinates, cluster label and centroid."""
    points_df = inputs.typed(spark, data_dir).select("id", "longitude", "latitude")
    model = fit_kmeans(points_df, DEFAULT_CLUSTERS).model
    return model.join_centres(model.assign(points_df), how="left")


def choose_k_sse(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Search k from 10 to 20 until the sum of squared errors improves by less than 1%, and save the selected model."""
    search = search_k(inputs.typed(spark, data_dir), range(10, 21), "sse")
    _save_model(spark, search.chosen.fit.model, output_path)
    return search.table(spark)


def choose_k_rms(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Search k from 70 to 100 until the RMS distance improves by less than 1%, and save the selected model."""
    search = search_k(inputs.typed(spark, data_dir), FINE_KS, "rms")
    _save_model(spark, search.chosen.fit.model, output_path)
    return search.table(spark)


def refine_saved_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stale ``fine`` model for 40 iterations on the typed observations, preserving its cluster labels."""
    fit = refine_clustering(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "fine")
    )
    rows = [
        (label, x, y, n_points, fit.sse) for label, x, y, n_points, _ in fit.clusters()
    ]
    return create_local_dataframe(
        spark, rows, f"{_CENTRE_SCHEMA}, n_points bigint, total_sse double"
    )


def kmeans_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters on a random sample and return each cluster's exact size and SSE on the full table."""
    fit, n_sampled = fit_on_sample(inputs.typed(spark, data_dir), DEFAULT_CLUSTERS)
    rows = [
        (label, x, y, n_sampled, n_points, sse)
        for label, x, y, n_points, sse in fit.clusters()
    ]
    return create_local_dataframe(
        spark, rows, f"{_CENTRE_SCHEMA}, n_sampled bigint, n_points bigint, sse double"
    )


def kmeans_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters per state and return their centroids, sizes and costs."""
    return fit_per_group(
        inputs.typed(spark, data_dir).filter(has_text(F.col("state"))), "state", k=3
    )


def dense_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each quarter-degree grid cell with at least three observations to a hotspot (connected component)."""
    return find_hotspots(inputs.typed(spark, data_dir))


def label_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the ``finest`` model, then use it to label the typed observations."""
    model = Clustering.load(
        spark, _save_model(spark, inputs.clustering(spark, data_dir, "finest"))
    )
    points_df = inputs.typed(spark, data_dir).select("id", "longitude", "latitude")
    return model.assign(points_df).withColumn("k", F.lit(model.k))


def kmeans_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the typed observations, save and reload it, then relabel the exported rows."""
    path = _save_model(
        spark, fit_kmeans(inputs.typed(spark, data_dir), DEFAULT_CLUSTERS).model
    )
    model = Clustering.load(spark, path)
    return model.join_centres(
        model.assign(inputs.labeled_positions(spark, data_dir)), how="left"
    )


def centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters on the typed observations and return each cluster's label and centroid array."""
    return fit_kmeans(inputs.typed(spark, data_dir), DEFAULT_CLUSTERS).model.table(
        spark
    )


def centroid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters on the typed observations and return each centroid's label, longitude and latitude."""
    return fit_kmeans(
        inputs.typed(spark, data_dir), DEFAULT_CLUSTERS
    ).model.coordinates(spark)


LABEL_WITH_SAVED_MODEL_SQL = f"""
SELECT id, longitude, latitude, label, (SELECT count(*)::INTEGER FROM saved_centroids WHERE model = 'finest') AS k
FROM {sql.nearest_centres("typed_observations", "finest")}"""

DENSE_HOTSPOTS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT floor(longitude * 4)::INTEGER AS cell_x, floor(latitude * 4)::INTEGER AS cell_y, count(*) AS n_points
    FROM typed_observations WHERE {sql.IN_COORDINATE_BOUNDS} GROUP BY ALL HAVING n_points >= 3),
reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM cells
    UNION
    SELECT cells.cell_x, cells.cell_y, origin FROM reached JOIN cells
      ON cells.cell_x BETWEEN reached.cell_x - 1 AND reached.cell_x + 1
     AND cells.cell_y BETWEEN reached.cell_y - 1 AND reached.cell_y + 1 AND origin < [cells.cell_x, cells.cell_y])
SELECT cell_x, cell_y, n_points, smallest[1] AS hotspot_x, smallest[2] AS hotspot_y,
       count(*) OVER hotspot AS hotspot_cells, (sum(n_points) OVER hotspot)::BIGINT AS hotspot_points
FROM cells JOIN (SELECT cell_x, cell_y, min(origin) AS smallest FROM reached GROUP BY ALL) USING (cell_x, cell_y)
WINDOW hotspot AS (PARTITION BY smallest)"""
