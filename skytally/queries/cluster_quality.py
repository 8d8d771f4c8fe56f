"""Queries that evaluate how well the saved clustering models fit the observations."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import cluster_quality as quality
from skytally.operators.silhouettes import (
    estimate_euclidean_silhouettes,
    squared_silhouettes,
)
from skytally.queries import common_sql as sql
from skytally.queries import inputs


def _current_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.costs(
        inputs.typed(spark, data_dir), inputs.clusterings(spark, data_dir, "current")
    )


def cluster_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SSE, MSE and RMS distance to the nearest centroid for every saved model."""
    return quality.costs(
        inputs.typed(spark, data_dir), inputs.clusterings(spark, data_dir)
    )


def cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's k-means cost: the sum of squared distances to the nearest centroid."""
    return _current_costs(spark, data_dir).select("sse")


def cluster_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared distance to the nearest centroid of the current model."""
    return _current_costs(spark, data_dir).select("mse")


def cluster_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared distance to the nearest centroid of the current model."""
    return _current_costs(spark, data_dir).select("rms")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact squared Euclidean silhouette score for each cluster of every saved model."""
    return squared_silhouettes(
        inputs.typed(spark, data_dir), inputs.clusterings(spark, data_dir)
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard Euclidean silhouette score for each current cluster."""
    return estimate_euclidean_silhouettes(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "current")
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 positions farthest from each current cluster's centroid; these are often coordinate errors."""
    return quality.find_farthest_positions(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "current")
    )


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that are near a current cluster only with their coordinates swapped; they skew centroids."""
    positions = inputs.typed(spark, data_dir).select("id", "longitude", "latitude")
    return quality.find_swapped_coordinates(
        positions, inputs.clustering(spark, data_dir, "current")
    )


def centroid_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each year's observations drift from the saved centroid of their current cluster."""
    return quality.compute_yearly_drift(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "current")
    )


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the archived and current cluster assignments and compute their adjusted Rand index."""
    models = inputs.clusterings(spark, data_dir, "archive", "current")
    return quality.agreement(
        inputs.typed(spark, data_dir), models["archive"], models["current"]
    )


def audit_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported rows whose stored label does not match the archived model, with the reason."""
    model = inputs.clustering(spark, data_dir, "archive")
    return quality.find_label_errors(inputs.labeled_positions(spark, data_dir), model)


def centroid_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the exported rows to the archived model's centroids on label."""
    return inputs.clustering(spark, data_dir, "archive").join_centres(
        inputs.labeled_positions(spark, data_dir)
    )


def centroid_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported row's per-axis residuals and squared distance to the centroid of its stored label."""
    model = inputs.clustering(spark, data_dir, "archive")
    return quality.with_residuals(inputs.labeled_positions(spark, data_dir), model)


def explode_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the exported positions and the centroids of their stored labels to one row per coordinate."""
    model = inputs.clustering(spark, data_dir, "archive")
    return quality.unpivot_coordinates(inputs.labeled_positions(spark, data_dir), model)


_CURRENT_ASSIGNMENTS = sql.nearest_centres(sql.POINTS, "current")

_ALL_MODEL_ASSIGNMENTS = f"""(
    SELECT model, label, longitude, latitude, (longitude - centroid[1]) ** 2 + (latitude - centroid[2]) ** 2 AS d2
    FROM (SELECT *, row_number() OVER () AS point FROM {sql.POINTS}), saved_centroids
    QUALIFY row_number() OVER (PARTITION BY model, point ORDER BY d2, label) = 1)"""

CLUSTER_COSTS_SQL = f"""
SELECT model, k, count(d2) AS n_points, coalesce(sum(d2), 0) AS sse, avg(d2) AS mse, sqrt(avg(d2)) AS rms
FROM (SELECT model, count(*)::INTEGER AS k FROM saved_centroids GROUP BY model)
LEFT JOIN {_ALL_MODEL_ASSIGNMENTS} USING (model) GROUP BY model, k"""

CLUSTER_SSE_SQL = f"SELECT coalesce(sum(d2), 0) AS sse FROM {_CURRENT_ASSIGNMENTS}"

CLUSTER_MSE_SQL = f"SELECT avg(d2) AS mse FROM {_CURRENT_ASSIGNMENTS}"

CLUSTER_RMS_SQL = f"SELECT sqrt(avg(d2)) AS rms FROM {_CURRENT_ASSIGNMENTS}"

CLUSTER_SILHOUETTE_SQL = f"""
WITH points AS (SELECT *, row_number() OVER () AS point FROM {_ALL_MODEL_ASSIGNMENTS}),
clusters AS (
    SELECT model, label AS other, count(*) AS n, avg(longitude) AS x, avg(latitude) AS y,
           var_pop(longitude) + var_pop(latitude) AS variance
    FROM points GROUP BY ALL),
sides AS (
    SELECT model, label, min(mean_d2 * n / (n - 1)) FILTER (other = label AND n > 1) AS a,
           min(mean_d2) FILTER (other <> label) AS b
    FROM (SELECT *, (longitude - x) ** 2 + (latitude - y) ** 2 + variance AS mean_d2
          FROM points JOIN clusters USING (model))
    GROUP BY model, label, point)
SELECT model, label, count(*) AS n_points, avg(score) AS silhouette,
       sum(sum(score)) OVER (PARTITION BY model) / sum(count(*)) OVER (PARTITION BY model) AS model_silhouette
FROM (SELECT *, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END AS score FROM sides)
GROUP BY model, label"""

CLUSTER_OUTLIERS_SQL = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY sqrt(d2) DESC, longitude, latitude)::INTEGER
           AS outlier_rank,
       longitude, latitude, sqrt(d2) AS distance, count(*) AS n_points, min(id) AS first_id
FROM {_CURRENT_ASSIGNMENTS} GROUP BY label, longitude, latitude, d2 QUALIFY outlier_rank <= 20"""

SWAPPED_COORDINATES_SQL = f"""
WITH model AS (SELECT centroid[1] AS x, centroid[2] AS y FROM saved_centroids WHERE model = 'current')
SELECT * FROM (
    SELECT id, longitude, latitude,
           (SELECT sqrt(min((longitude - x) ** 2 + (latitude - y) ** 2)) FROM model) AS distance,
           (SELECT sqrt(min((latitude - x) ** 2 + (longitude - y) ** 2)) FROM model) AS swapped_distance
    FROM {sql.POINTS})
WHERE distance > 5 * swapped_distance"""

CENTROID_DRIFT_BY_YEAR_SQL = f"""
SELECT label, year(ts)::INTEGER AS year, count(*) AS n_points, avg(longitude) AS mean_longitude,
       avg(latitude) AS mean_latitude, sqrt((mean_longitude - cx) ** 2 + (mean_latitude - cy) ** 2) AS drift,
       sqrt(avg(d2)) AS rms
FROM {_CURRENT_ASSIGNMENTS} WHERE ts IS NOT NULL GROUP BY label, year(ts), cx, cy"""

COMPARE_CLUSTERINGS_SQL = f"""
WITH archived AS (
    SELECT longitude, latitude, label AS old_label FROM {sql.nearest_centres(sql.POINTS, "archive")}),
points AS (SELECT old_label, label AS new_label FROM {sql.nearest_centres("archived", "current")}),
pairs AS (
    SELECT sum(n) FILTER (side = 0) AS in_both, sum(n) FILTER (side = 1) AS in_old,
           sum(n) FILTER (side = 2) AS in_new, in_old * in_new / nullif(sum(n) FILTER (side = 3), 0) AS by_chance
    FROM (SELECT grouping(old_label, new_label) AS side, count(*) * (count(*) - 1) / 2 AS n
          FROM points GROUP BY CUBE (old_label, new_label)))
SELECT old_label, new_label, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY old_label) AS share_of_old,
       (SELECT coalesce((in_both - by_chance) / nullif((in_old + in_new) / 2 - by_chance, 0), 1) FROM pairs)
           AS adjusted_rand
FROM points GROUP BY old_label, new_label"""

AUDIT_STORED_LABELS_SQL = f"""
WITH exported AS (SELECT id, longitude, latitude, label AS stored_label FROM {sql.LABELED})
SELECT * FROM (
    SELECT id, stored_label, label AS nearest_label,
           CASE WHEN stored_label IS NULL THEN 'no_label'
                WHEN stored_label NOT IN (SELECT label FROM saved_centroids WHERE model = 'archive')
                    THEN 'unknown_label'
                WHEN label IS NULL THEN 'no_position'
                WHEN label <> stored_label THEN 'not_nearest' END AS problem
    FROM {sql.nearest_centres("exported", "archive")})
WHERE problem IS NOT NULL"""

CENTROID_JOIN_SQL = f"""
SELECT id, label, longitude, latitude, centroid[1] AS centre_longitude, centroid[2] AS centre_latitude
FROM {sql.LABELED} JOIN saved_centroids USING (label) WHERE model = 'archive'"""

CENTROID_RESIDUALS_SQL = f"""
SELECT *, centre_longitude - longitude AS d_longitude, centre_latitude - latitude AS d_latitude,
       d_longitude * d_longitude + d_latitude * d_latitude AS squared_distance
FROM ({CENTROID_JOIN_SQL}) WHERE {sql.HAS_POSITION}"""

EXPLODE_COORDINATES_SQL = f"""
SELECT id, label, unnest([0, 1]) AS pos, unnest([longitude, latitude]) AS point_value,
       unnest([centre_longitude, centre_latitude]) AS centre_value
FROM ({CENTROID_JOIN_SQL}) WHERE {sql.HAS_POSITION}"""
