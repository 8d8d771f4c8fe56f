"""Queries that summarise the contents of each cluster."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.cluster_reports import (
    build_map_grid,
    get_cluster_members,
    compute_monthly_activity,
    profile_clusters,
)
from skytally.operators.label_signal import compute_shape_distribution
from skytally.operators.outlines import outlines, write_geojson
from skytally.operators.sketches import (
    distinct_counts,
    frequent_positions,
    quantiles_by_label,
)
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.workspace import materialize, scratch_path


def cluster_members(spark: SparkSession, data_dir: str, label: int = 3) -> DataFrame:
    """Return the positions of the exported rows with the given stored label."""
    return get_cluster_members(inputs.labeled_positions(spark, data_dir), label)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current cluster's size, bounding box, time range, median duration and most frequent shape."""
    return profile_clusters(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "current")
    )


def cluster_shape_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape distribution per stored label, with lift to identify overrepresented shapes."""
    return compute_shape_distribution(inputs.examples(spark, data_dir))


def cluster_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled monthly counts for each current cluster, with a trailing 12-month mean."""
    return compute_monthly_activity(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "current")
    )


def cluster_outlines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the convex hull vertices and area of each cluster in the ``fine`` model, and save the hulls as GeoJSON."""
    vertices = materialize(
        outlines(
            inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "fine")
        )
    )
    write_geojson(vertices, output_path or scratch_path(spark, "outlines.geojson"))
    return vertices


def cluster_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells of 4, 1 and 0.25 degrees with their point count and dominant cluster in the ``fine`` model."""
    return build_map_grid(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "fine")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of duration and gap, per stored label and overall (label -1)."""
    return quantiles_by_label(
        inputs.examples(spark, data_dir), ["duration", "gap_minutes"]
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of positions and ids, per current cluster and overall (label -1)."""
    return distinct_counts(
        inputs.typed(spark, data_dir), inputs.clustering(spark, data_dir, "current")
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact positions that account for about 0.2% or more of all points, such as cities and placeholders."""
    return frequent_positions(inputs.typed(spark, data_dir))


_CURRENT_ASSIGNMENTS = sql.nearest_centres(sql.POINTS, "current")
_CURRENT_LABELS = "(SELECT label FROM saved_centroids WHERE model = 'current')"

CLUSTER_MEMBERS_SQL = (
    f"SELECT id, latitude, longitude FROM {sql.LABELED} WHERE label = 3"
)

CLUSTER_PROFILE_SQL = f"""
WITH points AS {_CURRENT_ASSIGNMENTS},
top_shapes AS (
    SELECT label, shape AS top_shape FROM points WHERE shape <> '' GROUP BY label, shape
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, shape) = 1)
SELECT label, count(id) AS n_points, min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude, min(ts) AS first_ts, max(ts) AS last_ts,
       median(duration) FILTER (isfinite(duration) AND duration <> 0) AS median_duration, top_shape
FROM {_CURRENT_LABELS} LEFT JOIN points USING (label) LEFT JOIN top_shapes USING (label)
GROUP BY label, top_shape"""

CLUSTER_SHAPE_MIX_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY label) AS share,
       share / (sum(n_rows) OVER (PARTITION BY shape) / sum(n_rows) OVER ()) AS lift,
       row_number() OVER (PARTITION BY label ORDER BY n_rows DESC, shape)::INTEGER AS shape_rank
FROM (SELECT label, shape, count(*) AS n_rows FROM {sql.EXAMPLES} GROUP BY ALL)"""

CLUSTER_MONTHLY_ACTIVITY_SQL = f"""
WITH points AS (
    SELECT id, label, date_trunc('month', ts)::DATE AS month_start FROM {_CURRENT_ASSIGNMENTS} WHERE ts IS NOT NULL),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM points)
SELECT label, month_start, count(id) AS n_points,
       avg(count(id)) OVER (PARTITION BY label ORDER BY month_start ROWS 11 PRECEDING) AS trailing_mean
FROM (SELECT * FROM {_CURRENT_LABELS}, months) LEFT JOIN points USING (label, month_start)
GROUP BY label, month_start"""

CLUSTER_MAP_GRID_SQL = f"""
SELECT zoom, cell_x, cell_y, sum(n)::BIGINT AS n_points, count(*)::INTEGER AS n_clusters,
       first(label ORDER BY n DESC, label) AS top_label, max(n) AS top_points
FROM (
    SELECT zoom, floor(longitude / degrees)::INTEGER AS cell_x, floor(latitude / degrees)::INTEGER AS cell_y,
           label, count(*) AS n
    FROM {sql.nearest_centres(sql.POINTS, "fine")}, (VALUES (0, 4), (1, 1), (2, 0.25)) zooms(zoom, degrees)
    WHERE {sql.IN_COORDINATE_BOUNDS} GROUP BY ALL)
GROUP BY ALL"""
