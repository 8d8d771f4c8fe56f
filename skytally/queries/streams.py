"""Queries that run streaming jobs until all available source data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.tables import stream_table
from skytally.sources.workspace import scratch_path
from skytally.streaming.clusters import (
    DailyCounts,
    DecayedKMeans,
    MonthlyCost,
    ObservationLabeler,
)
from skytally.streaming.ingest import CsvIngest
from skytally.streaming.job import create_aggregation_session
from skytally.streaming.scoring import RowScorer
from skytally.streaming.timeline import EventGaps, StateBursts


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "typed_observations")


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines, quarantine invalid ones and return the cleaned table."""
    job = CsvIngest(spark, scratch_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, data_dir, "observation_lines"))


def stream_label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed observations and label them with the ``current`` clustering model."""
    model = inputs.clustering(spark, data_dir, "current")
    expected_rows = inputs.typed(spark, data_dir).count()
    job = ObservationLabeler(spark, scratch_path(spark, "labels"), model, expected_rows)
    return job.catch_up(_observations(spark, data_dir))


def stream_daily_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed observations by ``current`` cluster and event date, including late-arriving records."""
    job = DailyCounts(
        spark,
        scratch_path(spark, "counts"),
        inputs.clustering(spark, data_dir, "current"),
    )
    return job.catch_up(_observations(create_aggregation_session(spark), data_dir))


def stream_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``current`` model's clustering cost on the streamed reports, by month of arrival."""
    job = MonthlyCost(
        spark,
        scratch_path(spark, "costs"),
        inputs.clustering(spark, data_dir, "current"),
    )
    return job.catch_up(_observations(create_aggregation_session(spark), data_dir))


def stream_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct event time in the stream with its row count and the minutes since the previous one."""
    job = EventGaps(
        spark,
        scratch_path(spark, "gaps"),
        expected_rows=inputs.typed(spark, data_dir).count(),
    )
    return job.catch_up(_observations(spark, data_dir))


def stream_state_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed reports by ``state`` with a 30-minute gap and return sessions of at least three reports."""
    job = StateBursts(
        spark,
        scratch_path(spark, "bursts"),
        expected_rows=inputs.typed(spark, data_dir).count(),
    )
    return job.catch_up(_observations(spark, data_dir))


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed feature rows with the ``live`` model and return running totals per predicted cluster.

    Unscored rows are counted under label -1.
    """
    job = RowScorer(
        spark,
        scratch_path(spark, "scores"),
        inputs.live_classifier(spark, data_dir).network,
    )
    return job.catch_up(stream_table(spark, data_dir, "feature_rows"))


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ``current`` model with streaming k-means and return each centroid with its weight and displacement."""
    job = DecayedKMeans(
        spark,
        scratch_path(spark, "centres"),
        inputs.clustering(spark, data_dir, "current"),
    )
    return job.catch_up(_observations(spark, data_dir))


STREAM_INGEST_CSV_SQL = f"""
SELECT line_id, {sql.integer("id", "BIGINT")} AS id, ts, state, shape, duration, latitude, longitude
FROM {sql.cleaned(sql.SPLIT_LINES, sql.REPORT_TIME)}"""

STREAM_LABEL_OBSERVATIONS_SQL = f"""
SELECT DISTINCT * EXCLUDE (cx, cy, d2) FROM {sql.nearest_centres(sql.TYPED, "current")}"""

STREAM_DAILY_CLUSTER_COUNTS_SQL = f"""
SELECT label, ts::DATE AS event_day, count(*) AS n_points,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS n_late, min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.nearest_centres(sql.TIMED_POINTS, "current")} GROUP BY ALL"""

STREAM_CLUSTER_COST_SQL = f"""
SELECT date_trunc('month', received_at)::DATE AS month_start, count(d2) AS n_points,
       count(*) - count(d2) AS n_unlocated, coalesce(sum(d2), 0) AS sse, sqrt(avg(d2)) AS rms,
       sqrt(max(d2)) AS max_distance
FROM {sql.nearest_centres(sql.TYPED, "current")} GROUP BY ALL"""

STREAM_EVENT_GAPS_SQL = f"""
SELECT ts, count(*) AS n_rows, {sql.gap_over("ORDER BY ts")} AS gap_minutes FROM {sql.TIMED} GROUP BY ts"""

STREAM_STATE_BURSTS_SQL = f"""
SELECT state, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS n_rows
FROM {sql.runs(sql.TIMED, "state", 30)} WHERE state <> '' GROUP BY state, run HAVING n_rows >= 3"""

STREAM_SCORE_ROWS_SQL = f"""
SELECT coalesce(prediction::INTEGER, -1) AS predicted_label, count(*) AS n_rows,
       avg(probability) AS mean_probability, min(probability) AS min_probability
FROM {sql.SCORED_FEATURE_ROWS} GROUP BY ALL"""
