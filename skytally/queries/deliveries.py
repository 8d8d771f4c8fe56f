"""Queries that merge incremental batches into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.deliveries import merge_gaps, upsert_reports
from skytally.plans.refreshing import refresh_clustered
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.workspace import scratch_path


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches into the reports table and return the latest record for each id."""
    reports_df = inputs.raw(spark, data_dir)
    path = scratch_path(spark, "reports")
    expected_rows = reports_df.count()
    for batch_df in inputs.deliveries(reports_df, 2015, 2020).values():
        merged_df = upsert_reports(batch_df, path, expected_rows)
    return merged_df


def merge_late_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows received from 2024 onwards into the time gap table and return each row with its change type."""
    reports_df = inputs.typed(spark, data_dir)
    path = scratch_path(spark, "gaps")
    expected_rows = reports_df.count()
    for batch_name, batch_df in inputs.deliveries(reports_df, 2024).items():
        changes_df = merge_gaps(batch_df, batch_name, path, expected_rows)
    return changes_df


def refresh_clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches with corrections and return the cleaned reports with time gaps and ``current`` labels."""
    reports_df = inputs.raw(spark, data_dir)
    path = scratch_path(spark, "clustered")
    model = inputs.clustering(spark, data_dir, "current")
    expected_rows = reports_df.count()
    for batch_df in inputs.deliveries(reports_df, 2024, 2025).values():
        clustered_df = refresh_clustered(
            batch_df, model, path, expected_rows=expected_rows
        )
    return clustered_df


UPSERT_CORRECTIONS_SQL = f"""
SELECT * FROM {sql.RAW}
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, datetime DESC NULLS LAST, state DESC NULLS LAST, shape DESC NULLS LAST,
             duration DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, note DESC NULLS LAST)"""

MERGE_LATE_GAPS_SQL = f"""
WITH numbered AS (
    SELECT *, received_at < TIMESTAMP '2024-01-01' AS is_stored,
           row_number() OVER (ORDER BY ts, received_at, id) AS place
    FROM {sql.TIMED})
SELECT id, ts, received_at, {sql.gap_over("ORDER BY place")} AS gap_minutes,
       CASE WHEN is_stored THEN {sql.gap_over("PARTITION BY is_stored ORDER BY place")} END AS old_gap_minutes,
       CASE WHEN NOT is_stored THEN 'inserted' WHEN gap_minutes <> old_gap_minutes THEN 'updated'
            ELSE 'unchanged' END AS change
FROM numbered"""

_WITH_ANY_STATE = f"(SELECT * REPLACE ('any' AS state), state AS given_state FROM ({UPSERT_CORRECTIONS_SQL}))"

REFRESH_CLUSTERED_TABLE_SQL = f"""
SELECT id, ts, given_state AS state, shape, duration, latitude, longitude, note, received_at,
       {sql.gap_over("ORDER BY ts, received_at, id")} AS gap_minutes, label
FROM {sql.nearest_centres(sql.cleaned(_WITH_ANY_STATE, sql.REPORT_TIME), "current")}"""
