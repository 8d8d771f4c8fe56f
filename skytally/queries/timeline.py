"""Time-series queries: ordering, gaps, bursts and nearby observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import minutes_between
from skytally.operators import joins, ordering
from skytally.operators.bursts import find_bursts
from skytally.operators.cleaning import clean
from skytally.operators.gaps import (
    summarise_gaps,
    count_label_transitions,
    find_longest_gaps,
    with_gaps,
)
from skytally.operators.neighbours import with_nearby_counts
from skytally.operators.sightings import summarise_sightings, with_sighting_numbers
from skytally.plans.cleaning import clean_with_gaps
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.locations import Location
from skytally.sources.tables import read_table
from skytally.sources.workspace import scratch_path


def _timed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.clustering(spark, data_dir, "current").assign_points(
        inputs.timed(spark, data_dir)
    )


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned observations with the minutes since the previous observation in the whole table."""
    return clean_with_gaps(inputs.raw(spark, data_dir))


def observation_gaps_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`observation_gaps`, but roll timestamps such as 24:00 or 30 February over instead of dropping them."""
    return clean_with_gaps(inputs.raw(spark, data_dir), rollover=True)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes between consecutive typed observations across the whole table."""
    return with_gaps(inputs.timed(spark, data_dir).select("id", "ts"))


def gaps_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes between consecutive typed observations within each state."""
    return with_gaps(
        inputs.timed(spark, data_dir).select("id", "state", "ts"), by=["state"]
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the typed observations by ascending timestamp, nulls first."""
    return ordering.sort_by_time(inputs.typed(spark, data_dir))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each typed observation a row index, ordered by timestamp, id and arrival time."""
    order_by = ["ts", "id", "received_at"]
    indexed_df = ordering.with_row_index(
        inputs.typed(spark, data_dir).select(*order_by), order_by
    )
    return indexed_df.select("row_index", "id", "ts", "received_at")


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations (in arrival order) to feature rows (in ``row_id`` order) by row position."""
    arrivals_df = inputs.typed(spark, data_dir).select("id", "received_at")
    features_df = read_table(spark, data_dir, "feature_rows")
    return joins.positional_join(
        arrivals_df, features_df, ["received_at", "id"], ["row_id"]
    )


def elapsed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes between each observation's event time and arrival time."""
    elapsed = minutes_between(F.col("ts"), F.col("received_at"))
    return inputs.typed(spark, data_dir).select(
        "id", "ts", "received_at", elapsed.alias("elapsed_minutes")
    )


def longest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's ten longest silences among the clean observations; they point to missing deliveries."""
    return find_longest_gaps(clean(inputs.raw(spark, data_dir)))


def cluster_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the gaps between consecutive observations in each current cluster."""
    return summarise_gaps(_timed_points(spark, data_dir), "label")


def cluster_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of at least three reports in the same current cluster, each within an hour of the previous one."""
    return find_bursts(_timed_points(spark, data_dir), "label")


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the current clusters of consecutive observations, and compute their mean gap."""
    return count_label_transitions(_timed_points(spark, data_dir))


def group_sightings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Group reports chained within an hour and half a degree, save the numbered reports and summarise each sighting."""
    output = Location(spark, output_path or scratch_path(spark, "sightings"))
    output.require_absent()
    points_df = with_sighting_numbers(inputs.typed(spark, data_dir))
    points_df.write.parquet(output.path)
    return summarise_sightings(spark.read.schema(points_df.schema).parquet(output.path))


def nearby_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other reports within half a degree and an hour of each observation."""
    return with_nearby_counts(
        inputs.typed(spark, data_dir).select("id", "ts", "longitude", "latitude")
    )


_TIMED_POINTS = sql.nearest_centres(sql.TIMED_POINTS, "current")

OBSERVATION_GAPS_SQL = f"SELECT * FROM {sql.CLEAN_WITH_GAPS}"

OBSERVATION_GAPS_ROLLOVER_SQL = (
    f"SELECT * FROM {sql.clean_with_gaps(sql.ROLLED_OVER_TIME)}"
)

EVENT_GAPS_SQL = (
    f"SELECT id, ts, {sql.gap_over('ORDER BY ts, id')} AS gap_minutes FROM {sql.TIMED}"
)

GAPS_BY_STATE_SQL = f"""
SELECT id, state, ts, {sql.gap_over("PARTITION BY state ORDER BY ts, id")} AS gap_minutes FROM {sql.TIMED}"""

SORT_BY_TIME_SQL = f"SELECT * FROM {sql.TYPED} ORDER BY ts NULLS FIRST"

ROW_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, id, received_at) - 1 AS row_index, id, ts, received_at
FROM {sql.TYPED}"""

POSITIONAL_JOIN_SQL = f"""
SELECT id, received_at, row_id, col1, col2, col3
FROM (SELECT *, row_number() OVER (ORDER BY received_at, id) AS place FROM {sql.TYPED})
JOIN (SELECT *, row_number() OVER (ORDER BY row_id) AS place FROM feature_rows) USING (place)"""

ELAPSED_MINUTES_SQL = f"""
SELECT id, ts, received_at, {sql.minutes_between("ts", "received_at")} AS elapsed_minutes FROM {sql.TYPED}"""

LONGEST_GAPS_SQL = f"""
SELECT year(gap_end)::INTEGER AS year,
       row_number() OVER (PARTITION BY year(gap_end) ORDER BY gap_end - gap_start DESC, gap_start)::INTEGER
           AS gap_rank,
       gap_start, gap_end, {sql.minutes_between("gap_start", "gap_end")} AS gap_minutes
FROM (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM (SELECT DISTINCT ts FROM {sql.CLEAN}))
WHERE gap_start IS NOT NULL QUALIFY gap_rank <= 10"""

CLUSTER_GAP_SUMMARY_SQL = f"""
SELECT label, count(*) AS n_points, count(*) FILTER (gap = 0) AS n_zero_gaps, avg(gap) AS mean_gap,
       median(gap) AS median_gap, max(gap) AS max_gap
FROM (SELECT label, {sql.minutes_between("lag(ts) OVER (PARTITION BY label ORDER BY ts)", "ts")} AS gap
      FROM {_TIMED_POINTS})
GROUP BY label"""

CLUSTER_BURSTS_SQL = f"""
SELECT label, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS n_points, count(DISTINCT id) AS n_ids
FROM {sql.runs(_TIMED_POINTS, "label", 60)} GROUP BY label, run HAVING n_ids >= 3"""

CLUSTER_TRANSITIONS_SQL = f"""
SELECT from_label, label AS to_label, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share,
       avg({sql.minutes_between("from_ts", "ts")}) AS mean_gap
FROM (SELECT *, lag(label) OVER in_time AS from_label, lag(ts) OVER in_time AS from_ts
      FROM {_TIMED_POINTS} WINDOW in_time AS (ORDER BY ts, id, label))
WHERE from_label IS NOT NULL GROUP BY from_label, label"""

NEARBY_OBSERVATION_COUNTS_SQL = f"""
SELECT id, ts, longitude, latitude, (
    SELECT count(*) FROM {sql.TIMED_POINTS} other
    WHERE other.ts BETWEEN own.ts - INTERVAL 1 HOUR AND own.ts + INTERVAL 1 HOUR AND other.id <> own.id
      AND (other.longitude - own.longitude) ** 2 + (other.latitude - own.latitude) ** 2 <= 0.25) AS n_nearby
FROM {sql.TIMED_POINTS} own"""
