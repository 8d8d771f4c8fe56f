"""Queries that cast, validate and clean observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import to_time, to_time_with_rollover
from skytally.operators import columns
from skytally.operators.cleaning import (
    NON_ZERO_COLUMNS,
    REQUIRED_TYPES,
    build_column_report,
)
from skytally.operators.filling import fill_from_nearest
from skytally.operators.time_guessing import with_inferred_timestamp
from skytally.plans.cleaning import clean_csv, clean_in_place, quarantine
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.csv_files import read_typed_csv
from skytally.sources.workspace import scratch_path


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV as a typed table sorted by time, dropping incomplete, unparseable and zero-valued rows."""
    return clean_csv(spark, inputs.as_csv(spark, data_dir, "raw_observations"))


def clean_file_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV in place using the more lenient rules, and return its contents."""
    path = inputs.as_csv(spark, data_dir, "raw_observations")
    clean_in_place(spark, path)
    schema = "id bigint, datetime timestamp, shape string, duration double, latitude double, longitude string"
    return read_typed_csv(spark, path, schema)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows that cleaning drops, with all their rejection reasons."""
    return quarantine(inputs.raw(spark, data_dir), scratch_path(spark, "quarantine"))


def validate_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid, zero and valid values in each raw column required for cleaning."""
    return build_column_report(inputs.raw(spark, data_dir))


def fill_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states in the typed observations from their nearest neighbours within half a degree."""
    return fill_from_nearest(
        inputs.typed(spark, data_dir).select("id", "longitude", "latitude", "state"),
        "state",
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's timestamp both strictly and with rollover of 24:00 and out-of-range days."""
    raw_datetime = F.col("datetime")
    return inputs.raw(spark, data_dir).select(
        "id",
        raw_datetime,
        to_time(raw_datetime).alias("ts"),
        to_time_with_rollover(raw_datetime).alias("ts_rollover"),
    )


def guess_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's timestamp by inferring its format; ``rescued`` flags those that strict parsing misses."""
    inferred = with_inferred_timestamp(
        inputs.raw(spark, data_dir), "datetime", latest=F.col("received_at")
    )
    is_rescued = F.col("ts").isNotNull() & to_time(F.col("datetime")).isNull()
    return inferred.select(
        "id", "datetime", "ts", "notation", is_rescued.alias("rescued")
    )


def coerce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw columns to timestamp, double and string, in place or as new columns; invalid values become null."""
    return (
        inputs.raw(spark, data_dir)
        .transform(columns.coerce_column, "datetime", "timestamp", out="ts")
        .transform(columns.coerce_column, "duration", "double")
        .transform(columns.coerce_column, "latitude", "double", out="latitude_number")
        .transform(columns.coerce_column, "received_at", "string", out="received_text")
        .select(
            "id",
            "datetime",
            "ts",
            "duration",
            "latitude",
            "latitude_number",
            "received_text",
        )
    )


def coerce_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw longitude string alongside its numeric value."""
    longitudes = inputs.raw(spark, data_dir).select("id", "longitude")
    return columns.coerce_column(
        longitudes, "longitude", "double", out="longitude_number"
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the id and the six raw columns required for cleaning, without dropping rows."""
    return columns.typed_projection(
        inputs.raw(spark, data_dir), {"id": "bigint", **REQUIRED_TYPES}
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of the typed observation columns, renaming some and duplicating ``id``."""
    column_mapping = {
        "id": "id",
        "report_id": "id",
        "seen_at": "ts",
        "x": "longitude",
        "y": "latitude",
    }
    return columns.select_columns(inputs.typed(spark, data_dir), column_mapping)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed observations with a null or NaN in any column."""
    return columns.drop_incomplete(inputs.typed(spark, data_dir))


def drop_zero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed observations whose duration and latitude are non-null and non-zero."""
    return columns.drop_zero_values(inputs.typed(spark, data_dir), NON_ZERO_COLUMNS)


CLEAN_OBSERVATIONS_SQL = f"SELECT * FROM {sql.CLEAN}"

CLEAN_FILE_IN_PLACE_SQL = f"""
SELECT * FROM (
    SELECT id, {sql.ANY_COMMON_TIME} AS datetime, nullif(shape, '') AS shape, {sql.number("duration")} AS duration,
           {sql.number("latitude")} AS latitude, longitude
    FROM raw_observations)
WHERE datetime IS NOT NULL AND longitude <> '' AND duration <> 0 AND latitude <> 0
  AND NOT (isnan(duration) OR isnan(latitude))"""


def _validation_status_sql(name: str) -> str:
    checks = {
        "string": "",
        "timestamp": f"WHEN {sql.REPORT_TIME} IS NULL THEN 'invalid'",
        "double": f"""WHEN isnan({sql.number(name)}) IS NOT FALSE THEN 'invalid'
                      WHEN {sql.number(name)} = 0 THEN 'zero'""",
    }
    return f"CASE WHEN coalesce({name}, '') = '' THEN 'missing' {checks[REQUIRED_TYPES[name]]} END"


_REJECTION_REASONS = ", ".join(
    f"nullif('{name}:' || {_validation_status_sql(name)}, 'longitude:zero')"
    for name in REQUIRED_TYPES
)

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT id, datetime, state, shape, duration, latitude, longitude, concat_ws(',', {_REJECTION_REASONS}) AS reasons
FROM raw_observations WHERE reasons <> ''"""

VALIDATE_RAW_COLUMNS_SQL = " UNION ALL ".join(f"""(
    WITH judged AS (SELECT {name} AS text, {_validation_status_sql(name)} AS verdict FROM raw_observations)
    SELECT '{name}' AS column_name, count(*) FILTER (verdict = 'missing') AS n_missing,
           count(*) FILTER (verdict = 'invalid') AS n_invalid, count(*) FILTER (verdict = 'zero') AS n_zero,
           count(*) FILTER (verdict IS NULL) AS n_good,
           (SELECT text FROM judged WHERE verdict = 'invalid' GROUP BY text ORDER BY count(*) DESC, text LIMIT 1)
               AS commonest_invalid
    FROM judged)""" for name in REQUIRED_TYPES)

PARSE_EVENT_TIME_SQL = f"""
SELECT id, datetime, {sql.REPORT_TIME} AS ts, {sql.ROLLED_OVER_TIME} AS ts_rollover FROM raw_observations"""

COERCE_COLUMNS_SQL = f"""
SELECT id, datetime, {sql.ANY_COMMON_TIME} AS ts, {sql.number("duration")} AS duration, latitude,
       {sql.number("latitude")} AS latitude_number, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received_text
FROM {sql.RAW}"""

COERCE_COLUMN_SQL = f"SELECT id, longitude, {sql.number('longitude')} AS longitude_number FROM raw_observations"

TYPED_PROJECTION_SQL = f"""
SELECT id, {sql.ANY_COMMON_TIME} AS datetime, nullif(state, '') AS state, nullif(shape, '') AS shape,
       {sql.number("duration")} AS duration, {sql.number("latitude")} AS latitude,
       {sql.number("longitude")} AS longitude
FROM raw_observations"""

SELECT_COLUMNS_SQL = f"SELECT id, id AS report_id, ts AS seen_at, longitude AS x, latitude AS y FROM {sql.TYPED}"

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM {sql.TYPED}
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(duration) OR isnan(latitude) OR isnan(longitude))"""

DROP_ZERO_VALUES_SQL = (
    f"SELECT * FROM {sql.TYPED} WHERE duration <> 0 AND latitude <> 0"
)

FILL_MISSING_STATES_SQL = f"""
WITH marked AS (SELECT *, coalesce(trim(state, ' ') <> '', false) AS is_given FROM typed_observations),
located AS (
    SELECT longitude, latitude, if(is_given, state, NULL) AS value, count(*) AS n FROM marked
    WHERE {sql.HAS_POSITION} AND (longitude <> 0 OR latitude <> 0) GROUP BY ALL),
votes AS (
    SELECT a.longitude, a.latitude, b.value, sum(b.n) AS n_votes,
           (a.longitude - b.longitude) * (a.longitude - b.longitude)
               + (a.latitude - b.latitude) * (a.latitude - b.latitude) AS squared
    FROM located a JOIN located b ON b.longitude BETWEEN a.longitude - 1 AND a.longitude + 1
    WHERE a.value IS NULL AND b.value IS NOT NULL AND squared <= 0.25 GROUP BY ALL),
fills AS (
    FROM votes QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY squared, n_votes DESC, value) = 1)
SELECT id, longitude, latitude, if(is_given, state, value) AS state,
       CASE WHEN is_given THEN 'given' WHEN value IS NOT NULL THEN 'filled' ELSE 'unknown' END AS status,
       if(is_given, NULL, sqrt(squared)) AS distance
FROM marked LEFT JOIN fills USING (longitude, latitude)"""
