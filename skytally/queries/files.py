"""Queries that read and write CSV files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skytally.operators.cleaning import LABELED_TYPES, NON_ZERO_COLUMNS, restore_labeled
from skytally.operators.columns import drop_zero_values
from skytally.operators.csv_lines import HEADER, infer_types, split_lines
from skytally.plans.clustering import export_clusters
from skytally.plans.delivered_files import label_in_place, read_deliveries
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.csv_files import (
    read_inferred_csv,
    read_reports,
    read_typed_csv,
    replace_csv,
    write_csv,
)
from skytally.sources.file_sets import write_files
from skytally.sources.locations import Location
from skytally.sources.tables import SCHEMAS, read_table
from skytally.sources.workspace import scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into string columns, handling quoted fields, ragged rows and repeated headers."""
    return split_lines(read_table(spark, data_dir, "observation_lines")).select(
        "line_id", *HEADER
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file from all of its lines."""
    return infer_types(read_table(spark, data_dir, "observation_lines"))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed observations from CSV, inferring the schema from the whole file."""
    return read_inferred_csv(
        spark, inputs.as_csv(spark, data_dir, "typed_observations")
    )


def labeled_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the labelled observations from CSV, restoring types and dropping the redundant prediction column."""
    path = inputs.as_csv(spark, data_dir, "labeled_observations")
    return restore_labeled(read_reports(spark, path, list(LABELED_TYPES)))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw observations through CSV. Values are preserved, except that empty strings become null."""
    raw_df = inputs.raw(spark, data_dir)
    path = scratch_path(spark, "export")
    write_csv(raw_df, path)
    return read_typed_csv(spark, path, raw_df.schema)


def csv_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV of typed observations, keeping rows with non-zero duration and latitude, and read it back."""
    path = inputs.as_csv(spark, data_dir, "typed_observations")
    schema = SCHEMAS["typed_observations"]
    replace_csv(
        drop_zero_values(read_typed_csv(spark, path, schema), NON_ZERO_COLUMNS), path
    )
    return read_typed_csv(spark, path, schema)


def csv_export_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled observations' coordinates as CSV partitioned by cluster and read them back."""
    model = inputs.clustering(spark, data_dir, "archive")
    path = scratch_path(spark, "clusters")
    export_clusters(
        spark, model, inputs.as_csv(spark, data_dir, "labeled_observations"), path
    )
    points_df = read_typed_csv(
        spark, path, "latitude double, longitude double, label int"
    )
    return points_df.select("label", "latitude", "longitude")


def label_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all source files in place with the ``fine`` clustering model and read them back."""
    landing_dir = Location(spark, scratch_path(spark, "deliveries"))
    # URL-encode and add a prefix so that any string becomes a valid, non-hidden file name.
    encoded_name = F.concat(F.lit("f"), F.url_encode("file_name")).alias("file_name")
    lines_df = read_table(spark, data_dir, "observation_lines").select(
        encoded_name, "line"
    )
    file_names = (
        row["file_name"]
        for row in lines_df.select("file_name").distinct().toLocalIterator()
    )
    write_files(lines_df, landing_dir, file_names, DataFrameWriter.text)
    label_in_place(spark, landing_dir.path, inputs.clustering(spark, data_dir, "fine"))
    return read_deliveries(spark, landing_dir.path).withColumn(
        "file_name", F.expr("url_decode(substring(file_name, 2))")
    )


CSV_SCAN_SQL = f"SELECT * EXCLUDE (file_name) FROM {sql.SPLIT_LINES}"

CSV_INFER_TYPES_SQL = rf"""
SELECT file_name, column_name,
       CASE WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL)
                     FILTER (text IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(*) - count(text) AS n_missing
FROM (
    SELECT file_name, column_name, CASE WHEN field NOT IN ('NA', 'NaN', 'null') THEN trim(field, ' ') END AS text
    FROM {sql.SPLIT_LINES} UNPIVOT INCLUDE NULLS (field FOR column_name IN ({", ".join(HEADER)})))
GROUP BY file_name, column_name"""

LABELED_RELOAD_SQL = f"SELECT * FROM {sql.LABELED}"

CSV_EXPORT_SQL = f"SELECT id, nullif(COLUMNS(* EXCLUDE (id, received_at)), ''), received_at FROM {sql.RAW}"

CSV_REPLACE_SQL = f"""
SELECT * REPLACE (nullif(state, '') AS state, nullif(shape, '') AS shape)
FROM {sql.TYPED} WHERE duration <> 0 AND latitude <> 0"""

CSV_EXPORT_BY_CLUSTER_SQL = f"""
SELECT label, latitude, longitude FROM {sql.LABELED}
WHERE label IN (SELECT label FROM saved_centroids WHERE model = 'archive')"""

_DELIVERED_FIELDS = rf"""(
    SELECT file_name, CASE WHEN COLUMNS({[*HEADER]}) NOT IN ('NA', 'NaN', 'null') THEN COLUMNS({[*HEADER]}) END,
           nullif(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^",][^,]*)?,){{8}}(.*)', 1), '') AS surplus
    FROM {sql.SPLIT_LINES} JOIN observation_lines USING (line_id, file_name))"""
_DELIVERED_POINTS = f"""(
    SELECT fields, {sql.number("longitude")} AS longitude, {sql.number("latitude")} AS latitude
    FROM {_DELIVERED_FIELDS} fields)"""

LABEL_DELIVERED_FILES_SQL = f"""
SELECT unnest(fields), label AS cluster FROM {sql.nearest_centres(_DELIVERED_POINTS, "fine")}"""
