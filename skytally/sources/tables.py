"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_observations": (
        "id bigint, datetime string, state string, shape string, duration string, "
        "latitude string, longitude string, note string, received_at timestamp"
    ),
    "typed_observations": (
        "id bigint, ts timestamp, state string, shape string, duration double, "
        "latitude double, longitude double, received_at timestamp"
    ),
    "labeled_observations": (
        "id bigint, state string, shape string, duration string, latitude string, "
        "longitude string, gap_minutes string, prediction string, label string"
    ),
    "observation_lines": "line_id bigint, file_name string, line string",
    "feature_rows": "row_id bigint, col1 double, col2 double, col3 double",
    "saved_centroids": "model string, label int, centroid array<double>",
    "saved_networks": (
        "model string, layers array<int>, weights array<double>, shapes array<string>, "
        "duration_std double, gap_std double"
    ),
}

# The columns of ``feature_rows`` that hold shape code, scaled duration and scaled gap.
FEATURE_ROW_INPUTS = ("col1", "col2", "col3")

# Process a backlog in micro-batches of this size to limit the work lost if the job is interrupted.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in the data directory as a stream."""
    # The file source accepts a directory or glob but not a single file; this glob matches the table either way.
    return stream_files(spark, f"{data_dir}/{{{name}}}.parquet", name)
