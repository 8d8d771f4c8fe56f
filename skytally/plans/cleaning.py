"""Jobs that clean raw CSV input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.cleaning import (
    LENIENT_TYPES,
    RAW_COLUMNS,
    clean,
    clean_lenient,
    get_rejected_rows,
)
from skytally.operators.gaps import with_gaps
from skytally.operators.ordering import sort_by_time
from skytally.sources.csv_files import (
    finish_replacing_csv,
    read_reports,
    read_text_csv,
    replace_csv,
)
from skytally.sources.locations import Location, new_output
from skytally.sources.workspace import materialize


def clean_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a raw CSV and return the cleaned observations sorted by time."""
    # A sort scans its input twice, first to sample range boundaries. Materialize so the CSV is parsed only once.
    return sort_by_time(
        materialize(clean(read_reports(spark, input_path, RAW_COLUMNS)))
    )


def clean_with_row_ids(raw_df: DataFrame, rollover: bool = False) -> DataFrame:
    """Parse and materialize the cleaned observations once, appending a unique ``row_no`` to distinguish duplicates.

    They can then be ordered without a second copy of the table, even if most rows are identical.
    """
    return materialize(
        clean(raw_df, rollover).withColumn("row_no", F.monotonically_increasing_id())
    )


def clean_with_gaps(raw_df: DataFrame, rollover: bool = False) -> DataFrame:
    """Return each cleaned observation with the minutes since the previous one. Rejected rows do not affect gaps."""
    return with_gaps(clean_with_row_ids(raw_df, rollover)).drop("row_no")


def quarantine(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write rejected rows and their rejection reasons to a new Parquet table, and return that table."""
    spark = raw_df.sparkSession
    rejected_df = get_rejected_rows(raw_df)
    Location(spark, output_path).require_absent()
    rejected_df.write.parquet(output_path)
    return spark.read.schema(rejected_df.schema).parquet(output_path)


def clean_to_folder(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Split a raw CSV into ``clean`` and ``quarantine`` Parquet tables in a new directory, and return row counts."""
    with new_output(spark, output_path) as output:
        clean_df = clean_csv(spark, input_path)
        clean_df.write.parquet((output / "clean").path)
        rejected_df = quarantine(
            read_reports(spark, input_path, RAW_COLUMNS), (output / "quarantine").path
        )
        return {"clean": clean_df.count(), "quarantined": rejected_df.count()}


def clean_in_place(spark: SparkSession, path: str, single_file: bool = False) -> dict:
    """Overwrite a CSV with its leniently cleaned rows, keeping a backup next to it. Safe to interrupt and rerun."""
    finish_replacing_csv(spark, path)
    clean_df = clean_lenient(read_text_csv(spark, path, required=list(LENIENT_TYPES)))
    # Write timestamps in a format this job can also parse, so reruns are idempotent.
    return {
        "previous_data": replace_csv(
            clean_df, path, single_file, timestampFormat="yyyy-MM-dd HH:mm:ss"
        )
    }
