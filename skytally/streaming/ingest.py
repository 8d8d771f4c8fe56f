"""Streaming ingestion that parses and validates CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.numbers import to_integer
from skytally.operators.cleaning import REQUIRED_TYPES, validate_rows
from skytally.operators.csv_lines import split_lines
from skytally.streaming.job import StreamJob

_CLEAN = (
    "line_id bigint, id bigint, ts timestamp, state string, shape string, "
    "duration double, latitude double, longitude double"
)
_QUARANTINE_ONLY_COLUMNS = ("file_name", "line", "reasons")


class CsvIngest(StreamJob):
    """Appends valid lines to a clean table and invalid lines, with their rejection reasons, to a quarantine table.

    The two are partitions of one file sink, so each line is parsed once and both are committed atomically.
    """

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        is_valid = F.col("reasons") == ""
        validated_df = validate_rows(split_lines(df))
        routed_df = validated_df.select(
            "line_id",
            to_integer(F.col("id"), "bigint").alias("id"),
            *(F.col(f"{name}_value").alias(name) for name in REQUIRED_TYPES),
            *(
                F.when(~is_valid, F.col(name)).alias(name)
                for name in _QUARANTINE_ONLY_COLUMNS
            ),
            F.when(is_valid, "clean").otherwise("quarantine").alias("table"),
        ).withColumnRenamed("datetime", "ts")
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy("table")
            .option("path", f"{self.path}/lines")
        )

    def _read(self, table: str) -> DataFrame:
        schema = ", ".join(
            [
                _CLEAN,
                *(f"{name} string" for name in (*_QUARANTINE_ONLY_COLUMNS, "table")),
            ]
        )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/lines")
            .filter(F.col("table") == table)
            .drop("table")
        )

    def result(self) -> DataFrame:
        """Return the clean table."""
        return self._read("clean").drop(*_QUARANTINE_ONLY_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reasons."""
        return self._read("quarantine").select("line_id", *_QUARANTINE_ONLY_COLUMNS)
