"""Encode shape, duration and gap as a classifier's three input features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.joins import lookup_join
from skytally.sources.locations import Location, new_output
from skytally.sources.workspace import create_local_dataframe

# Maps each feature to its source column, in network input order.
FEATURE_SOURCES = {
    "shape_index": "shape",
    "scaled_duration": "duration",
    "scaled_gap": "gap_minutes",
}
FEATURES = tuple(FEATURE_SOURCES)

_CODES_SCHEMA = "_category string, _code bigint, _count bigint"


@dataclass(frozen=True)
class CategoryCodes:
    """A mapping of known categories to codes 0 to ``size - 1``, stored as a DataFrame to support any cardinality."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, spark: SparkSession, categories: Sequence[str]) -> "CategoryCodes":
        """Build a mapping that uses each category's index as its code."""
        rows = [(category, code, 0) for code, category in enumerate(categories)]
        return cls(create_local_dataframe(spark, rows, _CODES_SCHEMA), len(rows))

    def encode(self, df: DataFrame, column: str, out: str) -> DataFrame:
        """Add each row's code as a double. Unknown and missing categories share the code ``size``."""
        joined = lookup_join(
            df,
            self.table.withColumnRenamed("_category", column),
            [column],
            "_count",
            self.size,
        )
        return joined.select(
            *df.columns, F.coalesce("_code", F.lit(self.size)).cast("double").alias(out)
        )


def scaled(column: str, stddev: float) -> Column:
    """Divide the column by its standard deviation, without centring. A constant column scales to 0."""
    return F.col(column) / stddev if stddev else F.col(column) * 0.0 + 0.0


@dataclass(frozen=True)
class FeatureEncoder:
    """Shape codes and standard deviations fitted on training data, used to encode new rows consistently."""

    shapes: CategoryCodes
    duration_std: float
    gap_std: float

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the :data:`FEATURES` columns."""
        return (
            self.shapes.encode(df, "shape", "shape_index")
            .withColumn("scaled_duration", scaled("duration", self.duration_std))
            .withColumn("scaled_gap", scaled("gap_minutes", self.gap_std))
        )

    def knows_shape(self) -> Column:
        """Return whether an encoded row's shape is a known category."""
        return F.col("shape_index") < self.shapes.size

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder to a new directory."""
        with new_output(spark, path) as model_dir:
            self.shapes.table.write.parquet((model_dir / "shapes").path)
            params = {
                "n_shapes": self.shapes.size,
                "duration_std": self.duration_std,
                "gap_std": self.gap_std,
            }
            (model_dir / "encoder.json").write_json(params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by :meth:`save`."""
        model_dir = Location(spark, path)
        params = (model_dir / "encoder.json").read_json()
        codes = spark.read.schema(_CODES_SCHEMA).parquet((model_dir / "shapes").path)
        return cls(
            CategoryCodes(codes, params["n_shapes"]),
            params["duration_std"],
            params["gap_std"],
        )
