"""Helpers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import start_of_year
from skytally.models.classifier import Classifier, classifiers_in
from skytally.models.clustering import Clustering, load_clusterings
from skytally.operators.cleaning import restore_labeled, filter_usable_examples
from skytally.sources.csv_files import write_csv
from skytally.sources.tables import read_table
from skytally.sources.workspace import scratch_path


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations, whose fields are still unparsed strings."""
    return read_table(spark, data_dir, "raw_observations")


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations that are typed but not cleaned."""
    return read_table(spark, data_dir, "typed_observations")


def timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed observations that have a non-null timestamp."""
    return typed(spark, data_dir).filter(F.col("ts").isNotNull())


def labeled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id, stored cluster label and coordinates of the labelled observations."""
    labeled_df = read_table(spark, data_dir, "labeled_observations")
    return restore_labeled(labeled_df, ["id", "label", "longitude", "latitude"])


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled observations that are valid examples for a classifier."""
    return filter_usable_examples(read_table(spark, data_dir, "labeled_observations"))


def clusterings(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, Clustering]:
    """Load saved clustering models by name, or all of them if no names are given."""
    return load_clusterings(read_table(spark, data_dir, "saved_centroids"), *names)


def clustering(spark: SparkSession, data_dir: str, name: str) -> Clustering:
    return clusterings(spark, data_dir, name)[name]


def classifiers(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, Classifier]:
    """Load saved classifiers by name, or all of them if no names are given."""
    return classifiers_in(read_table(spark, data_dir, "saved_networks"), *names)


def live_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    return classifiers(spark, data_dir, "live")["live"]


def as_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Copy a table to a temporary CSV with a header and return its path, for jobs that read or overwrite CSV."""
    path = scratch_path(spark, f"{table_name}.csv")
    write_csv(read_table(spark, data_dir, table_name), path)
    return path


def deliveries(reports_df: DataFrame, *boundary_years: int) -> dict[str, DataFrame]:
    """Split reports into ordered batches by ``received_at``, starting a new batch at each of ``boundary_years``."""
    batches = {}
    for year in boundary_years:
        batches[f"before-{year}"] = reports_df.filter(
            F.col("received_at") < start_of_year(year)
        )
        reports_df = reports_df.filter(F.col("received_at") >= start_of_year(year))
    return {**batches, f"from-{boundary_years[-1]}": reports_df}
