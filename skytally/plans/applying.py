"""Batch inference jobs that apply a saved model to a new raw CSV without refitting."""

from pyspark.sql import SparkSession

from skytally.models.classifier import Classifier
from skytally.models.clustering import Clustering
from skytally.operators.cleaning import RAW_COLUMNS, clean
from skytally.plans.cleaning import clean_with_gaps
from skytally.sources.csv_files import read_reports, write_csv
from skytally.sources.locations import Location


def label_csv(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> None:
    """Label each cleaned observation with its nearest centre in a saved clustering model and write the result as CSV."""
    model = Clustering.load(spark, model_path)
    write_csv(
        model.assign(clean(read_reports(spark, input_path, RAW_COLUMNS))), output_path
    )


def predict_csv(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> None:
    """Write the cleaned observations as CSV, each with its time gap and the cluster predicted by a saved classifier."""
    Location(spark, output_path).require_absent()
    classifier = Classifier.load(spark, model_path)
    write_csv(
        classifier.predict(
            clean_with_gaps(read_reports(spark, input_path, RAW_COLUMNS))
        ),
        output_path,
    )
