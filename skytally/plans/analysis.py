"""Resumable end-to-end analysis job: cluster a raw CSV, then train and evaluate a classifier on the clusters."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.aggregates import total
from skytally.functions.geometry import AXES
from skytally.functions.numbers import is_finite
from skytally.models.clustering import Clustering
from skytally.operators.cleaning import DEFAULT_CLUSTERS
from skytally.operators.training import NetworkSpec
from skytally.plans.classification import classify_csv
from skytally.plans.clustering import LABELED_SCHEMA, cluster_csv
from skytally.sources.csv_files import read_typed_csv
from skytally.sources.locations import Location

_COUNTS = ("n_rows", "n_usable", "n_test", "n_correct", "n_predicted")


def analyse(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    ks: Sequence[int] = (DEFAULT_CLUSTERS,),
    spec: NetworkSpec | None = None,
) -> DataFrame:
    """Write ``clusters`` and ``classification`` under ``output_path``, and return a per-cluster summary of both.

    The second stage depends only on the first stage's output files. Each stage's directory is published only
    once complete, so rerunning an interrupted job resumes after the last completed stage.
    """
    spec = spec or NetworkSpec()
    output = Location(spark, output_path)
    record_or_verify_run_config(
        output / "settings.json",
        Location(spark, input_path),
        ks=list(ks),
        **asdict(spec),
    )
    clusters = output / "clusters"
    classification = output / "classification"
    if not clusters.exists():
        cluster_csv(spark, input_path, clusters.path, ks, spec.seed)
    if not classification.exists():
        classify_csv(
            spark,
            (clusters / "model").path,
            (clusters / "labeled").path,
            classification.path,
            spec,
        )
    return _summary(spark, clusters, classification)


def record_or_verify_run_config(
    config_file: Location, source: Location, **settings
) -> None:
    """Record the input and settings on the first run, and raise on later runs if either has changed."""
    settings = {"input": source.path, "input_files": source.stamp(), **settings}
    if not config_file.exists():
        config_file.write_json(settings)
    elif changed := [
        name
        for name, value in config_file.read_json().items()
        if settings.get(name) != value
    ]:
        raise FileExistsError(
            f"{config_file.path} belongs to an analysis with another input or other settings: {changed}"
        )


def _summary(
    spark: SparkSession, clusters: Location, classification: Location
) -> DataFrame:
    labeled = read_typed_csv(spark, (clusters / "labeled").path, LABELED_SCHEMA)
    sizes = labeled.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_finite(F.col("duration"))).alias("n_usable"),
    )
    predictions = read_typed_csv(
        spark, (classification / "predictions").path, "prediction double, label int"
    )
    confusion_counts = predictions.groupBy(
        "label", F.col("prediction").cast("int").alias("predicted")
    ).count()
    actual_counts = confusion_counts.select(
        "label",
        F.col("count").alias("n_test"),
        F.when(F.col("label") == F.col("predicted"), F.col("count")).alias("n_correct"),
    )
    predicted_counts = confusion_counts.select(
        F.col("predicted").alias("label"), F.col("count").alias("n_predicted")
    )
    counts = sizes.unionByName(actual_counts, allowMissingColumns=True).unionByName(
        predicted_counts, allowMissingColumns=True
    )

    accuracy = (classification / "report.json").read_json()["accuracy"]
    return (
        Clustering.load(spark, (clusters / "model").path)
        .coordinates(spark)
        .join(counts, "label", "left")
        .groupBy("label", *AXES)
        .agg(*(total(name).alias(name) for name in _COUNTS))
        .withColumn("accuracy", F.lit(accuracy).cast("double"))
    )
