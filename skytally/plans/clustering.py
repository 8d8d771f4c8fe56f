"""Jobs that cluster observations and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES
from skytally.functions.numbers import to_number
from skytally.models.clustering import Clustering
from skytally.operators.cleaning import DEFAULT_CLUSTERS, RAW_COLUMNS, restore_labeled
from skytally.operators.csv_lines import NULL_MARKERS, with_fields
from skytally.operators.gaps import with_gaps
from skytally.operators.k_search import Search, search_k
from skytally.plans.cleaning import clean_with_row_ids
from skytally.sources.csv_files import (
    UnusableCsvError,
    finish_replacing_csv,
    read_reports,
    read_text_csv,
    replace_csv,
    write_csv,
    write_csv_per_value,
)
from skytally.sources.locations import new_output
from skytally.sources.workspace import scratch_tables

FINE_KS = range(70, 101)

LABELED_SCHEMA = (
    "id bigint, ts timestamp, state string, shape string, duration double, latitude double, "
    "longitude double, gap_minutes double, prediction int, label int"
)


def cluster_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    ks: Sequence[int] = (DEFAULT_CLUSTERS,),
    seed: int = 0,
) -> dict:
    """Clean a raw CSV, compute time gaps and cluster the positions.

    Given several ``ks``, the search stops when the cost plateaus. Writes ``labeled`` and ``centres`` as CSV, the
    ``model`` and ``report.json`` to the new directory ``output_path``.
    """
    with new_output(spark, output_path) as output:
        observations = clean_with_row_ids(read_reports(spark, input_path, RAW_COLUMNS))
        search = search_k(observations, ks, "sse", seed=seed)
        model = search.chosen.fit.model
        labeled = model.assign(with_gaps(observations), "prediction").withColumn(
            "label", F.col("prediction")
        )
        write_csv(labeled.drop("row_no"), (output / "labeled").path)
        centroids = model.coordinates(spark).select("label", "latitude", "longitude")
        write_csv(centroids, (output / "centres").path, single_file=True)
        model.save(spark, (output / "model").path)
        report = search.report()
        (output / "report.json").write_json(report)
    return report


def _read_validated_positions(
    spark: SparkSession, path: str, header: list[str], null_markers: Sequence[str]
) -> DataFrame:
    """Parse each line's coordinates as numbers; ``fault`` holds any validation error that blocks clustering."""
    fields = with_fields(
        spark.read.text(path).toDF("line"),
        [f"field_{index}" for index in range(len(header))],
    )
    raw_coords = {axis: F.col(f"field_{header.index(axis)}") for axis in AXES}
    error = F.when(
        F.col("surplus").rlike("[^,]"),
        "Some line has more fields than the header, which would be lost",
    )
    for axis, text in raw_coords.items():
        is_non_numeric = to_number(text).isNull() & ~text.isin(axis, *null_markers)
        error = error.when(is_non_numeric, f"Column {axis} is not numeric")
    return fields.select(
        *(to_number(text).alias(axis) for axis, text in raw_coords.items()),
        error.alias("fault"),
    )


def with_cluster(df: DataFrame, model: Clustering) -> DataFrame:
    """Add a ``cluster`` column, preserving the original string coordinates."""
    numeric_coords = {axis: to_number(F.col(axis)) for axis in AXES}
    labeled = model.assign(
        df.withColumns({"_as_written": F.struct(*AXES), **numeric_coords}), "cluster"
    )
    return labeled.withColumns(
        {axis: F.col("_as_written")[axis] for axis in AXES}
    ).drop("_as_written")


def cluster_in_place(
    spark: SparkSession,
    path: str,
    ks: Sequence[int] = FINE_KS,
    seed: int = 0,
    null_markers: Sequence[str] = NULL_MARKERS,
    single_file: bool = False,
) -> Search:
    """Select k from ``ks`` by root mean squared distance, and add a ``cluster`` column to the CSV at ``path``.

    The whole file is validated, and rejected if it has non-numeric coordinates or extra fields. Rows with a coordinate
    that is empty or in ``null_markers`` get no cluster. Input columns are written back as their original strings, so
    a code like 007 cannot become 7. Safe to interrupt and rerun; the old data is kept as a backup next to the new.
    """
    finish_replacing_csv(spark, path)
    raw_df = read_text_csv(spark, path, required=AXES)
    with scratch_tables(spark) as materialize:
        positions = materialize(
            _read_validated_positions(spark, path, raw_df.columns, null_markers)
        )
        if invalid_row := positions.filter("fault IS NOT NULL").first():
            raise UnusableCsvError(f"{invalid_row['fault']}; clean {path} first")
        search = search_k(positions, ks, "rms", seed=seed)
    replace_csv(with_cluster(raw_df, search.chosen.fit.model), path, single_file)
    return search


def export_clusters(
    spark: SparkSession, model: Clustering, input_path: str, output_path: str
) -> None:
    """Write the positions from an exported labelled CSV to one ``label=<n>`` partition per model cluster."""
    columns = ["label", "latitude", "longitude"]
    labeled = restore_labeled(read_text_csv(spark, input_path, columns), columns)
    write_csv_per_value(
        labeled.filter(F.col("label").between(0, model.k - 1)), output_path, "label"
    )
