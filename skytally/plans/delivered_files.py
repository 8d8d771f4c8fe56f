"""Label a directory of dirty CSV files in place, preserving every field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skytally.models.clustering import Clustering
from skytally.operators.csv_lines import HEADER, NULL_MARKERS, with_fields
from skytally.operators.joins import broadcast_if_small
from skytally.plans.clustering import with_cluster
from skytally.sources.csv_files import WRITE_OPTIONS, finish_replacing_csv, replacement
from skytally.sources.file_sets import read_lines, write_files
from skytally.sources.locations import Location
from skytally.sources.workspace import materialize

_LABELED_HEADER = ",".join([*HEADER, "surplus", "cluster"])


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Parse all files' data lines into ``file_name``, fields, ``surplus`` and, if already labelled, ``cluster``."""
    lines = read_lines(spark, Location(spark, path))
    line = F.col("line")
    labeled_files = materialize(
        lines.filter(line == _LABELED_HEADER)
        .selectExpr("file_name", "true AS is_labeled")
        .distinct()
    )
    data_lines = lines.filter(
        (F.trim(line) != "") & ~line.isin(",".join(HEADER), _LABELED_HEADER)
    )
    fields = with_fields(data_lines, HEADER).join(
        broadcast_if_small(labeled_files), "file_name", "left"
    )
    # In a labelled file, the eighth field is followed by the quoted surplus column and the cluster.
    parsed = with_fields(
        fields.withColumn("line", F.col("surplus")).drop("surplus"),
        ["kept_surplus", "cluster"],
    )
    return parsed.selectExpr(
        "file_name",
        *HEADER,
        "if(is_labeled, kept_surplus, line) AS surplus",
        "if(is_labeled, try_cast(cluster AS int), null) AS cluster",
    )


def _save_as_csv(writer: DataFrameWriter, path: str) -> None:
    writer.options(**WRITE_OPTIONS).csv(path)


def label_in_place(
    spark: SparkSession,
    path: str,
    model: Clustering,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> dict:
    """Rewrite each file in a directory with a header, a ``surplus`` column for extra fields and a ``cluster`` column.

    Fields keep their original text, except that ``null_markers`` become empty. Rows without two finite coordinates
    get no cluster. Safe to interrupt and rerun; the old directory is kept as a backup next to the new one.
    """
    finish_replacing_csv(spark, path)
    with replacement(spark, path) as (staging_dir, backup_dir):
        df = read_deliveries(spark, path)
        file_names = Location(spark, path).names()
        normalized_columns = {
            name: F.when(~F.col(name).isin(*null_markers), F.col(name))
            for name in HEADER
        }
        labeled = with_cluster(df.withColumns(normalized_columns), model)
        write_files(
            labeled, staging_dir, file_names, _save_as_csv, empty=_LABELED_HEADER + "\n"
        )
    return {"files": len(file_names), "previous_data": backup_dir.path}
