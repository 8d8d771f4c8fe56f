"""Parallel reads and writes for a directory of named text files, regardless of skew in file size.

A file written by several tasks becomes a directory of part files with the same name, and is read back as one file.
"""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skytally.sources.locations import Location, TemporaryFolder


def read_lines(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Recursively read every ``line`` in a directory, with the name of its top-level entry as ``file_name``."""
    depth = len([segment for segment in input_dir.path.split("/") if segment])
    encoded = F.array_remove(F.split("_metadata.file_path", "/"), "")[depth]
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return (
        spark.read.text(input_dir.path, recursiveFileLookup=True)
        .select(decoded, "value")
        .toDF("file_name", "line")
    )


def write_files(
    df: DataFrame,
    output_dir: Location,
    file_names: Iterable[str],
    write_fn: Callable[[DataFrameWriter, str], None],
    empty: str = "",
) -> None:
    """Create a directory with one file per name, containing the rows with that ``file_name``, or ``empty`` if none."""
    staging_dir = TemporaryFolder(df.sparkSession, output_dir.beside("draft").path)
    keyed_df = df.withColumn("file", F.sha2("file_name", 256)).drop("file_name")
    write_fn(keyed_df.write.partitionBy("file"), (staging_dir / "parts").path)
    output_dir.make_folder()
    for name in file_names:
        partition_dir = (
            staging_dir / f"parts/file={hashlib.sha256(name.encode()).hexdigest()}"
        )
        if part_files := partition_dir.names():
            (
                partition_dir / part_files[0] if len(part_files) == 1 else partition_dir
            ).move_to(output_dir / name)
        else:
            (output_dir / name).write_text(empty)
    staging_dir.remove()
