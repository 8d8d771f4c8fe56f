"""Intermediate tables on shared storage, which all executors can read and which survives executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.sources.locations import TemporaryFolder

# Small row groups limit per-task memory, even with large rows, and let many tasks read one file.
_SCRATCH_FORMAT = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{shared_folder(spark)}/skytally-{uuid.uuid4().hex}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_SCRATCH_FORMAT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared directory. Its contents are deleted when the application exits."""
    return f"{_create_temp_folder(spark).path}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and allows column pruning in later passes.
    """
    return _written(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted on leaving the block. No result may depend on them."""
    temp_dir = _create_temp_folder(spark)
    table_ids = itertools.count()
    try:
        yield lambda df: _written(df, f"{temp_dir.path}/{next(table_ids)}")
    finally:
        temp_dir.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark deletes unused shuffle files now instead of at its next periodic cleanup."""
    spark._jvm.System.gc()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as centres or weights. Reading it needs no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
