"""Base classes for streaming jobs, with one directory for the checkpoint and results, and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.sources.stored_table import ChangeId, StoredTable
from skytally.sources.workspace import cached

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_STATE_STORES = 16


def create_aggregation_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's settings but capped shuffle partitions, leaving the original unchanged.

    A stream has one state store per shuffle partition and commits each of them in every micro-batch. A partition
    count tuned for large batch jobs would add excessive overhead to a low-cardinality aggregation.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        min(_MAX_STATE_STORES, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
    )
    return session


class StreamJob(ABC):
    """Base class for streaming jobs. Restarting a job with the same ``path`` resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter: ...

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or by default run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(df)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(df).awaitTermination()
        return self.result()


class StoredTableJob(StreamJob):
    """A job that applies each micro-batch to stored tables. The tables record the batch ID, so replays are skipped."""

    output_mode = "append"

    def _prepare(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None: ...

    def _table(self, name: str, schema: str, partitioning: str = "0") -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", schema, partitioning)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = self._prepare(df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._apply(
                batch_df, ChangeId("stream", batch_id)
            )
        )


class RunningTotalsJob(StoredTableJob):
    """A job whose streaming plan ends in a low-cardinality aggregation, kept in Spark's state store.

    Read its input using a session from :func:`create_aggregation_session`.
    """

    @abstractmethod
    def _store(self, totals_df: DataFrame, change_id: ChangeId) -> None: ...

    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        with cached(batch_df) as totals_df:
            # Spark commits its state only if the batch is computed, so force evaluation even for a replay.
            totals_df.count()
            self._store(totals_df, change_id)
