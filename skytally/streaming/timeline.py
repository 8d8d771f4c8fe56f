"""Incremental gap and burst detection for out-of-order observations.

Rows can arrive decades late, so a watermark cannot finalise these results. They are stored in tables
partitioned by time period instead, and each batch writes only the rows it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import has_text
from skytally.functions.times import utc_date
from skytally.operators.bursts import (
    filter_to_marked_runs,
    merge_spans,
    aggregate_to_spans,
)
from skytally.operators.gaps import with_gaps
from skytally.plans.deliveries import get_affected_rows
from skytally.sources.stored_table import (
    IS_REMOVAL,
    PLACE,
    ChangeId,
    StoredTable,
    partition_by_period,
)
from skytally.sources.workspace import cached
from skytally.streaming.job import StoredTableJob


class EventGaps(StoredTableJob):
    """Maintains the row count and the minutes since the previous timestamp for each distinct ``ts``.

    ``expected_rows`` sets a new table's partition granularity, and so how much a batch reads for a late row.
    """

    def __init__(self, spark: SparkSession, path: str, expected_rows: int = 0):
        super().__init__(spark, path)
        self._partitioning = partition_by_period("ts", expected_rows)

    def _gaps(self) -> StoredTable:
        return self._table(
            "gaps",
            "ts timestamp, n_rows bigint, gap_minutes double",
            self._partitioning,
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("ts").isNotNull()).select("ts", F.lit(1).alias("n_rows"))

    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        table = self._gaps()
        if table.has(change_id):
            return
        existing_df, anchors_df = get_affected_rows(table, batch_df)
        timestamps_df = (
            existing_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("ts")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.when(F.count("*") == 1, F.max("gap_minutes")).alias("unchanged_at"),
                F.struct(
                    *(
                        F.max(f"{PLACE}.{field}").alias(field)
                        for field in ("file", "row")
                    )
                ).alias(PLACE),
            )
            .withColumn(PLACE, F.when(F.col(f"{PLACE}.row").isNotNull(), F.col(PLACE)))
        )
        with cached(
            timestamps_df.unionByName(anchors_df, allowMissingColumns=True)
        ) as timeline_df:
            gaps_df = with_gaps(timeline_df, tie_break=[])
            table.revise(
                change_id,
                gaps_df.filter(
                    "is_anchor IS NULL AND NOT gap_minutes <=> unchanged_at"
                ),
            )

    def result(self) -> DataFrame:
        return self._gaps().read()


class StateBursts(StoredTableJob):
    """Detects runs of at least ``min_rows`` reports per state, with no gap longer than ``pause_minutes``.

    Shorter runs are also stored, since a late row can extend or merge them. A run is stored as one span per
    partition, and the few spans near midnight, where partition boundaries fall, are merged on read.
    ``expected_rows`` sets a new table's partition granularity.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pause_minutes: int = 30,
        min_rows: int = 3,
        expected_rows: int = 0,
    ):
        super().__init__(spark, path)
        self._pause_minutes = pause_minutes
        self._min_rows = min_rows
        self._partitioning = partition_by_period("first_ts", expected_rows)

    def _runs(self) -> StoredTable:
        schema = "state string, first_ts timestamp, last_ts timestamp, n_rows bigint"
        return self._table("runs", schema, self._partitioning)

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("ts").isNotNull() & has_text(F.col("state"))).select(
            "state", "ts"
        )

    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        table = self._runs()
        group_keys = ["state", "part"]
        if table.has(change_id):
            return
        spans_df = aggregate_to_spans(
            batch_df, ["state", utc_date(F.col("ts")).alias("day")], self._pause_minutes
        ).drop("day")
        partitions = table.partitions_of(batch_df.select(F.col("ts").alias("first_ts")))
        combined_df = (
            table.read_with_places(partitions)
            .unionByName(spans_df, allowMissingColumns=True)
            .select("*", table.partition)
        )
        affected_df = filter_to_marked_runs(
            combined_df, group_keys, self._pause_minutes, F.col(PLACE).isNull()
        )
        deletes_df = affected_df.filter(F.col(PLACE).isNotNull()).withColumn(
            IS_REMOVAL, F.lit(True)
        )
        changes_df = merge_spans(
            affected_df, group_keys, self._pause_minutes
        ).unionByName(deletes_df, allowMissingColumns=True)
        table.revise(change_id, table.gathered(changes_df, partitions))

    def result(self) -> DataFrame:
        max_gap = F.expr(f"INTERVAL {self._pause_minutes} MINUTES")
        near_boundary = utc_date(F.col("first_ts") - max_gap) != utc_date(
            F.col("last_ts") + max_gap
        )
        spans_df = self._runs().read()
        runs_df = spans_df.filter(~near_boundary).unionByName(
            merge_spans(spans_df.filter(near_boundary), ["state"], self._pause_minutes)
        )
        bursts_df = runs_df.filter(F.col("n_rows") >= self._min_rows)
        return bursts_df.withColumnsRenamed(
            {"first_ts": "burst_start", "last_ts": "burst_end"}
        )
