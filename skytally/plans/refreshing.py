"""Incrementally refresh a table of clean, labelled reports and their time gaps from raw batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skytally.models.clustering import Clustering
from skytally.operators.cleaning import clean
from skytally.operators.gaps import with_gaps
from skytally.operators.joins import broadcast_if_small
from skytally.plans.deliveries import upsert_reports
from skytally.sources.stored_table import (
    IS_REMOVAL,
    PLACE,
    StoredTable,
    partition_by_bucket,
)
from skytally.sources.workspace import scratch_tables

REQUIRED_COLUMNS = ("datetime", "shape", "duration", "latitude", "longitude")
PASSTHROUGH_COLUMNS = ("state", "note", "received_at")
TIE_BREAK_COLUMNS = ("received_at", "id")


def _find_replaced_rows(
    existing: DataFrame,
    ids: DataFrame,
    sort_columns: list[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int | None]:
    """Return the timestamps and locations of rows matching ``ids``, and the first retained row's id, in one scan."""
    batch_ids = broadcast_if_small(ids.select(F.col("id").alias("delivered_id")))
    is_retained = F.col("delivered_id").isNull()
    metrics = Observation()
    replaced = materialize(
        existing.join(batch_ids, F.col("id") == F.col("delivered_id"), "left")
        .observe(
            metrics,
            F.min_by("id", F.when(is_retained, F.struct(*sort_columns))).alias("id"),
        )
        .filter(~is_retained)
        .select("id", "ts", PLACE)
    )
    return replaced, metrics.get["id"]


def _build_timeline(
    existing: DataFrame,
    replaced: DataFrame,
    first_id: int | None,
    incoming: DataFrame,
    sort_columns: list[str],
) -> DataFrame:
    """Union the sort keys of incoming rows with those of the retained rows that affect gaps, plus their ``old_gap``.

    Only the first existing row per timestamp has a non-zero gap, so the rest are needed only where a row was removed.
    """
    replaced_timestamps = broadcast_if_small(
        replaced.select(F.col("ts").alias("vacated_ts")).distinct()
    )
    candidates = (
        existing.join(broadcast_if_small(replaced.select("id")), "id", "left_anti")
        .join(replaced_timestamps, F.col("ts") == F.col("vacated_ts"), "left")
        .filter(
            (F.col("gap_minutes") > 0)
            | (F.col("id") == first_id)
            | F.col("vacated_ts").isNotNull()
        )
        .select(*sort_columns, F.col("gap_minutes").alias("old_gap"))
    )
    return candidates.unionByName(
        incoming.select(sort_columns), allowMissingColumns=True
    )


def _merge(
    table: StoredTable, ids: DataFrame, labeled: DataFrame, sort_columns: list[str]
) -> None:
    """Replace the rows matching ``ids`` with the ``labeled`` rows, and recompute the gaps adjacent to both."""
    with scratch_tables(labeled.sparkSession) as materialize:
        incoming = materialize(labeled)
        if table.partitions():
            existing = table.read_with_places()
            replaced, first_id = _find_replaced_rows(
                existing, ids, sort_columns, materialize
            )
            timeline = materialize(
                _build_timeline(existing, replaced, first_id, incoming, sort_columns)
            )
            changed = with_gaps(timeline, tie_break=sort_columns[1:]).filter(
                "NOT gap_minutes <=> old_gap"
            )
            gaps = materialize(changed.select("id", "gap_minutes", "old_gap"))
            gap_updates = broadcast_if_small(
                gaps.filter("old_gap IS NOT NULL").select("id", "gap_minutes")
            )
            change_dfs = [
                existing.drop("gap_minutes").join(gap_updates, "id"),
                replaced.withColumn(IS_REMOVAL, F.lit(True)),
            ]
        else:
            gaps = materialize(
                with_gaps(
                    incoming.select(sort_columns), tie_break=sort_columns[1:]
                ).select("id", "gap_minutes")
            )
            change_dfs = []
        changes = incoming.join(
            broadcast_if_small(gaps.select("id", "gap_minutes")), "id"
        )
        for df in change_dfs:
            changes = changes.unionByName(df, allowMissingColumns=True)
        table.revise(
            table.next_change("deliveries"),
            table.gathered(changes, table.partitions_of(gaps)),
        )


def refresh_clustered(
    batch: DataFrame,
    model: Clustering,
    table_path: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    passthrough: Sequence[str] = PASSTHROUGH_COLUMNS,
    tie_break: Sequence[str] = TIE_BREAK_COLUMNS,
    expected_rows: int | None = None,
) -> DataFrame:
    """Merge a batch of raw reports into the stored table of clean reports, and return that table.

    The table contains each id whose latest version passes :func:`clean`, with its ``gap_minutes`` and ``label``.
    A timestamp is always required. The latest raw versions, including invalid ones, are kept in the table's ``reports``
    subdirectory, so batches may be replayed or arrive out of order. An interrupted run leaves the table consistent;
    rerun the batch to complete the merge.
    """
    spark = batch.sparkSession
    sort_columns = list(dict.fromkeys(["ts", *tie_break, "id"]))
    expected_rows = batch.count() if expected_rows is None else expected_rows

    def refresh(ids: DataFrame, versions: DataFrame) -> None:
        cleaned = clean(versions, required=[*{"datetime", *required}], keep=passthrough)
        schema = ", ".join(
            [*map(" ".join, cleaned.dtypes), "gap_minutes double", "label int"]
        )
        table = StoredTable(
            spark, table_path, schema, partition_by_bucket("id", expected_rows)
        )
        _merge(table, ids, model.assign(cleaned), sort_columns)

    upsert_reports(batch, f"{table_path}/reports", expected_rows, on_merged=refresh)
    return StoredTable(spark, table_path).read()
