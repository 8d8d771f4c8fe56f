"""Idempotent jobs that merge a batch into a stored table. An interrupted run leaves the table consistent.

Changes are detected from a narrow projection and only changed rows are written, so late-arriving rows can be spread
across the whole table.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.gaps import with_gaps
from skytally.operators.joins import broadcast_if_small
from skytally.sources.stored_table import (
    PLACE,
    StoredTable,
    partition_by_bucket,
    partition_by_period,
)
from skytally.sources.tables import SCHEMAS
from skytally.sources.workspace import scratch_tables

# Columns compared, in order, between two versions of a report; the greater version takes precedence.
_PRECEDENCE_COLUMNS = (
    "received_at",
    "datetime",
    "state",
    "shape",
    "duration",
    "latitude",
    "longitude",
    "note",
)

_GAP_SCHEMA = "id bigint, ts timestamp, received_at timestamp, gap_minutes double, old_gap_minutes double, written_by string"


def get_latest_versions(reports: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the entire row received last. Uses partial aggregation before the shuffle."""
    latest = reports.groupBy("id").agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("latest")
    )
    return latest.select("id", "latest.*").select(*reports.columns)


def _filter_newer_versions(
    versions: DataFrame,
    existing: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame | None]:
    """Return the versions to upsert, with the locations of the rows they replace, and the conflicting ids or None.

    An id conflicts if its incoming version was not received after the existing one, which may therefore be retained.
    ``received_at`` resolves nearly all cases; the existing rows' other columns are compared only to break ties.
    """
    arrival_times = versions.select("id", F.col("received_at").alias("new_arrival"))
    matched = materialize(
        existing.select("id", "received_at", PLACE).join(
            broadcast_if_small(arrival_times), "id"
        )
    )
    comparisons = matched.filter("new_arrival != received_at").selectExpr(
        "id", PLACE, "new_arrival > received_at AS wins"
    )
    tied_ids = matched.filter("new_arrival = received_at").select("id")
    conflicting_ids = matched.filter("(new_arrival > received_at) IS NOT TRUE").select(
        "id"
    )
    if conflicting_ids.isEmpty():
        conflicting_ids = None
    elif not tied_ids.isEmpty():
        precedence_key = F.struct(*_PRECEDENCE_COLUMNS)
        tied_ids = broadcast_if_small(tied_ids)
        old = existing.join(tied_ids, "id", "left_semi").select(
            "id", PLACE, precedence_key.alias("old")
        )
        new = versions.join(tied_ids, "id", "left_semi").select(
            "id", precedence_key.alias("new")
        )
        comparisons = comparisons.unionByName(
            materialize(
                old.join(new, "id").selectExpr("id", PLACE, "new > old AS wins")
            )
        )
    return (
        versions.join(broadcast_if_small(comparisons), "id", "left")
        .filter("wins IS NOT FALSE")
        .drop("wins"),
        conflicting_ids,
    )


def _get_current_rows(
    versions: DataFrame, conflicting_ids: DataFrame | None, merged: DataFrame
) -> DataFrame:
    """Return the merged table's rows for the ids in ``versions``. Only conflicting ids need a table lookup."""
    if conflicting_ids is None:
        return versions
    conflicting_ids = broadcast_if_small(conflicting_ids)
    return versions.join(conflicting_ids, "id", "left_anti").unionByName(
        merged.join(conflicting_ids, "id", "left_semi")
    )


def upsert_reports(
    batch: DataFrame,
    table_path: str,
    expected_rows: int | None = None,
    on_merged: Callable[[DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert a batch of raw reports into a table keyed by id, and return that table.

    The latest version is kept regardless of merge order, so batches may be replayed or arrive out of order.
    ``expected_rows`` sizes the partitions of a new table and defaults to the row count of its first batch.
    ``on_merged`` is called with the batch's ids and their rows in the table; both are valid only during that call.
    """
    partitioning = partition_by_bucket(
        "id", batch.count() if expected_rows is None else expected_rows
    )
    table = StoredTable(
        batch.sparkSession, table_path, SCHEMAS["raw_observations"], partitioning
    )
    is_initial_load = not table.partitions()
    conflicting_ids = None
    with scratch_tables(batch.sparkSession) as materialize:
        changes = versions = (
            get_latest_versions(batch)
            if is_initial_load
            else materialize(get_latest_versions(batch))
        )
        batch_partitions = table.partitions_of(batch if is_initial_load else versions)
        if batch_partitions.intersection(table.partitions()):
            changes, conflicting_ids = _filter_newer_versions(
                versions, table.read_with_places(batch_partitions), materialize
            )
        table.revise(
            table.next_change("deliveries"), table.gathered(changes, batch_partitions)
        )
        merged = table.read()
        if on_merged:
            batch_rows = (merged if is_initial_load else versions).filter(
                "id IS NOT NULL"
            )
            on_merged(
                batch_rows.select("id"),
                _get_current_rows(batch_rows, conflicting_ids, merged),
            )
    return merged


def get_affected_rows(
    table: StoredTable, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read the rows needed to recompute gaps when ``incoming`` is added to a table partitioned by ``ts`` period.

    Returns the existing rows, with their locations, of each partition whose gaps can change (those receiving rows and
    the next existing one after each), and ``is_anchor`` rows with the latest timestamp of each unaffected partition
    immediately preceding them.
    """
    partitions = table.partitions()
    batch_partitions = table.partitions_of(incoming) if partitions else set()
    affected = batch_partitions.union(
        *(
            partitions[bisect_right(partitions, period) :][:1]
            for period in batch_partitions
        )
    )
    preceding = (
        set().union(
            *(partitions[: bisect_left(partitions, period)][-1:] for period in affected)
        )
        - affected
    )
    anchors = (
        table.read(preceding).groupBy(table.partition).agg(F.max("ts").alias("ts"))
    )
    return table.read_with_places(affected), anchors.select(
        "ts", F.lit(True).alias("is_anchor")
    )


def merge_gaps(
    batch: DataFrame, batch_name: str, table_path: str, expected_rows: int | None = None
) -> DataFrame:
    """Merge a batch's timestamped rows into a stored gap table; late-arriving rows split existing gaps.

    Returns the result of :func:`read_gap_changes`. A batch that was already merged is skipped, even under another name,
    and reusing a ``batch_name`` with different rows is rejected. ``expected_rows`` sizes the time partitions of a new
    table and defaults to the number of timestamped rows in its first batch.
    """
    spark = batch.sparkSession
    incoming = batch.filter(F.col("ts").isNotNull()).select("id", "ts", "received_at")
    partitioning = partition_by_period(
        "ts", incoming.count() if expected_rows is None else expected_rows
    )
    table = StoredTable(spark, table_path, _GAP_SCHEMA, partitioning)
    change = table.delivery(batch_name, incoming)
    if not table.has(change):
        existing, anchors = get_affected_rows(table, incoming)
        # Only the first row of each second can change or affect a gap, so the time span bounds the existing rows shuffled.
        earliest_row = existing.orderBy(
            "ts", "received_at", "id", F.desc("gap_minutes"), PLACE
        ).limit(1)
        first_per_ts = existing.filter("gap_minutes > 0").unionByName(
            earliest_row.filter("gap_minutes = 0")
        )
        timeline = (
            first_per_ts.select(
                *incoming.columns, PLACE, F.col("gap_minutes").alias("old_gap_minutes")
            )
            .unionByName(incoming, allowMissingColumns=True)
            .unionByName(anchors, allowMissingColumns=True)
            # On ties, existing rows sort before incoming rows.
            .withColumn("is_new", F.col(PLACE).isNull())
        )
        merged = with_gaps(timeline, tie_break=["received_at", "id", "is_new"])
        changed = merged.filter(
            "is_anchor IS NULL AND NOT gap_minutes <=> old_gap_minutes"
        )
        table.revise(change, changed.withColumn("written_by", F.lit(batch_name)))
    return read_gap_changes(spark, change.source, table_path)


def read_gap_changes(
    spark: SparkSession, batch_name: str, table_path: str
) -> DataFrame:
    """Read the gap table with each row's previous gap and ``change`` type for the latest batch, ``batch_name``."""
    gap = F.col("gap_minutes")
    old_gap = F.col("old_gap_minutes")
    change_type = (
        F.when(old_gap.isNull(), "inserted")
        .when(old_gap != gap, "updated")
        .otherwise("unchanged")
    )
    return (
        StoredTable(spark, table_path)
        .read()
        .withColumn(
            "old_gap_minutes",
            F.when(F.col("written_by") == batch_name, old_gap).otherwise(gap),
        )
        .withColumn("change", change_type)
        .drop("written_by")
    )
