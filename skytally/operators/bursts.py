"""Sessionize observations into runs separated by gaps in time.

Rows are pre-aggregated into time slots as wide as the maximum gap, since all rows in a slot belong to the same
run. Each group then has at most one row per time slot, regardless of how many observations it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.aggregates import total
from skytally.functions.times import MICROS_PER_MINUTE
from skytally.sources.workspace import materialize


def _slot(max_gap_minutes: int) -> Column:
    return F.floor(F.unix_seconds("ts") / (60 * max_gap_minutes)).alias("slot")


def _row_span_aggregates() -> list[Column]:
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_rows"),
    ]


def _merged_span_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
    ]


def _with_run_number(
    spans: DataFrame, by: Sequence[str], max_gap_minutes: int
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = F.unix_micros("first_ts") - F.unix_micros(max_previous_end) > F.lit(
        max_gap_minutes * MICROS_PER_MINUTE
    )
    return (
        spans.withColumn("opens", starts_run)
        .withColumn("run", F.count_if("opens").over(window))
        .drop("opens")
    )


def aggregate_to_spans(
    df: DataFrame, by: Sequence[str | Column], max_gap_minutes: int
) -> DataFrame:
    """Aggregate rows into spans (``first_ts``, ``last_ts``, ``n_rows``) with no gap over ``max_gap_minutes``."""
    return (
        df.groupBy(*by, _slot(max_gap_minutes))
        .agg(*_row_span_aggregates())
        .drop("slot")
    )


def merge_spans(spans: DataFrame, by: Sequence[str], max_gap_minutes: int) -> DataFrame:
    """Merge spans within each group that overlap or are at most ``max_gap_minutes`` apart."""
    return (
        _with_run_number(spans, by, max_gap_minutes)
        .groupBy(*by, "run")
        .agg(*_merged_span_aggregates())
        .drop("run")
    )


def filter_to_marked_runs(
    spans: DataFrame, by: Sequence[str], max_gap_minutes: int, is_marked: Column
) -> DataFrame:
    """Return all spans of the runs in which at least one span satisfies ``is_marked``."""
    in_marked_run = F.bool_or(is_marked).over(Window.partitionBy(*by, "run"))
    numbered_spans = _with_run_number(spans, by, max_gap_minutes).withColumn(
        "in_marked_run", in_marked_run
    )
    return numbered_spans.filter("in_marked_run").select(spans.columns)


def find_bursts(
    df: DataFrame, by: str, max_gap_minutes: int = 60, min_ids: int = 3
) -> DataFrame:
    """Return each group's runs with at least ``min_ids`` distinct ids, with their time range and row and id counts.

    An id is counted in a slot only if it has not appeared earlier in the same run. This makes the distinct
    count additive across slots, so the rows of a long run never need to be shuffled to one partition.
    """
    id_spans = df.groupBy(by, "id", _slot(max_gap_minutes)).agg(*_row_span_aggregates())
    slot_counts = materialize(
        id_spans.withColumn(
            "last_seen",
            F.lag("slot").over(Window.partitionBy(by, "id").orderBy("slot")),
        )
        .groupBy(by, "slot", "last_seen")
        .agg(*_merged_span_aggregates(), F.count("*").alias("n_ids"))
    )
    slots = _with_run_number(
        slot_counts.groupBy(by, "slot").agg(*_merged_span_aggregates()),
        [by],
        max_gap_minutes,
    )
    run_starts = slots.select(
        by, "slot", F.min("slot").over(Window.partitionBy(by, "run")).alias("run_start")
    )
    is_new_id = F.col("last_seen").isNull() | (F.col("last_seen") < F.col("run_start"))
    return (
        slot_counts.join(run_starts, [by, "slot"])
        .groupBy(by, "run_start")
        .agg(*_merged_span_aggregates(), total("n_ids", is_new_id).alias("n_ids"))
        .filter(F.col("n_ids") >= min_ids)
        .drop("run_start")
        .withColumnsRenamed(
            {"first_ts": "burst_start", "last_ts": "burst_end", "n_rows": "n_points"}
        )
    )
