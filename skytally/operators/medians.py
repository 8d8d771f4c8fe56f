"""Exact medians from frequency tables: one row per group and distinct ``value``, with its ``count``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.ordering import BLOCK_COLUMN, assign_range_blocks


def _preceding_count(group_cols: list[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(running_window) - F.col("count")


def with_cumulative_counts(
    counts: DataFrame, group_col: str, order_col: str = "value"
) -> DataFrame:
    """Add ``before``, the cumulative count of the group's preceding rows, and the group's ``total`` count.

    Each group is sorted in a single task, so use this only when the number of rows per group is bounded.
    """
    total = F.sum("count").over(Window.partitionBy(group_col))
    return counts.withColumns(
        {"before": _preceding_count([group_col], order_col), "total": total}
    )


def _is_median_row() -> Column:
    """Check whether a ranked row contains the middle item of its group, or one of the two middle items."""
    before = F.col("before")
    count = F.col("count")
    total = F.col("total")
    return (count > 0) & total.between(2 * before, 2 * (before + count))


def median_of_ranked() -> Column:
    """Return an aggregate expression that computes a group's median from its ranked rows."""
    middle_value = F.when(_is_median_row(), F.col("value"))
    return F.min(middle_value) / 2 + F.max(middle_value) / 2


def exact_medians(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group, regardless of value cardinality.

    Block totals identify the one or two blocks containing a group's median, and only those are sorted. ``counts`` is
    read several times, so it should be materialized.
    """
    blocks, _ = assign_range_blocks(counts, [group_col, "value"])
    block_totals = blocks.groupBy(group_col, BLOCK_COLUMN).agg(
        F.sum("count").alias("count")
    )
    median_blocks = (
        with_cumulative_counts(block_totals, group_col, BLOCK_COLUMN)
        .filter(_is_median_row())
        .drop("count")
    )
    return (
        blocks.join(median_blocks, [group_col, BLOCK_COLUMN])
        .withColumn(
            "before",
            F.col("before") + _preceding_count([group_col, BLOCK_COLUMN], "value"),
        )
        .groupBy(group_col)
        .agg(median_of_ranked().alias("median"))
    )
