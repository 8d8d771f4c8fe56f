"""Aggregate expressions over pre-aggregated counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by lowest value, or null if there is none."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def total(count_col: str, condition: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``condition``. Return 0 rather than null if no rows match."""
    return F.coalesce(
        F.sum(count_col if condition is None else F.when(condition, F.col(count_col))),
        F.lit(0),
    )
