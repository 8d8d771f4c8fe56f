"""Skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from skytally.operators.ordering import with_row_index

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Minimum weight of a hot key, and the maximum number of keys treated as hot (highest weights first).
_HOT_WEIGHT = 10_000
_MAX_HOT_KEYS = 10_000

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


def _variable_width_columns(table: DataFrame) -> list[str]:
    return [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's broadcast size in bytes. Strings and nested values are measured as JSON."""
    fixed_bytes = F.lit(16 + 8 * len(table.columns))
    variable_cols = _variable_width_columns(table)
    return (
        fixed_bytes + F.octet_length(F.to_json(F.struct(*variable_cols)))
        if variable_cols
        else fixed_bytes
    )


def _is_broadcastable(table: DataFrame) -> bool:
    return (
        table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. This scans the table, so it should be cheap to read."""
    return F.broadcast(table) if _is_broadcastable(table) else table


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    n_table_rows: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key, whose ``weight`` column counts the matching rows in ``df``.

    The table is broadcast if ``n_table_rows`` and its byte size are small enough. Otherwise only its hot keys are
    broadcast, and their rows are salted for the shuffle join that handles the rest. ``table`` is then read twice.
    """
    keys, value_cols = list(keys), [
        name for name in table.columns if name not in (*keys, weight)
    ]
    within_row_limit = n_table_rows is not None and n_table_rows <= MAX_BROADCAST_ROWS
    if within_row_limit and (
        not _variable_width_columns(table) or _is_broadcastable(table)
    ):
        return df.join(F.broadcast(table.drop(weight)), keys, "left").select(
            *df.columns, *value_cols
        )

    payload = F.struct(*value_cols)
    is_hot = (F.col(weight) >= _HOT_WEIGHT) & (
        _estimate_row_bytes(table) <= MAX_BROADCAST_BYTES // _MAX_HOT_KEYS
    )
    top_keys = table.filter(is_hot).orderBy(F.desc(weight), *keys).limit(_MAX_HOT_KEYS)
    hot = top_keys.select(*keys, payload.alias("_hot"))
    # The salt is always -1 here. If it were a literal, Spark would optimise it out of the shuffle key.
    cold = table.select(
        *keys,
        F.least(F.col(weight), F.lit(-1)).cast("int").alias("_salt"),
        payload.alias("_cold"),
    )
    return (
        df.join(F.broadcast(hot), keys, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot").isNull(), -1).otherwise(F.spark_partition_id()),
        )
        .join(cold, [*keys, "_salt"], "left")
        .withColumn("_found", F.coalesce("_hot", "_cold"))
        .select(*df.columns, "_found.*")
    )


def positional_join(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Inner-join two DataFrames on row position in the given sort orders. Unmatched rows are dropped."""
    return (
        with_row_index(left, left_order, "_position")
        .join(with_row_index(right, right_order, "_position"), "_position")
        .drop("_position")
    )
