"""Column selection, casting and filtering."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from skytally.functions.evaluation import evaluate_once
from skytally.functions.numbers import to_integer, to_number
from skytally.functions.text import empty_to_null, has_text
from skytally.functions.times import COMMON_FORMATS, to_time, format_utc_timestamp

TARGET_TYPES = ("timestamp", "double", "int", "bigint", "string")


def _cast_column(
    name: str, source_type: DataType, to_type: str, time_formats: Sequence[str]
) -> Column:
    is_timestamp = isinstance(source_type, TimestampType)
    text = (
        format_utc_timestamp(F.col(name))
        if is_timestamp
        else F.col(name).cast("string")
    )
    match to_type:
        case "timestamp":
            return F.col(name) if is_timestamp else to_time(text, time_formats)
        case "double":
            return to_number(text)
        case "int" | "bigint":
            return to_integer(text, to_type)
        case "string":
            return empty_to_null(text)
    raise ValueError(f"Unknown target type {to_type!r}; choose one of {TARGET_TYPES}")


def coerce_column(
    df: DataFrame,
    name: str,
    to_type: str,
    out: str | None = None,
    strict: bool = False,
    time_formats: Sequence[str] = COMMON_FORMATS,
) -> DataFrame:
    """Cast a column, replacing it or writing the result to ``out``. Missing values stay null.

    Unparseable values also become null, or fail the job if ``strict`` is set.
    """
    value = _cast_column(name, df.schema[name].dataType, to_type, time_formats)
    if strict:
        text = F.col(name).cast("string")
        error_message = F.concat(
            F.lit(f"Column {name} holds text that is no {to_type}: "), text
        )
        value = F.coalesce(value, F.when(has_text(text), F.raise_error(error_message)))
    return df.withColumn(out or name, value)


def typed_projection(
    df: DataFrame,
    types: Mapping[str, str],
    keep: Sequence[str] = (),
    time_formats: Sequence[str] = COMMON_FORMATS,
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the cast ``types`` columns. Invalid values become null."""
    schema = df.schema
    typed_columns = [
        (
            F.col(name)
            if to_type != "string" and schema[name].dataType.simpleString() == to_type
            else _cast_column(name, schema[name].dataType, to_type, time_formats).alias(
                name
            )
        )
        for name, to_type in types.items()
    ]
    return df.select(*keep, evaluate_once(typed_columns))


def select_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, copy and rename columns. ``column_mapping`` maps each output name to its source column."""
    return df.select(
        *(F.col(source).alias(name) for name, source in column_mapping.items())
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=list(df.columns if columns is None else columns))


def drop_zero_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or zero, the usual sentinel for "unknown"."""
    return reduce(DataFrame.where, (F.col(name) != 0 for name in columns), df)
