"""Parse raw text into typed observations and report on rejected rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.aggregates import most_frequent, total
from skytally.functions.evaluation import evaluate_once
from skytally.functions.numbers import is_finite, to_number
from skytally.functions.text import has_text
from skytally.functions.times import to_time, to_time_with_rollover
from skytally.operators.columns import (
    drop_incomplete,
    drop_zero_values,
    typed_projection,
)
from skytally.sources.workspace import create_local_dataframe

# Required observation fields, and those that use zero as a sentinel for "unknown".
REQUIRED_TYPES = {
    "datetime": "timestamp",
    "state": "string",
    "shape": "string",
    "duration": "double",
    "latitude": "double",
    "longitude": "double",
}
NON_ZERO_COLUMNS = ("duration", "latitude")
RAW_COLUMNS = ("id", *REQUIRED_TYPES)

LENIENT_TYPES = {
    "datetime": "timestamp",
    "shape": "string",
    "duration": "double",
    "latitude": "double",
    "longitude": "string",
}

LABELED_TYPES = {
    "id": "bigint",
    "state": "string",
    "shape": "string",
    "duration": "double",
    "latitude": "double",
    "longitude": "double",
    "gap_minutes": "double",
    "label": "int",
}
EXAMPLE_COLUMNS = ("id", "shape", "duration", "gap_minutes", "label")
DEFAULT_CLUSTERS = 10


def clean(
    raw: DataFrame,
    rollover: bool = False,
    required: Sequence[str] = tuple(REQUIRED_TYPES),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast raw columns and drop rows where a ``required`` field is missing, unparseable or a zero sentinel.

    ``datetime`` is renamed to ``ts``; with ``rollover``, times such as 24:00 roll forward instead of failing. The
    ``keep`` columns pass through unchanged. Duplicate rows, infinities and out-of-range coordinates are retained.
    """
    parse_time = to_time_with_rollover if rollover else to_time
    types = {
        name: to_type
        for name, to_type in {"id": "bigint", **REQUIRED_TYPES}.items()
        if name not in keep
    }
    text_checks = [
        has_text(F.col(name).cast("string"))
        for name in required
        if types.get(name, "string") == "string"
    ]
    return (
        reduce(DataFrame.where, text_checks, raw)
        .withColumn("datetime", parse_time(F.col("datetime")))
        .transform(typed_projection, types, keep)
        .transform(drop_incomplete, required)
        .transform(
            drop_zero_values,
            [name for name in NON_ZERO_COLUMNS if name in required and name in types],
        )
        .select(*dict.fromkeys([*RAW_COLUMNS, *keep]))
        .withColumnRenamed("datetime", "ts")
    )


def clean_lenient(raw: DataFrame) -> DataFrame:
    """Apply a lenient :func:`clean`: more time formats, no state, an optional shape, and longitude kept as a string."""
    typed = typed_projection(
        raw, LENIENT_TYPES, keep=["id"] if "id" in raw.columns else []
    )
    return drop_zero_values(
        drop_incomplete(typed, ["datetime", "duration", "latitude", "longitude"]),
        NON_ZERO_COLUMNS,
    )


def _with_typed_values(raw: DataFrame) -> DataFrame:
    """Add a parsed ``<name>_value`` column for each required column."""
    parsers = {"timestamp": to_time, "double": to_number, "string": lambda text: text}
    values = [
        parsers[to_type](F.col(name)).alias(f"{name}_value")
        for name, to_type in REQUIRED_TYPES.items()
    ]
    return raw.select("*", evaluate_once(values))


def _validation_error(name: str, zero_counts: bool) -> Column:
    """Return ``missing``, ``invalid``, ``zero`` or null (valid) for one column of :func:`_with_typed_values`."""
    value = F.col(f"{name}_value")
    error = F.when(~has_text(F.col(name)), "missing").when(value.isNull(), "invalid")
    if REQUIRED_TYPES[name] == "double":
        error = error.when(F.isnan(value), "invalid")
        if zero_counts:
            error = error.when(value == 0, "zero")
    return error


def validate_rows(raw: DataFrame) -> DataFrame:
    """Annotate every row with typed ``<name>_value`` columns and the ``reasons`` :func:`clean` would reject it.

    ``reasons`` has the form ``state:missing,latitude:zero`` and is empty for a valid row.
    """
    reasons = [
        F.concat(F.lit(f"{name}:"), _validation_error(name, name in NON_ZERO_COLUMNS))
        for name in REQUIRED_TYPES
    ]
    return _with_typed_values(raw).select(
        "*", evaluate_once([F.concat_ws(",", *reasons).alias("reasons")])
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return exactly the rows that :func:`clean` drops, with their raw values and all rejection ``reasons``."""
    return (
        validate_rows(raw)
        .filter(F.col("reasons") != "")
        .select(*RAW_COLUMNS, "reasons")
    )


def build_column_report(raw: DataFrame) -> DataFrame:
    """Report each required column's missing, invalid, zero and valid counts and its most frequent invalid value."""
    column_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            _validation_error(name, zero_counts=True)
            .otherwise("good")
            .alias("verdict"),
            F.col(name).alias("text"),
        )
        for name in REQUIRED_TYPES
    ]
    status = F.col("verdict")
    counts = (
        _with_typed_values(raw)
        .select(F.inline(F.array(*column_checks)))
        .groupBy(
            "column_name",
            "verdict",
            F.when(status == "invalid", F.col("text")).alias("invalid_text"),
        )
        .count()
    )
    all_columns = create_local_dataframe(
        raw.sparkSession, [(name,) for name in REQUIRED_TYPES], "column_name string"
    )
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                total("count", status == kind).alias(f"n_{kind}")
                for kind in ("missing", "invalid", "zero", "good")
            ),
            most_frequent("invalid_text", "count").alias("commonest_invalid"),
        )
    )


def restore_labeled(
    exported: DataFrame, columns: Sequence[str] = tuple(LABELED_TYPES)
) -> DataFrame:
    """Restore the column types of exported labelled rows. Keeps all rows; drops the redundant ``prediction`` column."""
    return typed_projection(exported, {name: LABELED_TYPES[name] for name in columns})


def filter_usable_examples(exported: DataFrame, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """Return exported rows usable for classifier training: three valid features and a label in ``[0, k)``."""
    return restore_labeled(exported, EXAMPLE_COLUMNS).filter(
        F.col("shape").isNotNull()
        & is_finite(F.col("duration"))
        & is_finite(F.col("gap_minutes"))
        & F.col("label").between(0, k - 1)
    )
