"""Parsing and type inference for DataFrames of raw CSV lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.evaluation import evaluate_once
from skytally.functions.numbers import DECIMAL_PATTERN
from skytally.functions.text import matches

HEADER = (
    "id",
    "datetime",
    "state",
    "shape",
    "duration",
    "latitude",
    "longitude",
    "note",
)

# Strings that represent a missing value in source files.
NULL_MARKERS = ("NA", "NaN", "null")

_FIELD_PATTERN = r'(?>"((?:[^"]++|"")*+)"(?:,|\z)|([^,]*+),?)'

# Ordered narrowest to widest: a column takes the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")


def with_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the leading fields of each ``line`` into the ``names`` columns and the remaining text into ``surplus``.

    Empty and missing fields are null. A field with malformed quoting is read verbatim up to the next comma.
    """
    # A single anchored, possessive regex runs in linear time on any line. Lines contain no newlines, so a newline can
    # delimit the capture groups. Each field has a quoted and an unquoted group, one of which is empty.
    replacement = "\n".join(f"${group}" for group in range(1, 2 * len(names) + 2))
    parts = F.split(
        F.regexp_replace(
            "line", rf"(?s)\A{_FIELD_PATTERN * len(names)}(.*+)", replacement
        ),
        "\n",
    )
    exprs = [
        f"""replace(get(_parts, {2 * i}), '""', '"') || get(_parts, {2 * i + 1})"""
        for i in range(len(names))
    ]
    named_exprs = zip(
        [*exprs, f"get(_parts, {2 * len(names)})"], [*names, "surplus"], strict=True
    )
    fields = [F.expr(f"nullif({expr}, '') AS `{name}`") for expr, name in named_exprs]
    return lines.select("*", evaluate_once([parts.alias("_parts")])).select(
        *lines.columns, evaluate_once(fields)
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into string columns, skipping blank lines and headers wherever they appear.

    Short lines are padded with nulls and extra fields are dropped, so every data line produces one row.
    """
    line = F.col("line")
    return with_fields(
        lines.filter((F.trim(line) != "") & (line != ",".join(HEADER))), HEADER
    ).drop("surplus")


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count missing values, per ``file_name`` and column."""
    type_ranks = []
    for name in HEADER:
        text = F.col(name)
        type_rank = (
            F.when(text.isNull() | text.isin(*NULL_MARKERS), None)
            .when(
                matches(text, r" *+[+-]?\d++ *+") & text.try_cast("bigint").isNotNull(),
                _TYPES.index("bigint"),
            )
            .when(
                matches(text, rf" *+[+-]?(?:{DECIMAL_PATTERN}|Infinity) *+"),
                _TYPES.index("double"),
            )
            .otherwise(_TYPES.index("string"))
        )
        type_ranks.append(type_rank.alias(name))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.get(F.lit(list(_TYPES)), F.max(name)), F.lit("string")).alias(
                "inferred_type"
            ),
            F.count(name).alias("n_values"),
            (F.count("*") - F.count(name)).alias("n_missing"),
        )
        for name in HEADER
    ]
    return (
        split_lines(lines)
        .select("file_name", evaluate_once(type_ranks))
        .groupBy("file_name")
        .agg(F.array(*column_stats).alias("columns"))
        .select("file_name", F.inline("columns"))
    )
