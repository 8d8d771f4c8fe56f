"""String expressions. Empty strings and nulls are treated as missing; other values are left unchanged."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column) -> Column:
    """Return whether the value is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")
