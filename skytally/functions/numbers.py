"""Numeric parsing and validation expressions. Invalid input parses to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.text import matches

# Matches 45, 45. or .5, with an optional exponent. Possessive quantifiers reject long invalid input in linear time.
DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_NUMBER_PATTERN = (
    rf"\s*+(?:[+-]?(?:{DECIMAL_PATTERN}[dDfF]?|(?i:inf(?:inity)?))|NaN)\s*+"
)
_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"


def to_number(text: Column) -> Column:
    """Parse text as a double, returning null if it is not numeric.

    Accepts surrounding whitespace, a sign, an exponent, a ``d`` or ``f`` suffix, infinity and ``NaN``.
    A plain cast would also accept hexadecimal text and control characters.
    """
    return F.when(matches(text, _NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed digits as an integer. Return null on overflow or for other text, including ``3.0``."""
    return F.when(matches(text, _INTEGER_PATTERN), text.try_cast(sql_type))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Uses plain comparisons to allow Parquet predicate pushdown."""
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))
