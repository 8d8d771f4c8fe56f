"""Helpers that prevent Spark from re-evaluating expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(columns: Sequence[Column]) -> Column:
    """Return a select expression that expands to the named columns, evaluating each once per row.

    Spark inlines an expression into every downstream filter that references it, which repeats expensive parsing.
    A generator acts as an optimization barrier.
    """
    return F.inline(F.array(F.struct(*columns)))
