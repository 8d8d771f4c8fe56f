"""Helpers for embedding bounded-size lists as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# These options make a round trip through ``to_json`` and ``from_json`` lossless.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from JSON-serializable values.

    Unlike ``lit``, this supports structs and does not need a call per element.
    """
    return F.from_json(
        F.lit(json.dumps(values)), ArrayType(element_type), LOSSLESS_JSON_OPTIONS
    )
