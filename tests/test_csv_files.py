"""Test CSV line parsing and schema inference."""

import csv
import itertools
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skytally.operators.csv_lines import HEADER, split_lines
from skytally.queries.files import csv_scan_inferred
from tests.helpers import TYPED_AFTER_CSV, assert_same_rows, rows, run_sql

SPECIAL_CHARS = '",\\ \t#é\x00\x1a'
JOB_FAILURE = (Py4JJavaError, PySparkException)


def parts(output_dir: Path) -> list[Path]:
    return sorted(output_dir.glob("part-*"))


def test_split_lines_preserves_field_contents_on_edge_cases(spark):
    # Synthetic data: thousands of extra fields and quotes, Unicode noncharacters, and malformed quoting.
    expected = {
        "1,2,3,4,5,6,7,8" + ",x" * 21_000: [*"12345678"],
        "a\uffffb,\uffff": ["a\uffffb", "\uffff"],
        "\ufeff1, b\u2028 ": ["\ufeff1", " b\u2028 "],
        '"' + '"",' * 30_000 + '","",$1\\': ['",' * 30_000, None, "$1\\"],
        '"open,"a"b': ['"open', '"a"b'],
    }
    parsed = split_lines(
        spark.createDataFrame([(line,) for line in expected], "line string")
    )
    assert rows(parsed) == [
        (line, *(fields + [None] * 8)[: len(HEADER)])
        for line, fields in expected.items()
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_schema_inference_restores_typed_observations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        csv_scan_inferred(spark, data_dir), run_sql(TYPED_AFTER_CSV, data_dir)
    )
