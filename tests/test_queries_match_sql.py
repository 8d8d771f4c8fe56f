"""Test that each query with a reference SQL statement returns the same rows as DuckDB."""

import inspect

import pytest

from skytally.queries import all_queries
from tests.helpers import assert_same_rows, run_sql

CASES = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql(spark, request, query, statement, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
