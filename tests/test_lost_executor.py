"""Test that results are unchanged after losing an executor's cached blocks and shuffle files."""

import numpy as np
import pytest

from skytally.operators.points import PointSet
from skytally.queries import clustering, scoring, timeline
from tests.helpers import assert_same_rows, to_pandas, places


def test_fit_recomputes_points_after_executor_loss(
    spark, medium_dir, lose_executor, monkeypatch
):
    expected = to_pandas(clustering.kmeans_from_sample(spark, medium_dir))
    original_reduce = PointSet.reduce

    def reduce_after_loss(*args):
        lose_executor()
        return original_reduce(*args)

    monkeypatch.setattr(PointSet, "reduce", reduce_after_loss)
    result = to_pandas(clustering.kmeans_from_sample(spark, medium_dir))
    np.testing.assert_allclose(places(result), places(expected))
    assert result[["n_sampled", "n_points"]].equals(expected[["n_sampled", "n_points"]])


@pytest.mark.parametrize(
    "query",
    [
        timeline.row_index,
        timeline.observation_gaps,
        clustering.dense_hotspots,
        scoring.permutation_importance,
    ],
)
def test_result_is_unchanged_after_shuffle_recomputation(
    spark, awkward_dir, lose_executor, query
):
    result = query(spark, awkward_dir)
    expected = result.toArrow()
    lose_executor()
    assert_same_rows(result, expected)
