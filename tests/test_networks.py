"""Test network scoring on holdout data and empty input."""

import numpy as np
import pytest
from skytally.models.encoder import FEATURES
from skytally.queries import inputs, scoring
from skytally.queries.features import TRAINING_TABLE_SQL
from tests.helpers import is_within_sampling_error, rows, run_sql

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


@pytest.fixture(scope="module")
def table(medium_dir):
    return run_sql(TRAINING_TABLE_SQL, medium_dir).to_pandas()


@pytest.fixture(scope="module")
def good_accuracy(table):
    """Return the accuracy midway between the overall and per-shape majority-class baselines."""
    n_correct_by_shape = (
        table.value_counts(["shape_index", "label"]).groupby("shape_index").max().sum()
    )
    return (table["label"].value_counts().max() + n_correct_by_shape) / 2 / len(table)


def test_holdout_predictions_cover_about_forty_percent_of_ids(spark, medium_dir):
    predictions_df = inputs.live_classifier(spark, medium_dir).predict(
        inputs.examples(spark, medium_dir)
    )
    all_predictions = set(rows(predictions_df.select("id", "prediction", "label")))
    holdout_df = scoring.predict_holdout(spark, medium_dir)
    assert set(rows(holdout_df)) < all_predictions
    assert is_within_sampling_error(
        holdout_df.distinct().count(), len(all_predictions), 0.4
    )


@pytest.mark.parametrize("query", [scoring.permutation_importance])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
