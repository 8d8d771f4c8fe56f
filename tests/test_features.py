"""Test shape indexing, feature scaling, vector conversion and train/test splits."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from skytally.models.encoder import FeatureEncoder
from skytally.queries import inputs
from skytally.queries.features import (
    TRAINING_TABLE_SQL,
    convert_vector_columns,
    train_test_split,
    training_table,
)
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    is_within_sampling_error,
    rows,
    run_sql,
)


def test_vector_matches_feature_columns_and_saved_encoder_reproduces_them(
    spark, sample_dir, tmp_path
):
    training_df = training_table(spark, sample_dir, str(tmp_path / "out"))
    for row in spark.read.parquet(str(tmp_path / "out/examples")).collect():
        assert row.features == Vectors.dense(
            row.shape_index, row.scaled_duration, row.scaled_gap
        )
    reencoded_df = FeatureEncoder.load(spark, str(tmp_path / "out/encoder")).encode(
        inputs.examples(spark, sample_dir)
    )
    assert_same_rows(reencoded_df.select(*training_df.columns), training_df.toArrow())


def test_values_round_trip_through_vectors_and_strings(spark, awkward_dir):
    complete_rows_sql = "SELECT * FROM feature_rows WHERE NOT (isnan(col1) OR isnan(col2) OR isnan(col3)) ORDER BY row_id"
    expected = run_sql(complete_rows_sql, awkward_dir).to_pandas()[
        ["col1", "col2", "col3"]
    ]
    result = to_pandas(convert_vector_columns(spark, awkward_dir)).sort_values("row_id")
    assert set(result["width"]) == {3}
    np.testing.assert_array_equal(result[["value1", "value2", "value3"]], expected)
    np.testing.assert_array_equal(
        [[*map(float, text.split(","))] for text in result["as_text"]], expected
    )


def test_split_proportions_hold_overall_per_label_and_per_id_range(spark, medium_dir):
    split = to_pandas(train_test_split(spark, medium_dir))
    assert (split["fold"].isna() == (split["split"] == "test")).all()
    assignments = split.drop_duplicates(["id", "split", "fold"]).sort_values("id")
    assert assignments["id"].is_unique
    id_quartiles = assignments.groupby(
        np.arange(len(assignments)) * 4 // len(assignments)
    )
    for _, group in [
        ("all", assignments),
        *assignments.groupby("label"),
        *id_quartiles,
    ]:
        folds = group["fold"].dropna()
        assert is_within_sampling_error(len(folds), len(group), 0.6)
        assert all(
            is_within_sampling_error((folds == fold).sum(), len(folds), 0.2)
            for fold in range(5)
        )
