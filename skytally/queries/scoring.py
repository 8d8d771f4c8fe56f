"""Scoring and evaluation queries for the saved neural networks."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import evaluation
from skytally.operators.splits import is_training_row, with_split
from skytally.plans.cleaning import clean_with_gaps
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.tables import FEATURE_ROW_INPUTS, read_table


def score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``live`` model's prediction and its probability for each row of precomputed features."""
    network = inputs.live_classifier(spark, data_dir).network
    scored_df = network.score(
        read_table(spark, data_dir, "feature_rows"), FEATURE_ROW_INPUTS
    )
    return scored_df.select("row_id", "prediction", "probability")


def score_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw observations, add time gaps and score with the ``live`` model, using its saved encoding and scaling."""
    cleaned_df = clean_with_gaps(inputs.raw(spark, data_dir)).select(
        "id", "ts", "shape", "duration", "gap_minutes"
    )
    return inputs.live_classifier(spark, data_dir).predict(cleaned_df)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``live`` model's prediction and the true label for each valid example in the test split."""
    test_df = with_split(inputs.examples(spark, data_dir)).filter(~is_training_row())
    return (
        inputs.live_classifier(spark, data_dir)
        .predict(test_df)
        .select("id", "prediction", "label")
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``live`` model's accuracy on the valid examples with a known shape."""
    scored_df = inputs.live_classifier(spark, data_dir).score_known(
        inputs.examples(spark, data_dir)
    )
    return evaluation.accuracy(scored_df).toDF("accuracy")


def network_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's accuracy and log loss on the valid examples, with the majority-class baseline."""
    return evaluation.compare(
        inputs.examples(spark, data_dir), inputs.classifiers(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``live`` model's confusion matrix, with recall and precision on the diagonal."""
    classifier = inputs.live_classifier(spark, data_dir)
    return evaluation.confusion(
        classifier.score_known(inputs.examples(spark, data_dir)), classifier.network.k
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the ``live`` model's accuracy when each feature is permuted in turn."""
    return evaluation.permutation_importance(
        inputs.examples(spark, data_dir), inputs.live_classifier(spark, data_dir)
    )


def _scored(relation: str) -> str:
    """Return SQL that scores each row once per saved network; ``x1`` is null for shapes unknown to that network."""
    return sql.network_outputs(f"""(
        SELECT *, list_position(shapes, shape) - 1 AS x1, duration / duration_std AS x2, gap_minutes / gap_std AS x3
        FROM {relation}, saved_networks)""")


_LIVE_EXAMPLES = (
    f"(SELECT * FROM {_scored(sql.EXAMPLES)} WHERE model = 'live' AND x1 IS NOT NULL)"
)

SCORE_NEW_ROWS_SQL = f"SELECT * FROM {sql.SCORED_FEATURE_ROWS}"

SCORE_RAW_OBSERVATIONS_SQL = f"""
SELECT id, ts, shape, duration, gap_minutes,
       CASE WHEN x1 IS NULL THEN 'unknown_shape' WHEN isinf(duration) THEN 'bad_duration' ELSE 'scored' END AS status,
       CASE WHEN status = 'scored' THEN prediction END AS prediction
FROM {_scored(sql.CLEAN_WITH_GAPS)} WHERE model = 'live'"""

ACCURACY_SQL = (
    f"SELECT avg((prediction = label)::DOUBLE) AS accuracy FROM {_LIVE_EXAMPLES}"
)

NETWORK_ACCURACY_SQL = f"""
WITH scored AS (SELECT *, count(x1) OVER (PARTITION BY model, label) AS n_label FROM {_scored(sql.EXAMPLES)})
SELECT model, count(label) - count(x1) AS n_unknown, count(x1) AS n_scored,
       count(x1) FILTER (prediction = label) AS n_correct, n_correct / nullif(n_scored, 0) AS accuracy,
       avg(list_max(outputs) - outputs[label + 1] - ln(probability)) FILTER (x1 IS NOT NULL) AS log_loss,
       max(n_label) / nullif(n_scored, 0) AS majority_share
FROM (SELECT model FROM saved_networks) LEFT JOIN scored USING (model) GROUP BY model"""

CONFUSION_MATRIX_SQL = f"""
SELECT label, predicted_label, count(id) AS n_rows,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY label), 0) AS share_of_label,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY predicted_label), 0) AS share_of_predicted
FROM (SELECT (range // 10)::INTEGER AS label, (range % 10)::INTEGER AS predicted_label FROM range(100))
LEFT JOIN (SELECT id, label, prediction::INTEGER AS predicted_label FROM {_LIVE_EXAMPLES})
    USING (label, predicted_label)
GROUP BY label, predicted_label"""
