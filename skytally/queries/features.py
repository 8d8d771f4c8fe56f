"""Feature engineering queries for the classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.models.encoder import scaled
from skytally.operators import features
from skytally.operators.columns import drop_incomplete
from skytally.operators.label_signal import compute_feature_relevance
from skytally.operators.splits import with_split
from skytally.plans.classification import prepare_examples
from skytally.queries import common_sql as sql
from skytally.queries import inputs
from skytally.sources.tables import FEATURE_ROW_INPUTS, read_table
from skytally.sources.workspace import scratch_path


def training_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the shape index, scaled duration, scaled time gap and label of each valid row in the exported CSV."""
    csv_path = inputs.as_csv(spark, data_dir, "labeled_observations")
    return prepare_examples(
        spark, csv_path, output_path or scratch_path(spark, "training")
    ).drop("features")


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid example's shape as a zero-based index, ordered by descending frequency."""
    shapes_df = inputs.examples(spark, data_dir).select("id", "shape")
    return features.fit_category_codes(shapes_df, "shape").encode(
        shapes_df, "shape", "shape_index"
    )


def scale_by_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the durations of the valid examples by their sample standard deviation."""
    durations_df = inputs.examples(spark, data_dir).select("id", "duration")
    (stddev,) = features.fit_deviations(durations_df, ["duration"])
    return durations_df.withColumn("scaled_duration", scaled("duration", stddev))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature rows with no missing values into vectors and explode them to one row per element."""
    complete_df = drop_incomplete(
        read_table(spark, data_dir, "feature_rows"), FEATURE_ROW_INPUTS
    )
    vectors_df = features.assemble_features(complete_df, FEATURE_ROW_INPUTS)
    elements = F.posexplode("features").alias("pos", "value")
    return features.convert_vectors(vectors_df, ["features"], "array").select(
        "row_id", elements
    )


def convert_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each complete row's features to vectors, concatenate them and return the values as numbers and text."""
    return (
        read_table(spark, data_dir, "feature_rows")
        .transform(drop_incomplete, FEATURE_ROW_INPUTS)
        .transform(features.convert_vectors, FEATURE_ROW_INPUTS, "vector")
        .transform(features.assemble_features, FEATURE_ROW_INPUTS)
        .withColumn("texts", F.col("features"))
        .transform(features.convert_vectors, ["features"], "array")
        .transform(features.convert_vectors, ["texts"], "strings")
        .select(
            "row_id",
            F.size("features").alias("width"),
            *(
                F.col("features")[i].alias(f"value{i + 1}")
                for i in range(len(FEATURE_ROW_INPUTS))
            ),
            F.array_join("texts", ",").alias("as_text"),
        )
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a deterministic 60/40 train/test split by id to the exported rows and assign each training row a fold."""
    return with_split(
        read_table(spark, data_dir, "labeled_observations").select("id", "label")
    )


def feature_label_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well shape, duration and time gap each predict the stored label."""
    return compute_feature_relevance(inputs.examples(spark, data_dir))


def _scaled(column: str) -> str:
    return f"coalesce({column} / nullif(stddev_samp({column}) OVER (), 0), 0)"


_CODED_EXAMPLES = f"""{sql.EXAMPLES} JOIN (
    SELECT shape, (row_number() OVER (ORDER BY count(*) DESC, shape) - 1)::DOUBLE AS shape_index
    FROM {sql.EXAMPLES} GROUP BY shape) USING (shape)"""

TRAINING_TABLE_SQL = f"""
SELECT id, shape_index, {_scaled("duration")} AS scaled_duration, {_scaled("gap_minutes")} AS scaled_gap, label
FROM {_CODED_EXAMPLES}"""

INDEX_CATEGORY_SQL = f"SELECT id, shape, shape_index FROM {_CODED_EXAMPLES}"

SCALE_BY_STDDEV_SQL = (
    f"SELECT id, duration, {_scaled('duration')} AS scaled_duration FROM {sql.EXAMPLES}"
)

ASSEMBLE_FEATURES_SQL = """
SELECT row_id, unnest([0, 1, 2]) AS pos, unnest([col1, col2, col3]) AS value
FROM feature_rows WHERE NOT (isnan(col1) OR isnan(col2) OR isnan(col3))"""

FEATURE_LABEL_SIGNAL_SQL = f"""
WITH categorised AS (
    SELECT label, unnest(['shape', 'duration', 'gap_minutes']) AS feature,
           unnest([shape] || [len([edge FOR edge IN [1, 10, 100, 1000, 10000] IF x >= edge])::VARCHAR
                              FOR x IN [duration, gap_minutes]]) AS category
    FROM {sql.EXAMPLES}),
cells AS (
    SELECT feature, category, total, coalesce(n, 0) AS seen, n_category * n_label / total AS expected
    FROM (SELECT feature, count(*) AS total FROM categorised GROUP BY ALL)
    JOIN (SELECT feature, category, count(*) AS n_category FROM categorised GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, label, count(*) AS n_label FROM categorised GROUP BY ALL) USING (feature)
    LEFT JOIN (SELECT *, count(*) AS n FROM categorised GROUP BY ALL) USING (feature, category, label))
SELECT feature, count(*) AS n_categories, sum(information) AS mutual_information, sum(chi) AS chi_square,
       sum(best) / total AS rule_accuracy
FROM (SELECT feature, total, sum(seen / total * ln(nullif(seen, 0) / expected)) AS information,
             sum((seen - expected) ** 2 / expected) AS chi, max(seen) AS best
      FROM cells GROUP BY feature, total, category)
GROUP BY feature, total"""
