"""Measure the association between features and cluster labels before any model is trained."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.ordering import with_row_index
from skytally.sources.workspace import materialize, create_local_dataframe

# Bucket edges for durations and gaps. A value's bucket is the number of edges it meets or exceeds.
MAGNITUDE_EDGES = (1, 10, 100, 1000, 10000)


def _magnitude_bucket(col_name: str) -> Column:
    return sum((F.col(col_name) >= edge).cast("int") for edge in MAGNITUDE_EDGES).cast(
        "string"
    )


def compute_feature_relevance(examples: DataFrame) -> DataFrame:
    """Compute each feature's mutual information with the label (in nats), its chi-square statistic, and the
    accuracy of predicting the most frequent label in each category.

    Both statistics are rewritten as sums over observed contingency table cells, so empty cells are never generated.
    """
    features = {
        "shape": F.col("shape"),
        "duration": _magnitude_bucket("duration"),
        "gap_minutes": _magnitude_bucket("gap_minutes"),
    }
    category_window = Window.partitionBy("feature", "category")
    n = F.col("n")
    share = F.col("share")
    is_top_label = F.col("leads")
    label_stats = (
        examples.withColumns(features)
        .unpivot("label", list(features), "feature", "category")
        .groupBy("feature", "category", "label")
        .agg(F.count("*").cast("double").alias("n"))
        .withColumn("share", n / F.sum(n).over(category_window))
        .withColumn(
            "leads",
            F.row_number().over(category_window.orderBy(n.desc(), "label")) == 1,
        )
        .groupBy("feature", "label")
        .agg(
            F.count_if(is_top_label).alias("n_categories"),
            F.sum(F.when(is_top_label, n)).alias("guessed"),
            F.sum(n * F.log(share)).alias("log_shares"),
            (F.sum(n * share) / F.sum(n)).alias("mean_share"),
            F.sum(n).alias("n"),
        )
        .withColumn("prior", n / F.sum(n).over(Window.partitionBy("feature")))
    )
    mutual_information = F.sum(F.col("log_shares") - n * F.log("prior")) / F.sum(n)
    chi_square = F.sum(n) * F.sum(F.col("mean_share") - F.col("prior"))
    return label_stats.groupBy("feature").agg(
        F.sum("n_categories").alias("n_categories"),
        F.greatest(mutual_information, F.lit(0.0)).alias("mutual_information"),
        F.greatest(chi_square, F.lit(0.0)).alias("chi_square"),
        (F.sum("guessed") / F.sum(n)).alias("rule_accuracy"),
    )


def compute_shape_distribution(examples: DataFrame) -> DataFrame:
    """Compute each shape's row count, share and rank within each label, and its lift over its overall share.

    Shapes are free text, so they are ranked by a distributed row index rather than a window partitioned by label.
    """
    counts = materialize(
        examples.groupBy("label", "shape")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "shape_rows": F.sum("n_rows").over(Window.partitionBy("shape")),
                "rarity": -F.col("n_rows"),
            }
        )
    )
    label_stats = sorted(
        counts.groupBy("label").agg(F.sum("n_rows"), F.count("*")).collect()
    )
    rank_offsets = accumulate((n_shapes for _, _, n_shapes in label_stats), initial=0)
    total_rows = sum(label_rows for _, label_rows, _ in label_stats)
    label_totals = create_local_dataframe(
        examples.sparkSession,
        [
            (label, label_rows, total_rows, next(rank_offsets))
            for label, label_rows, _ in label_stats
        ],
        "label int, label_rows bigint, all_rows bigint, shapes_before bigint",
    )
    share = F.col("n_rows") / F.col("label_rows")
    return (
        with_row_index(counts, ["label", "rarity", "shape"])
        .join(F.broadcast(label_totals), "label")
        .select(
            "label",
            "shape",
            "n_rows",
            share.alias("share"),
            (share / (F.col("shape_rows") / F.col("all_rows"))).alias("lift"),
            (F.col("row_index") - F.col("shapes_before") + 1)
            .cast("int")
            .alias("shape_rank"),
        )
    )
