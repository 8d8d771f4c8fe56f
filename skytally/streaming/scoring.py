"""Streaming inference on feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.models.network import Network
from skytally.sources.stored_table import ChangeId, StoredTable
from skytally.sources.tables import FEATURE_ROW_INPUTS
from skytally.sources.workspace import cached
from skytally.streaming.job import StoredTableJob

# Sentinel label for counting rows with a missing or infinite input.
UNSCORED = -1


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("predicted_label").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("probability_sum").alias("probability_sum"),
        F.min("min_probability").alias("min_probability"),
    )


class RowScorer(StoredTableJob):
    """Stores each row's prediction and maintains running totals per predicted cluster."""

    def __init__(self, spark: SparkSession, path: str, network: Network):
        super().__init__(spark, path)
        self._network = network

    def _predictions(self) -> StoredTable:
        return self._table(
            "predictions", "row_id bigint, prediction double, probability double"
        )

    def _totals(self) -> StoredTable:
        schema = "predicted_label int, n_rows bigint, probability_sum double, min_probability double"
        return self._table("totals", schema)

    def _prepare(self, df: DataFrame) -> DataFrame:
        return self._network.score(df, FEATURE_ROW_INPUTS).select(
            "row_id", "prediction", "probability"
        )

    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        with cached(batch_df) as scored_df:
            self._predictions().append(change_id, scored_df)
            increments_df = scored_df.select(
                F.coalesce(F.col("prediction").cast("int"), F.lit(UNSCORED)).alias(
                    "predicted_label"
                ),
                F.lit(1).alias("n_rows"),
                F.col("probability").alias("probability_sum"),
                F.col("probability").alias("min_probability"),
            )
            self._totals().merge(change_id, increments_df, _merge_totals)

    def predictions(self) -> DataFrame:
        """Return the predictions for all rows scored so far."""
        return self._predictions().read()

    def result(self) -> DataFrame:
        """Return the row count and the mean and minimum probability per predicted cluster."""
        mean_probability = (F.col("probability_sum") / F.col("n_rows")).alias(
            "mean_probability"
        )
        return (
            self._totals()
            .read()
            .select("predicted_label", "n_rows", mean_probability, "min_probability")
        )
