"""Jobs that apply, monitor and update a clustering model on a stream of typed observations."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_position, squared_length
from skytally.functions.times import MICROS_PER_MINUTE, SECONDS_PER_DAY, utc_date
from skytally.models.clustering import Clustering
from skytally.sources.stored_table import ChangeId, StoredTable, partition_by_period
from skytally.sources.tables import SCHEMAS
from skytally.sources.workspace import create_local_dataframe
from skytally.streaming.job import RunningTotalsJob, StoredTableJob

LATE_AFTER_MINUTES = 24 * 60

_POINTS_SCHEMA = "period bigint, longitude double, latitude double, weight double"
_CENTRES_SCHEMA = "period bigint, label int, longitude double, latitude double, weight double, as_of bigint"


class _ClusteringJob(StoredTableJob):
    def __init__(self, spark: SparkSession, path: str, model: Clustering):
        super().__init__(spark, path)
        self.model = model


class ObservationLabeler(_ClusteringJob):
    """Deduplicates, labels and stores incoming rows, regardless of how late a duplicate arrives.

    Duplicates have the same ``received_at``, so each batch is checked only against the arrival-time partitions it
    touches. Deduplicating against the table itself avoids an unbounded state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Clustering,
        expected_rows: int = 10**9,
    ):
        super().__init__(spark, path, model)
        self._partitioning = partition_by_period("received_at", expected_rows)

    def _labeled(self) -> StoredTable:
        return self._table(
            "labeled", f"{SCHEMAS['typed_observations']}, label int", self._partitioning
        )

    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        table = self._labeled()
        affected_partitions = table.partitions_of(batch_df)
        stored_df = (
            table.read(affected_partitions)
            .drop("label")
            .withColumn("is_stored", F.lit(True))
        )
        # Aggregate instead of anti-joining, so that partial aggregation collapses duplicates before the shuffle.
        new_rows_df = (
            stored_df.unionByName(batch_df.withColumn("is_stored", F.lit(False)))
            .groupBy(*batch_df.columns)
            .agg(F.bool_or("is_stored").alias("is_stored"))
            .filter(~F.col("is_stored"))
        )
        table.append(
            change_id,
            self.model.assign(table.gathered(new_rows_df, affected_partitions)),
        )

    def result(self) -> DataFrame:
        return self._labeled().read()


class DailyCounts(_ClusteringJob, RunningTotalsJob):
    """Counts points per cluster and UTC day of ``ts``.

    There is no watermark, because a report must be counted even if it arrives decades late. The state is one row
    per cluster and day.
    """

    output_mode = "update"

    def _counts(self) -> StoredTable:
        schema = "label int, event_day date, n_points bigint, n_late bigint, first_ts timestamp, last_ts timestamp"
        return self._table("counts", schema, partition_by_period("first_ts"))

    def _prepare(self, df: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("ts")
        return (
            self.model.assign_points(df.filter(F.col("ts").isNotNull()))
            .groupBy("label", utc_date(F.col("ts")).alias("event_day"))
            .agg(
                F.count("*").alias("n_points"),
                F.count_if(delay_micros > LATE_AFTER_MINUTES * MICROS_PER_MINUTE).alias(
                    "n_late"
                ),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def _store(self, totals_df: DataFrame, change_id: ChangeId) -> None:
        # The aggregates are monotonic, so the max (or min) of the stored and updated rows is the latest value.
        def get_latest_totals(versions_df: DataFrame) -> DataFrame:
            max_exprs = (
                F.max(name).alias(name) for name in ("n_points", "n_late", "last_ts")
            )
            return versions_df.groupBy("label", "event_day").agg(
                *max_exprs, F.min("first_ts").alias("first_ts")
            )

        self._counts().merge(change_id, totals_df, get_latest_totals)

    def result(self) -> DataFrame:
        return self._counts().read()


class MonthlyCost(_ClusteringJob, RunningTotalsJob):
    """Tracks point-to-centre distances per UTC month of arrival. A rising ``rms`` means the model needs refitting."""

    output_mode = "complete"

    def _costs(self) -> StoredTable:
        schema = "month_start date, n_points bigint, n_unlocated bigint, sse double, rms double, max_distance double"
        return self._table("costs", schema)

    def _prepare(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("squared", self.model.nearest_squared_distance())
            .groupBy(
                F.trunc(utc_date(F.col("received_at")), "month").alias("month_start")
            )
            .agg(
                F.count("squared").alias("n_points"),
                F.count_if(F.col("squared").isNull()).alias("n_unlocated"),
                F.coalesce(F.sum("squared"), F.lit(0.0)).alias("sse"),
                F.sqrt(F.avg("squared")).alias("rms"),
                F.sqrt(F.max("squared")).alias("max_distance"),
            )
        )

    def _store(self, totals_df: DataFrame, change_id: ChangeId) -> None:
        self._costs().replace_partitions(change_id, totals_df)

    def result(self) -> DataFrame:
        return self._costs().read()


@dataclass(frozen=True)
class _WeightedCentres:
    """Cluster centres and their accumulated weights at the end of a period."""

    centres: np.ndarray
    weights: np.ndarray

    def joined_by(
        self, df: DataFrame, initial: "_WeightedCentres"
    ) -> "_WeightedCentres":
        """Update each centre to the weighted mean of itself and the points nearest to its position in ``initial``."""
        agg_exprs = [
            F.sum("weight"),
            *(F.sum(F.col("weight") * F.col(axis)) for axis in AXES),
        ]
        added_weights = np.zeros_like(self.weights)
        sums = np.zeros_like(self.centres)
        for label, *totals in (
            Clustering(initial.centres)
            .assign_points(df)
            .groupBy("label")
            .agg(*agg_exprs)
            .collect()
        ):
            added_weights[label], sums[label] = totals[0], totals[1:]
        weights = self.weights + added_weights
        moments = self.centres * self.weights[:, None] + sums
        centres = np.divide(
            moments,
            weights[:, None],
            out=self.centres.copy(),
            where=added_weights[:, None] > 0,
        )
        return _WeightedCentres(centres, weights)


class DecayedKMeans(_ClusteringJob):
    """Streaming k-means with exponentially decaying point weights.

    Points received in each period of ``period_days`` are assigned using the centres from the start of that period.
    Each centre is the weighted mean of all points ever assigned to it. A point's weight halves every
    ``half_life_days`` after its ``received_at``.

    The model is therefore independent of batch boundaries and row order. A batch for the current period processes only
    its own rows. Late data for an earlier period causes later periods to be recomputed from the stored weighted points.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Clustering,
        half_life_days: float = 730.0,
        period_days: int = 365,
    ):
        super().__init__(spark, path, model)
        if not 0 < period_days <= 500 * half_life_days:
            raise ValueError(
                "The half-life and the period must be positive, and the period at most 500 half-lives"
            )
        self._half_life = half_life_days * SECONDS_PER_DAY
        self._period = period_days * SECONDS_PER_DAY

    def _points(self) -> StoredTable:
        return self._table("points", _POINTS_SCHEMA, "period")

    def _centres(self) -> StoredTable:
        return self._table("history", _CENTRES_SCHEMA)

    def _history(self) -> tuple[dict[int, _WeightedCentres], int | None]:
        """Return each non-empty period's final state in ascending order, and the latest arrival in epoch seconds."""
        rows = sorted(self._centres().read().collect())
        history = {}
        for period, centres in groupby(rows, lambda row: row["period"]):
            values = np.array(
                [(row["longitude"], row["latitude"], row["weight"]) for row in centres]
            )
            history[period] = _WeightedCentres(values[:, :2], values[:, 2])
        return history, max((row["as_of"] for row in rows), default=None)

    def current_model(self) -> Clustering:
        """Return a model with the latest centres, for labelling other tables."""
        history, _ = self._history()
        return Clustering(history[max(history)].centres) if history else self.model

    def _prepare(self, df: DataFrame) -> DataFrame:
        seconds = F.unix_seconds("received_at")
        period = F.floor(seconds / self._period)
        end_weight = F.pow(
            0.5, ((period + 1) * self._period - seconds) / self._half_life
        )
        valid_df = df.filter(has_position() & seconds.isNotNull())
        return valid_df.select(
            period.alias("period"),
            *AXES,
            end_weight.alias("weight"),
            seconds.alias("second"),
        )

    def _inherited(
        self, history: dict[int, _WeightedCentres], period: int
    ) -> _WeightedCentres:
        """Return a period's initial state, with the weights decayed to the end of that period."""
        previous = max(
            (earlier for earlier in history if earlier < period), default=None
        )
        if previous is None:
            return _WeightedCentres(self.model.centres, np.zeros(self.model.k))
        decay_factor = 0.5 ** ((period - previous) * self._period / self._half_life)
        return _WeightedCentres(
            history[previous].centres, history[previous].weights * decay_factor
        )

    def _apply(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        first_period, latest_arrival = batch_df.agg(
            F.min("period"), F.max("second")
        ).first()
        if first_period is None or self._centres().has(change_id):
            return
        points_table, (history, as_of) = self._points(), self._history()
        points_table.append(
            change_id,
            batch_df.groupBy("period", *AXES).agg(F.sum("weight").alias("weight")),
        )
        for period in (
            period for period in points_table.partitions() if period >= first_period
        ):
            initial = self._inherited(history, period)
            if period == first_period and period in history:
                history[period] = history[period].joined_by(
                    batch_df.filter(F.col("period") == period), initial
                )
            else:
                history[period] = initial.joined_by(
                    points_table.read([period]), initial
                )

        as_of = latest_arrival if as_of is None else max(as_of, latest_arrival)
        rows = [
            (period, label, *values, as_of)
            for period, state in history.items()
            for label, values in enumerate(
                np.column_stack([state.centres, state.weights]).tolist()
            )
        ]
        self._centres().replace_partitions(
            change_id,
            create_local_dataframe(self.spark, rows, _CENTRES_SCHEMA).coalesce(1),
        )

    def result(self) -> DataFrame:
        """Return each cluster's centre, decayed ``weight`` and ``shift`` from its initial position."""
        latest_df = (
            self._centres()
            .read()
            .filter(F.col("period") == F.floor(F.col("as_of") / self._period))
        )
        weight = F.col("weight") * F.pow(
            0.5,
            (F.col("as_of") - (F.col("period") + 1) * self._period) / self._half_life,
        )
        shift = F.sqrt(
            squared_length(*(F.col(axis) - F.col(f"centre_{axis}") for axis in AXES))
        )
        return self.model.join_centres(latest_df).select(
            "label",
            *AXES,
            weight.alias("weight"),
            shift.alias("shift"),
            F.timestamp_seconds("as_of").alias("as_of"),
        )
