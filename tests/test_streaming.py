"""Tests for streaming jobs with out-of-order micro-batches, mid-batch failures and restarts."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skytally.models.clustering import Clustering
from skytally.queries import inputs, streams
from skytally.queries.common_sql import POINTS
from skytally.queries.files import CSV_SCAN_SQL
from skytally.queries.scoring import SCORE_NEW_ROWS_SQL
from skytally.sources.locations import Location
from skytally.sources.tables import stream_files, stream_table
from skytally.streaming.clusters import (
    DailyCounts,
    DecayedKMeans,
    MonthlyCost,
    ObservationLabeler,
)
from skytally.streaming.ingest import CsvIngest
from skytally.streaming.job import create_aggregation_session
from skytally.streaming.scoring import RowScorer
from skytally.streaming.timeline import EventGaps, StateBursts
from tests.helpers import (
    all_squared_distances,
    assert_same_rows,
    collect_column,
    to_pandas,
    places,
    rows,
    count_rows_on_disk,
    run_sql,
    utc,
)

TYPED_TABLE = "typed_observations"


class StreamHarness:
    """Manage a streaming job's source and output directories, with support for replaying its last batch."""

    def __init__(self, spark, base_dir: Path):
        self._spark = spark
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()
        self.output = str(base_dir / "job")

    def deliver(self, table: pa.Table) -> None:
        pq.write_table(table, self._inbox / f"{len([*self._inbox.iterdir()])}.parquet")

    def stream(self, table_name: str = TYPED_TABLE):
        return stream_files(
            self._spark, str(self._inbox), table_name, bytes_per_batch=1
        )

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing results and committing the batch."""
        commits_dir = Path(self.output, "checkpoint/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_interrupted(self, make_job, data_dir: str, table_name: str):
        first_batch, *remaining_batches = shuffled_parts(
            pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        self.deliver(first_batch)
        make_job().catch_up(self.stream(table_name))
        self.forget_last_batch()
        for batch in remaining_batches:
            self.deliver(batch)
        return make_job().catch_up(self.stream(table_name))


def shuffled_parts(table: pa.Table) -> Iterator[pa.Table]:
    """Randomly split the table into two large batches, an empty batch and a three-row batch."""
    shuffled_indices = np.random.default_rng(4).permutation(len(table))
    return (
        table.take(indices)
        for indices in np.split(shuffled_indices, [len(table) // 2, -3, -3])
    )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "statement", "needs_model"),
    [
        pytest.param(
            ObservationLabeler, streams.STREAM_LABEL_OBSERVATIONS_SQL, True, id="labels"
        ),
        pytest.param(
            DailyCounts,
            streams.STREAM_DAILY_CLUSTER_COUNTS_SQL,
            True,
            id="daily counts",
        ),
        pytest.param(MonthlyCost, streams.STREAM_CLUSTER_COST_SQL, True, id="cost"),
        pytest.param(EventGaps, streams.STREAM_EVENT_GAPS_SQL, False, id="gaps"),
        pytest.param(StateBursts, streams.STREAM_STATE_BURSTS_SQL, False, id="bursts"),
    ],
)
def test_batching_and_replays_do_not_change_result(
    spark, feed, awkward_dir, job, statement, needs_model
):
    models = [inputs.clustering(spark, awkward_dir, "current")] if needs_model else []
    result_df = feed.run_interrupted(
        lambda: job(spark, feed.output, *models), awkward_dir, TYPED_TABLE
    )
    assert_same_rows(result_df, run_sql(statement, awkward_dir))


def test_stream_limits_state_partitions_without_changing_parent_session(
    spark, feed, sample_dir
):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.shuffle.partitions", 5000)
    job = MonthlyCost(
        parent_session,
        feed.output,
        inputs.clustering(parent_session, sample_dir, "current"),
    )
    query = job.start(
        stream_table(
            create_aggregation_session(parent_session), sample_dir, TYPED_TABLE
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 16
    finally:
        query.stop()
    assert parent_session.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert_same_rows(job.result(), run_sql(streams.STREAM_CLUSTER_COST_SQL, sample_dir))


def test_each_line_is_written_exactly_once_to_clean_table_or_quarantine(
    spark, feed, awkward_dir
):
    clean_df = feed.run_interrupted(
        lambda: CsvIngest(spark, feed.output), awkward_dir, "observation_lines"
    )
    assert_same_rows(clean_df, run_sql(streams.STREAM_INGEST_CSV_SQL, awkward_dir))
    quarantine_df = CsvIngest(spark, feed.output).quarantine()
    expected_ids = run_sql(CSV_SCAN_SQL, awkward_dir)["line_id"].to_pylist()
    assert sorted(
        collect_column(clean_df, "line_id") + collect_column(quarantine_df, "line_id")
    ) == sorted(expected_ids)
    assert all(
        line and reasons
        for line, reasons in rows(quarantine_df.select("line", "reasons"))
    )


def test_failure_between_predictions_and_totals_writes_duplicates_neither(
    spark, feed, awkward_dir, monkeypatch
):
    job = RowScorer(
        spark, feed.output, inputs.live_classifier(spark, awkward_dir).network
    )
    original_write_json = Location.write_json

    def fail_on_second_totals_commit(file: Location, content: dict) -> None:
        if "/totals/" in file.path and content["version"] == 2:
            raise InterruptedError
        original_write_json(file, content)

    for batch in shuffled_parts(pq.read_table(f"{awkward_dir}/feature_rows.parquet")):
        feed.deliver(batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "write_json", fail_on_second_totals_commit)
        job.catch_up(feed.stream("feature_rows"))
    assert_same_rows(
        job.catch_up(feed.stream("feature_rows")),
        run_sql(streams.STREAM_SCORE_ROWS_SQL, awkward_dir),
    )
    assert_same_rows(job.predictions(), run_sql(SCORE_NEW_ROWS_SQL, awkward_dir))


def test_late_row_merges_bursts_across_period_boundary(spark, feed):
    def process_batch(*timestamps):
        feed.deliver(
            pa.table(
                {
                    "state": ["vor"] * len(timestamps),
                    "ts": [utc(ts) for ts in timestamps],
                }
            )
        )
        return sorted(rows(StateBursts(spark, feed.output).catch_up(feed.stream())))

    assert len(process_batch(*["1969-12-31 23:30"] * 3, *["1970-01-01 00:30"] * 3)) == 2
    assert process_batch("1970-01-01 00:00") == [
        ("vor", utc("1969-12-31 23:30"), utc("1970-01-01 00:30"), 7)
    ]


def test_point_weights_decay_and_model_persists_across_restarts(spark, feed):
    initial_model = Clustering(np.array([[0.0, 0.0], [500.0, 0.0]]))

    def process_batch(day, *longitudes):
        n = len(longitudes)
        feed.deliver(
            pa.table(
                {
                    "longitude": longitudes,
                    "latitude": [0.0] * n,
                    "received_at": [utc(day)] * n,
                }
            )
        )
        job = DecayedKMeans(spark, feed.output, initial_model, half_life_days=1)
        return sorted(
            rows(
                job.catch_up(feed.stream()).select(
                    "label", "longitude", "weight", "shift"
                )
            )
        )

    assert process_batch("2020-01-01", 1.0, 1.0, 3.0, 3.0) == [
        (0, 2, 4, 2),
        (1, 500, 0, 0),
    ]
    feed.forget_last_batch()
    assert process_batch("2020-01-03", 10.0, np.nan) == [(0, 6, 2, 6), (1, 500, 0, 0)]
    assert process_batch("2020-01-02", 1.0) == [(0, 5, 2.5, 5), (1, 500, 0, 0)]
    assert DecayedKMeans(
        spark, feed.output, initial_model
    ).current_model().centres.tolist() == [[5, 0], [500, 0]]


def expected_decayed_centres(data_dir: str, centroids: np.ndarray) -> np.ndarray:
    """Return each centroid's longitude, latitude and weight after one update per 365-day arrival period."""
    statement = f"SELECT longitude, latitude, floor(epoch(received_at)) / 86400 AS day FROM {POINTS}"
    points = run_sql(statement, data_dir).to_pandas()
    weights = np.zeros(len(centroids))
    for _, period_points in points.groupby(points["day"] // 365):
        labels = all_squared_distances(places(period_points), centroids).argmin(axis=1)
        centroids = centroids.copy()
        for label, members in period_points.groupby(labels):
            decayed_weights = np.append(
                0.5 ** ((points["day"].max() - members["day"]) / 730), weights[label]
            )
            centroids[label], weights[label] = (
                np.average([*places(members), centroids[label]], 0, decayed_weights),
                decayed_weights.sum(),
            )
    return np.column_stack([centroids, weights])


def test_decayed_centroids_match_reference_regardless_of_batching(
    spark, feed, sample_dir
):
    model = inputs.clustering(spark, sample_dir, "current")
    multi_batch_df = feed.run_interrupted(
        lambda: DecayedKMeans(spark, feed.output, model), sample_dir, TYPED_TABLE
    )
    for result_df in (streams.stream_kmeans(spark, sample_dir), multi_batch_df):
        actual = to_pandas(
            result_df.orderBy("label").select("longitude", "latitude", "weight")
        )
        np.testing.assert_allclose(
            actual, expected_decayed_centres(sample_dir, model.centres), rtol=1e-9
        )


@pytest.mark.parametrize("job", [EventGaps, StateBursts])
def test_sparse_batch_has_bounded_write_amplification(spark, feed, medium_dir, job):
    table = pq.read_table(f"{medium_dir}/{TYPED_TABLE}.parquet")
    row_counts = []
    for is_late in (False, True):
        feed.deliver(table.filter((np.arange(len(table)) % 100 == 0) == is_late))
        job(spark, feed.output).catch_up(feed.stream())
        row_counts.append(count_rows_on_disk(Path(feed.output)))
    assert row_counts[0] < row_counts[1] < 1.03 * row_counts[0]


def test_ingest_handles_extra_fields_and_unicode_noncharacters(spark, feed):
    # Synthetic test data.
    format_line = "{},3/5/2001 9:05,vor,{},60,1,2,note".format
    lines = [
        format_line(1, "orb") + ",x" * 21_000,
        format_line(2, "o\uffffrb"),
        format_line("\ufeff3", "orb"),
    ]
    feed.deliver(
        pa.table({"line_id": [1, 2, 3], "file_name": ["a.csv"] * 3, "line": lines})
    )
    clean_df = CsvIngest(spark, feed.output).catch_up(feed.stream("observation_lines"))
    assert rows(clean_df.orderBy("line_id").select("id", "shape")) == [
        (1, "orb"),
        (2, "o\uffffrb"),
        (None, "orb"),
    ]
