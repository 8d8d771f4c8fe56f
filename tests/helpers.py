"""Assertion helpers and NumPy reference implementations of the library's algorithms."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from skytally.queries.common_sql import TYPED
from skytally.sources.tables import SCHEMAS

# The typed observations after a CSV round trip, which cannot distinguish empty strings from nulls.
TYPED_AFTER_CSV = f"SELECT * REPLACE (nullif(state, '') AS state, nullif(shape, '') AS shape) FROM {TYPED}"


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving order, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def count_rows_on_disk(directory: Path) -> int:
    """Count the rows in all Parquet part files under a directory, including superseded rows."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``rows_read`` and ``bytes_shuffled`` for the block's jobs."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def _canonicalise(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance, as summation order can vary."""
    left = _canonicalise(actual.toArrow())
    right = _canonicalise(expected)
    assert left.schema == right.schema
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            pairs = zip(left[name].to_pylist(), right[name].to_pylist(), strict=True)
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], name


def read_points(data_dir: str) -> pd.DataFrame:
    """Read the typed observations that have finite coordinates."""
    columns = "id, state, longitude + 0 AS longitude, latitude + 0 AS latitude"
    statement = f"SELECT {columns} FROM typed_observations WHERE isfinite(longitude) AND isfinite(latitude)"
    return run_sql(statement, data_dir).to_pandas()


def places(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[["longitude", "latitude"]].to_numpy()


def all_squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, 0] - other_points[:, 0]) + np.square(
        points[:, None, 1] - other_points[:, 1]
    )


def assert_labelled_by_nearest_centre(
    result: pd.DataFrame, label_col: str = "label"
) -> float:
    """Assert that each row's assigned centre is its nearest, and return the sum of squared distances."""
    has_coordinates = np.isfinite(places(result)).all(axis=1)
    assert (result[label_col].notna() == has_coordinates).all()
    assigned_centres = result.loc[
        has_coordinates, ["centre_longitude", "centre_latitude"]
    ].to_numpy()
    assert len(np.unique(assigned_centres, axis=0)) == result[label_col].nunique()
    xy = places(result[has_coordinates])
    distances = np.square(xy - assigned_centres).sum(axis=1)
    np.testing.assert_array_equal(
        distances,
        all_squared_distances(xy, np.unique(assigned_centres, axis=0)).min(axis=1),
    )
    return distances.sum()


def run_lloyd(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    for _ in range(max_iterations):
        labels, previous_centres = (
            all_squared_distances(points, centres).argmin(axis=1),
            centres,
        )
        centres = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        if np.array_equal(centres, previous_centres):
            break
    return centres


def cost(points: np.ndarray, centres: np.ndarray) -> float:
    return all_squared_distances(points, centres).min(axis=1).sum()


def median_reference_cost(points: np.ndarray, k: int, fits: int = 5) -> float:
    """Return the median cost over ``fits`` runs of standard k-means++."""
    costs, rng = [], np.random.default_rng(7)
    for _ in range(fits):
        centres = points[[rng.integers(len(points))]]
        distances = all_squared_distances(points, centres)[:, 0]
        while len(centres) < k and distances.any():
            centres = np.vstack(
                [centres, rng.choice(points, p=distances / distances.sum())]
            )
            distances = np.minimum(
                distances, all_squared_distances(points, centres[-1:])[:, 0]
            )
        costs.append(cost(points, run_lloyd(points, centres, 100)))
    return float(np.median(costs))


def is_within_sampling_error(count: int, total: int, probability: float) -> bool:
    """Return whether ``count`` is within four standard errors of the expected binomial count."""
    return abs(count - total * probability) <= 4 * np.sqrt(
        total * probability * (1 - probability)
    )
