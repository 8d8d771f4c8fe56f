"""Tests that check queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import timedelta

import pytest

from skytally.queries import cluster_quality, features, files, timeline
from skytally.sources.tables import SCHEMAS
from tests.helpers import rows, utc

NOON = utc("1969-12-31 12:00")


def at(minutes: float):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of dicts. Missing columns default to null."""

    def run_query(query, **tables) -> list[tuple]:
        centroid_longitudes = {"current": [0.0, 10.0], "archive": [0.0, 4.0]}
        tables["saved_centroids"] = [
            {"model": model, "label": label, "centroid": [x, 0.0]}
            for model, longitudes in centroid_longitudes.items()
            for label, x in enumerate(longitudes)
        ]
        for name, records in tables.items():
            spark.createDataFrame(records, SCHEMAS[name]).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return sorted(rows(query(spark, str(tmp_path))))

    return run_query


def make_observations(*reports: tuple[int, float, float]) -> list[dict]:
    """Build typed observation records from (id, minute offset, longitude) tuples."""
    return [
        {"id": i, "ts": at(minute), "longitude": float(x), "latitude": 0.0}
        for i, minute, x in reports
    ]


def test_burst_requires_three_distinct_ids_and_allows_gap_of_exactly_one_hour(run):
    burst = [(1, 0, 0), (1, 60, 1), (2, 120, 0), (3, 121, 0)]
    after_timeout = [(4, 182, 0)]
    two_ids_only = [(5, 0, 9), (5, 1, 9), (6, 2, 9)]
    actual = run(
        timeline.cluster_bursts,
        typed_observations=make_observations(*burst, *after_timeout, *two_ids_only),
    )
    assert actual == [(0, at(0), at(121), 4, 3)]


def test_transitions_are_ordered_by_timestamp_then_id(run):
    reports = make_observations(
        (1, 0, 0), (3, 10, 9), (2, 10, 0), (4, 40, 0), (5, 42, 9)
    )
    actual = run(timeline.cluster_transitions, typed_observations=reports)
    assert actual == [(0, 0, 1, 1 / 3, 10), (0, 1, 2, 2 / 3, 1), (1, 0, 1, 1, 30)]


def test_longest_gaps_groups_by_end_year_and_ignores_invalid_rows(run):
    valid_row = dict.fromkeys(
        ["state", "shape", "duration", "latitude", "longitude"], "1"
    )
    timestamps = ["12/31/2000 23:00", "1/1/2001 1:00", "1/1/2001 1:00", "1/1/2001 4:00"]
    reports = [valid_row | {"datetime": ts} for ts in timestamps] + [
        valid_row | {"datetime": "1/1/2001 2:00", "duration": "0"}
    ]
    assert run(timeline.longest_gaps, raw_observations=reports) == [
        (2001, 1, utc("2001-01-01 01:00"), utc("2001-01-01 04:00"), 180),
        (2001, 2, utc("2000-12-31 23:00"), utc("2001-01-01 01:00"), 120),
    ]


def test_adjusted_rand_index_for_five_points(run):
    # Of 10 pairs, 4 share a cluster in each clustering and 2 in both, so ARI = (2 - 1.6) / (4 - 1.6).
    actual = run(
        cluster_quality.compare_clusterings,
        typed_observations=make_observations(*((1, 0, x) for x in (0, 1, 3, 8, 9))),
    )
    assert actual == [
        (0, 0, 2, 1, 1 / 6),
        (1, 0, 1, 1 / 3, 1 / 6),
        (1, 1, 2, 2 / 3, 1 / 6),
    ]


def test_label_signal_for_predictive_independent_and_constant_features(run):
    examples = [
        {
            "id": 1,
            "shape": shape,
            "duration": duration,
            "gap_minutes": "5",
            "label": label,
        }
        for shape, label in (("orb", "0"), ("ring", "1"))
        for duration in ("9.9", "10")
    ]
    assert run(features.feature_label_signal, labeled_observations=examples) == [
        ("duration", 2, 0, 0, 0.5),
        ("gap_minutes", 1, 0, 0, 0.5),
        ("shape", 2, pytest.approx(math.log(2)), 4, 1),
    ]


def test_positional_join_pairs_rows_and_drops_unmatched(run):
    reports = [
        {"id": i, "received_at": at(minute)} for i, minute in ((1, 9), (7, 0), (2, 0))
    ]
    feature_rows = [{"row_id": 50, "col1": 0.5}, {"row_id": -3, "col2": 1.5}]
    actual = run(
        timeline.positional_join, typed_observations=reports, feature_rows=feature_rows
    )
    assert actual == [(2, at(0), -3, None, 1.5, None), (7, at(0), 50, 0.5, None, None)]


def test_elapsed_minutes_floors_both_timestamps_even_before_epoch(run):
    timestamps = [(at(0.01), at(1.5)), (at(3), at(0)), (None, at(0))]
    reports = [
        {"id": i, "ts": ts, "received_at": received_at}
        for i, (ts, received_at) in enumerate(timestamps)
    ]
    assert [
        row[-1] for row in run(timeline.elapsed_minutes, typed_observations=reports)
    ] == [1.5, -3, None]


def test_single_value_widens_inferred_column_type(run):
    lines = [
        {"file_name": "a.csv", "line": line}
        for line in ("1,,NA,7,5, 1", '"-2",,null,x,.5,9223372036854775808')
    ]
    actual = {
        row[1]: row[2:] for row in run(files.csv_infer_types, observation_lines=lines)
    }
    assert [
        actual[name] for name in ("id", "state", "shape", "duration", "latitude")
    ] == [
        ("bigint", 2, 0),
        ("string", 0, 2),
        ("string", 2, 0),
        ("double", 2, 0),
        ("double", 2, 0),
    ]
