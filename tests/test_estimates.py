"""Test silhouette scores and sketch estimates against exact computations."""

import numpy as np
import pytest

from skytally.models.clustering import Clustering
from skytally.operators.silhouettes import (
    estimate_euclidean_silhouettes,
    squared_silhouettes,
)
from skytally.operators.sketches import (
    distinct_counts,
    frequent_positions,
    quantiles_by_label,
)
from skytally.queries import cluster_quality, cluster_reports, inputs
from tests.helpers import all_squared_distances, to_pandas, places, read_points, rows

TWO_CENTRES = Clustering(np.array([[0.0, 0.0], [10.0, 0.0]]))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_force_silhouettes(xy, centres, power):
    labels = all_squared_distances(xy, centres).argmin(axis=1)
    clusters = {label: xy[labels == label] for label in np.unique(labels)}
    scores = {}
    for label, points in clusters.items():
        mean_distances = {
            other: (all_squared_distances(points, members) ** power).mean(axis=1)
            for other, members in clusters.items()
        }
        intra = mean_distances.pop(label) * len(points) / max(1, len(points) - 1)
        inter = np.min([*mean_distances.values()], axis=0)
        scores[label] = (
            ((inter - intra) / np.maximum(intra, inter)).mean()
            if len(points) > 1
            else 0.0
        )
    return scores


def test_silhouettes_match_brute_force(spark, data_dir):
    xy = places(read_points(data_dir))
    centres = inputs.clustering(spark, data_dir, "current").centres
    squared = cluster_quality.cluster_silhouette(spark, data_dir).where(
        "model = 'current'"
    )
    euclidean = cluster_quality.approx_silhouette(spark, data_dir)
    for result, power, tolerance in [(squared, 1, 1e-9), (euclidean, 0.5, 0.005)]:
        expected = brute_force_silhouettes(xy, centres, power)
        assert dict(rows(result.select("label", "silhouette"))) == pytest.approx(
            expected, abs=tolerance
        )


def test_silhouette_is_zero_for_singleton_and_null_with_only_one_cluster(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (1.0, 0.0), (9.0, 0.0)], "longitude double, latitude double"
    )
    assert rows(estimate_euclidean_silhouettes(df, TWO_CENTRES)) == [
        (0, 2, 1.0),
        (1, 1, 0.0),
    ]
    assert rows(squared_silhouettes(df, {"m": TWO_CENTRES})) == [
        ("m", 0, 2, 1.0, 2 / 3),
        ("m", 1, 1, 0.0, 2 / 3),
    ]
    assert rows(
        estimate_euclidean_silhouettes(df.where("longitude < 5"), TWO_CENTRES)
    ) == [(0, 2, None)]
    assert rows(squared_silhouettes(df.where("longitude < 5"), {"m": TWO_CENTRES})) == [
        ("m", 0, 2, None, None)
    ]


def assert_ranks_are_close(values, estimates):
    for label, feature, percentile, n_rows, estimate in rows(estimates):
        group = np.sort(
            values[feature]
            if label == -1
            else values.loc[values["label"] == label, feature]
        )
        min_rank = np.searchsorted(group, estimate, "left") + 1
        max_rank = np.searchsorted(group, estimate, "right")
        tolerance = n_rows / 1000 + 1
        assert n_rows == len(group)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * percentile / 100 <= max_rank + tolerance


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    examples = to_pandas(inputs.examples(spark, data_dir))
    estimates = cluster_reports.approx_feature_quantiles(spark, data_dir)
    assert estimates.count() == (examples["label"].nunique() + 1) * 2 * 6
    assert_ranks_are_close(examples, estimates)


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, numPartitions=9).selectExpr(
        "int(id % 2) AS label", "exp(id / 2e4) AS duration"
    )
    assert_ranks_are_close(to_pandas(df), quantiles_by_label(df, ["duration"]))


def test_small_distinct_counts_are_exact(spark, data_dir):
    points = read_points(data_dir)
    centres = inputs.clustering(spark, data_dir, "current").centres
    groups = [
        (-1, points),
        *points.groupby(all_squared_distances(places(points), centres).argmin(axis=1)),
    ]
    expected = [
        (label, len(g), len(np.unique(places(g), axis=0)), g["id"].nunique())
        for label, g in groups
    ]
    assert (
        sorted(rows(cluster_reports.approx_distinct_locations(spark, data_dir)))
        == expected
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "id % 150000 AS id", "id / 20000D AS longitude", "0D AS latitude"
    )
    baseline = sorted(
        rows(distinct_counts(df.coalesce(1), TWO_CENTRES).drop("n_points"))
    )
    np.testing.assert_allclose(
        baseline,
        [(-1, 200_000, 150_000), (0, 100_001, 100_001), (1, 99_999, 99_999)],
        rtol=0.03,
    )
    assert (
        sorted(
            rows(
                distinct_counts(df.union(df.repartition(3)), TWO_CENTRES).drop(
                    "n_points"
                )
            )
        )
        == baseline
    )


@pytest.mark.parametrize("layout", ["as stored", "sorted", "scattered"])
def test_frequent_positions_meet_error_bounds_regardless_of_partitioning(
    spark, data_dir, layout
):
    df = inputs.typed(spark, data_dir)
    df = {
        "as stored": df,
        "sorted": df.repartitionByRange(3, "longitude"),
        "scattered": df.repartition(3),
    }[layout]
    exact_counts = read_points(data_dir).value_counts(["longitude", "latitude"])
    result = to_pandas(frequent_positions(df)).set_index(["longitude", "latitude"])
    assert set(result["total_points"]) == {exact_counts.sum()}
    support = exact_counts / exact_counts.sum()
    assert (
        set(exact_counts[support >= 0.002].index)
        <= set(result.index)
        <= set(exact_counts[support >= 0.0015].index)
    )
    assert (
        (exact_counts[result.index] - result["estimated_points"])
        .between(0, 0.0005 * exact_counts.sum())
        .all()
    )


@pytest.mark.parametrize(
    "query",
    [
        cluster_quality.approx_silhouette,
        cluster_reports.approx_feature_quantiles,
        cluster_reports.approx_distinct_locations,
        cluster_reports.approx_frequent_locations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
