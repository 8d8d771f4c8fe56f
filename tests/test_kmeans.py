"""Test k-means totals, iterations and costs against a NumPy reference implementation."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.kernels.centres import condense
from skytally.models.clustering import Clustering, load_clusterings
from skytally.operators import grouped_kmeans, joins, points
from skytally.operators.k_search import search_k, search_until_plateau
from skytally.operators.kmeans import fit_kmeans, fit_restarts
from skytally.queries import clustering as queries
from skytally.queries import inputs
from tests.helpers import (
    all_squared_distances,
    assert_labelled_by_nearest_centre,
    cost,
    to_pandas,
    is_within_sampling_error,
    run_lloyd,
    places,
    read_points,
    median_reference_cost,
)

POSITIONS_SCHEMA = "longitude double, latitude double"
WEIGHTED_POINTS = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9), st.integers(1, 10**6)), min_size=1
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_exact_totals(xy, clusters):
    clusters = clusters.sort_values("label")
    assert clusters["label"].tolist() == list(range(len(clusters)))
    labels = all_squared_distances(xy, places(clusters)).argmin(axis=1)
    assert (
        clusters["n_points"].tolist()
        == np.bincount(labels, minlength=len(clusters)).tolist()
    )


@settings(deadline=None, database=None)
@given(WEIGHTED_POINTS, st.integers(1, 20))
def test_condense_preserves_weight_mean_and_small_point_sets(weighted_points, size):
    block = np.array(weighted_points, float).T * [[0.1], [0.1], [1]]
    summary = condense(block, size)
    distinct = {*map(tuple, block[:2].T)}
    assert summary.shape[1] == min(size, len(distinct))
    assert summary[2].sum() == block[2].sum()
    np.testing.assert_allclose(
        summary[:2] @ summary[2], block[:2] @ block[2], atol=1e-6
    )
    if len(distinct) <= size:
        assert {*map(tuple, summary[:2].T)} == distinct


def test_finds_centroids_of_two_squares_in_longitude_latitude_order(spark):
    corners = [
        (x + dx, y + dy)
        for x, y in [(2.0, 2.0), (22.0, 12.0)]
        for dx in (-1, 1)
        for dy in (-1, 1)
    ]
    fit = fit_kmeans(spark.createDataFrame(corners, POSITIONS_SCHEMA), k=2)
    assert fit.clusters() == [(0, 2, 2, 4, 8), (1, 22, 12, 4, 8)]
    assert fit.rms == pytest.approx(2**0.5)


def test_uses_distinct_points_as_centroids_when_fewer_than_k(spark):
    df = spark.createDataFrame(
        [(0.1, 0.7)] * 3 + [(0.0, 1.0), (-0.0, 1.0), (None, 2.0)], POSITIONS_SCHEMA
    )
    assert fit_kmeans(df, k=10).clusters() == [(0, 0, 1, 2, 0), (1, 0.1, 0.7, 3, 0)]
    search = search_k(df, range(2, 5))
    assert [step.gain for step in search.steps] == [None] * 3
    assert not search.converged


def test_extreme_outlier_forms_its_own_cluster(spark):
    df = spark.createDataFrame(
        [(1e300, -1e300), (1.0, 1.0), (3.0, 1.0)], POSITIONS_SCHEMA
    )
    assert fit_kmeans(df, k=2).clusters() == [(0, 2, 1, 2, 2), (1, 1e300, -1e300, 1, 0)]


def test_tree_reduce_merges_many_partitions(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(points, "_FAN_IN", 3)
    xy = places(read_points(medium_dir))
    fit = fit_kmeans(inputs.typed(spark, medium_dir).repartition(11), k=10)
    assert fit.n_points == len(xy)
    assert fit.sse == pytest.approx(cost(xy, fit.model.centres))
    assert fit.sse <= median_reference_cost(xy, 10)


@pytest.mark.parametrize("iterations", [1, 2])
def test_iterations_match_lloyd_on_all_points(spark, medium_dir, iterations):
    xy = places(read_points(medium_dir))
    df = inputs.typed(spark, medium_dir)
    for initial_fit, fit in zip(
        fit_restarts(df, 10, 2, 0), fit_restarts(df, 10, 2, iterations), strict=True
    ):
        np.testing.assert_allclose(
            fit.model.centres, run_lloyd(xy, initial_fit.model.centres, iterations)
        )
        assert fit.sse < initial_fit.sse


def test_k_search_ranks_restarts_by_cost_on_all_points(spark, sample_dir):
    df = inputs.typed(spark, sample_dir)
    assert search_k(df, [10], tries=3).chosen.cost == min(
        fit.sse for fit in fit_restarts(df, 10, starts=3)
    )


def test_saves_best_of_five_restarts(spark, data_dir, tmp_path):
    xy = places(read_points(data_dir))
    result = to_pandas(queries.kmeans_fit(spark, data_dir, str(tmp_path / "model")))
    assert result.groupby("start_no").size().to_dict() == dict.fromkeys(range(5), 10)
    for _, restart in result.groupby("start_no"):
        assert_exact_totals(xy, restart)
        assert restart["sse"].tolist() == pytest.approx(
            [cost(xy, places(restart))] * 10
        )
    best = result[result["is_best"]]
    assert set(best["start_no"]) == {
        result.sort_values(["sse", "start_no"])["start_no"].iloc[0]
    }
    assert best["sse"].max() <= 1.1 * median_reference_cost(xy, 10)
    assert cost(xy, run_lloyd(xy, places(best), 1)) > 0.999 * best["sse"].max()
    np.testing.assert_array_equal(
        Clustering.load(spark, str(tmp_path / "model")).centres, places(best)
    )


def test_refinement_matches_forty_lloyd_iterations(spark, data_dir):
    xy = places(read_points(data_dir))
    result = to_pandas(queries.refine_saved_centroids(spark, data_dir))
    expected = run_lloyd(xy, inputs.clustering(spark, data_dir, "fine").centres, 40)
    np.testing.assert_allclose(places(result), expected, rtol=1e-10, atol=1e-10)
    assert_exact_totals(xy, result)
    assert result["total_sse"].tolist() == pytest.approx([cost(xy, expected)] * 70)


@pytest.mark.parametrize(
    ("costs", "chosen", "converged"),
    [
        ([100, 50, 49.9, 10], 4, True),
        ([100, 99], 3, False),
        ([100, 100], 3, False),
        ([100, 110, 109.5], 4, True),
        ([100], 2, False),
        ([0, 0], 3, False),
    ],
)
def test_k_search_stops_at_first_positive_gain_below_one_percent(
    costs, chosen, converged
):
    search = search_until_plateau(
        enumerate((SimpleNamespace(sse=value) for value in costs), start=2), "sse"
    )
    assert (search.chosen.k, search.converged) == (chosen, converged)


@pytest.mark.parametrize(
    ("query", "measure", "ks"),
    [
        (queries.choose_k_sse, "sse", range(10, 21)),
        (queries.choose_k_rms, "rms", range(70, 101)),
    ],
)
def test_k_search_reports_costs_for_consecutive_k_and_saves_chosen_model(
    spark, medium_dir, tmp_path, query, measure, ks
):
    xy = places(read_points(medium_dir))
    result = to_pandas(query(spark, medium_dir, str(tmp_path / "model")))
    saved_model = Clustering.load(spark, str(tmp_path / "model"))
    np.testing.assert_array_equal(saved_model.centres, places(result[result["chosen"]]))
    steps = result.groupby("k").first()
    assert steps.index.tolist() == list(ks[: len(steps)])
    assert steps["chosen"].tolist() == [False] * (len(steps) - 1) + [True]
    assert set(result["converged"]) == {0 < steps["gain"].iloc[-1] < 0.01}
    np.testing.assert_allclose(steps["gain"], -steps[measure].pct_change())
    for k, centres in result.groupby("k"):
        sse = cost(xy, places(centres))
        assert len(centres) == k
        assert steps.loc[k, measure] == pytest.approx(
            sse if measure == "sse" else np.sqrt(sse / len(xy))
        )
    assert sse <= median_reference_cost(xy, k, fits=3)


def test_sample_fit_is_evaluated_on_all_points(spark, medium_dir):
    xy = places(read_points(medium_dir))
    result = to_pandas(queries.kmeans_from_sample(spark, medium_dir))
    assert is_within_sampling_error(result["n_sampled"].max(), len(xy), 5000 / len(xy))
    assert_exact_totals(xy, result)
    assert result["sse"].sum() == pytest.approx(cost(xy, places(result)))
    assert result["sse"].sum() <= 1.2 * median_reference_cost(xy, 10)


def assert_good_fits_per_state(points_pdf, result):
    xy_by_state = {state: places(group) for state, group in points_pdf.groupby("state")}
    assert set(result["state"]) == set(xy_by_state)
    for state, clusters in result.groupby("state"):
        distinct = np.unique(xy_by_state[state], axis=0)
        assert len(clusters) == min(3, len(distinct))
        assert_exact_totals(xy_by_state[state], clusters)
        assert clusters["sse"].sum() == pytest.approx(
            cost(xy_by_state[state], places(clusters)) if len(distinct) > 3 else 0
        )
    assert result["sse"].sum() <= 1.1 * sum(
        median_reference_cost(xy, 3) for xy in xy_by_state.values()
    )


def test_fits_each_state_independently(spark, data_dir):
    points_pdf = read_points(data_dir).query("state != ''")
    assert_good_fits_per_state(
        points_pdf, to_pandas(queries.kmeans_per_state(spark, data_dir))
    )


def test_grouped_fit_with_sharding_and_shuffle_join(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(grouped_kmeans, "_POSITIONS_PER_TASK", 40)
    monkeypatch.setattr(grouped_kmeans, "_SUMMARY_POINTS", 12)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    points_pdf = read_points(medium_dir)
    states = [*points_pdf["state"].value_counts().index[[0, 1, -1]]]
    df = inputs.typed(spark, medium_dir).where(F.col("state").isin(states))
    result = to_pandas(grouped_kmeans.fit_per_group(df, "state", k=3, max_iterations=3))
    assert_good_fits_per_state(points_pdf[points_pdf["state"].isin(states)], result)


@pytest.mark.parametrize("positions_per_task", [40, 10**6])
def test_grouped_iteration_matches_lloyd_on_all_group_points(
    spark, medium_dir, monkeypatch, positions_per_task
):
    monkeypatch.setattr(grouped_kmeans, "_POSITIONS_PER_TASK", positions_per_task)
    monkeypatch.setattr(grouped_kmeans, "_SUMMARY_POINTS", 12)
    monkeypatch.setattr(grouped_kmeans, "_TRIES", 1)
    df = inputs.typed(spark, medium_dir).where("state = 'vor'")
    xy = places(read_points(medium_dir).query("state == 'vor'"))
    initial, updated = (
        places(to_pandas(grouped_kmeans.fit_per_group(df, "state", 3, n_iter)))
        for n_iter in (0, 1)
    )
    np.testing.assert_allclose(updated, run_lloyd(xy, initial, 1))


@pytest.mark.parametrize("query", [queries.kmeans_assign, queries.kmeans_model_store])
def test_new_models_label_points_by_nearest_centroid(spark, awkward_dir, query):
    assert_labelled_by_nearest_centre(to_pandas(query(spark, awkward_dir)))


def test_centroid_arrays_match_coordinate_columns(spark, sample_dir):
    arrays_pdf = to_pandas(queries.centroid_table(spark, sample_dir))
    coordinates_pdf = to_pandas(queries.centroid_coordinates(spark, sample_dir))
    np.testing.assert_array_equal(
        np.vstack(arrays_pdf["centroid"]), places(coordinates_pdf)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.kmeans_fit,
        queries.choose_k_rms,
        queries.kmeans_from_sample,
        queries.kmeans_per_state,
        queries.kmeans_assign,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_save_preserves_precision_and_rejects_existing_path(spark, tmp_path):
    model = Clustering(np.array([[0.1 + 0.2, -1e-300], [5.0, 5.0], [5.0, 5.0]]))
    path = str(tmp_path / "model")
    model.save(spark, path)
    np.testing.assert_array_equal(Clustering.load(spark, path).centres, model.centres)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    with pytest.raises(FileNotFoundError):
        Clustering.load(spark, str(tmp_path))


def test_load_rejects_unknown_models_and_non_contiguous_labels(spark):
    catalog = spark.createDataFrame(
        [("a", 1, [0.0, 0.0])], "model string, label int, centroid array<double>"
    )
    with pytest.raises(LookupError, match="'b'"):
        load_clusterings(catalog, "b")
    with pytest.raises(ValueError, match="not 0 to k-1"):
        load_clusterings(catalog)
