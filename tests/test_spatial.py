"""Test neighbour counts, sightings, state imputation, convex hulls and hotspots against brute-force references."""

import json
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.kernels.hull import area, convex_hull
from skytally.kernels.range_tree import RangeTree, Reach
from skytally.operators import neighbours
from skytally.operators.components import connected_components
from skytally.operators.filling import fill_from_nearest
from skytally.operators.hotspots import find_hotspots
from skytally.operators.neighbours import with_nearby_counts
from skytally.operators.sightings import with_sighting_numbers
from skytally.queries import inputs
from skytally.queries.cluster_reports import cluster_outlines
from skytally.queries.timeline import group_sightings
from skytally.sources import workspace
from skytally.sources.workspace import materialize
from tests.helpers import all_squared_distances, to_pandas, places, read_points, rows

COORDINATES = st.one_of(
    st.sampled_from([0.0, -0.0, 0.3, 0.4, 0.5, -0.5, 1e150]), st.floats(-2, 2)
)
SITES = st.lists(
    st.tuples(st.integers(0, 1), st.integers(-6, 6), COORDINATES, COORDINATES),
    min_size=1,
    max_size=70,
)


@settings(deadline=None, database=None)
@given(SITES)
def test_range_tree_counts_match_brute_force(sites):
    keys = np.array([site[:2] for site in sites]).T
    points = np.array([site[2:] for site in sites])
    weights = np.arange(1, len(sites) + 1)
    in_range = (keys[0, :, None] == keys[0]) & (abs(keys[1, :, None] - keys[1]) <= 2)
    expected = (in_range & (all_squared_distances(points, points) <= 0.25)) @ weights
    thresholds = Reach(np.array([0, 2]), 0.5)
    tree, subset_tree = (
        RangeTree(keys[:, ::step], points[::step].T, weights[::step], thresholds)
        for step in (1, 3)
    )
    assert tree.count(tree).tolist() == [*expected]
    assert tree.count(subset_tree).tolist() == [*expected[::3]]


@pytest.mark.parametrize("width", [0.0, 0.6, 8.0])
def test_neighbour_counts_on_dense_data_spanning_many_blocks(spark, width):
    rng, n = np.random.default_rng(3), 12_000
    reports = pd.DataFrame(
        {
            "id": np.where(rng.random(n) < 0.33, 0, rng.integers(0, 2 * n, n)),
            "minute": np.where(rng.random(n) < 0.5, 0, rng.integers(-70, 130, n)),
            "longitude": rng.uniform(0, width, n).round(2),
            "latitude": rng.uniform(0, 2, n).round(3),
        }
    )
    df = spark.createDataFrame(reports).withColumn(
        "ts", F.timestamp_seconds(F.col("minute") * 60)
    )
    result = to_pandas(with_nearby_counts(df))
    assert len(result) == n
    ids = result["id"].to_numpy()
    minutes = result["minute"].to_numpy()
    points = places(result)
    for i, n_nearby in enumerate(result["n_nearby"]):
        in_range = (all_squared_distances(points[[i]], points)[0] <= 0.25) & (
            abs(minutes - minutes[i]) <= 60
        )
        assert n_nearby == (in_range & (ids != ids[i])).sum()


@pytest.mark.parametrize(("width", "growth"), [(0.3, 2.0), (2.0, 3.1)])
def test_routed_rows_grow_subquadratically_with_density(
    spark, monkeypatch, width, growth
):
    original_route = neighbours._routed
    routed_counts = []

    def route_and_count(*args):
        routed_counts.append(original_route(*args).count())
        return original_route(*args)

    monkeypatch.setattr("skytally.operators.blocks._SITES_PER_BLOCK", 200)
    monkeypatch.setattr(neighbours, "_routed", route_and_count)
    for n in (6000, 12_000):
        positions = (
            f"{width} * rand({seed}) AS {axis}"
            for seed, axis in enumerate(["longitude", "latitude"])
        )
        with_nearby_counts(
            spark.range(0, n, 1, 1).selectExpr(
                "id", "timestamp_seconds(0) AS ts", *positions
            )
        )
    assert routed_counts[1] <= growth * routed_counts[0]


def compute_hotspots(spark, cells, degrees):
    positions = [((x + 0.5) * degrees, (y + 0.5) * degrees) for x, y in cells]
    result = find_hotspots(
        spark.createDataFrame(positions, "longitude double, latitude double"),
        degrees,
        min_points=1,
    )
    return {
        (x, y): (hotspot_x, hotspot_y, size)
        for x, y, _, hotspot_x, hotspot_y, size, _ in rows(result)
    }


def flood_fill(cells):
    unvisited, result = set(cells), {}
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            adjacent = {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= adjacent
            component += adjacent
        result |= dict.fromkeys(component, (*min(component), len(component)))
    return result


@pytest.mark.parametrize("degrees", [0.25, 0.0625])
def test_hotspots_match_flood_fill_on_long_chains(spark, degrees):
    x_limit = int(180 / degrees)
    u_shaped_chain = [
        (x, y + x % 2) for x in range(-x_limit, x_limit) for y in (200, 204)
    ]
    u_shaped_chain += [(x_limit - 1, 202), (x_limit - 1, 203)]
    antimeridian_cells = [(-x_limit, -300), (x_limit - 1, -300)]
    noise = np.argwhere(np.random.default_rng(5).random((160, 160)) < 0.4) - 100
    cells = [*u_shaped_chain, *antimeridian_cells, *map(tuple, noise.tolist())]
    assert compute_hotspots(spark, cells, degrees) == flood_fill(cells)


def test_connected_components_of_permuted_chain_and_star_graph(spark):
    chain = np.random.default_rng(10).permutation(24).tolist()
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 200))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, neighbour long"
    )
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in [*range(101, 200), 500]
    ]
    assert sorted(rows(connected_components(edges_df, materialize))) == expected


@pytest.fixture
def dense_dir(spark, tmp_path):
    """Write tightly clustered reports so that many cells' bounding boxes are only partly in range of each other."""
    rng = np.random.default_rng(6)
    centres = np.repeat(rng.uniform(-3, 3, (400, 3)) * [200, 1, 1], 6, axis=0)
    reports = pd.DataFrame(
        centres + rng.normal(0, [8, 0.04, 0.04], centres.shape),
        columns=["minute", "x", "y"],
    )
    columns = (
        "bigint(x) AS id",
        "timestamp_seconds(60 * int(minute)) AS ts",
        "x AS longitude",
        "y AS latitude",
    )
    spark.createDataFrame(reports).selectExpr(*columns).write.parquet(
        str(tmp_path / "typed_observations.parquet")
    )
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["awkward_dir", "dense_dir", "empty_dir"])
def test_sightings_match_brute_force_flood_fill(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    result = to_pandas(
        group_sightings(spark, data_dir, str(tmp_path / "points")).orderBy(
            "sighting_no"
        )
    )
    saved_df = spark.read.parquet(str(tmp_path / "points")).withColumn(
        "micros", F.unix_micros("ts")
    )
    points = to_pandas(saved_df).sort_values(["micros", "longitude", "latitude"])
    assert (
        len(points)
        == inputs.timed(spark, data_dir).where("0 * longitude * latitude = 0").count()
    )

    xy = places(points)
    micros = points["micros"].to_numpy()
    labels = np.full(len(points), -1)
    while (labels < 0).any():
        queue = [(labels < 0).argmax()]
        label = labels.max() + 1
        for i in queue:
            in_range = (all_squared_distances(xy[[i]], xy)[0] <= 0.25) & (
                abs(micros - micros[i]) <= 3600e6
            )
            queue += np.flatnonzero(in_range & (labels < 0)).tolist()
            labels[in_range] = label
    assert points["sighting_no"].tolist() == labels.tolist()
    groups = points.groupby("sighting_no")
    expected = [
        groups["ts"].min(),
        groups["ts"].max(),
        groups.size(),
        groups["id"].nunique(),
    ]
    assert [result[name].tolist() for name in result.columns[1:5]] == [
        values.tolist() for values in expected
    ]
    np.testing.assert_allclose(
        result.iloc[:, 5:], groups[["longitude", "latitude"]].mean(), atol=1e-9
    )


def test_materialized_rows_grow_at_most_linearly_with_density(spark, monkeypatch):
    original_write = workspace._written
    written_counts = []

    def write_and_count(df, path):
        written_df = original_write(df, path)
        written_counts[-1] += written_df.count()
        return written_df

    monkeypatch.setattr(workspace, "_written", write_and_count)
    columns = (
        "timestamp_seconds(int(36000 * rand(0))) AS ts",
        "5 * rand(9) AS longitude",
        "5 * rand(99) AS latitude",
    )
    for n in (1000, 8000):
        written_counts.append(0)
        with_sighting_numbers(spark.range(0, n, 1, 1).selectExpr("id", *columns))
    assert written_counts[1] <= 8 * written_counts[0]
    assert written_counts[1] <= 6 * 8000


@pytest.fixture
def small_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 70)
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(("minutes", "radius"), [(60, 0.5), (45, 0.74)])
def test_sightings_span_tile_and_batch_boundaries(
    spark, small_batches, minutes, radius
):
    rng = np.random.default_rng(8)
    clusters = np.repeat(rng.uniform(-3, 3, (300, 3)) * [200, 1, 1], 8, axis=0)
    clusters += rng.normal(0, [8, 0.05, 0.05], clusters.shape)
    chains = [
        (5000 + 40 * i, step * i, -step * i) for i in range(150) for step in (0.3, -0.3)
    ]
    threshold_cases = [
        (-3840 - minutes, -1e-20, 0.0),
        (-3840, radius, -0.0),
        (-3840 + minutes + 1, radius, 0.0),
    ]
    interior_link_cases = [
        (-6000 + i, x, 5.0) for i, x in enumerate([5.01, 5.74, 5.24, 5.51, 5.0, 5.74])
    ]
    interior_link_cases += [
        (-7200 + i, x, 5.0) for i, x in enumerate([5.01, 5.99, 5.24, 5.76, 5.0, 5.99])
    ]
    outliers = [
        (i, x, 0.4 * i)
        for x in (1e150, -1e150, 2.0**57, 2.0**57 + 32, 2.0**51 + 0.5, 2.0**51)
        for i in (-1, 0)
    ]
    data = np.vstack(
        [
            clusters,
            clusters[::50],
            chains,
            threshold_cases,
            interior_link_cases,
            outliers,
        ]
    )
    reports = pd.DataFrame(data, columns=["minute", "longitude", "latitude"]).astype(
        {"minute": int}
    )
    df = spark.createDataFrame(reports).withColumn(
        "ts", F.timestamp_seconds(F.col("minute") * 60)
    )
    points = to_pandas(with_sighting_numbers(df, minutes, radius)).sort_values(
        ["minute", "longitude", "latitude"]
    )
    assert len(points) == len(reports)

    xy = places(points)
    times = points["minute"].to_numpy()
    labels = np.full(len(points), -1)
    adjacency = (all_squared_distances(xy, xy) <= radius**2) & (
        abs(times[:, None] - times) <= minutes
    )
    while (labels < 0).any():
        frontier = [(labels < 0).argmax()]
        label = labels.max() + 1
        while len(frontier):
            labels[frontier] = label
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    assert points["sighting_no"].tolist() == labels.tolist()


def test_imputation_finds_all_nearest_donors_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("skytally.operators.blocks._SITES_PER_BLOCK", 50)
    rng = np.random.default_rng(7)
    reports = pd.DataFrame(
        (rng.standard_cauchy((3000, 2)) * 8).round() / 32 + 5,
        columns=["longitude", "latitude"],
    )
    reports["given"] = rng.choice(["a", "b", "c", " "], len(reports))
    filled = to_pandas(
        fill_from_nearest(
            spark.createDataFrame(reports).withColumn("state", F.col("given")), "state"
        )
    )
    donors = reports[reports["given"] != " "]
    assert len(filled) == len(reports) and set(filled["status"]) == {
        "given",
        "filled",
        "unknown",
    }
    for row in filled[filled["given"] == " "].itertuples():
        sq_dists = all_squared_distances(
            np.array([[row.longitude, row.latitude]]), places(donors)
        )[0]
        assert row.state == (
            donors["given"][sq_dists == sq_dists.min()].mode().min()
            if sq_dists.min() <= 0.25
            else None
        )


def assert_is_hull(vertices: list, points: list):
    """Assert that all points lie on or left of each edge, and the vertices are input points with no three collinear."""
    exact_vertices = [tuple(map(Fraction, vertex)) for vertex in vertices]
    assert (
        vertices[0] == min(points)
        and max(points) in vertices
        and all(vertex in points for vertex in vertices)
    )
    for (ax, ay), (bx, by) in zip(
        exact_vertices, exact_vertices[1:] + exact_vertices[:1], strict=True
    ):
        cross_products = {
            (x, y): (bx - ax) * (Fraction(y) - ay) - (by - ay) * (Fraction(x) - ax)
            for x, y in points
        }
        assert min(cross_products.values()) == 0
        assert sum(cross_products[tuple(vertex)] == 0 for vertex in vertices) == min(
            2, len(vertices)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1),
    st.sampled_from([1.0, 0.1]),
)
def test_convex_hull_returns_exactly_the_extreme_points(lattice_points, step):
    points = np.array(lattice_points) * step
    assert_is_hull(convex_hull(points.T).T.tolist(), points.tolist())


def test_outlines_enclose_clusters_and_export_to_geojson(spark, awkward_dir, tmp_path):
    assert area(np.array([[0.0, 4.0, 4.0, 1.0], [0.0, 0.0, 2.0, 2.0]])) == 7
    inputs.typed(spark, awkward_dir).repartition(3).write.parquet(
        str(tmp_path / "typed_observations.parquet")
    )
    (tmp_path / "saved_centroids.parquet").symlink_to(
        f"{awkward_dir}/saved_centroids.parquet"
    )
    result = to_pandas(
        cluster_outlines(spark, str(tmp_path), str(tmp_path / "map.geojson")).orderBy(
            "label", "corner_no"
        )
    )
    xy = places(
        read_points(awkward_dir).query("abs(longitude) <= 180 and abs(latitude) <= 90")
    )
    labels = all_squared_distances(
        xy, inputs.clustering(spark, awkward_dir, "fine").centres
    ).argmin(axis=1)
    features = json.loads((tmp_path / "map.geojson").read_text())["features"]
    assert set(result["label"]) == set(labels)
    for (label, vertices), feature in zip(
        result.groupby("label"), features, strict=True
    ):
        assert_is_hull(
            places(vertices).tolist(), np.unique(xy[labels == label], axis=0).tolist()
        )
        expected = {
            "label": label,
            "area": area(places(vertices).T),
            "n_points": (labels == label).sum(),
        }
        assert (
            feature["properties"]
            == expected
            == vertices[list(expected)].drop_duplicates().to_dict("records")[0]
        )
