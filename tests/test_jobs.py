"""End-to-end tests of the jobs, run through the query functions and the CLI."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from skytally.cli import main
from skytally.models.clustering import Clustering
from skytally.queries import clustering
from skytally.queries.common_sql import EXAMPLES
from skytally.queries.timeline import OBSERVATION_GAPS_SQL
from tests.helpers import (
    TYPED_AFTER_CSV,
    assert_labelled_by_nearest_centre,
    assert_same_rows,
    to_pandas,
    places,
    read_points,
    run_sql,
    median_reference_cost,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw_csv(sample_dir, tmp_path):
    pyarrow.csv.write_csv(
        run_sql("FROM raw_observations", sample_dir), tmp_path / "raw.csv"
    )
    return tmp_path / "raw.csv"


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a function that runs the CLI on the test Spark session and parses its JSON report."""
    monkeypatch.setattr("skytally.cli.get_session", lambda: spark)

    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def read_parts(folder: Path) -> pd.DataFrame:
    return pd.concat(pd.read_csv(part) for part in folder.glob("part-*"))


def test_clustering_preserves_gap_table_and_assigns_low_cost_labels(spark, data_dir):
    result = clustering.cluster_observations(spark, data_dir)
    expected = run_sql(OBSERVATION_GAPS_SQL, data_dir)
    assert_same_rows(result.select(*expected.column_names), expected)
    labeled = to_pandas(result)
    assert labeled["label"].nunique() == 10
    assert assert_labelled_by_nearest_centre(labeled) <= 1.1 * median_reference_cost(
        places(labeled.dropna(subset="label")), 10
    )


def test_cluster_in_place_preserves_rows_and_values(spark, data_dir):
    result = clustering.cluster_file_in_place(spark, data_dir)
    original = run_sql(TYPED_AFTER_CSV, data_dir)
    assert_same_rows(result.select(*original.column_names), original)
    labeled = to_pandas(result)
    (k,) = set(labeled["k"])
    assert labeled["cluster"].max() < k <= 100
    assert assert_labelled_by_nearest_centre(
        labeled, "cluster"
    ) <= median_reference_cost(places(read_points(data_dir)), k, fits=3)


@pytest.mark.parametrize(
    "query",
    [
        clustering.cluster_observations,
        clustering.cluster_file_in_place,
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_cli_validate_and_clean(run, raw_csv, tmp_path):
    n_rows = len(pd.read_csv(raw_csv))
    report = run("validate", raw_csv)
    assert {
        row["n_missing"] + row["n_invalid"] + row["n_zero"] + row["n_good"]
        for row in report
    } == {n_rows}
    assert sum(run("clean", raw_csv, tmp_path / "out").values()) == n_rows
    with pytest.raises(SystemExit, match="already exists"):
        run("cluster", raw_csv, tmp_path / "out")
    with pytest.raises(SystemExit, match="is not numeric"):
        run("cluster-in-place", raw_csv)
    with pytest.raises(SystemExit, match="no CSV file"):
        run("clean-in-place", tmp_path / "absent.csv")


def test_cluster_in_place_preserves_raw_text_and_is_idempotent(run, tmp_path):
    path = tmp_path / "places.csv"
    path.write_text(
        "post.code,latitude,longitude\n007,1,1.50\n008,3,1.50\n009,1,9e1\n010,,\nNA,NA,2\n"
    )
    expected = "post.code,latitude,longitude,cluster\n007,1,1.50,0\n008,3,1.50,0\n009,1,9e1,1\n010,,,\nNA,NA,2,\n"
    for _ in range(2):
        report = run("cluster-in-place", path, "--k", "1-2", "--single-file")
        assert path.read_text() == expected
    assert ([step["k"] for step in report["tried"]], report["converged"]) == (
        [1, 2],
        False,
    )


def test_cluster_in_place_fails_on_extra_fields(run, tmp_path):
    path = tmp_path / "places.csv"
    content = "latitude,longitude,note\n1,2,a\n1,2,a,,c\n"
    path.write_text(content)
    with pytest.raises(SystemExit, match="more fields than the header"):
        run("cluster-in-place", path, "--k", "1")
    assert path.read_text() == content


def test_label_folder_in_place_preserves_fields_and_is_idempotent(spark, run, tmp_path):
    header = "id,datetime,state,shape,duration,latitude,longitude,note"
    folder = tmp_path / "deliveries"
    folder.mkdir()
    # Synthetic input: a short row, a missing-value marker, extra fields, and a file with no data rows.
    (folder / "a b+%.csv").write_text(
        f'{header}\n1,n/a\n2,,NA,,,1,9,"x,y",more,"a""b"\n'
    )
    (folder / "blank.csv").write_text(f"{header}\n \n")
    Clustering(np.array([[0.0, 0.0], [10.0, 0.0]])).save(spark, str(tmp_path / "model"))
    for _ in range(2):
        assert (
            run("label-in-place", tmp_path / "model", folder, "--missing", "n/a")[
                "files"
            ]
            == 2
        )
        assert (folder / "blank.csv").read_text() == f"{header},surplus,cluster\n"
        lines = (folder / "a b+%.csv").read_text().splitlines()
        assert lines == [
            f"{header},surplus,cluster",
            "1,,,,,,,,,",
            '2,,NA,,,1,9,"x,y","more,""a""""b""",1',
        ]


def test_cli_merge_and_stream(run, sample_dir, tmp_path):
    counts_sql = (
        "SELECT count(ts) AS timed, count(DISTINCT ts) AS times FROM typed_observations"
    )
    (ts_counts,) = run_sql(counts_sql, sample_dir).to_pylist()
    (raw_counts,) = run_sql(
        "SELECT count(DISTINCT id) AS reports FROM raw_observations", sample_dir
    ).to_pylist()
    assert (
        run("upsert", f"{sample_dir}/raw_observations.parquet", tmp_path / "reports")
        == raw_counts
    )
    assert run("compact", tmp_path / "reports") == {"unused_folders": []}
    with pytest.raises(SystemExit, match="no stored table"):
        run("compact", tmp_path / "absent")
    changes = run(
        "merge-gaps", f"{sample_dir}/typed_observations.parquet", tmp_path / "gaps"
    )
    assert changes == {"inserted": ts_counts["timed"]}
    assert run("stream", "gaps", f"{sample_dir}/typed_*", tmp_path / "stream") == {
        "result_rows": ts_counts["times"]
    }
    with pytest.raises(SystemExit, match="needs --model"):
        run("stream", "cost", sample_dir, tmp_path / "cost")


def test_cli_lists_and_runs_queries(run, sample_dir, tmp_path):
    assert "longest silences" in run("queries")["longest_gaps"]
    run("query", "cluster_costs", sample_dir, tmp_path / "costs")
    assert sorted(pd.read_parquet(tmp_path / "costs")["k"]) == [4, 10, 10, 70, 100]
