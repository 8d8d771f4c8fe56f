"""Test properties of the executed physical plans that affect query scalability."""

import re

import pytest

from skytally.operators.cleaning import clean
from skytally.operators.csv_lines import split_lines
from skytally.queries import (
    cleaning,
    cluster_quality,
    cluster_reports,
    scoring,
    timeline,
)
from skytally.sources.tables import read_table
from skytally.sources.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


@pytest.mark.parametrize(
    "query", [timeline.row_index, timeline.gaps_by_state, timeline.observation_gaps]
)
def test_global_ordering_uses_one_multi_partition_shuffle(
    spark, medium_dir, plan_of, query
):
    plan = plan_of(query(spark, medium_dir))
    assert find_shuffles(plan) == ["shufflepartitionidpassthrough"]
    assert "Join" not in plan
    assert "from_json" not in plan


def test_cleaning_parses_each_value_once(spark, sample_dir, plan_of):
    plan = plan_of(
        clean(split_lines(read_table(spark, sample_dir, "observation_lines")))
    )
    assert (
        plan.count("regexp_replace"),
        plan.count("gettimestamp"),
        find_shuffles(plan),
    ) == (1, 1, [])


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_new_rows,
        cluster_quality.audit_stored_labels,
        cluster_quality.centroid_residuals,
    ],
)
def test_small_model_scoring_avoids_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert find_shuffles(plan) == []
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(cluster_quality.cluster_costs(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "GreaterThan(longitude,-Infinity)" in plan
    assert "ReadSchema: struct<latitude:double,longitude:double>" in plan


def test_outliers_apply_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        plan_of(cluster_quality.cluster_outliers(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        timeline.longest_gaps,
        timeline.cluster_gap_summary,
        cluster_reports.cluster_monthly_activity,
        cluster_reports.cluster_map_grid,
        scoring.network_accuracy,
    ],
)
def test_branching_plans_scan_table_once(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("NestedLoop|Cartesian", plan)


def test_cluster_profile_scans_observations_once(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(
        "skytally.operators.cluster_reports.materialize", record_plan_and_materialize
    )
    profile = cluster_reports.cluster_profile(spark, sample_dir)
    assert [plan.count("FileScan") for plan in plans] == [1]
    assert not any("typed_observations" in path for path in profile.inputFiles())


@pytest.mark.parametrize(
    "query",
    [
        cleaning.guess_event_times,
        cluster_quality.audit_stored_labels,
        cluster_quality.cluster_outliers,
        scoring.network_accuracy,
        scoring.predict_holdout,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, query):
    result = query(spark, sample_dir)
    result.collect()
    result.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
