"""Test global ordering, lookup joins and medians on skewed data where a third of the rows share one value."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytally.operators import joins
from skytally.operators.gaps import with_gaps
from skytally.operators.medians import exact_medians
from skytally.operators.ordering import with_previous, with_row_index
from tests.helpers import assert_same_rows, collect_column, to_pandas, rows, utc

N_ROWS = 24_000


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed data: a third of the rows are duplicates; the rest include nulls, NaN and special characters."""
    varied_df = spark.range(0, 2 * N_ROWS // 3, numPartitions=3).selectExpr(
        "if(id % 11 = 0, NULL, timestamp_micros(hash(id) * 1000L + 1)) AS ts",
        "element_at(array(NULL, '', '\"', '\\\\', 'é', '\U0001f6f8'), int(id % 6) + 1) AS text",
        "CASE id % 7 WHEN 0 THEN double('NaN') WHEN 1 THEN double('-inf') WHEN 2 THEN NULL ELSE id / 3D END AS number",
    )
    return varied_df.union(
        spark.range(0, N_ROWS // 3, numPartitions=1).selectExpr(
            "timestamp_seconds(0)", "'é'", "1D"
        )
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        collect_column(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "order",
    [("ts", "text", "number"), ("text", "number", "ts"), ("number", "ts", "text")],
)
def test_row_index_and_lag_match_global_window_without_skew(crowded, order):
    global_window = Window.orderBy(*order)
    indexed_df = with_row_index(crowded, order)
    lagged_df = with_previous(crowded, order)
    expected_index = crowded.withColumn(
        "row_index", F.row_number().over(global_window).cast("long") - 1
    )
    assert_same_rows(indexed_df, expected_index.toArrow())
    expected_previous = crowded.withColumn(
        "previous", F.lag(F.struct(*order)).over(global_window).cast("string")
    )
    assert_same_rows(
        lagged_df.withColumn("previous", F.col("previous").cast("string")),
        expected_previous.toArrow(),
    )
    assert largest_task_share(indexed_df) < 0.2
    assert largest_task_share(lagged_df) < 0.2


def test_row_index_handles_all_duplicate_rows(spark):
    indexed_df = with_row_index(
        spark.range(9000).select(F.lit(1).alias("same")), ["same"]
    )
    assert sorted(collect_column(indexed_df, "row_index")) == list(range(9000))
    assert largest_task_share(indexed_df) < 0.2


def test_gaps_sum_to_time_span_regardless_of_partitioning(crowded):
    timestamped_df = crowded.where("ts IS NOT NULL")
    gaps_df = with_gaps(timestamped_df)
    seconds = collect_column(
        timestamped_df.select(F.unix_seconds("ts").alias("second")), "second"
    )
    assert sum(collect_column(gaps_df, "gap_minutes")) == pytest.approx(
        (max(seconds) - min(seconds)) / 60
    )
    assert_same_rows(
        with_gaps(timestamped_df.repartition(7, "number")), gaps_df.toArrow()
    )


def test_single_row_has_zero_gap(spark):
    assert collect_column(
        with_gaps(spark.createDataFrame([(utc("2000-01-01"),)], "ts timestamp")),
        "gap_minutes",
    ) == [0]


@pytest.mark.parametrize("table_size", [400, None])
def test_lookup_join_matches_left_join(spark, monkeypatch, table_size):
    monkeypatch.setattr(joins, "_HOT_WEIGHT", 2)
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 3)
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr(
        "id AS key", "if(id = 7, 1000, 2) AS weight", "nullif(id % 7, 1) AS found"
    )
    expected = facts_df.join(lookup_df, "key", "left").select("id", "key", "found")
    assert_same_rows(
        joins.lookup_join(facts_df, lookup_df, ["key"], "weight", table_size),
        expected.toArrow(),
    )


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    facts_df = session.range(0, 32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = facts_df.groupBy("key").count().withColumn("found", F.col("key"))
    assert (
        largest_task_share(joins.lookup_join(facts_df, lookup_df, ["key"], "count"))
        < 0.25
    )


def test_medians_are_exact_across_blocks(spark):
    bulk_df = spark.range(20_000).selectExpr(
        "int(id % 3) AS label", "hash(id) / 7D AS value", "id % 4 + 1 AS count"
    )
    edge_cases = [
        (3, 5.0, 1),
        (4, 1.0, 1),
        (4, 2.0, 1),
        (5, 1.0, 1000),
        (5, 9.0, 999),
        (6, 1.0, 2),
        (6, 2.0, 1),
        (6, 8.0, 3),
    ]
    counts_df = bulk_df.union(spark.createDataFrame(edge_cases, bulk_df.schema))
    expected = {
        label: np.median(np.repeat(g["value"], g["count"]))
        for label, g in to_pandas(counts_df).groupby("label")
    }
    assert dict(rows(exact_medians(counts_df, "label"))) == pytest.approx(expected)
