import random
import zlib

import pytest

from skytally.llm import queries
from skytally.llm.sharding import assign_shards, write_shards
from skytally.llm.tables import read_table
from skytally.sources.workspace import create_local_dataframe
from tests.helpers import to_pandas, rows
from tests.llm.corpus import assert_same_rows, create_documents_df, edge_case_documents

METADATA_SCHEMA = "doc_id long, text string, source string, year double"


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_query_balances_shard_bytes_and_colocates_duplicate_texts(spark, medium_dir):
    documents = to_pandas(read_table(spark, medium_dir, "documents"))
    assignments = to_pandas(queries.shard_assignment(spark, medium_dir)).merge(
        documents, "outer", validate="one_to_one"
    )
    assert assignments["size"].tolist() == [
        len(text.encode()) + 1 for text in assignments["text"]
    ]
    assert assignments["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in assignments["text"]
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments.groupby(
        "text"
    )["size"].sum().max()
    assert assignments.groupby("text")["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    # The first grid column (x == 1) holds half the bytes, so it forms one side of the root split.
    grid = [
        (10 * x + y, f"{x}{y}".ljust(29 if x == 1 else 9), x, y)
        for x in range(1, 5)
        for y in range(1, 5)
    ]
    docs = create_local_dataframe(spark, grid, "doc_id long, text string, x int, y int")
    expected = [(doc_id, 2 * (x > 1) + (y > 2)) for doc_id, _, x, y in grid]
    assert_same_rows(
        rows(
            assign_shards(docs, ["x", "y"], target_bytes=60).select("doc_id", "shard")
        ),
        expected,
    )


def test_shards_stay_balanced_with_skewed_source_and_many_duplicates(spark):
    rng = random.Random(16)
    years = [None, float("nan"), float("inf"), -5.0, 2020.0, 2021.0]
    documents = [
        (i, f"{i}" + "x" * rng.randrange(80), rng.choice("aaab"), rng.choice(years))
        for i in range(2000)
    ]
    documents += [(2000 + i, "copy" * 10, None, 2020.0) for i in range(1000)]
    assignments = to_pandas(
        assign_shards(
            create_local_dataframe(spark, documents, METADATA_SCHEMA),
            ["source", "year"],
            n_shards=5,
        )
    )
    assert assignments.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / 5] * 5, rel=0.01
    )
    assert_contiguous_slots(assignments)


def test_large_duplicate_group_at_median_is_colocated_without_skew(spark):
    documents = [(i, f"{i:09d}", None, float(i)) for i in range(600)]
    documents += [(600 + i, "same text", None, 300.0) for i in range(400)]
    assignments = to_pandas(
        assign_shards(
            create_local_dataframe(spark, documents, METADATA_SCHEMA),
            ["year"],
            n_shards=2,
        )
    )
    assert assignments.groupby("shard")["size"].sum().tolist() == [5000, 5000]
    assert assignments.loc[assignments["doc_id"] >= 600, "shard"].nunique() == 1


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    documents = edge_case_documents()
    docs = create_documents_df(spark, documents)
    assignments = assign_shards(
        docs, ["size", "doc_id"], n_shards=3, carry=["doc_id", "size", "row"]
    )
    expected = [
        (doc_id, len((text or "").encode()) + 1, "extra") for doc_id, text in documents
    ]
    assert_same_rows(rows(assignments.select("doc_id", "size", "row")), expected)
    assert_contiguous_slots(to_pandas(assignments))
    write_shards(docs, str(tmp_path / "shards"), ["doc_id"], target_bytes=10**6)
    assert_same_rows(
        rows(spark.read.parquet(str(tmp_path / "shards")).drop("shard")), rows(docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            assign_shards(
                create_local_dataframe(spark, [], METADATA_SCHEMA),
                ["source"],
                n_shards=2,
            )
        )
        == []
    )
