import hashlib
import random

import pytest

import corpus_pipeline
from skytally.llm.tables import SCHEMAS
from skytally.sources.workspace import create_local_dataframe
from tests.helpers import rows
from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
)

RNG = random.Random(21)
CLEAN, LONG, OTHER, FOOTER, QUESTION = (
    generate_text(RNG, n_words, 90_000) for n_words in (80, 3000, 80, 60, 20)
)


def with_metadata(docs_df):
    return docs_df.selectExpr(
        "*", "'en' AS lang", "string(null) AS source", "0L AS n_chars"
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    create_local_dataframe(spark, [(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    documents = [
        (1, f"{CLEAN}\n{FOOTER}"),
        (2, "too short"),
        (3, f"{OTHER}\n{FOOTER}"),
        (4, f"{CLEAN}\n{FOOTER}"),
        (5, LONG),
        (6, f"{LONG} postscript"),
        (7, f"{generate_text(RNG, 70, 90_000)} {QUESTION}"),
    ]
    with_metadata(create_documents_df(spark, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    expected = [(1, f"{CLEAN}\n{FOOTER}"), (3, OTHER), (5, LONG)]
    actual = rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    )
    assert_same_rows(
        actual,
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text in expected
        ],
    )


EDGE_CASE_IDS = [doc_id for doc_id, _ in edge_case_documents()]
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [9006, 9008, 9008, 9009, 9009, None],
    "line_dedup": EDGE_CASE_IDS,
    "simhash_near_dedup": [*set(EDGE_CASE_IDS) - {9002, 9003}, 9009],
    "benchmark_decontamination": EDGE_CASE_IDS,
    "byte_bpe": EDGE_CASE_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_tables(spark, data_dir, name, stage):
    result_df = stage(
        spark,
        with_metadata(create_documents_df(spark, edge_case_documents())),
        data_dir,
    )
    assert (
        name == "byte_bpe"
        or result_df.dtypes
        == create_local_dataframe(spark, [], SCHEMAS["documents"]).dtypes
    )
    assert_same_rows(
        rows(result_df.select("doc_id")),
        [(doc_id,) for doc_id in EXPECTED_EDGE_CASE_IDS[name]],
    )
    assert (
        rows(stage(spark, with_metadata(create_documents_df(spark, [])), data_dir))
        == []
    )
