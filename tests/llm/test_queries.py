"""Test text queries against their reference SQL via the CLI, and their recovery from executor data loss."""

import duckdb
import pytest

from skytally.llm import __main__ as command_line
from skytally.llm import bpe, perplexity, pitman_yor, queries
from skytally.llm.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "quality_verdicts", "benchmark_contamination"]
)
def test_cli_query_matches_reference_sql(
    spark, medium_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["skytally.llm", name, medium_dir, str(tmp_path / "result")]
    )
    command_line.main()
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize("operator", ["encode", "score"])
def test_blocks_are_recomputed_after_shuffle_data_loss(
    spark, sample_dir, lose_executor, operator
):
    docs = read_table(spark, sample_dir, "documents").repartition(3, "source")
    if operator == "encode":
        result = bpe.encode(
            docs, bpe.Vocabulary.load(queries.VOCABULARY_FILE), block_bytes=50_000
        )
    else:
        result = perplexity.score(
            docs, pitman_yor.fit(docs, burn_in=1, n_samples=1), block_bytes=50_000
        )
    before = sorted(result.collect())
    lose_executor()
    assert sorted(result.collect()) == before
