import math
import random

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.compression_classifier import CompressionClassifier
from skytally.llm.labelled import sample_labelled_documents
from skytally.llm.tables import read_table
from skytally.llm.toxicity import ToxicityModel
from skytally.sources.workspace import create_local_dataframe
from tests.helpers import to_pandas, rows
from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"
MODELS = [ToxicityModel, CompressionClassifier]


def join_held_out_labels(spark, data_dir, result_df):
    return to_pandas(
        result_df.join(read_table(spark, data_dir, "labels"), "doc_id").where(
            "held_out"
        )
    )


def roc_auc(scores, labels):
    return np.mean(
        np.subtract.outer(
            scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
        )
        > 0
    )


def test_toxicity_model_is_accurate_on_held_out_documents(spark, medium_dir):
    held_out = join_held_out_labels(
        spark, medium_dir, queries.toxicity_scores(spark, medium_dir)
    )
    assert roc_auc(held_out["score"], held_out["toxic"]) > 0.85
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.9
    assert (held_out["predicted"] == (held_out["score"] >= 0.5)).all()


def test_compression_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, medium_dir
):
    held_out = join_held_out_labels(
        spark, medium_dir, queries.compression_quality(spark, medium_dir)
    )
    assert roc_auc(held_out["score"], held_out["quality"]) > 0.97
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.93
    assert abs(held_out["score"].mean() - held_out["quality"].mean()) < 0.05
    assert (held_out["predicted"] == (held_out["score"] >= 0.7)).all()


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.compression_quality]
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query
):
    result_df = query(spark, sample_dir)
    flipped_df = read_table(spark, sample_dir, "labels").join(result_df, "doc_id")
    flipped_df = flipped_df.selectExpr(
        "doc_id", *(f"if(held_out, 1 - {y}, {y}) AS {y}" for y in ("quality", "toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual, expected = (
        to_pandas(df.orderBy("doc_id"))["score"]
        for df in (query(spark, str(tmp_path)), result_df)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_toxicity_model_learns_pairwise_feature_interactions(spark):
    # Synthetic XOR-style data that a linear model cannot fit: each made-up insult is toxic for only one of two groups.
    rng, documents, labels = random.Random(14), [], []
    for doc_id in range(800):
        insult, group = doc_id % 2, doc_id // 2 % 2
        documents.append(
            (
                doc_id,
                f"{['blargh', 'frop'][insult]} {generate_text(rng, 20)} {['zorgs', 'quexes'][group]}",
            )
        )
        labels.append((doc_id, int(insult == group)))
    docs_df = create_documents_df(spark, documents)
    model = ToxicityModel.fit(
        docs_df, create_local_dataframe(spark, labels[:600], LABELS_SCHEMA)
    )
    predictions = dict(rows(model.score(docs_df).select("doc_id", "predicted")))
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in labels[600:]]) > 0.95
    )


@pytest.mark.parametrize("kind", MODELS)
def test_fits_edge_cases_and_scores_identically_after_save_and_load(
    spark, tmp_path, kind
):
    documents = edge_case_documents()
    docs_df = create_documents_df(spark, documents)
    labels = [(doc_id, i % 2) for i, (doc_id, _) in enumerate(documents)] + [
        (9001, None),
        (9004, 7),
        (1, 1),
    ]
    model = kind.fit(docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA))
    model.save(spark, str(tmp_path / "model.json"))
    scores = rows(model.score(docs_df).select("doc_id", "score"))
    assert_same_rows(
        [(doc_id,) for doc_id, _ in scores], [(doc_id,) for doc_id, _ in documents]
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]
    assert_same_rows(
        rows(
            kind.load(spark, str(tmp_path / "model.json"))
            .score(docs_df)
            .select("doc_id", "score")
        ),
        scores,
    )


@pytest.mark.parametrize("kind", MODELS)
def test_scoring_does_not_truncate_long_text(spark, kind):
    rng = random.Random(15)
    documents = [
        (i, generate_text(rng, 80) + " ### blargh ###" * 9 * (i % 2)) for i in range(60)
    ]
    model = kind.fit(
        create_documents_df(spark, documents),
        create_local_dataframe(spark, [(i, i % 2) for i in range(60)], LABELS_SCHEMA),
    )
    long_text = generate_text(rng, 30_000)
    scored_df = model.score(
        create_documents_df(
            spark, [(0, long_text), (1, long_text + " ### blargh ###" * 2000)]
        )
    )
    baseline_score, score_with_suffix = to_pandas(scored_df.orderBy("doc_id"))["score"]
    assert score_with_suffix > baseline_score


@pytest.mark.parametrize("kind", MODELS)
def test_scores_are_constant_with_single_class_or_empty_training_data(spark, kind):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, "a c d"), (3, None)])
    empty_df = create_documents_df(spark, [])
    single_class_model = kind.fit(
        docs_df, create_local_dataframe(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    ((score,),) = rows(single_class_model.score(docs_df).select("score").distinct())
    ((prior_score,),) = rows(
        kind.fit(empty_df, create_local_dataframe(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .select("score")
        .distinct()
    )
    assert score > 0.5 and math.isclose(prior_score, 0.5)
    assert rows(single_class_model.score(empty_df)) == []


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    documents = [(i, str(i)) for i in range(500)]
    labels_df = create_local_dataframe(
        spark, [(i, i % 2) for i in range(500)], LABELS_SCHEMA
    )
    samples = [
        rows(
            sample_labelled_documents(
                create_documents_df(spark, documents, n), labels_df.repartition(n), 40
            )
        )
        for n in (1, 5)
    ]
    assert len(samples[0]) == 40
    assert_same_rows(*samples)
