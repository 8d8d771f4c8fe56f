import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skytally.llm import perplexity, pitman_yor, queries
from skytally.llm.parcels import kept
from skytally.llm.pitman_yor import COUNTS, FIRST_SAMPLE
from skytally.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_gamma,
    sample_table_counts,
)
from skytally.llm.words import hash_values, mixed
from tests.helpers import to_pandas, rows
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    edge_case_documents,
    generate_text,
    words_of,
)

KEYS = mixed(np.arange(20_000))


def tokenize(text):
    return [*words_of(lower_ascii(text)), ""]


def reference_gibbs_sampler(customers, prior, parent_probs, n_sweeps, rng):
    """Run the standard Chinese restaurant process Gibbs sampler, yielding table counts per dish after each sweep."""
    seating = [[count] for count in customers]
    for _ in range(n_sweeps):
        for tables, count, probability in zip(
            seating, customers, parent_probs, strict=True
        ):
            for _ in range(count):
                tables[rng.choices(range(len(tables)), tables)[0]] -= 1
                tables[:] = [size for size in tables if size]
                new_table_weight = (
                    prior.strength + prior.discount * sum(map(len, seating))
                ) * probability
                weights = [size - prior.discount for size in tables] + [
                    new_table_weight
                ]
                tables.append(0)
                tables[rng.choices(range(len(tables)), weights)[0]] += 1
                tables[:] = [size for size in tables if size]
        yield [len(tables) for tables in seating]


def test_table_count_distribution_matches_reference_gibbs_sampler():
    prior = pitman_yor.Prior(0.7, 2.0)
    customers = np.array([1, 2, 5, 14])
    parent_probs = np.array([0.1, 0.3, 0.05, 0.4])
    reference = np.array(
        list(
            reference_gibbs_sampler(
                customers.tolist(), prior, parent_probs, 6000, random.Random(19)
            )
        )
    )
    tables, chains = np.ones((5000, 4)), KEYS[:5000]
    for sweep in range(12):
        rates = (
            prior.discount
            * prior.draw_pull(tables.sum(axis=1), mixed(chains, sweep, 0))[:, None]
            * parent_probs
        )
        tables = sample_table_counts(
            np.tile(customers, 5000), rates.ravel(), prior.discount, mixed(KEYS, sweep)
        ).reshape(-1, 4)
    np.testing.assert_allclose(tables.mean(axis=0), reference.mean(axis=0), rtol=0.03)
    np.testing.assert_allclose(tables.std(axis=0), reference.std(axis=0), rtol=0.06)


@pytest.mark.parametrize("rate", [5.0, 60.0, 400.0, 5000.0])
def test_asymptotic_approximation_matches_exact_distribution_at_cutoff(rate):
    exact, asymptotic = (
        sample_table_counts(np.full(2000, count), np.full(2000, rate), 0.8, KEYS[:2000])
        for count in (MAX_TABULATED_CUSTOMERS, MAX_TABULATED_CUSTOMERS + 1)
    )
    assert asymptotic.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert asymptotic.std() == pytest.approx(exact.std(), rel=0.1)


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    draws = sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert (draws.mean(), draws.var()) == pytest.approx((shape, shape), rel=0.08)


def sampled_seatings(model):
    """Return bigram counts and, for each sample, table counts per bigram and parent table counts per word."""
    parts = model.parts.toArrow()
    bigram_counts = {}
    samples = [({}, Counter()) for _ in model.parent_tables]
    for shard_id in range(model.layout.n_shards):
        shard, bucket = (
            parts.filter(pc.field("destination") == shard_id + n)
            for n in (0, model.layout.n_shards)
        )
        contexts, words, counts = kept(shard, COUNTS, 3)
        bigrams = list(zip(contexts.tolist(), words.tolist(), strict=True))
        bigram_counts |= zip(bigrams, counts.tolist(), strict=True)
        for sample, (bigram_tables, parent_tables) in enumerate(samples):
            tables = np.ones_like(counts)
            tables[counts > 1] = kept(shard, FIRST_SAMPLE - sample, 1)[0]
            bigram_tables |= zip(bigrams, tables.tolist(), strict=True)
            word_ids = kept(bucket, COUNTS, 4)[0]
            word_tables = kept(bucket, FIRST_SAMPLE - sample, 3)[2]
            parent_tables.update(
                dict(zip(word_ids.tolist(), word_tables.tolist(), strict=True))
            )
    return bigram_counts, samples


def test_scores_match_mean_prediction_of_valid_samples_on_edge_cases(spark):
    rng = random.Random(20)
    train_docs = (
        edge_case_documents()
        + [(i, generate_text(rng, 40)) for i in range(50)]
        + [(100 + i, "ha " * 3000) for i in range(30)]
    )
    eval_docs = train_docs + [(200, "never seen " + generate_text(rng, 50))]
    model = pitman_yor.fit(
        create_documents_df(spark, train_docs),
        burn_in=1,
        n_samples=2,
        shard_tokens=40_000,
    )

    def to_token_ids(text):
        return model.layout.ids(
            hash_values(pa.array(["", *tokenize(text)])).view(np.int64)
        ).tolist()

    bigram_counts, samples = sampled_seatings(model)
    assert bigram_counts == Counter(
        pair for _, text in train_docs for pair in pairwise(to_token_ids(text))
    )
    assert samples[0] != samples[1] and model.loads
    words = {word for _, word in bigram_counts}
    predictors = []
    (discount, strength), (parent_discount, parent_strength) = (0.8, 10), (0.5, 10)
    for tables, parent_tables in samples:
        context_counts, context_tables, parent_counts = Counter(), Counter(), Counter()
        for (context, word), count in tables.items():
            assert 1 <= count <= bigram_counts[context, word]
            context_counts[context] += bigram_counts[context, word]
            context_tables[context] += count
            parent_counts[word] += count
        assert all(1 <= parent_tables[word] <= parent_counts[word] for word in words)
        base_mass = (parent_strength + parent_discount * parent_tables.total()) / (
            len(words) + 1
        )
        predictors.append(
            (
                tables,
                context_counts,
                context_tables,
                parent_counts,
                parent_tables,
                base_mass,
                parent_counts.total(),
            )
        )

    def predict(context, word):
        for (
            tables,
            context_counts,
            context_tables,
            parent_counts,
            parent_tables,
            base_mass,
            total,
        ) in predictors:
            parent_prob = (
                parent_counts[word] - parent_discount * parent_tables[word] + base_mass
            ) / (parent_strength + total)
            discounted_count = bigram_counts.get(
                (context, word), 0
            ) - discount * tables.get((context, word), 0)
            yield (
                discounted_count
                + (strength + discount * context_tables[context]) * parent_prob
            ) / (strength + context_counts[context])

    assert sum(
        sum(predict(to_token_ids("lo")[1], word)) for word in [*words, None]
    ) == pytest.approx(2)
    expected = [
        sum(
            math.log10(sum(predict(*pair)) / 2) for pair in pairwise(to_token_ids(text))
        )
        for _, text in eval_docs
    ]
    result = perplexity.score(
        create_documents_df(spark, eval_docs), model, block_bytes=20_000
    ).select("score", "doc_id")
    actual_rows, expected_rows = (
        sorted(pairs, key=lambda row: row[0])
        for pairs in (result.collect(), zip(expected, eval_docs))
    )
    assert [row[0] for row in actual_rows] == pytest.approx(
        [row[0] for row in expected_rows], rel=1e-9
    )
    assert Counter(row[1] for row in actual_rows) == Counter(
        doc_id for doc_id, _ in eval_docs
    )
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    texts = dict(
        rows(
            spark.read.parquet(f"{medium_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    total = counts.total()
    result = to_pandas(queries.language_model_scores(spark, medium_dir))
    assert sorted(result["doc_id"]) == sorted(texts)
    for row in result.itertuples():
        train_counts = np.array(
            [counts[token] for token in tokenize(texts[row.doc_id])]
        )
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out_ids, total)
        assert (row.n_tokens, row.n_known) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((train_counts + 1) / (total + len(counts) + 1)).sum(), rel=1e-12
        )
    held_out_scores = result[result["held_out"]]
    assert held_out_scores["score"].sum() > held_out_scores["base_score"].sum()


def test_empty_input_gives_model_with_empty_vocabulary(spark):
    empty_df = create_documents_df(spark, [])
    model = pitman_yor.fit(empty_df, burn_in=1, n_samples=1)
    assert rows(perplexity.score(create_documents_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert rows(perplexity.score(empty_df, model)) == []
