"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) to a full corpus by distributed Gibbs sampling.

Each context word has a Chinese restaurant process over the tokens that follow it. Each of its tables contributes one
customer to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.
A sweep resamples the context restaurants in the bigram shards, shuffles their table counts to the word buckets,
resamples the parent there, and sends back the auxiliary variables that the shards need for the next sweep.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.bigrams import (
    SHARD_TOKENS,
    Layout,
    sum_bigram_counts,
    route_bigrams_to_shards,
)
from skytally.llm.parcels import (
    get_destination,
    deliver,
    unpack_remote_messages,
    kept,
    unpack_messages,
    pack_messages,
)
from skytally.llm.seating import sample_gamma, sample_table_counts
from skytally.llm.words import mixed
from skytally.sources.workspace import materialize, release_shuffles, scratch_tables

BURN_IN = 3
N_SAMPLES = 3

# Reserved sender ids for messages that hold a shard's or bucket's local state. COUNTS holds a shard's contexts, words
# and counts, or a bucket's words, counts and initial table counts. _REPEATS holds the bigrams that occur more than
# once, the only ones whose table count can vary. Posterior sample s uses the sender id FIRST_SAMPLE - s.
COUNTS, _REPEATS, FIRST_SAMPLE = -1, -2, -3
# Reserved destination id for the small per-shard and per-bucket aggregates.
_TOTALS_DESTINATION = -1
_MAX_REPLICATED_SHARDS = 100_000


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor discount and strength parameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "A discount must lie between 0 and 1, and a strength must be positive"
            )

    def draw_pull(self, n_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return sample_gamma(self.strength / self.discount + n_tables, keys)

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a word's predictive probability from its customer and table counts and the restaurant totals."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )


CONTEXT_PRIOR = Prior(discount=0.8, strength=10.0)
PARENT_PRIOR = Prior(discount=0.5, strength=10.0)


@dataclass(frozen=True)
class PitmanYorModel:
    """Posterior samples of all table counts, with the parent restaurant's totals for each sample.

    In ``parts``, a shard's sample holds the table counts of its repeated bigrams. A bucket's sample holds, for each
    word, the table count of its context restaurant and its customer and table counts in the parent. ``loads`` maps the
    most skewed shards to their size as a multiple of the target shard size. Very frequent bigrams cause this skew.
    """

    context_prior: Prior
    parent_prior: Prior
    n_tokens: int
    n_words: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    layout: Layout
    loads: dict[int, int]
    parts: DataFrame


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | None, length: int
) -> np.ndarray:
    return np.bincount(indices, values, length).astype(np.int64)


def _index_words(
    contexts: np.ndarray, words: np.ndarray, layout: Layout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word ids sorted by bucket, and each bigram's context and word indices into that array."""
    codes, ids = pd.factorize(np.concatenate([contexts, words]))
    order = np.argsort(layout.buckets(ids), kind="stable")
    ranks = np.empty(len(ids), np.intp)
    ranks[order] = np.arange(len(ids))
    return ids[order], *ranks[codes].reshape(2, -1)


def _count_shard(layout: Layout, delivered: pa.Table) -> Iterator[pa.Table]:
    """Aggregate a shard's bigrams and send each word's token count and initial table counts to its bucket.

    Each distinct bigram starts with one table.
    """
    shard, (contexts, words, counts) = get_destination(delivered), sum_bigram_counts(
        *unpack_messages(delivered, 3)[1]
    )
    yield pack_messages(shard, COUNTS, contexts, words, counts)
    yield pack_messages(
        shard, _REPEATS, *(column[counts > 1] for column in (contexts, words, counts))
    )
    ids, context_idx, word_idx = _index_words(contexts, words, layout)
    initial_tables = (
        _sum_by_index(indices, None, len(ids)) for indices in (context_idx, word_idx)
    )
    yield pack_messages(
        layout.buckets(ids),
        shard,
        ids,
        _sum_by_index(word_idx, counts, len(ids)),
        *initial_tables,
    )
    if (load := round(counts.sum() / layout.shard_tokens)) > 1:
        yield pack_messages(
            _TOTALS_DESTINATION, shard, np.array([shard]), np.array([load])
        )


def _count_bucket(delivered: pa.Table) -> Iterator[pa.Table]:
    bucket, (words, *partial_counts) = (
        get_destination(delivered),
        unpack_messages(delivered, 4)[1],
    )
    codes, ids = pd.factorize(words)
    yield pack_messages(
        bucket,
        COUNTS,
        ids,
        *(_sum_by_index(codes, values, len(ids)) for values in partial_counts),
    )
    yield pack_messages(
        _TOTALS_DESTINATION,
        bucket,
        partial_counts[0].sum(keepdims=True),
        np.array([len(ids)]),
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep over all restaurants, conditioned on the parent's totals from the previous sweep."""

    context_prior: Prior
    parent_prior: Prior
    layout: Layout
    key: int
    base: float
    all_customers: int
    all_tables: int

    def seat_contexts(self, delivered: pa.Table) -> Iterator[pa.Table]:
        """Sample table counts for a shard's repeated bigrams and send the excess over one to the word buckets."""
        shard, (contexts, words, customers) = get_destination(delivered), kept(
            delivered, _REPEATS, 3
        )
        ids, context_idx, word_idx = _index_words(contexts, words, self.layout)
        (aux_vars, weights), tables = unpack_remote_messages(delivered, 2)[1].view(
            float
        ), np.ones_like(customers)
        if len(aux_vars):
            parent_probs = self.parent_prior.predict(
                weights, 0, self.all_customers, self.all_tables, self.base
            )
            discount = self.context_prior.discount
            hashes = self.layout.hashes(ids)
            keys = mixed(self.key, hashes[context_idx], hashes[word_idx])
            tables = sample_table_counts(
                customers,
                discount * aux_vars[context_idx] * parent_probs[word_idx],
                discount,
                keys,
            )
        yield pack_messages(shard, FIRST_SAMPLE, tables)
        extra_tables = (
            _sum_by_index(indices, tables - 1, len(ids))
            for indices in (context_idx, word_idx)
        )
        yield pack_messages(self.layout.buckets(ids), shard, ids, *extra_tables)

    def seat_parent(self, delivered: pa.Table) -> Iterator[pa.Table]:
        """Sample parent table counts for a bucket's words, and the per-word variables for the next sweep.

        These are the auxiliary Gamma variable of the word's context restaurant and the word's unnormalised weight in
        the parent's Dirichlet posterior.
        """
        bucket = get_destination(delivered)
        if bucket < self.layout.n_shards:
            yield delivered
            return
        ids, _, *initial_tables = kept(delivered, COUNTS, 4)
        shards, (words, *extra_tables) = unpack_remote_messages(delivered, 3)
        indices = pd.Index(ids).get_indexer(words)
        keys = mixed(self.key, self.layout.hashes(ids))
        context_tables, customers = initial_tables + np.array(
            [_sum_by_index(indices, extra, len(ids)) for extra in extra_tables]
        )
        discount = self.parent_prior.discount
        rate = (
            discount
            * self.base
            * self.parent_prior.draw_pull(np.array([self.all_tables]), mixed(self.key))
        )
        tables = sample_table_counts(customers, rate.repeat(len(ids)), discount, keys)
        yield pack_messages(bucket, FIRST_SAMPLE, context_tables, customers, tables)
        yield pack_messages(
            _TOTALS_DESTINATION,
            bucket,
            customers.sum(keepdims=True),
            tables.sum(keepdims=True),
        )

        codes, unique_idx = pd.factorize(indices)
        aux_vars = self.context_prior.draw_pull(
            context_tables[unique_idx], mixed(keys[unique_idx], -1)
        )
        weights = sample_gamma(
            (customers - discount * tables)[unique_idx], mixed(keys[unique_idx], -2)
        )
        yield pack_messages(
            shards,
            bucket,
            aux_vars[codes].view(np.int64),
            weights[codes].view(np.int64),
        )


def _totals(messages: DataFrame, *names: str) -> DataFrame:
    """Unpack the per-shard or per-bucket totals into a DataFrame with the given column names."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*unpack_messages(pa.table(batch), len(names))[1]], [*names]
            )

    return messages.where(F.col("destination") == _TOTALS_DESTINATION).mapInArrow(
        unpack, ", ".join(f"{x} long" for x in names)
    )


def _collect_global_totals(messages: DataFrame, *names: str) -> list[int]:
    return [total or 0 for total in _totals(messages, *names).groupBy().sum().first()]


def fit(
    docs: DataFrame,
    context_prior: Prior = CONTEXT_PRIOR,
    parent_prior: Prior = PARENT_PRIOR,
    burn_in: int = BURN_IN,
    n_samples: int = N_SAMPLES,
    seed: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> PitmanYorModel:
    """Fit the model on all tokens in ``text``, keeping ``n_samples`` Gibbs samples after ``burn_in`` sweeps.

    The first sweep samples only the parent, with one table per distinct bigram. A null or empty text counts as a
    single end token, and rows are not deduplicated. Empty input gives a model that treats every word as unknown.
    """
    if burn_in < 1 or n_samples < 1:
        raise ValueError("At least one sweep of burn-in and one sample are needed")
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    sender = F.col("sender")
    layout = Layout.of(texts, shard_tokens)
    is_remote = (sender >= 0) & (F.col("destination") != _TOTALS_DESTINATION)
    with scratch_tables(spark) as store:
        shards = store(
            deliver(
                route_bigrams_to_shards(texts, layout), partial(_count_shard, layout)
            )
        )
        release_shuffles(spark)
        buckets = store(deliver(shards.where(is_remote), _count_bucket))
        n_tokens, n_words = _collect_global_totals(buckets, "tokens", "words")
        repeated_bigrams = store(shards.where(sender == _REPEATS))
        word_counts = buckets.where(sender == COUNTS)

        totals, parts, shard_inputs = (
            [(n_words, n_words)],
            [shards.where(sender == COUNTS), word_counts],
            repeated_bigrams,
        )
        for iteration in range(burn_in + n_samples):
            key = mixed(seed, iteration).item()
            sweep = _GibbsSweep(
                context_prior, parent_prior, layout, key, 1 / (n_words + 1), *totals[-1]
            )
            sampled = store(
                deliver(
                    deliver(shard_inputs, sweep.seat_contexts).union(word_counts),
                    sweep.seat_parent,
                )
            )
            totals.append(_collect_global_totals(sampled, "customers", "tables"))
            shard_inputs = repeated_bigrams.union(sampled.where(is_remote))
            if iteration >= burn_in:
                parts.append(
                    sampled.where(sender == FIRST_SAMPLE).withColumn(
                        "sender", sender - (iteration - burn_in)
                    )
                )

        loads = dict(
            _totals(shards, "shard", "load")
            .orderBy(F.desc("load"))
            .take(_MAX_REPLICATED_SHARDS)
        )
        model_state = materialize(reduce(DataFrame.union, parts))
    release_shuffles(spark)
    parent_totals = np.transpose(totals[-n_samples:])
    return PitmanYorModel(
        context_prior,
        parent_prior,
        n_tokens,
        n_words,
        *parent_totals,
        layout,
        loads,
        model_state,
    )
