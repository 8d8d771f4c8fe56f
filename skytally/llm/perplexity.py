"""Score texts with a Pitman-Yor model that is far too large for one machine.

Tokens are shuffled to the shard that holds their bigram. Each shard looks up every distinct word once in the buckets,
scores its tokens, and returns partial sums per document. Shards with a hot bigram are replicated to handle skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import parcels
from skytally.llm.arrays import iter_blocks_with_ids, lengths_to_parent_indices
from skytally.llm.bigrams import BLOCK_BYTES, Layout, tokenize
from skytally.llm.parcels import (
    get_destination,
    concat_messages,
    deliver,
    unpack_remote_messages,
    kept,
    unpack_messages_in_batches,
    pack_messages,
)
from skytally.llm.pitman_yor import COUNTS, FIRST_SAMPLE, PitmanYorModel, Prior
from skytally.llm.tables import select_id_and_text
from skytally.sources.workspace import create_local_dataframe

_TOKENS_PER_BATCH = 100_000
# Replica r of shard s has the destination id s + r * _REPLICA_STRIDE. Blocks have negative destination ids.
_REPLICA_STRIDE = 2**32
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _route_tokens(
    block: pa.Table, block_id: int, layout: Layout, replica_counts: dict[int, int]
) -> Iterator[pa.Table]:
    """Route each token's context, word and document index to its shard, and the document ids to the block itself."""
    hashes, counts = tokenize(block)
    tokens, hashes = pd.factorize(hashes)
    # Sort tokens by context so that the context column compresses to almost nothing.
    prev_tokens, order = np.divmod(
        np.sort(np.roll(tokens, 1) << 32 | np.arange(len(tokens))), 2**32
    )
    word_ids = layout.ids(hashes)
    contexts = word_ids[prev_tokens]
    words = word_ids[tokens[order]]
    messages = pack_messages(
        layout.shards(contexts, words),
        block_id,
        contexts,
        words,
        lengths_to_parent_indices(counts)[order],
    )
    shards = messages["destination"].to_pandas()
    replicas = ((block_id >> 32) + block_id) % shards.map(replica_counts).fillna(
        1
    ).astype(np.int64)
    yield messages.set_column(
        0, "destination", pa.array(shards + replicas * _REPLICA_STRIDE)
    )
    yield pack_messages(
        -1 - block_id,
        COUNTS,
        block["doc_id"].fill_null(0).to_numpy(),
        block["doc_id"].is_null().to_numpy(),
    )


@dataclass(frozen=True)
class _Scorer:
    """Message handlers for shards and buckets, with the model totals they need."""

    context_prior: Prior
    parent_prior: Prior
    n_tokens: int
    n_words: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    layout: Layout

    def _samples(self, delivered: pa.Table, n_columns: int) -> np.ndarray:
        return np.stack(
            [
                kept(delivered, FIRST_SAMPLE - s, n_columns)
                for s in range(len(self.parent_tables))
            ],
            axis=1,
        )

    def ask(self, tokens: pa.Table) -> Iterator[pa.Table]:
        if get_destination(tokens) >= 0:
            batches = unpack_messages_in_batches(tokens, 3, _TOKENS_PER_BATCH)
            word_ids = np.sort(
                pd.unique(
                    np.concatenate(
                        [pd.unique(columns[:2].ravel()) for _, columns in batches]
                    )
                )
            )
            yield pack_messages(
                self.layout.buckets(word_ids), get_destination(tokens), word_ids
            )

    def answer(self, delivered: pa.Table) -> Iterator[pa.Table]:
        """Respond with each requested word's count and per-sample statistics. Unknown words get zeros."""
        (ids, counts, *_), (senders, (query_ids,)) = kept(
            delivered, COUNTS, 4
        ), unpack_remote_messages(delivered, 1)
        stats = np.pad(
            np.vstack([counts, *self._samples(delivered, 3)]), ((0, 0), (0, 1))
        )
        yield pack_messages(
            senders,
            get_destination(delivered),
            query_ids,
            *stats.take(pd.Index(ids).get_indexer(query_ids), axis=1),
        )

    def _dishes(
        self, delivered: pa.Table, vocabulary: pd.Index
    ) -> tuple[pd.Index, np.ndarray]:
        """Return the shard's bigrams within ``vocabulary`` and their customer counts minus the mean discount.

        A trailing zero serves as the weight for unseen bigrams.
        """
        contexts, words, customers = kept(delivered, COUNTS, 3)
        tables = np.ones(len(customers))
        tables[customers > 1] = self._samples(delivered, 1)[0].mean(axis=0)
        keys = vocabulary.get_indexer(contexts) << 32 | vocabulary.get_indexer(words)
        return pd.Index(keys[keys >= 0]), np.append(
            (customers - self.context_prior.discount * tables)[keys >= 0], 0
        )

    def score(self, tokens: pa.Table, delivered: pa.Table) -> Iterator[pa.Table]:
        """Score the tokens and send per-document partial sums back to their source blocks."""
        if not tokens.num_rows or get_destination(tokens) < 0:
            yield tokens
            return
        stats = unpack_remote_messages(delivered, 2 + 3 * len(self.parent_tables))[1]
        vocabulary, counts, (context_tables, customers, tables) = (
            pd.Index(stats[0]),
            stats[1],
            np.split(stats[2:], 3),
        )
        parent_totals = self.parent_customers[:, None], self.parent_tables[:, None]
        parent_probs = self.parent_prior.predict(
            customers, tables, *parent_totals, 1 / (self.n_words + 1)
        ).T.copy()
        # Every token has a successor, so a context's customer count equals its word's occurrence count.
        backoff_weights = self.context_prior.predict(
            0, 0, counts, context_tables, 1 / len(context_tables)
        ).T.copy()
        base_scores = np.log10((counts + 1) / (self.n_tokens + self.n_words + 1))
        bigram_index, weights = self._dishes(delivered, vocabulary)

        for senders, (contexts, words, doc_idx) in unpack_messages_in_batches(
            tokens, 3, _TOKENS_PER_BATCH
        ):
            contexts, words = vocabulary.get_indexer(contexts), vocabulary.get_indexer(
                words
            )
            discounted_counts = weights[
                bigram_index.get_indexer(contexts << 32 | words)
            ]
            backoff_probs = np.einsum(
                "ts,ts->t",
                backoff_weights.take(contexts, axis=0),
                parent_probs.take(words, axis=0),
            )
            scores = np.log10(
                discounted_counts / (self.context_prior.strength + counts[contexts])
                + backoff_probs
            )
            block_codes, block_ids = pd.factorize(senders)
            doc_codes, doc_keys = pd.factorize(block_codes << 32 | doc_idx)
            token_counts = (
                np.bincount(doc_codes, values).astype(np.int64)
                for values in (None, counts[words] > 0)
            )
            sums = (
                np.bincount(doc_codes, values).view(np.int64)
                for values in (base_scores[words], scores)
            )
            yield pack_messages(
                -1 - block_ids[doc_keys >> 32],
                get_destination(tokens),
                doc_keys % 2**32,
                *token_counts,
                *sums,
            )


def _aggregate_scores(delivered: pa.Table) -> pa.Table:
    """Aggregate the partial sums from all shards into scores for each document in a block."""
    (doc_ids, null_mask), (doc_idx, *columns) = (
        kept(delivered, COUNTS, 2),
        unpack_remote_messages(delivered, 5)[1],
    )
    token_counts = (
        np.bincount(doc_idx, values).astype(np.int64) for values in columns[:2]
    )
    sums = (np.bincount(doc_idx, values.view(float)) for values in columns[2:])
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    return pa.table(
        [pa.array(doc_ids, mask=null_mask > 0), *token_counts, *sums], names
    )


def score(
    docs: DataFrame, model: PitmanYorModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two log10 probabilities and ``perplexity`` for every row.

    ``score`` sums the log of each token's predictive probability, with probabilities averaged over the model's
    samples. ``base_score`` is the same sum under a baseline unigram model with add-one smoothing. ``n_known`` counts
    the tokens that occur in the training text.

    A null or empty text is scored as just the end token, and long texts are not truncated. Duplicate rows and rows
    with a null id each get a result, and empty input gives empty output.
    """
    layout, replica_counts = model.layout, model.loads
    totals = model.n_tokens, model.n_words, model.parent_customers, model.parent_tables
    scorer = _Scorer(model.context_prior, model.parent_prior, *totals, layout)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_blocks_with_ids(batches, block_bytes):
            yield from concat_messages(
                _route_tokens(block, block_id, layout, replica_counts)
            ).to_batches()

    # Sort so that a retried task produces the same blocks. The token shuffle is read twice.
    tokens = (
        select_id_and_text(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(route_partition, parcels.SCHEMA)
    )
    is_shard = F.col("destination") < layout.n_shards
    responses = deliver(
        deliver(tokens, scorer.ask).union(model.parts.where(~is_shard)), scorer.answer
    )
    replicated_shards = (
        model.parts.where(is_shard)
        .join(
            create_local_dataframe(
                docs.sparkSession, replica_counts.items(), "destination long, load long"
            ),
            "destination",
            "left",
        )
        .withColumn("replica", F.expr("explode(sequence(0, coalesce(load, 1) - 1))"))
        .withColumn(
            "destination", F.col("destination") + F.col("replica") * _REPLICA_STRIDE
        )
    )
    model_state = responses.union(replicated_shards.select(responses.columns))
    cogrouped = tokens.groupBy("destination").cogroup(
        model_state.groupBy("destination")
    )
    partial_sums = cogrouped.applyInArrow(
        lambda token_group, delivered: concat_messages(
            scorer.score(token_group, delivered)
        ),
        parcels.SCHEMA,
    )
    scores = partial_sums.groupBy("destination").applyInArrow(
        _aggregate_scores, _SCORES_SCHEMA
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
