"""Count the bigrams of a corpus in load-balanced shards.

Text is split on ASCII whitespace, A to Z are lowercased, and each token is identified by its 64-bit hash. An end
token is appended to every text and also serves as the context of its first token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import parcels
from skytally.llm.arrays import MEGABYTE, run_starts, iter_text_blocks
from skytally.llm.words import WHITE_SPACE, hash_values, mixed, split_words
from skytally.sources.workspace import scratch_tables

BLOCK_BYTES = 6 * MEGABYTE
SHARD_TOKENS = 2_000_000

_MIN_SHARD_TOKENS = 200_000
# A frequent word needs at least this count and a 1 / _MAX_FREQUENT_WORDS share of all tokens, which caps their number.
_FREQUENT_WORD_THRESHOLD = 6
_MAX_FREQUENT_WORDS = 2**22


def tokenize(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and the token count per text. The end token is hashed as the empty string."""
    end_hash = hash_values(pa.array([""]))
    hashes = []
    counts = []
    for chunk in iter_text_blocks(block.to_batches(), MEGABYTE // 4):
        words = split_words(chunk["text"], WHITE_SPACE, fold_case=True)
        hashes.append(
            np.insert(hash_values(words.sequence), np.cumsum(words.counts), end_hash)
        )
        counts.append(words.counts + 1)
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme that maps bigrams to shards and words to buckets. It affects performance, never results.

    Frequent words get small ids, which compress well, and the most frequent contexts are salted across several shards
    to reduce skew. There are as many buckets as shards, and bucket ids start after the last shard id.
    """

    frequent: pd.Index
    spreads: np.ndarray
    n_shards: int
    shard_tokens: int

    @classmethod
    def of(cls, texts: DataFrame, shard_tokens: int) -> "Layout":
        """Build a layout from corpus token counts. A word that occurs once in its block only adds to the total."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
                hashes, counts = np.unique(tokenize(block)[0], return_counts=True)
                yield pa.record_batch(
                    {"hash": hashes[counts > 1], "n": counts[counts > 1]}
                )
                yield pa.record_batch(
                    {
                        "hash": pa.nulls(1, pa.int64()),
                        "n": [np.count_nonzero(counts == 1)],
                    }
                )

        with scratch_tables(texts.sparkSession) as materialize:
            block_counts = texts.mapInArrow(count_tokens, "hash long, n long")
            counts = materialize(
                block_counts.groupBy("hash").agg(F.sum("n").alias("n"))
            )
            n_tokens = counts.agg(F.sum("n")).first()[0] or 0
            frequent = counts.dropna().where(
                F.col("n")
                >= max(_FREQUENT_WORD_THRESHOLD, n_tokens / _MAX_FREQUENT_WORDS)
            )
            hashes, frequencies = (
                frequent.toArrow()
                .sort_by([("n", "descending"), ("hash", "ascending")])
                .columns
            )
        tokens_per_core = math.ceil(
            n_tokens / texts.sparkSession.sparkContext.defaultParallelism
        )
        shard_tokens = min(shard_tokens, max(_MIN_SHARD_TOKENS, tokens_per_core))
        n_salts = np.ceil(8 * frequencies.to_numpy() / shard_tokens)
        n_salts = np.append(n_salts[n_salts > 1], 1).astype(np.uint64)
        return cls(
            pd.Index(hashes.to_numpy()),
            n_salts,
            max(1, math.ceil(n_tokens / shard_tokens)),
            shard_tokens,
        )

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids: the frequency rank for frequent words, otherwise the hash itself."""
        ranks = self.frequent.get_indexer(hashes)
        return np.where(ranks >= 0, ranks, hashes)

    def hashes(self, ids: np.ndarray) -> np.ndarray:
        is_frequent = ids.view(np.uint64) < len(self.frequent)
        hashes = ids.copy()
        hashes[is_frequent] = self.frequent.to_numpy()[ids[is_frequent]]
        return hashes

    def shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        n_salts = self.spreads[
            np.minimum(contexts.view(np.uint64), len(self.spreads) - 1).view(np.int64)
        ]
        return self._narrow(
            (mixed(contexts) + words.view(np.uint64) % n_salts) % self.n_shards
        )

    def buckets(self, words: np.ndarray) -> np.ndarray:
        return self._narrow(self.n_shards + words % self.n_shards)

    def _narrow(self, destinations: np.ndarray) -> np.ndarray:
        """Downcast to the smallest dtype that fits, since NumPy sorts small integers in linear time."""
        return destinations.astype(np.min_scalar_type(2 * self.n_shards))


def sum_bigram_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct bigrams and their summed counts. Bigrams with the same context are contiguous."""
    (context_codes, context_ids), (word_codes, word_ids) = pd.factorize(
        contexts
    ), pd.factorize(words)
    keys = context_codes << 32 | word_codes
    order = np.argsort(keys)
    starts = run_starts(keys := keys[order])
    return (
        context_ids[keys[starts] >> 32],
        word_ids[keys[starts] % 2**32],
        np.add.reduceat(counts[order], starts),
    )


def route_bigrams_to_shards(texts: DataFrame, layout: Layout) -> DataFrame:
    """Count bigrams per block and pack their contexts, words and counts into messages addressed to their shards."""

    def route_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            token_codes, hashes = pd.factorize(tokenize(block)[0])
            keys, counts = np.unique(
                np.roll(token_codes, 1) << 32 | token_codes, return_counts=True
            )
            ids = layout.ids(hashes)
            contexts = ids[keys >> 32]
            words = ids[keys % 2**32]
            yield from parcels.pack_messages(
                layout.shards(contexts, words), 0, contexts, words, counts
            ).to_batches()

    return texts.mapInArrow(route_blocks, parcels.SCHEMA)
