"""Toxicity scoring with a factorization machine over hashed terms.

Besides a weight per term, the model learns pairwise interactions, such as an insult combined with the name of a
group, where each alone is harmless. Term extraction, counting and scoring are distributed. Only training runs on the
driver, on a bounded sample of labelled rows with a bounded vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    MEGABYTE,
    to_list_array,
    find_in_sorted,
    lengths_to_parent_indices,
    run_starts,
    iter_text_blocks,
)
from skytally.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    logistic,
)
from skytally.llm.labelled import sample_labelled_documents
from skytally.llm.tables import select_id_and_text
from skytally.llm.words import NOT_ALPHANUMERIC, hash_values, split_words
from skytally.sources.locations import Location
from skytally.sources.workspace import scratch_tables

MAX_EXAMPLES = 20_000
MAX_TERMS = 2048
THRESHOLD = 0.5

# Word prefixes are also used as terms, so that unseen forms of a known word still match.
_STEM_LENGTHS = (4, 6)
_HASH_BUCKETS = 2**31
# Feature scale of a term that is uninformative on its own. Nonzero because the term may matter in an interaction.
_MIN_SCALE = 0.3


def _hash_terms(texts: pa.ChunkedArray) -> pa.ListArray:
    """Return the distinct hashed words and stems of each text."""
    words = split_words(texts, NOT_ALPHANUMERIC, fold_case=True)
    word_ids, vocabulary = words.numbered()
    forms = [
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS),
    ]
    encoded = pa.concat_arrays(forms).dictionary_encode()
    buckets = (hash_values(encoded.dictionary) % _HASH_BUCKETS).astype(np.int64)[
        encoded.indices.to_numpy()
    ]
    pairs = np.sort(
        words.owners.astype(np.int64) << 32
        | buckets.reshape(len(forms), -1)[:, word_ids],
        axis=None,
    )
    pairs = pairs[run_starts(pairs)]
    return to_list_array(
        pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
    )


def _length_norm(n_terms):
    """Return a length normalization weight: about 1 for a typical text, less for long ones, which match most terms."""
    return 400 / (n_terms + 100)


@dataclass(frozen=True)
class TermTable:
    """The model's vocabulary: term hashes in ascending order, and the feature scale of each."""

    hashes: np.ndarray
    scales: np.ndarray

    @classmethod
    def choose(cls, examples: DataFrame, max_terms: int) -> "TermTable":
        """Select the top terms by chi-square, plus the most frequent terms, which may matter only in interactions.

        A term's scale is a conservative bound on its log ratio between classes, which penalizes spurious correlations.
        """
        weighted = examples.withColumn("weight", _length_norm(F.size("terms")))
        totals = weighted.selectExpr(
            "sum(label * weight * size(terms))", "sum(weight * size(terms))"
        ).first()
        toxic_rate = ((totals[0] or 0) + 1) / ((totals[1] or 0) + 2)
        counts = (
            weighted.select("label", "weight", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(
                *map(
                    F.expr,
                    [
                        "count(*) AS n",
                        "sum(label * weight) AS toxic",
                        "sum((1 - label) * weight) AS clean",
                    ],
                )
            )
            .filter("n > 1")
        )
        toxic, clean = F.col("toxic"), F.col("clean")
        chi_square = (toxic - toxic_rate * (toxic + clean)) ** 2 / (toxic + clean + 1)
        log_ratio = F.log((toxic / toxic_rate + 2) / (clean / (1 - toxic_rate) + 2))
        scale = _MIN_SCALE + F.greatest(
            F.abs(log_ratio) - 2 * F.sqrt(1 / (toxic + 1) + 1 / (clean + 1)), F.lit(0)
        )
        # Round so that Spark's floating-point summation order affects neither feature selection nor training.
        predictive = counts.orderBy(F.round(chi_square, 6).desc(), "term").limit(
            math.ceil(0.75 * max_terms)
        )
        frequent = counts.orderBy(F.round(toxic + clean, 6).desc(), "term").limit(
            max_terms // 4
        )
        scale_by_term = dict(
            sorted(
                predictive.union(frequent).select("term", F.round(scale, 6)).collect()
            )
        )
        return cls(
            np.array(list(scale_by_term), np.int32),
            np.array(list(scale_by_term.values())),
        )

    def known(self, terms: pa.ListArray) -> pa.ListArray:
        """Map each text's terms to feature indices, dropping out-of-vocabulary terms."""
        cols = find_in_sorted(self.hashes, terms.flatten().to_numpy())
        rows = lengths_to_parent_indices(terms.value_lengths().to_numpy())
        return to_list_array(
            cols[cols >= 0].astype(np.int16),
            np.bincount(rows[cols >= 0], minlength=len(terms)),
        )

    def features(
        self, feature_indices: pa.ListArray, n_terms: np.ndarray
    ) -> SparseRows:
        lengths = feature_indices.value_lengths().to_numpy()
        cols = feature_indices.flatten().to_numpy()
        length_weights = np.repeat(
            (_length_norm(n_terms) ** 0.25).astype(np.float32), lengths
        )
        return SparseRows(
            lengths, cols, self.scales.astype(np.float32)[cols] * length_weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary and the factorization machine trained on it. Model size is bounded by ``max_terms``."""

    terms: TermTable
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        rank: int = 4,
        steps: int = 900,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        Texts are deduplicated per label. Unless both classes are present, every text gets the same score, which is
        0.5 if there are no examples.
        """
        if max_terms >= 2**15:
            raise ValueError("max_terms must be below 32768")

        def extract_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, MEGABYTE):
                yield from block.drop("text").append_column(
                    "terms", _hash_terms(block["text"])
                ).to_batches()

        def encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                with_counts = batch.drop_columns("terms").append_column(
                    "n_terms", batch["terms"].value_lengths()
                )
                yield with_counts.append_column(
                    "known", vocabulary.known(batch["terms"])
                )

        sample = sample_labelled_documents(docs, labels, max_examples)
        with scratch_tables(docs.sparkSession) as store:
            extracted = sample.mapInArrow(
                extract_terms, "label int, digest long, terms array<int>"
            )
            examples = store(extracted.dropDuplicates(["label", "digest"]))
            vocabulary = TermTable.choose(examples, max_terms)
            encoded = examples.mapInArrow(
                encode_terms, "label int, digest long, n_terms int, known array<short>"
            )
            training_data = encoded.toArrow().sort_by(
                [("digest", "ascending"), ("label", "ascending")]
            )
        features = vocabulary.features(
            training_data["known"].combine_chunks(), training_data["n_terms"].to_numpy()
        )
        targets = training_data["label"].to_numpy()
        return cls(
            vocabulary,
            FactorizationMachine.fit(
                features, targets, len(vocabulary.hashes), rank, steps, seed
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        arrays = vars(self.terms) | vars(self.machine)
        Location(spark, path).write_json(
            {name: values.tolist() for name, values in arrays.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = Location(spark, path).read_json()
        parameters = (np.array(saved[name]) for name in ("bias", "weights", "factors"))
        vocabulary = TermTable(
            np.array(saved["hashes"], np.int32), np.array(saved["scales"])
        )
        return cls(vocabulary, FactorizationMachine(*parameters))

    def _scores(self, texts: pa.ChunkedArray) -> np.ndarray:
        terms = _hash_terms(texts)
        features = self.terms.features(
            self.terms.known(terms), terms.value_lengths().to_numpy()
        )
        return logistic(self.machine.logits(features))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (toxicity probability of the full text) and ``predicted`` label.

        Null and empty texts have no terms and get the model's base rate. Duplicate rows and rows with a null id are
        scored like any other. Empty input returns no rows.
        """

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, MEGABYTE):
                scores = self._scores(block["text"])
                yield from pa.table(
                    {"doc_id": block["doc_id"], "score": scores}
                ).to_batches()

        scored = select_id_and_text(docs).mapInArrow(
            score_blocks, "doc_id long, score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
