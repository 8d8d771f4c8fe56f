"""Heuristic quality rules, evaluated into a results table of per-document metrics and a failure bitmask.

Scanning the text is the expensive step, so it happens once. Policies and rule ablation reports are bitwise
operations on the results table and never rescan the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import MEGABYTE, lengths_to_parent_indices, iter_text_blocks
from skytally.llm.words import WHITE_SPACE, byte_mask, to_raw_bytes, split_words

# Maps each character-count metric to the bytes it counts.
_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_REPEAT_WINDOW = 3

METRICS = (
    "n_words",
    "word_chars",
    "n_letterless_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "dup_line_words",
    *_COUNTED_BYTES,
)

# Failure conditions, as SQL predicates over the metrics. A rule's position determines its bit, so append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "few_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "duplicate_lines": "100 * dup_line_words > 30 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass every rule in the policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbol_heavy",
        "few_letters",
        "shouting",
        "mostly_digits",
        "duplicate_lines",
    ),
)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of 32-bit integers as a dense integer id."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def _in_repeated_window(word_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs at least twice in the same document."""
    max_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(doc_idx[:-max_offset] == doc_idx[max_offset:])
    ngram_ids = doc_idx[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return covered


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    def sum_by_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_doc_idx = lengths_to_parent_indices(lines.value_lengths().to_numpy())
    words = split_words(lines.flatten(), WHITE_SPACE, fold_case=False)
    word_doc_idx = np.repeat(line_doc_idx, words.counts)
    word_ids, vocabulary = words.numbered()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    line_ids = _factorize_pairs(
        line_doc_idx, lines.flatten().dictionary_encode().indices.to_numpy()
    )
    is_duplicate = pd.Index(line_ids).duplicated() & (words.counts > 0)
    data, offsets = to_raw_bytes(texts)
    return {
        "n_words": sum_by_doc(word_doc_idx),
        "word_chars": sum_by_doc(
            word_doc_idx, pc.utf8_length(vocabulary).to_numpy()[word_ids]
        ),
        "n_letterless_words": sum_by_doc(word_doc_idx[~has_letter[word_ids]]),
        "n_repeat_words": sum_by_doc(
            word_doc_idx[_in_repeated_window(word_ids, word_doc_idx)]
        ),
        "n_lines": sum_by_doc(line_doc_idx[words.counts > 0]),
        "n_dup_lines": sum_by_doc(line_doc_idx[is_duplicate]),
        "dup_line_words": sum_by_doc(
            line_doc_idx[is_duplicate], words.counts[is_duplicate]
        ),
        **{
            name: np.diff(
                np.searchsorted(np.flatnonzero(byte_mask(data, byte_set)), offsets)
            )
            for name, byte_set in _COUNTED_BYTES.items()
        },
    }


def evaluate_rules(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute text metrics and evaluate every rule in a single pass, without a shuffle.

    Returns the passthrough columns in ``carry``, the ``METRICS`` and ``failure_bits``. Words are split on ASCII
    whitespace. Only lines containing a word are counted, and a line is a duplicate if it equals an earlier line in the
    same text. Repeat words are those covered by a word trigram that occurs more than once in the text.

    A null or empty text has all-zero metrics and so fails ``too_few_words``. Long texts are not truncated. Every input
    row produces one output row, including duplicates and rows with a null id, and empty input gives empty output.
    A passthrough column is overwritten if its name collides with a result column.
    """
    passthrough_cols = docs.select(*carry).drop(*METRICS, "failure_bits").columns
    schema = docs.select(
        *passthrough_cols, *(F.lit(None).cast("long").alias(name) for name in METRICS)
    ).schema

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, MEGABYTE):
            metrics = _compute_metrics(block["text"].combine_chunks())
            yield from pa.table(
                {name: block[name] for name in passthrough_cols} | metrics
            ).to_batches()

    failure_bits = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    metrics = docs.select(*dict.fromkeys([*passthrough_cols, "text"])).mapInArrow(
        compute_batch_metrics, schema
    )
    return metrics.withColumn("failure_bits", F.expr(failure_bits))


def apply_policy(results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and ``reasons``, a comma-separated list of failed policy rules."""
    failed_rules = (
        F.when(F.col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    policy_cols = {
        "kept": policy.keeps(),
        "policy": F.lit(policy.version),
        "reasons": F.concat_ws(",", *failed_rules),
    }
    return results.withColumns(policy_cols)


def compute_ablations(results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words affected by toggling that rule alone.

    For a rule in the policy, the affected documents are those that would be kept if it were removed. For any other
    rule, they are the kept documents that would be rejected if it were added. Empty input gives no rows.
    """
    mask_counts = results.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.create_map(*(F.lit(part) for rule in RULE_BITS.items() for part in rule))
    bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    fails = bits.bitwiseAND(rule_bit) != 0
    is_sole_failure = bits.bitwiseAND(rule_bit.bitwiseOR(policy.mask)) == rule_bit
    return (
        mask_counts.select("*", F.explode(rules).alias("rule", "bit"))
        .groupBy("rule", (rule_bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(fails.cast("long") * F.col("n_docs")).alias("n_failing"),
            F.sum(is_sole_failure.cast("long") * F.col("n_docs")).alias("n_decided"),
            F.sum(is_sole_failure.cast("long") * F.col("n_words")).alias(
                "words_decided"
            ),
        )
    )
