"""Queries that run the text operators with production settings on the tables in a data directory.

Each query is a function ``(spark, data_dir) -> DataFrame`` that returns one row per document. Where a query's main
columns can be expressed in plain SQL, a ``*_SQL`` constant holds a DuckDB reference query for the tests to compare to.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    bpe,
    decontamination,
    line_dedup,
    perplexity,
    pitman_yor,
    quality_rules,
    sharding,
    simhash,
)
from skytally.llm.compression_classifier import CompressionClassifier
from skytally.llm.labelled import in_fold
from skytally.llm.tables import read_table
from skytally.llm.toxicity import ToxicityModel

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(name).alias("label"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one fifth of the documents for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, and add a checksum of its text.

    Null text counts as zero bytes. ``law`` names the balancing criterion. ``grown_shard`` is null because balancing by
    size gives no guarantee about a row's assignment after a shard is added.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs = _read_documents(spark, data_dir)
    assignments = sharding.assign_shards(
        docs, SHARD_DIMENSIONS, n_shards=N_SHARDS, carry=["doc_id", checksum]
    )
    balance_by = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report how much was removed from each text."""
    return line_dedup.deduplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base policy, and the current policy's result."""
    results = quality_rules.apply_policy(
        quality_rules.evaluate_rules(_read_documents(spark, data_dir))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE_POLICY.keeps()).alias("base_failed")
    return results.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy", "reasons"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    overlap = decontamination.measure_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability and perplexity under a model trained on six sevenths of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = pitman_yor.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return perplexity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return its token count with digests of the ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), vocabulary
    ).selectExpr(
        "doc_id",
        "octet_length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out the labels of one quarter of the documents for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = CompressionClassifier.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
paired AS (
    SELECT *, lead(line) OVER in_order AS next_line, lead(place) OVER in_order AS next_place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
gone AS (
    SELECT doc_id, unnest(range(place, next_place + 1)) AS place FROM (
        FROM paired WHERE next_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, place) > 1)
    UNION
    SELECT doc_id, place FROM paired WHERE strlen(line) > 100
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1)
SELECT doc_id, count(gone.place)::INTEGER AS n_removed_lines,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone.place IS NULL), ''), NULL)
           AS text
FROM lines LEFT JOIN gone USING (doc_id, place) GROUP BY doc_id"""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (
        SELECT doc_id, unnest(range(start, start + 3)) AS place FROM (
            SELECT doc_id, start FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM split)
            QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""

_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
           unnest([words[start:start + 9] FOR start IN range(1, greatest(2, len(words) - 8))]) AS terms
    FROM (SELECT item_id, {_TERMS} AS words FROM benchmark) WHERE len(words) > 0),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM docs, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width) WHERE terms = words[start:start + width - 1])
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
