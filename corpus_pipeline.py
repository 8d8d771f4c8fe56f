"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the data folder. All but the last
return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import bpe, quality_rules
from skytally.llm.decontamination import measure_contamination
from skytally.llm.line_dedup import deduplicate_lines
from skytally.llm.queries import VOCABULARY_FILE
from skytally.llm.simhash import find_near_duplicates
from skytally.llm.tables import DOCUMENT_COLUMNS, read_table
from skytally.sources.workspace import materialize, release_shuffles


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join documents to ids on a null-safe ``key``, using a hash join to avoid sorting the texts."""
    key = F.struct("doc_id").alias("key")
    return docs.select(*DOCUMENT_COLUMNS, key).join(
        ids.select(key).hint("shuffle_hash"), "key", how
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    rule_results = quality_rules.evaluate_rules(docs, carry=DOCUMENT_COLUMNS)
    return rule_results.filter(quality_rules.CURRENT_POLICY.keeps()).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Documents with no removed lines, such as those with null or
    empty text, pass through unchanged.
    """
    deduplicated = deduplicate_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed_lines") == 0
    filtered = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return filtered.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Texts without words form a single group.

    Rows with the same id, including null, are all kept if any of them is a group's representative.
    Exact duplicate rows are then removed.
    """
    representatives = find_near_duplicates(docs).filter("doc_id <=> component_id")
    return _filter_by_ids(docs, representatives, "left_semi").distinct().drop("key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Texts without words are kept.

    Rows with the same id, including null, are all dropped if any of them is contaminated.
    """
    report = measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = materialize(report.filter("contaminated").select("doc_id"))
    release_shuffles(spark)
    return _filter_by_ids(docs, contaminated_ids, "left_anti").drop("key")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, packed as little-endian 32-bit integers, and the SHA-256 of the decoded bytes.

    A null or empty text has no tokens.
    """
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id",
        "octet_length(packed_ids) div 4 AS n_tokens",
        "packed_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each as Parquet. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs
