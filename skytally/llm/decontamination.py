"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.inverted_index import InvertedIndex, extract_terms
from skytally.operators.joins import broadcast_if_small
from skytally.sources.workspace import materialize, scratch_path

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct sliding windows of ``terms``. An item shorter than the window size yields one."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        extract_terms(F.col("text")).alias("words"),
    )
    starts_expr = f"sequence(1, greatest(1, size(words) - {window_words - 1}))"
    windows_expr = f"explode(transform({starts_expr}, start -> slice(words, start, {window_words}))) AS terms"
    return (
        items.filter("size(words) > 0").selectExpr("item_id", windows_expr).distinct()
    )


def find_matches(
    index: InvertedIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return exact and proximity window matches: document key, ``item_id``, ``start``, ``end`` and ``exact``."""
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    phrases = materialize(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrase_items = broadcast_if_small(
        windows.join(phrases, "terms").select("phrase_id", "item_id")
    )
    return index.search(phrases, slop).join(phrase_items, "phrase_id").drop("phrase_id")


def _count_newly_covered_words(doc_key_cols: list[str]) -> Column:
    """Count the words in an exact match that are not covered by an earlier exact match."""
    preceding_rows = (
        Window.partitionBy(*doc_key_cols)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_end = F.max(F.when(F.col("exact"), F.col("end"))).over(preceding_rows)
    return F.when(
        F.col("exact"),
        F.greatest(F.col("end") - F.greatest(F.col("start"), max_prev_end), F.lit(0)),
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    index_path: str | None = None,
) -> DataFrame:
    """Index the documents and report each one's overlap with the benchmark (``item_id``, ``text``).

    ``n_hit`` counts how many of a document's ``n_words`` fall inside an exact window match, and any hit marks it as
    ``contaminated``. ``items`` lists the ids of items with an exact match, as sorted strings. ``near_items`` lists the
    items that match only with up to ``slop`` words inserted into a window.

    Null and empty texts in either table have no words, and long texts are not truncated. Every document row gets its
    own output row, even if it is a duplicate or its id is null. Duplicate items count once, and a null item id is
    treated as an empty string. Empty ``docs`` returns no rows; an empty benchmark leaves all documents uncontaminated.
    """
    index = InvertedIndex.build(
        docs, index_path or scratch_path(docs.sparkSession, "index")
    )
    doc_key_cols = ["segment", "first_word"]
    match_stats = (
        find_matches(index, benchmark, window_words, slop)
        .withColumn("covered", _count_newly_covered_words(doc_key_cols))
        .groupBy(*doc_key_cols)
        .agg(
            F.sum("covered").alias("n_hit"),
            F.expr("sort_array(collect_set(if(exact, item_id, null))) AS items"),
            F.expr("sort_array(collect_set(item_id)) AS all_items"),
        )
    )
    # A document with no words has the same offset as the next one, so make its join key negative to avoid false matches.
    indexed_docs = index.documents().withColumn(
        "first_word", F.expr("if(n_words > 0, first_word, -1 - first_word)")
    )
    return indexed_docs.join(match_stats, doc_key_cols, "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(n_hit > 0, false) AS contaminated",
        "coalesce(items, array()) AS items",
        "coalesce(array_except(all_items, items), array()) AS near_items",
    )
