"""Deduplicate repeated runs of lines using a suffix array over the whole corpus.

Uses only DataFrame operations. The text is read twice and shuffled once; all other steps work on a few numeric
values per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.suffix_array import (
    Store,
    build_lcp_array,
    find_lcp_intervals,
    suffix_array,
)
from skytally.sources.workspace import materialize, release_shuffles, scratch_tables

MIN_LINES = 2
# Any line of more than 50 words is longer than this.
LONG_LINE_BYTES = 100

_NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"


def _document_key() -> Column:
    """Build a document sort key, using the text hash to distinguish rows with duplicate or null ids."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))


def _number_lines(docs: DataFrame, long_line_bytes: int) -> DataFrame:
    """Return non-blank lines with a 128-bit ``symbol`` hash and a ``position`` that is consecutive within a document.

    Positions increase with the document key. One is skipped after each document, so that no run spans documents.
    """

    def fingerprint_line(line: Column) -> Column:
        symbol = F.struct(
            F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        )
        is_long = F.octet_length(line) > long_line_bytes
        return F.when(
            line.rlike(_NON_BLANK_PATTERN),
            F.struct(symbol.alias("symbol"), is_long.alias("is_long")),
        )

    lines = F.transform(F.split("text", "\n"), fingerprint_line)
    sorted_docs = (
        docs.select(_document_key().alias("document"), lines.alias("lines"))
        .distinct()
        .orderBy("document")
    )
    return (
        sorted_docs.selectExpr(
            "document",
            "size(lines) AS n_lines",
            "posexplode(array_append(lines, null))",
        )
        .filter("col IS NOT NULL OR pos = n_lines")
        .withColumn("position", F.monotonically_increasing_id())
        .filter("pos < n_lines")
        .select("position", "col.*", "document", F.col("pos").alias("line"))
    )


def _find_duplicate_positions(
    lines: DataFrame, min_lines: int, store: Store
) -> DataFrame:
    """Return the positions inside any qualifying run that also occurs at an earlier position.

    The suffixes in an LCP interval at depth k share their first k lines, so all but the earliest start with a
    duplicate. A maximal repeated run is the union of overlapping duplicates of the minimum qualifying length.
    """
    depths = sorted({1, min_lines})
    suffixes = suffix_array(lines, store)
    intervals = find_lcp_intervals(
        build_lcp_array(lines, suffixes, store), depths, store
    )
    first_occurrences = intervals.select("depth", F.col("earliest").alias("position"))
    duplicates = (
        suffixes.select("position", "length", F.explode(F.lit(depths)).alias("depth"))
        .filter("depth <= length")
        .join(first_occurrences, ["position", "depth"], "left_anti")
        .selectExpr(
            "explode(sequence(position, position + depth - 1)) AS position", "depth"
        )
    )
    return lines.join(duplicates, "position").filter(
        (F.col("depth") == min_lines) | F.col("is_long")
    )


def find_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_bytes: int = LONG_LINE_BYTES
) -> DataFrame:
    """Return the maximal duplicate ``runs`` per affected ``document``, as zero-based first and last line numbers."""
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    with scratch_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_positions(
            store(_number_lines(docs, long_line_bytes)), min_lines, store
        )
        duplicates_by_doc = duplicates.groupBy("document").agg(
            F.expr("sort_array(collect_set(struct(position, line))) AS gone")
        )
        starts_expr = "filter(gone, (x, i) -> NOT get(gone, i - 1).position <=> x.position - 1).line AS first"
        ends_expr = "filter(gone, (x, i) -> NOT get(gone, i + 1).position <=> x.position + 1).line AS last"
        boundaries = duplicates_by_doc.selectExpr("document", starts_expr, ends_expr)
        runs = materialize(
            boundaries.selectExpr("document", "arrays_zip(first, last) AS runs")
        )
    release_shuffles(docs.sparkSession)
    return runs


def deduplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_bytes: int = LONG_LINE_BYTES
) -> DataFrame:
    """Remove duplicate runs of ``min_lines`` or more lines, and duplicate single lines over ``long_line_bytes``.

    Keeps the first occurrence, by ``doc_id`` and then by line; duplicates within a document are removed too. Short
    lines that repeat in isolation, such as greetings, are kept. Lines are split on line feeds and compared by a
    128-bit hash of their exact bytes. Blank lines do not interrupt a run, and are removed only inside a removed run.

    Returns every row with all its columns and the deduplicated ``text``, plus ``n_removed_runs`` and
    ``n_removed_lines``, which overwrite columns of those names. A text with all its lines removed becomes empty. Null
    and empty texts are unchanged, long texts are not truncated, and empty input gives empty output. Rows with the same
    id and text count as one document and get the same result. Null ids sort first, and texts that share an id are
    ordered by their hash.
    """
    runs = find_repeated_lines(docs, min_lines, long_line_bytes)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _document_key().alias("document")
    )
    # Build a hash table on the small side to avoid sorting the texts.
    docs_with_runs = keyed_docs.join(runs.hint("shuffle_hash"), "document", "left")

    def remove_runs(lines: Column) -> Column:
        starts = F.array_prepend(F.transform("runs.last", lambda last: last + 1), 0)
        stops = F.array_append("runs.first", F.size(lines))
        retained_slices = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(retained_slices), "\n")

    # Pass the lines through a lambda so that the text is split only once, regardless of the number of runs.
    deduplicated_text = F.transform(F.array(F.split("row.text", "\n")), remove_runs)[0]
    n_removed_lines = F.aggregate(
        "runs", F.lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
                deduplicated_text
            ),
        )
        .withField("n_removed_runs", F.coalesce(F.array_size("runs"), F.lit(0)))
        .withField("n_removed_lines", F.coalesce(n_removed_lines, F.lit(0)))
    )
    return docs_with_runs.select(row.alias("row")).select("row.*")
