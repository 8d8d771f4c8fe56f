"""A positional inverted index over a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document into segments of bounded size, so no posting list grows with the corpus,
however frequent its term, and building it needs no shuffle. A search evaluates each phrase in the segments that
contain its rarest term, intersecting offset-adjusted posting lists in ascending order of term frequency.

A single block of phrases is sent to the tasks that scan the index and searched map-side, so only segments that span
file splits are shuffled. Larger phrase sets are cogrouped with the segments in a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.arrays import (
    MEGABYTE,
    iter_blocks_with_ids,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_by_budget,
)
from skytally.llm.tables import select_id_and_text
from skytally.llm.words import (
    NOT_ALPHANUMERIC,
    from_raw_bytes,
    to_raw_bytes,
    split_words,
)
from skytally.operators.joins import broadcast_if_small
from skytally.sources.workspace import materialize

SEGMENT_BYTES = 8 * MEGABYTE

# Rows with a term are posting lists of 32-bit word positions within the segment. Rows with a null term are documents.
_SCHEMA = "segment long, term string, positions binary, n_words int, doc_id long, first_word int"
_MATCH_SCHEMA = "segment long, first_word int, doc_id long, phrase_id long, start int, end int, exact boolean"
_MATCH_OR_ROW_SCHEMA = f"{_MATCH_SCHEMA}, term string, positions binary, n_words int"

# A segment is stored as its documents, its posting lists, then an empty list for this term, which is never a real word.
_SENTINEL_TERM = ""

_PHRASE_TERMS_PER_BLOCK = 500_000
_MAX_SENT_PHRASE_BYTES = 8 * MEGABYTE
_CANDIDATES_PER_BATCH = 1_000_000


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: runs of digits, letters and non-ASCII characters, with A to Z lowercased."""
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _pad_to_schema(columns: dict | pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Convert columns to record batches with the given schema, filling missing columns with nulls."""
    table = pa.table(columns)
    arrays = [
        table[name] if name in table.column_names else pa.nulls(table.num_rows)
        for name in schema.names
    ]
    return pa.table(arrays, schema.names).cast(schema).to_batches()


def _build_segment_index(block: pa.Table) -> list[dict]:
    """Build the columns for a segment's document rows, posting lists and sentinel row."""
    words = split_words(block["text"], NOT_ALPHANUMERIC, fold_case=True)
    term_ids, terms = words.numbered()
    lengths = np.bincount(term_ids, minlength=len(terms))
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype("<u4")
    postings = from_raw_bytes(positions.view(np.uint8), 4 * lengths, pa.large_binary())
    return [
        {
            "n_words": words.counts,
            "doc_id": block["doc_id"],
            "first_word": lengths_to_offsets(words.counts)[:-1],
        },
        {"term": terms, "positions": postings, "n_words": lengths},
        {"term": [_SENTINEL_TERM], "n_words": [0]},
    ]


class _Segment:
    """A subset of one segment's posting lists, merged into a sorted array of (term, position) keys."""

    def __init__(self, rows: pa.Table):
        postings = rows.filter(pc.field("term").is_valid())
        documents = rows.filter(pc.field("term").is_null() & (pc.field("n_words") > 0))
        self.documents = documents.sort_by("first_word").select(
            ["segment", "first_word", "doc_id"]
        )
        self.terms = postings["term"].combine_chunks()
        self.lengths = postings["n_words"].to_numpy()
        self._positions, self._offsets = to_raw_bytes(postings["positions"])[0].view(
            "<u4"
        ), lengths_to_offsets(self.lengths)
        keys = (
            lengths_to_parent_indices(self.lengths).astype(np.int64) << 33
            | self._positions
        )
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def occurrences(self, term_ids: np.ndarray) -> np.ndarray:
        return self._positions[
            concat_ranges(self._offsets[term_ids], self.lengths[term_ids])
        ].astype(np.int64)

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value far past the segment if none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 33) + positions)] - (
            term_ids << 33
        )

    def last_until(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before a position, or a large negative value if none."""
        return self._keys[
            np.searchsorted(self._keys, (term_ids << 33) + positions, "right") - 1
        ] - (term_ids << 33)


def _intersect_postings(
    segment: _Segment, term_ids: np.ndarray, by_rarity: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return each match's phrase index and first and last position. Rows of ``term_ids`` are equal-length phrases."""
    rarest_terms = term_ids[np.arange(len(term_ids)), by_rarity[:, 0]]
    phrase_idx, anchors = lengths_to_parent_indices(
        segment.lengths[rarest_terms]
    ), segment.occurrences(rarest_terms)
    for offsets in by_rarity.T[1:]:
        shifts = (offsets - by_rarity[:, 0])[phrase_idx]
        window_starts = anchors + shifts - slop * (shifts < 0)
        in_window = (
            segment.first_from(term_ids[phrase_idx, offsets[phrase_idx]], window_starts)
            <= window_starts + slop
        )
        phrase_idx, anchors = phrase_idx[in_window], anchors[in_window]

    # Each term is within slop of its expected position. Expand from the anchor to find the shortest in-order match.
    starts, ends, pivots, n_terms = (
        anchors.copy(),
        anchors.copy(),
        by_rarity[phrase_idx, 0],
        term_ids.shape[1],
    )
    for step in range(1, n_terms):
        has_next = pivots + step < n_terms
        has_prev = pivots >= step
        ends[has_next] = segment.first_from(
            term_ids[phrase_idx[has_next], pivots[has_next] + step], ends[has_next] + 1
        )
        starts[has_prev] = segment.last_until(
            term_ids[phrase_idx[has_prev], pivots[has_prev] - step],
            starts[has_prev] - 1,
        )
        within_slop = (ends - anchors < n_terms + slop) & (
            anchors - starts < n_terms + slop
        )
        phrase_idx, anchors, starts, ends, pivots = (
            x[within_slop] for x in (phrase_idx, anchors, starts, ends, pivots)
        )
    within_slop = ends - starts < n_terms + slop
    return phrase_idx[within_slop], starts[within_slop], ends[within_slop]


def _search_segment(
    index_rows: pa.Table, phrases: pa.Table, slop: int
) -> Iterator[pa.Table]:
    """Yield batches of matches for the given phrases in one segment."""
    segment = _Segment(index_rows)
    phrase_lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    document_starts = segment.documents["first_word"].to_numpy()
    for n_terms in np.unique(phrase_lengths).tolist():
        phrase_group = phrases.filter(phrase_lengths == n_terms)
        term_ids = pc.index_in(
            pc.list_flatten(phrase_group["terms"]), segment.terms
        ).fill_null(-1)
        term_ids = term_ids.to_numpy().astype(np.int64).reshape(-1, n_terms)
        by_rarity = (
            pc.list_flatten(phrase_group["by_rarity"]).to_numpy().reshape(-1, n_terms)
        )
        candidates = np.flatnonzero((term_ids >= 0).all(axis=1))
        for batch in slice_by_budget(
            segment.lengths[term_ids[candidates, by_rarity[candidates, 0]]],
            _CANDIDATES_PER_BATCH,
        ):
            row_idx = candidates[batch]
            match_idx, starts, ends = _intersect_postings(
                segment, term_ids[row_idx], by_rarity[row_idx], slop
            )
            doc_idx = np.searchsorted(document_starts, ends, "right") - 1
            columns = {
                "phrase_id": phrase_group["phrase_id"].take(row_idx[match_idx]),
                "start": starts - document_starts[doc_idx],
                "end": ends + 1 - document_starts[doc_idx],
                "exact": ends - starts < n_terms,
            }
            matched_docs = segment.documents.take(doc_idx)
            matches = pa.table(
                {name: matched_docs[name] for name in matched_docs.column_names}
                | columns
            )
            yield matches.filter(pc.field("start") >= 0)


def _collect_segment_matches(
    index_rows: pa.Table, phrases: pa.Table, slop: int, schema: pa.Schema
) -> pa.Table:
    """Return all matches in one segment as a single table."""
    match_tables = (
        _search_segment(index_rows, phrases, slop) if phrases.num_rows else []
    )
    return pa.concat_tables(
        [schema.empty_table(), *(matches.cast(schema) for matches in match_tables)]
    )


def _iter_segment_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group index rows, in scan order, into one table per segment and file ``split``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            segments = batch["segment"].to_numpy()
            splits = batch["split"].to_numpy()
            for start, end in pairwise([*run_starts(segments, splits), batch.num_rows]):
                yield (segments[start], splits[start]), batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.Table.from_batches(batch_slice for _, batch_slice in group)


def _is_complete_segment(fragment: pa.Table) -> bool:
    """Check whether a fragment starts with a document at word offset 0 and ends with the sentinel row."""
    return (
        fragment["first_word"][0].as_py() == 0
        and fragment["term"][-1].as_py() == _SENTINEL_TERM
    )


def _search_map_side(
    index: DataFrame, query_terms: DataFrame, phrases: pa.Table, slop: int
) -> DataFrame:
    """Search each segment in the task that reads it. Segments that span file splits are reassembled in a shuffle."""
    # The query terms come from the phrases, so their size is bounded too. A broadcast join preserves row order.
    pruned_index = (
        index.select("*", "_metadata.file_path", "_metadata.file_block_start")
        .join(F.broadcast(query_terms), "term", "left")
        .where(
            F.col("blocks").isNotNull()
            | F.col("term").isNull()
            | (F.col("term") == _SENTINEL_TERM)
        )
        .select(
            *index.columns, F.xxhash64("file_path", "file_block_start").alias("split")
        )
    )
    schema, combined_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_MATCH_SCHEMA, _MATCH_OR_ROW_SCHEMA)
    )

    def search_complete_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragment in _iter_segment_fragments(batches):
            for rows in (
                _search_segment(fragment, phrases, slop)
                if _is_complete_segment(fragment)
                else [fragment]
            ):
                yield from _pad_to_schema(rows, combined_schema)

    def search_reassembled(index_rows: pa.Table) -> pa.Table:
        return _collect_segment_matches(index_rows, phrases, slop, schema)

    map_output = materialize(
        pruned_index.mapInArrow(search_complete_segments, _MATCH_OR_ROW_SCHEMA)
    )
    matches = map_output.where("phrase_id IS NOT NULL")
    fragments = map_output.where("phrase_id IS NULL").select(index.columns)
    return matches.select(schema.names).union(
        fragments.groupBy("segment").applyInArrow(search_reassembled, _MATCH_SCHEMA)
    )


@dataclass(frozen=True)
class InvertedIndex:
    """A stored inverted index that is built once and reused across searches."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "InvertedIndex":
        """Index every word of every row and write the index to ``path``, which must not already exist."""
        schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, block in iter_blocks_with_ids(batches, segment_bytes):
                for columns in _build_segment_index(block):
                    yield from _pad_to_schema(
                        columns
                        | {"segment": np.full(len(columns["n_words"]), segment_id)},
                        schema,
                    )

        index = select_id_and_text(docs).mapInArrow(build_segments, _SCHEMA)
        index.write.option("parquet.block.size", 16 * MEGABYTE).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the indexed documents. ``segment`` and ``first_word`` uniquely identify those that contain words."""
        return self.rows.where("term IS NULL").select(
            "segment", "first_word", "doc_id", "n_words"
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        terms_per_block: int = _PHRASE_TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Search all documents for phrases, each given as a unique long ``phrase_id`` and non-empty ``terms``.

        A match has the terms in order, with at most ``slop`` intervening words; it is ``exact`` if there are none.
        Returns one row per occurrence of the phrase's rarest term that is part of a match, with the document, the
        ``phrase_id`` and the word range ``start`` to ``end``. Phrases are processed in blocks, so their number is
        not limited.
        """
        n_terms, n_bytes = phrases.selectExpr(
            "sum(size(terms))", "sum(octet_length(array_join(terms, '')))"
        ).first()
        n_blocks = math.ceil((n_terms or 1) / terms_per_block)
        phrases = phrases.withColumn("block", F.pmod(F.hash("phrase_id"), n_blocks))
        phrase_terms = phrases.selectExpr(
            "phrase_id", "block", "posexplode(terms) AS (offset, term)"
        )
        query_terms = materialize(
            phrase_terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
        )
        postings = self.rows.join(broadcast_if_small(query_terms), "term")

        segment_terms = materialize(postings.select("term", "segment", "n_words"))
        frequencies = broadcast_if_small(
            segment_terms.groupBy("term").agg(F.sum("n_words").alias("frequency"))
        )
        by_rarity = F.expr(
            "sort_array(collect_list(struct(frequency, offset))).offset AS by_rarity"
        )
        with_rarity = phrases.join(
            phrase_terms.join(frequencies, "term").groupBy("phrase_id").agg(by_rarity),
            "phrase_id",
        )
        candidates = materialize(with_rarity.where("size(by_rarity) = size(terms)"))
        if n_blocks == 1 and (n_bytes or 0) <= _MAX_SENT_PHRASE_BYTES:
            return _search_map_side(self.rows, query_terms, candidates.toArrow(), slop)

        candidates = broadcast_if_small(candidates)
        routed_phrases = segment_terms.join(
            candidates, F.expr("term = terms[by_rarity[0]]")
        ).drop("term", "n_words")
        all_blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1))
        pruned_index = postings.unionByName(
            self.rows.where("term IS NULL").withColumn("blocks", all_blocks)
        )
        pruned_index = pruned_index.withColumn("block", F.explode("blocks")).drop(
            "blocks"
        )
        schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

        def search_segment(index_rows: pa.Table, segment_phrases: pa.Table) -> pa.Table:
            return _collect_segment_matches(index_rows, segment_phrases, slop, schema)

        cogrouped = pruned_index.groupBy("segment", "block").cogroup(
            routed_phrases.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(search_segment, _MATCH_SCHEMA)
