"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    MEGABYTE,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_blocks,
)
from skytally.llm.pigeonhole import BITS, ProbePlan, hamming_components
from skytally.llm.tables import select_id_and_text
from skytally.llm.words import WHITE_SPACE, hash_ranges, to_raw_bytes, split_words
from skytally.operators.joins import lookup_join
from skytally.sources.workspace import materialize, scratch_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _shingle_hashes(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in order, and the shingle count of each text."""
    words = split_words(texts, WHITE_SPACE, fold_case=True)
    all_words = to_list_array(words.sequence, [len(words.sequence)])
    joined, _ = to_raw_bytes(
        pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))
    )
    word_starts = lengths_to_offsets(pc.binary_length(words.sequence).to_numpy() + 1)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_shingles)
    return (
        hash_ranges(
            joined,
            word_starts[starts],
            word_starts[starts + np.repeat(widths, n_shingles)] - 1,
        ),
        n_shingles,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each text's hashes, counting votes one byte at a time."""
    bin_offsets = 256 * lengths_to_parent_indices(counts)
    votes = [
        np.bincount(bin_offsets + byte_plane, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_plane in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(votes) > counts[:, None], bitorder="little").view(
        "<i8"
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and its SimHash ``fingerprint`` as a long.

    Texts are split on ASCII whitespace, with A to Z lowercased. Every shingle, including duplicates, contributes the
    XXH64 of its space-joined words. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint zero.
    """

    def fingerprint_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks([batch], MEGABYTE):
                simhashes = _majority_bits(
                    *_shingle_hashes(block["text"], shingle_words)
                )
                yield from pa.table(
                    {"doc_id": block["doc_id"], "fingerprint": simhashes}
                ).to_batches()

    return select_id_and_text(docs).mapInArrow(
        fingerprint_blocks, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprinted: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before
    the search, so any number of duplicates costs the same as one document.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1}")
    with scratch_tables(fingerprinted.sparkSession) as store:
        distinct = store(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")
            )
        )
        components = hamming_components(
            distinct, ProbePlan.fit(distinct, max_distance), store
        )
        members = store(distinct.join(components, "fingerprint"))
        min_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("size")
        )
        id_lookup = materialize(
            lookup_join(members, min_ids, ["component"], "size").drop(
                "component", "first_id"
            )
        )
    return lookup_join(fingerprinted, id_lookup, ["fingerprint"], "n_docs")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, covering all matches without enumerating pairs.

    Null and empty texts have fingerprint zero, which matches like any other. Long texts are not truncated. Duplicate
    rows each get a result. A row with a null id matches as usual but never supplies the component id, so a component
    with only such rows has a null id. Empty input returns no rows.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words)), max_distance
    )
