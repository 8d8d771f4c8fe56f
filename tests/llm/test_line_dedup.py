import os
import random
from collections import Counter

import pytest

from skytally.llm.line_dedup import deduplicate_lines
from skytally.llm.suffix_array import build_lcp_array, suffix_array
from skytally.sources.workspace import materialize, create_local_dataframe
from tests.helpers import rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_same_rows,
    create_documents_df,
    edge_case_documents,
    words_of,
)


def reference_line_dedup(documents, min_lines, long_line_bytes):
    """Deduplicate lines by scanning documents in doc_id order and removing any window of lines already seen."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda document: (document[0] is not None, document[0] or 0)
    ):
        lines = (text or "").split("\n")
        nonblank, duplicates = [
            line_no for line_no, line in enumerate(lines) if words_of(line)
        ], set()
        for start in range(len(nonblank)):
            for width in {
                min_lines,
                (
                    1
                    if len(lines[nonblank[start]].encode()) > long_line_bytes
                    else min_lines
                ),
            }:
                window = tuple(
                    lines[line_no] for line_no in nonblank[start : start + width]
                )
                if len(window) == width:
                    duplicates |= (
                        set(range(start, start + width)) if window in seen else set()
                    )
                    seen.add(window)
        removed = {
            n
            for i in duplicates
            for n in range(
                nonblank[i], nonblank[i + 1] if i + 1 in duplicates else nonblank[i] + 1
            )
        }
        retained_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        deduplicated[doc_id, text] = (doc_id, text and retained_text, len(removed))
    return [deduplicated[document] for document in documents]


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the minimum block size so that groups and intervals are split as they would be on a large corpus."""
    monkeypatch.setattr("skytally.llm.suffix_array._SMALLEST_BLOCK", 1)


def test_suffix_ranks_and_lcp_array_match_naive_sort(spark, small_blocks):
    rng = random.Random(4)
    sequences = [
        [
            rng.choice([1, 1, 2, 3, rng.randrange(4, 300)])
            for _ in range(rng.randrange(20))
        ]
        for _ in range(40)
    ]
    sequences += [
        [1] * 13,
        [1] * 11 + [2],
        [1, 2] * 7,
        sequences[0],
        sequences[1][2:] + [3],
    ]
    flattened = [
        (doc_id, value)
        for doc_id, sequence in enumerate(sequences)
        for value in [*sequence, None]
    ]
    symbol_rows = [
        (position, doc_id, value)
        for position, (doc_id, value) in enumerate(flattened)
        if value
    ]
    symbols = create_local_dataframe(
        spark, symbol_rows, "position long, document long, value long"
    )
    symbols = symbols.selectExpr(
        "position", "document", "named_struct('high', shiftleft(value, 54)) AS symbol"
    )

    counts = Counter(value for _, _, value in symbol_rows)
    suffixes = {}
    for position, (_, value) in reversed(list(enumerate(flattened))):
        if counts[value] > 1:
            suffixes[position] = (value, *suffixes.get(position + 1, ()))
    sorted_suffixes = sorted(set(suffixes.values()))
    expected = [
        (
            len(suffix),
            min(p for p in suffixes if suffixes[p] == suffix),
            len(os.path.commonprefix([previous, suffix])),
        )
        for previous, suffix in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    result = build_lcp_array(symbols, suffix_array(symbols, materialize), materialize)
    assert rows(result.orderBy("rank").select("length", "earliest", "lcp")) == expected


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    long_line = "word " * 51
    documents = [
        (3, "hello\nmenu\n\nlogin\nthird\nhello"),
        (1, "hello\nfirst\nmenu\nlogin\n" + long_line),
        (2, f"second\n{long_line}\nmenu\na\nb\nc\na\nb\n"),
        (4, "menu\nlogin"),
    ]
    result = deduplicate_lines(create_documents_df(spark, documents))
    assert result.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "n_removed_runs",
        "n_removed_lines",
    ]
    assert rows(
        result.orderBy("doc_id").select(
            "text", "n_removed_runs", "n_removed_lines", "runs"
        )
    ) == [
        (documents[1][1], 0, 0, "extra"),
        ("second\nmenu\na\nb\nc\n", 2, 3, "extra"),
        ("hello\nthird\nhello", 1, 3, "extra"),
        ("", 1, 2, "extra"),
    ]


def test_dedup_matches_brute_force_on_edge_cases_and_many_duplicates(
    spark, small_blocks
):
    rng = random.Random(5)
    choices = ["a", "a", "b", "c", "", " ", "a\r", "a rather long line"]
    random_docs = [
        (i, "\n".join(rng.choices(choices, k=rng.randrange(12)))) for i in range(150)
    ]
    documents = (
        edge_case_documents() + random_docs + [(1000 + i, "x\ny\nz") for i in range(80)]
    )
    result = deduplicate_lines(
        create_documents_df(spark, documents), min_lines=3, long_line_bytes=10
    )
    assert_same_rows(
        rows(result.select("doc_id", "text", "n_removed_lines")),
        reference_line_dedup(documents, 3, 10),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(deduplicate_lines(create_documents_df(spark, []))) == []
