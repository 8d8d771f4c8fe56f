import hashlib
import random
import re
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skytally.llm import queries
from skytally.llm.decontamination import measure_contamination
from skytally.llm.inverted_index import InvertedIndex
from skytally.llm.tables import read_table
from skytally.sources.workspace import create_local_dataframe
from tests.helpers import rows, work_done
from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    lower_ascii,
    edge_case_documents,
)

ITEMS_SCHEMA = "item_id long, text string"
PHRASES_SCHEMA = "phrase_id long, terms array<string>"


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_matches(documents, items, ngram_size):
    """Yield each document's benchmark n-gram matches, using a sliding window for every n-gram length."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - ngram_size + 1, bool(terms))):
            item_ids_by_ngram[terms[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in documents:
        terms = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(terms) - length + 1):
                if item_ids := item_ids_by_ngram.get(terms[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(terms), len(matched_positions), sorted(matched_item_ids)


def test_contamination_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(11)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aAbcé1") + rng.choice([" ", "_", ",\n"]) for _ in range(n_words)
        )

    documents = edge_case_documents() + [
        (i, generate_random_text(rng.randrange(40))) for i in range(150)
    ]
    items = [(i, generate_random_text(rng.randrange(3, 9))) for i in range(14)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, "ONE"),
        (22, "lo lo"),
        (23, "unheard of"),
        (24, "İstanbul"),
    ]
    result_df = measure_contamination(
        create_documents_df(spark, documents),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
        window_words=4,
    )
    assert_same_rows(
        rows(result_df.select("doc_id", "n_words", "n_hit", "items")),
        brute_force_matches(documents, items, 4),
    )


def test_contamination_query_matches_brute_force(spark, medium_dir):
    documents = rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in brute_force_matches(
            documents, rows(read_table(spark, medium_dir, "benchmark")), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        rows(queries.benchmark_contamination(spark, medium_dir).drop("n_near_items")),
        expected,
    )


def test_persisted_index_finds_proximity_matches_across_segments_and_blocks(
    spark, tmp_path
):
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdef", k=rng.randrange(14))) for _ in range(120)]
    phrases = ["".join(rng.choices("abcdef", k=rng.randrange(1, 6))) for _ in range(25)]
    docs_df = create_documents_df(
        spark, [(i, " ".join(text)) for i, text in enumerate(texts)]
    )
    InvertedIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=200)
    phrases_df = create_local_dataframe(
        spark, enumerate(map(list, phrases)), "phrase_id long, terms array<string>"
    )
    matches = InvertedIndex.load(spark, str(tmp_path / "index")).search(
        phrases_df, slop=2, terms_per_block=30
    )
    matches = rows(matches.select("doc_id", "phrase_id", "start", "end", "exact"))

    assert {row[:2] for row in matches} == {
        (i, j)
        for i, text in enumerate(texts)
        for j, phrase in enumerate(phrases)
        if any(
            re.search(".*".join(phrase), text[start : start + len(phrase) + 2])
            for start in range(len(text))
        )
    }
    for i, j, start, end, is_exact in matches:
        assert re.fullmatch(".*".join(phrases[j]), texts[i][start:end])
        assert is_exact == (texts[i][start:end] == phrases[j])


def test_posting_lists_are_shuffled_only_when_phrases_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(20)]
    texts = [rng.choices(vocabulary, k=2000) for _ in range(100)]
    docs_df = create_documents_df(
        spark, [(i, " ".join(text)) for i, text in enumerate(texts)]
    )
    index = InvertedIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=50_000)
    phrases_df = create_local_dataframe(
        spark, [(1, texts[7][30:40]), (2, vocabulary)], PHRASES_SCHEMA
    )

    def measure_shuffle_bytes_per_word(**options):
        with work_done(spark) as metrics:
            assert rows(
                index.search(phrases_df, **options).select(
                    "doc_id", "phrase_id", "start"
                )
            ) == [(7, 1, 30)]
        return metrics["bytes_shuffled"] / sum(map(len, texts))

    assert measure_shuffle_bytes_per_word() < 0.1
    assert measure_shuffle_bytes_per_word(terms_per_block=20) > 2
    monkeypatch.setattr("skytally.llm.inverted_index._MAX_SENT_PHRASE_BYTES", 20)
    assert measure_shuffle_bytes_per_word() > 2


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "layout", ["one file", "small splits", "small files", "no closing rows"]
)
def test_matches_are_independent_of_index_file_layout(spark, tmp_path, request, layout):
    rng = random.Random(14)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(30))) for _ in range(60)]
    edge_cases = [
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[2]),
        (70, None),
        (71, ""),
        (72, "unsought " * 50),
        (73, "?"),
    ]
    docs_df = create_documents_df(spark, [*edge_cases, *enumerate(texts), *edge_cases])
    index = InvertedIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=100)
    phrases = [
        ["a", ""],
        [""],
        ["absent"],
        *(rng.choices("abcdefgh", k=rng.randrange(1, 5)) for _ in range(20)),
    ]
    phrases_df = create_local_dataframe(spark, enumerate(phrases), PHRASES_SCHEMA)
    expected = rows(index.search(phrases_df, slop=2, terms_per_block=30))

    index_table = pq.read_table(tmp_path / "index")
    copy_dir = tmp_path / "copy"
    copy_dir.mkdir()
    if layout == "small splits":
        request.getfixturevalue("small_splits")
    if layout == "no closing rows":
        index_table = index_table.filter(
            pc.field("term").is_null() | (pc.field("term") != "")
        )
    rows_per_file = 5 if layout == "small files" else index_table.num_rows
    for offset in range(0, index_table.num_rows, rows_per_file):
        pq.write_table(
            index_table.slice(offset, rows_per_file),
            copy_dir / f"{offset}.parquet",
            row_group_size=3,
        )
    assert expected
    assert_same_rows(
        rows(InvertedIndex.load(spark, str(copy_dir)).search(phrases_df, slop=2)),
        expected,
    )


def test_inserted_word_is_reported_as_near_match_not_contamination(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e EXTRA f g h i j")])
    result_df = measure_contamination(
        docs_df,
        create_local_dataframe(spark, [(7, "a b c d e f g h i j")], ITEMS_SCHEMA),
    )
    assert rows(result_df) == [(1, 11, 0, False, [], ["7"])]


def test_handles_empty_tables(spark):
    assert (
        rows(
            measure_contamination(
                create_documents_df(spark, []),
                create_local_dataframe(spark, [(1, "a")], ITEMS_SCHEMA),
            )
        )
        == []
    )
    result_df = measure_contamination(
        create_documents_df(spark, [(1, "a")]),
        create_local_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert rows(result_df) == [(1, 1, 0, False, [], [])]
