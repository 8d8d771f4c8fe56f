import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.errors import PythonException

from skytally.llm import queries
from skytally.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from skytally.llm.tables import read_table
from skytally.sources.workspace import create_local_dataframe
from tests.helpers import rows
from tests.llm.corpus import assert_same_rows, create_documents_df, edge_case_documents


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokens_of(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_encode_matches_tiktoken_and_round_trips_edge_cases(
    spark, vocabulary, tokens_of
):
    rng = random.Random(13)
    fragments = [
        "it",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\r\n",
        "42",
        "²",
        "é",
        "漢",
        "<|endoftext|>",
        "\x85",
        "\x1c",
    ]
    random_docs = [(i, "".join(rng.choices(fragments, k=30))) for i in range(100)]
    non_bmp_docs = [
        (
            200 + i,
            "".join(f"{chr(code)}'s1" for code in range(0x10000 + i, 0x40000, 997)),
        )
        for i in range(5)
    ]
    documents = edge_case_documents() + random_docs + non_bmp_docs
    encoded_df = encode(
        create_documents_df(spark, documents), vocabulary, block_bytes=1000
    )
    result_df = decode(encoded_df, vocabulary, carry=["doc_id", "token_ids"]).select(
        "doc_id", "token_ids", "decoded"
    )
    assert_same_rows(
        rows(result_df),
        [(i, tokens_of(text), (text or "").encode()) for i, text in documents],
    )


def test_round_trip_query_matches_tiktoken_digests_and_reuses_exchange(
    spark, medium_dir, tokens_of
):
    def build_expected_row(doc_id, text):
        token_ids = tokens_of(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    documents = rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    result_df = queries.token_round_trip(spark, medium_dir)
    assert_same_rows(
        map(tuple, result_df.collect()),
        [build_expected_row(*document) for document in documents],
    )
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark, vocabulary):
    def decode_ids(token_ids):
        df = create_local_dataframe(
            spark, [(1, token_ids)], "doc_id long, token_ids array<int>"
        )
        return decode(df, vocabulary).first()["decoded"]

    assert decode_ids(None) == decode_ids([]) == b""
    with pytest.raises(PythonException):
        decode_ids([len(vocabulary.ranks)])


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_input(spark, vocabulary, documents):
    assert_same_rows(
        rows(encode(create_documents_df(spark, documents), vocabulary)),
        [(i, []) for i, _ in documents],
    )
