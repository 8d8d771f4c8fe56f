import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.arrays import iter_text_blocks
from skytally.llm.parcels import concat_messages, unpack_messages, pack_messages
from skytally.llm.words import WHITE_SPACE, hash_values, split_words
from tests.llm.corpus import lower_ascii, words_of

LONGS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.lists(st.none() | st.text(" \n\taBé😀\0", max_size=12), max_size=8)


@given(
    st.lists(st.tuples(st.integers(-1, 1), LONGS, st.integers(0, 2**25))),
    st.integers(1, 300),
)
@settings(deadline=None)
def test_small_and_large_messages_round_trip_in_order(records, n_copies):
    destinations, *columns = np.array(records * n_copies, np.int64).reshape(-1, 3).T
    messages = concat_messages(
        [
            pack_messages(destinations, 7, *columns),
            pack_messages(destinations[:2], 3, *(column[:2] for column in columns)),
        ]
    )
    for destination in (-1, 0, 1):
        senders, unpacked = unpack_messages(
            messages.filter(messages["destination"].to_numpy() == destination), 2
        )
        rows = [(3, *row) for row in (records * n_copies)[:2]] + [
            (7, *row) for row in records * n_copies
        ]
        assert [*zip(senders, *unpacked, strict=True)] == [
            (row[0], *row[2:]) for row in rows if row[1] == destination
        ]


@given(st.lists(st.text("ab\0é", max_size=20), unique=True))
@settings(deadline=None)
def test_hashes_are_distinct_and_position_independent(texts):
    hashes, reversed_hashes = (
        hash_values(pa.array(texts[::step], pa.string())).tolist() for step in (1, -1)
    )
    assert len(set(hashes)) == len(texts) and hashes == reversed_hashes[::-1]


@given(TEXTS, st.integers(0, 2))
@settings(deadline=None)
def test_split_words_matches_regex_reference(texts, offset):
    words = split_words(
        pa.array(texts, pa.string())[offset:], WHITE_SPACE, fold_case=True
    )
    expected = [words_of(lower_ascii(text)) for text in texts[offset:]]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.sequence.to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]


@given(st.lists(TEXTS, max_size=4), st.integers(1, 40))
@settings(deadline=None)
def test_text_blocks_preserve_rows_and_respect_size_limit(batches, block_bytes):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks(record_batches, block_bytes)
    ]
    assert [text for block in blocks for text in block] == [
        text for texts in batches for text in texts
    ]
    assert all(
        sum(len((text or "").encode()) + 1 for text in block[:-1]) < block_bytes
        for block in blocks
    )
