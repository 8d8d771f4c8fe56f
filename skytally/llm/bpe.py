"""Byte-level BPE with global pre-token deduplication: merges run once per distinct pre-token in the corpus.

1. Each block of documents is split into pre-tokens and dictionary-encoded. Its *layout* maps each position to a
   dictionary entry, so a pre-token is shuffled once per block regardless of its frequency.
2. The pre-tokens are hash-partitioned into buckets, where each distinct one is encoded once.
3. The token ids are joined back to their blocks, and the layouts restore the original order.

Each block sends a single message per bucket, which keeps the total shuffle size below the size of the text.
"""

import base64
import math
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm import parcels
from skytally.llm.arrays import (
    MEGABYTE,
    to_list_array,
    iter_blocks_with_ids,
    lengths_to_offsets,
    slice_by_budget,
    iter_text_blocks,
)
from skytally.llm.parcels import (
    get_destination,
    concat_messages,
    deliver,
    unpack_remote_messages,
    kept,
    pack_messages,
)
from skytally.llm.tables import select_id_and_text
from skytally.llm.words import from_raw_bytes, hash_values, to_raw_bytes

# Pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 8 * MEGABYTE
_TEXT_BYTES_PER_BUCKET = 16 * MEGABYTE
_MAX_VOCABULARY_BYTES = 64 * MEGABYTE
_TOKENS_PER_BATCH = 500_000

# Message tags for the parts of a layout, which a block addresses to itself.
_DOCUMENTS, _SLOTS, _BUCKETS = -1, -2, -3
_ENCODED_FIELDS = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())})


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which are also the token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        if path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_bytes(self) -> pa.Array:
        """Return a lookup table of token bytes indexed by token id, with nulls for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
        )


def _build_encoding(
    ranks: dict[bytes, int], pattern: str = r"(?s).+"
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _split_pre_tokens(texts: list[str], pattern: str) -> list[list[str]]:
    """Split each text into pre-tokens.

    The ``regex`` module may support a newer Unicode version than tiktoken. Letters and digits that tiktoken does not
    recognize are masked so that they split as symbols, as they would in tiktoken.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    non_ascii = "".join(map(chr, np.unique(code_points[code_points > 0x7F])))
    alphanumeric = r"[\p{L}\p{N}]"
    known = bytes(
        _build_encoding(
            {bytes([code]): code for code in range(256)}, alphanumeric
        ).encode_ordinary(non_ascii)
    ).decode()
    masks = dict.fromkeys(
        map(ord, set(regex.findall(alphanumeric, non_ascii)) - set(known)), "\ufffd"
    )
    splitter = regex.compile(pattern)
    if masks:
        return [
            [
                text[slice(*match.span())]
                for match in splitter.finditer(text.translate(masks))
            ]
            for text in texts
        ]
    return [splitter.findall(text, concurrent=False) for text in texts]


def _index_pre_tokens(
    block: pa.Table, pattern: str
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return pre-token counts per document, dictionary indices, and the dictionary in descending frequency order."""
    counts, chunks = [], []
    for sub_block in iter_text_blocks(block.to_batches(), MEGABYTE):
        pre_tokens = _split_pre_tokens(
            sub_block["text"].fill_null("").to_pylist(), pattern
        )
        counts += map(len, pre_tokens)
        chunks.append(pa.array(pre_tokens, pa.list_(pa.string())).flatten())
    dict_array = pa.concat_arrays(chunks).dictionary_encode()
    indices = dict_array.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    return (
        np.array(counts),
        np.argsort(by_frequency)[indices],
        dict_array.dictionary.take(by_frequency),
    )


def _pack_lists(
    destinations: np.ndarray, sender: int, values: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Pack flattened lists of bytes or ids into messages, adding one to each value so zero can terminate each list."""
    return pack_messages(
        np.repeat(destinations, lengths + 1),
        sender,
        np.insert(values + 1, np.cumsum(lengths), 0),
    )


def _unpack_lists(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack zero-terminated lists into their senders, flattened values and lengths."""
    senders, (values,) = unpack_remote_messages(messages, 1)
    ends = np.flatnonzero(values == 0)
    return senders[ends], values[values > 0] - 1, np.diff(ends, prepend=-1) - 1


def _explode_block(
    block: pa.Table, block_id: int, pattern: str, n_buckets: int
) -> Iterator[pa.Table]:
    """Yield messages that route distinct pre-tokens to buckets and the layout to the block's own negative address."""
    counts, dict_indices, pre_tokens = _index_pre_tokens(block, pattern)
    doc_ids, (data, offsets) = block["doc_id"], to_raw_bytes(pre_tokens)
    buckets = (hash_values(pre_tokens) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    # Derive the join key from the content so that a response is never joined to another block's layout.
    block_key = xxhash.xxh64_intdigest(data, block_id) >> 1
    yield _pack_lists(buckets, block_key, data, np.diff(offsets))
    yield pack_messages(
        -1 - block_key,
        _DOCUMENTS,
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        counts,
    )
    yield pack_messages(-1 - block_key, _SLOTS, dict_indices)
    yield pack_messages(-1 - block_key, _BUCKETS, buckets)


def _encode_bucket(messages: pa.Table, encoding: tiktoken.Encoding) -> pa.Table:
    """Encode each distinct pre-token in a bucket once, and route the token ids back to the source blocks."""
    block_keys, data, lengths = _unpack_lists(messages)
    dict_array = from_raw_bytes(
        data.astype(np.uint8), lengths, pa.large_string()
    ).dictionary_encode()
    encoded = pa.array(
        map(encoding.encode_ordinary, dict_array.dictionary.to_pylist()),
        pa.list_(pa.int32()),
    )
    ids = encoded.take(dict_array.indices)
    return _pack_lists(
        -1 - block_keys,
        get_destination(messages),
        ids.flatten().to_numpy(),
        ids.value_lengths().to_numpy(),
    )


def _reassemble(layout: pa.Table, responses: pa.Table) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids from the block's layout and its encoded distinct pre-tokens."""
    doc_ids, is_null_id, counts = kept(layout, _DOCUMENTS, 3)
    (dict_indices,), (buckets,) = kept(layout, _SLOTS, 1), kept(layout, _BUCKETS, 1)
    _, ids, lengths = _unpack_lists(responses)
    encoded_dict = to_list_array(ids.astype(np.int32), lengths).take(
        np.argsort(np.argsort(buckets, kind="stable"))
    )
    offsets = lengths_to_offsets(counts)
    for rows in slice_by_budget(counts, _TOKENS_PER_BATCH):
        bounds = offsets[rows.start : rows.stop + 1]
        ordered_ids = encoded_dict.take(dict_indices[bounds[0] : bounds[-1]])
        token_ids = pa.ListArray.from_arrays(
            ordered_ids.offsets.take(bounds - bounds[0]), ordered_ids.values
        )
        yield pa.record_batch(
            [pa.array(doc_ids[rows], mask=is_null_id[rows] > 0), token_ids],
            schema=_ENCODED_FIELDS,
        )


def _encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: pa.Schema,
) -> DataFrame:
    """Encode all rows. ``postprocess`` converts each batch to ``output_schema`` in the task that reassembled it."""
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    pattern = vocabulary.pattern
    ranks_bc = spark.sparkContext.broadcast(vocabulary.ranks)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / MEGABYTE)
    )
    n_buckets = max(1, parallelism, math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_blocks_with_ids(batches, block_bytes):
            yield from concat_messages(
                _explode_block(block, block_id, pattern, n_buckets)
            ).to_batches()

    def encode_bucket(messages: pa.Table) -> Iterator[pa.Table]:
        if get_destination(messages) >= 0:
            yield _encode_bucket(messages, _build_encoding(ranks_bc.value))

    def reassemble(messages: pa.Table, responses: pa.Table) -> pa.Table:
        batches = (
            _reassemble(messages, responses) if get_destination(messages) < 0 else []
        )
        return pa.Table.from_batches(map(postprocess, batches), output_schema)

    # Sort so that a retried task produces the same blocks. Layouts and pre-tokens share one shuffle, which both
    # downstream stages read, so the text is split only once.
    exploded = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        explode_blocks, parcels.SCHEMA
    )
    cogrouped = exploded.groupBy("destination").cogroup(
        deliver(exploded, encode_bucket).groupBy("destination")
    )
    return cogrouped.applyInArrow(reassemble, from_arrow_schema(output_schema))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row. Special-token strings are encoded as ordinary text.

    Null and empty texts have no tokens, and long texts are not truncated. Duplicate rows and rows with a null id each
    get their own output row. Empty input returns no rows.
    """
    return _encode_documents(
        docs, vocabulary, block_bytes, lambda batch: batch, _ENCODED_FIELDS
    )


def _concat_per_row(values: pa.Array, lists: pa.ListArray) -> pa.Array:
    """Concatenate binary ``values``, one per list element, into a single value per row of ``lists``."""
    data, offsets = to_raw_bytes(values)
    row_offsets = offsets[
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ]
    return from_raw_bytes(data, np.diff(row_offsets), pa.large_binary()).cast(
        pa.binary()
    )


def _decode_batch(
    batch: pa.RecordBatch, passthrough_cols: Sequence[str], token_bytes: pa.Array
) -> pa.RecordBatch:
    """Decode a batch by using its token ids as indices into the ``token_bytes`` lookup table."""
    ids = batch["token_ids"].flatten()
    tokens = pc.take(token_bytes, ids)
    if tokens.null_count:
        raise ValueError("A token id is null or not in the vocabulary")
    packed = from_raw_bytes(
        ids.to_numpy().astype("<u4").view(np.uint8),
        np.full(len(ids), 4),
        pa.large_binary(),
    )
    per_token = {"decoded": tokens, "packed_ids": packed}
    per_row = {
        name: _concat_per_row(values, batch["token_ids"])
        for name, values in per_token.items()
    }
    return pa.record_batch({name: batch[name] for name in passthrough_cols} | per_row)


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` with a broadcast lookup table, and return the ``carry`` columns and ``decoded`` bytes.

    ``packed_ids`` holds the same ids as little-endian unsigned 32-bit integers, the format that training jobs
    memory-map. A null or empty list decodes to empty bytes, and a null or out-of-vocabulary id raises an error.
    """
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )
    passthrough = encoded.select(*carry).drop("decoded", "packed_ids")
    passthrough_cols = passthrough.columns

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_budget(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                _TOKENS_PER_BATCH,
            ):
                yield _decode_batch(batch[rows], passthrough_cols, token_bytes_bc.value)

    schema = passthrough.selectExpr(
        "*", "binary(null) AS decoded", "binary(null) AS packed_ids"
    ).schema
    return encoded.select(*dict.fromkeys([*passthrough_cols, "token_ids"])).mapInArrow(
        decode_batches, schema
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    token_bytes_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())
    schema = pa.schema(
        {"doc_id": pa.int64(), "decoded": pa.binary(), "packed_ids": pa.binary()}
    )
    return _encode_documents(
        docs,
        vocabulary,
        block_bytes,
        lambda batch: _decode_batch(batch, ["doc_id"], token_bytes_bc.value),
        schema,
    )
