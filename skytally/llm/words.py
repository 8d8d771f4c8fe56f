"""Vectorized word tokenization over UTF-8 bytes, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skytally.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

# Word separators. Both sets are ASCII, so neither can split a multi-byte character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches the seed of Spark's xxhash64, so that hashes computed here can be verified in SQL.
HASH_SEED = 42

_PREFIX_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order, with the word count of each text."""

    sequence: pa.LargeStringArray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.sequence.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def to_raw_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_raw_bytes(
    data: np.ndarray, lengths: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from concatenated bytes and value lengths."""
    return pa.Array.from_buffers(
        dtype,
        len(lengths),
        [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)],
    )


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes, *, fold_case: bool
) -> Words:
    """Split texts into non-empty words on ``separators``. ``fold_case`` lowercases A to Z. Nulls yield no words."""
    data, offsets = to_raw_bytes(pc.ascii_lower(texts) if fold_case else texts)
    in_word = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = from_raw_bytes(data[in_word], ends - starts + 1, pa.large_string())
    return Words(words, np.diff(np.searchsorted(starts, offsets)))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range [start, end)."""
    buffer = data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array(
        [hash_fn(buffer[start:end], HASH_SEED) for start, end in bounds], np.uint64
    )


def mixed(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers into a well-mixed unsigned 64-bit hash using the SplitMix64 finaliser."""
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = np.asarray(part).astype(np.uint64) + (
            state + np.uint64(0x9E3779B97F4A7C15)
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> shift
            state *= np.uint64(factor)
        state ^= state >> 31
    return state


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings under 16 bytes are read as two integers to avoid per-value calls."""
    data, offsets = to_raw_bytes(values)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    padded = np.append(data, np.zeros(16, np.uint8))
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    low, high = (
        uint64_view[starts + offset]
        & _PREFIX_BYTE_MASKS[np.clip(lengths - offset, 0, 8)]
        for offset in (0, 8)
    )
    hashes = mixed(low, high | lengths.astype(np.uint64) << 56)
    long_indices = np.flatnonzero(lengths >= 16)
    hashes[long_indices] = hash_ranges(
        data, starts[long_indices], offsets[long_indices + 1]
    )
    return hashes
