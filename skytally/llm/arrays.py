"""NumPy and Arrow helpers for work inside a task, on blocks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

MEGABYTE = 2**20


def slice_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Consecutive slices that cover all items. Each costs less than ``budget``, apart from its last item."""
    firsts = run_starts((np.cumsum(costs) - costs) // budget).tolist()
    return [slice(first, end) for first, end in pairwise([*firsts, len(costs)])]


def text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """UTF-8 bytes plus one, so that even a null text weighs something."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into blocks of about ``block_bytes`` of ``text``. A longer text stays whole."""
    held, room = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            filled = np.cumsum(text_sizes(batch["text"]))
            n_rows = min(int(np.searchsorted(filled, room)) + 1, batch.num_rows)
            held.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            room = room - filled[n_rows - 1]
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.Table.from_batches(held)


def iter_blocks_with_ids(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """The text blocks of a task, each with a number that no block of another partition has."""
    return enumerate(
        iter_text_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For every element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(firsts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these lengths from these first values, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(firsts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal keys begins."""
    begins = np.ones(len(keys[0]), bool)
    begins[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def find_in_sorted(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in an ascending array, or -1."""
    if not len(ascending):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ascending, wanted), len(ascending) - 1)
    return np.where(ascending[at] == wanted, at, -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
