"""Shuffle integer rows as packed messages: all rows from one task to one destination form a single Spark row.

This makes a shuffle of every token several times smaller than the text, and avoids Spark's per-row overhead for each
token. On a large corpus most messages hold few rows; those are left uncompressed and handled without a Python loop.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from skytally.llm.arrays import lengths_to_offsets, run_starts, slice_by_budget
from skytally.llm.words import from_raw_bytes, to_raw_bytes

SCHEMA = "destination long, sender long, n_rows long, parcel binary"
_FIELDS = pa.schema(
    {
        "destination": pa.int64(),
        "sender": pa.int64(),
        "n_rows": pa.int64(),
        "parcel": pa.binary(),
    }
)

_MIN_ROWS_TO_COMPRESS = 256


def _compress(columns: Iterable[np.ndarray]) -> bytes:
    """Compress each column as a bitmap of wide values, three low-byte planes and the wide values' high bytes."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        is_wide, low_bits = values.view("<u8") >= 2**24, values.astype(np.uint32)
        high_bytes = values[is_wide].view(np.uint8).reshape(-1, 8)[:, 3:].copy()
        for plane in (
            np.packbits(is_wide),
            *((low_bits >> shift).astype(np.uint8) for shift in (0, 8, 16)),
            high_bytes,
        ):
            # Flush a block after each plane so that every plane is entropy-coded separately.
            blocks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join(blocks) + compressor.flush()


def _decompress(payload: pa.Buffer, columns: np.ndarray) -> None:
    """Decompress a message payload into ``columns`` in place."""
    stream = pa.BufferReader(
        zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    )

    def read(n_bytes: int) -> np.ndarray:
        return np.frombuffer(stream.read_buffer(n_bytes), np.uint8)

    for values in columns:
        wide_indices = np.flatnonzero(
            np.unpackbits(read((len(values) + 7) // 8)).view(bool)
        )
        values[:] = sum(
            read(len(values)).astype(np.uint32) << shift for shift in (0, 8, 16)
        )
        values.view(np.uint8).reshape(-1, 8)[wide_indices, 3:] = read(
            5 * len(wide_indices)
        ).reshape(-1, 5)


def pack_messages(
    destinations: np.ndarray | int, sender: int, *columns: np.ndarray
) -> pa.Table:
    """Pack rows into one message per destination, preserving row order within each message."""
    destinations = np.broadcast_to(destinations, len(columns[0]))
    order = np.argsort(destinations, kind="stable")
    starts = run_starts(destinations[order])
    sizes = np.diff(starts, append=len(order))
    is_small = sizes < _MIN_ROWS_TO_COMPRESS
    small_group_rows = order[np.repeat(is_small, sizes)]
    values = (
        np.column_stack([column[small_group_rows] for column in columns])
        .astype("<i8")
        .ravel()
    )
    uncompressed = from_raw_bytes(
        values.view(np.uint8), 8 * len(columns) * sizes[is_small], pa.large_binary()
    )
    large_groups = (
        order[start : start + size]
        for start, size in zip(starts[~is_small], sizes[~is_small], strict=True)
    )
    compressed = pa.array(
        [_compress(column[rows] for column in columns) for rows in large_groups],
        pa.large_binary(),
    )
    group_order = np.argsort(~is_small, kind="stable")
    payloads = pa.concat_arrays([uncompressed, compressed])
    addresses = destinations[order[starts[group_order]]], np.full(
        len(group_order), sender
    )
    return pa.table([*addresses, sizes[group_order], payloads], _FIELDS.names).cast(
        _FIELDS
    )


def unpack_messages(
    messages: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sender and the unpacked columns, sorted by sender."""
    messages = messages.sort_by("sender")
    sizes = messages["n_rows"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    is_small = sizes < _MIN_ROWS_TO_COMPRESS
    columns = np.empty((n_columns, offsets[-1]), "<i8")
    uncompressed, _ = to_raw_bytes(messages["parcel"].filter(is_small))
    columns[:, np.flatnonzero(np.repeat(is_small, sizes))] = (
        uncompressed.view("<i8").reshape(-1, n_columns).T
    )
    for index in np.flatnonzero(~is_small).tolist():
        _decompress(
            messages["parcel"][index].as_buffer(),
            columns[:, offsets[index] : offsets[index + 1]],
        )
    return np.repeat(messages["sender"].to_numpy(), sizes), columns


def unpack_messages_in_batches(
    messages: pa.Table, n_columns: int, batch_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`unpack_messages`, but in batches of about ``batch_rows`` rows. Messages are never split."""
    return (
        unpack_messages(messages[batch], n_columns)
        for batch in slice_by_budget(messages["n_rows"].to_numpy(), batch_rows)
    )


def kept(messages: pa.Table, sender: int, n_columns: int) -> np.ndarray:
    """Unpack the columns of a destination's local state message. Local state is tagged with negative sender ids."""
    return unpack_messages(
        messages.filter(messages["sender"].to_numpy() == sender), n_columns
    )[1]


def unpack_remote_messages(
    messages: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the senders and columns of all messages except local state."""
    return unpack_messages(
        messages.filter(messages["sender"].to_numpy() >= 0), n_columns
    )


def concat_messages(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate zero or more message tables."""
    return pa.concat_tables(
        [_FIELDS.empty_table(), *(table.cast(_FIELDS) for table in tables)]
    )


def get_destination(messages: pa.Table) -> int:
    """Return the destination shared by these messages."""
    return messages["destination"][0].as_py()


def deliver(
    messages: DataFrame, handler: Callable[[pa.Table], Iterable[pa.Table]]
) -> DataFrame:
    """Shuffle messages by destination and apply ``handler`` to each group to produce the outgoing messages."""
    return messages.groupBy("destination").applyInArrow(
        lambda group: concat_messages(handler(group)), SCHEMA
    )
