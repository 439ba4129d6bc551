"""Batch small entries into compressed messages to shuffle fewer rows between numbered groups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from starforge.llm.arrays import run_start_mask

MESSAGE_SCHEMA = pa.schema(
    {
        "target": pa.int64(),
        "sender": pa.int64(),
        "entries": pa.binary(),
        "text": pa.binary(),
    }
)


def encode_messages(
    entry_dtype: np.dtype,
    sender: int,
    targets: np.ndarray,
    *fields,
    texts: Sequence[bytes] = ()
) -> pa.Table:
    """Encode entry fields and optional texts into one compressed message per target."""
    order = np.argsort(targets, kind="stable")
    entries = np.empty(len(order), entry_dtype)
    for name, values in zip(entry_dtype.names, fields, strict=True):
        entries[name] = values
    entries = entries.take(order)
    texts = [texts[index] for index in order.tolist()] if texts else []
    group_starts = np.flatnonzero(run_start_mask(targets[order]))
    group_slices = list(
        map(slice, group_starts.tolist(), [*group_starts[1:].tolist(), None])
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    columns = [
        targets[order[group_starts]],
        np.full(len(group_slices), sender),
        [compress(entries[group_slice].tobytes()) for group_slice in group_slices],
        [
            compress(b"".join(texts[group_slice])) if texts else None
            for group_slice in group_slices
        ],
    ]
    return pa.table(columns, schema=MESSAGE_SCHEMA)


def decode_entries(
    entry_dtype: np.dtype, messages: pa.Table | pa.RecordBatch
) -> list[np.ndarray]:
    """Decode the sender and fields of every entry into int64 arrays."""
    payloads = _decompress(messages["entries"])
    entries = np.frombuffer(b"".join(payloads), entry_dtype)
    counts = np.array(
        [len(payload) // entry_dtype.itemsize for payload in payloads], np.int64
    )
    senders = np.repeat(messages["sender"].to_numpy(), counts)
    return [senders, *(entries[name].astype(np.int64) for name in entry_dtype.names)]


def decode_text(messages: pa.Table | pa.RecordBatch) -> bytes:
    """Decompress and concatenate the texts of all entries."""
    return b"".join(_decompress(messages["text"].drop_null()))


def _decompress(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))
