"""Find and remove duplicate windows across a corpus without shuffling every window.

A window is a fixed number of consecutive units (bytes or words). A `DedupStrategy` assigns each
window a content-defined anchor, so identical windows have the same anchor. Adjacent windows usually
share an anchor and are shuffled together as one chunk of text. The job has five steps:

1. Partition the documents into shards of a few megabytes and count the anchors in each shard.
2. Aggregate the counts by anchor. A window whose anchor occurs once in the corpus is unique.
3. Deduplicate the remaining windows within each shard, so that even a very common passage is
   shuffled only once per shard.
4. Shuffle the chunks by anchor and compare them across shards. To avoid skew, windows with a hot
   anchor are partitioned by their own hash instead, which spreads them over all tasks.
5. Send the matches back to their source shards and remove the matched spans from the texts.

Hashes are only used for partitioning; the strategy compares the actual bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from starforge.llm import parcels
from starforge.llm.arrays import (
    batch_slices,
    run_start_mask,
    offsets,
    concat_ranges,
    run_starts_and_lengths,
    mix64,
    merge_spans,
)
from starforge.llm.columns import to_utc_timestamps, pack_row, unpack_row, utf8

# The shuffle is all-to-all, so shard size scales with the square root of the corpus size, capped
# by task memory. This leaves this much text per pair of shards and avoids tiny messages.
TEXT_BYTES_PER_PAIR = 16 << 10
MIN_SHARD_BYTES = 4 << 20
MAX_SHARD_BYTES = 16 << 20
ROW_BYTES = 64
# An anchor with more chunks than this is treated as a hot key.
HOT_ANCHOR_CHUNKS = 10_000
# Chunks overlap, so a fully duplicated corpus grows about 4x when shuffled to the buckets.
BUCKETS_PER_SHARD = 4
# Limits on how much data a task processes at a time.
WINDOWS_PER_BLOCK = 1 << 16
WINDOWS_PER_CHUNK = 256
BATCH_UNITS = 250_000
UNITS_PER_BATCH = 8 << 20
MATCHES_PER_BATCH = 1 << 20

LOW_32_MASK = (1 << 32) - 1
MAX_ID = (1 << 63) - 1

ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("pieces", "<u2")])
SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("crowded", "?")])
# A run of windows is removed if ``follows`` is 0, or if the run at that relative offset is removed.
MATCH_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4"), ("follows", "<i4")])
# A zero-byte chunk encodes a match already resolved within its shard.
CHUNK_DTYPE = np.dtype([*MATCH_DTYPE.descr, ("owner", "<i8"), ("bytes", "<u4")])


class Pieces(NamedTuple):
    """Text chunks, each with its window count and document id."""

    contents: list[bytes]
    windows: np.ndarray
    owners: np.ndarray


class TextUnits(Protocol):
    """Units indexed consecutively across a shard's texts. Text ``t`` starts at ``bounds[t]``."""

    bounds: np.ndarray

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the content of each half-open range of units."""


class DedupStrategy(Protocol):
    """Interface for defining, detecting and removing duplicate windows."""

    window: int
    results: pa.Schema

    def split(self, texts: list[bytes]) -> TextUnits:
        """Split a shard's texts into consecutively indexed units."""

    def anchors(
        self, units: TextUnits, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit anchor and a chunk-start flag for each window in a range of units.

        A window must never be removed because of another window in the same chunk.
        """

    def compare(self, chunks: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's removal flag and the index of its canonical occurrence."""

    def merge(
        self, batches: Iterable[tuple[Pieces, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Given batches of chunks and their window addresses, yield the addresses to remove."""

    def cut(self, text: bytes, units: TextUnits, number: int, starts, ends) -> dict:
        """Remove half-open unit spans from the text at index ``number`` and return its results."""


def remove_duplicate_spans(
    docs: DataFrame,
    strategy: DedupStrategy,
    text_col: str,
    id_col: str,
    shard_bytes: int | None,
    crowded: int,
) -> DataFrame:
    """Return the documents with the strategy's result columns; ``text`` replaces ``text_col``.

    The input is read more than once, so it must be deterministic.
    """
    packed_df = docs.select(pack_row(docs, text_col), utf8(text_col).alias("text"))
    total_bytes = packed_df.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 1
    if shard_bytes is None:
        shard_bytes = min(
            max(math.isqrt(total_bytes * TEXT_BYTES_PER_PAIR), MIN_SHARD_BYTES),
            MAX_SHARD_BYTES,
        )
    job = _DedupJob(strategy, math.ceil(total_bytes / shard_bytes), crowded)

    def group_by_shard() -> GroupedData:
        # Spark reuses the exchange across all three calls, so the texts are shuffled only once.
        doc_id = F.coalesce(F.col("row")[id_col].cast("long"), F.lit(MAX_ID))
        shard = F.pmod(F.xxhash64(doc_id, "text"), F.lit(job.shards))
        cols = {
            "shard": shard,
            "owner": doc_id,
            "text": F.col("text"),
            "row": F.col("row"),
        }
        return packed_df.select(
            *(col.alias(name) for name, col in cols.items())
        ).groupBy("shard")

    def apply_step(groups, step, schema: StructType) -> DataFrame:
        # Spark inspects the signature and type hints, and miscounts a bound method's parameters.
        step_fn = partial(step, job)
        step_fn.__annotations__ = step.__annotations__
        return groups.applyInArrow(step_fn, schema)

    def apply_and_shuffle(groups, step) -> GroupedData:
        return apply_step(
            groups, step, from_arrow_schema(parcels.MESSAGE_SCHEMA)
        ).groupBy("target")

    anchor_counts = apply_and_shuffle(group_by_shard(), _DedupJob.count_anchors)
    shared_anchors = apply_and_shuffle(anchor_counts, _DedupJob.find_shared)
    chunks = apply_and_shuffle(
        group_by_shard().cogroup(shared_anchors), _DedupJob.send_pieces
    )
    matches = apply_and_shuffle(chunks, _DedupJob.match_pieces)
    schema = StructType([packed_df.schema["row"], *from_arrow_schema(strategy.results)])
    result_df = apply_step(
        group_by_shard().cogroup(matches), _DedupJob.cut_texts, schema
    )
    result_df = result_df.withColumnRenamed("text", text_col)
    return unpack_row(result_df, *result_df.columns[1:])


@dataclass(frozen=True)
class _DedupJob:
    """The five deduplication steps.

    The upper 32 bits hold the bucket in an anchor key, and the shard in a window address.
    """

    method: DedupStrategy
    shards: int
    crowded: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, self.method)
        keys, counts = np.unique(self._pieces(shard.units)[2], return_counts=True)
        counts = np.minimum(counts, np.iinfo(ANCHOR_COUNT_DTYPE["pieces"]).max)
        return parcels.encode_messages(
            ANCHOR_COUNT_DTYPE, shard.number, keys >> 32, keys & LOW_32_MASK, counts
        )

    def find_shared(
        self, key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def encode_responses(mask: np.ndarray) -> list[pa.RecordBatch]:
            entries = senders[mask], anchors[mask], is_hot[mask]
            return parcels.encode_messages(
                SHARED_ANCHOR_DTYPE, key[0].as_py(), *entries
            ).to_batches()

        pending = [np.empty(0, np.int64)] * 3
        for batch in batches:
            entries = list(
                map(
                    np.concatenate,
                    zip(pending, parcels.decode_entries(ANCHOR_COUNT_DTYPE, batch)),
                )
            )
            order = np.argsort(entries[1], kind="stable")
            senders, anchors, counts = (values[order] for values in entries)
            run_starts, run_lengths = run_starts_and_lengths(
                is_start := run_start_mask(anchors)
            )
            totals = np.repeat(np.add.reduceat(counts, run_starts), run_lengths)
            is_hot = totals > self.crowded
            # A hot anchor stays hot, so only one of its entries needs to be buffered.
            emitted = is_hot & ~is_start
            yield from encode_responses(emitted)
            counts[is_hot] = self.crowded + 1
            pending = [values[~emitted] for values in (senders, anchors, counts)]
        yield from encode_responses((totals > 1) & ~emitted)

    def send_pieces(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(rows, self.method)
        buckets, anchors, hot_flags = parcels.decode_entries(
            SHARED_ANCHOR_DTYPE, responses
        )
        shared_keys = buckets << 32 | anchors
        (starts, windows, keys), local_matches = self._compare_within(
            shard, shared_keys
        )
        local_targets = np.full_like(local_matches[0], shard.number)
        messages = [
            parcels.encode_messages(
                CHUNK_DTYPE, shard.number, local_targets, *local_matches, 0, 0
            )
        ]

        is_hot = _is_in(keys, shared_keys[hot_flags == 1])
        n_splits = np.where(is_hot, windows, 1)
        starts = concat_ranges(starts, n_splits)
        windows = np.repeat(windows // n_splits, n_splits)
        keys = np.repeat(keys, n_splits).view(np.uint64)
        is_hot = np.repeat(is_hot, n_splits)
        for batch in batch_slices(windows + self.method.window, UNITS_PER_BATCH):
            texts, counts, doc_ids = shard.pieces(starts[batch], windows[batch])
            keys[batch][is_hot[batch]] = list(
                map(xxh3_64_intdigest, compress(texts, is_hot[batch]))
            )
            buckets = (mix64(keys[batch]) % (self.shards * BUCKETS_PER_SHARD)).view(
                np.int64
            )
            fields = starts[batch], counts, 0, doc_ids, list(map(len, texts))
            messages.append(
                parcels.encode_messages(
                    CHUNK_DTYPE, shard.number, buckets, *fields, texts=texts
                )
            )
        return pa.concat_tables(messages)

    def match_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        match_buffer = []

        def decode_chunks() -> Iterator[tuple[Pieces, np.ndarray]]:
            for batch in batches:
                senders, starts, windows, ref_offsets, doc_ids, sizes = (
                    parcels.decode_entries(CHUNK_DTYPE, batch)
                )
                starts = senders << 32 | starts
                resolved = sizes == 0
                match_buffer.append(
                    (starts[resolved], windows[resolved], ref_offsets[resolved])
                )
                text, bounds = parcels.decode_text(batch), offsets(sizes).tolist()
                unresolved = np.flatnonzero(~resolved)
                for sub_batch in batch_slices(
                    windows[unresolved] + self.method.window, BATCH_UNITS
                ):
                    indices = unresolved[sub_batch]
                    contents = [
                        text[bounds[i] : bounds[i + 1]] for i in indices.tolist()
                    ]
                    chunks = Pieces(contents, windows[indices], doc_ids[indices])
                    yield chunks, concat_ranges(starts[indices], windows[indices])

        def flush() -> list[pa.RecordBatch]:
            starts, *fields = map(np.concatenate, zip(*match_buffer))
            match_buffer.clear()
            messages = parcels.encode_messages(
                MATCH_DTYPE, 0, starts >> 32, starts & LOW_32_MASK, *fields
            )
            return messages.to_batches()

        for addresses in self.method.merge(decode_chunks()):
            match_buffer.append(
                _run_length_encode(np.sort(addresses), np.zeros_like(addresses))
            )
            if sum(len(starts) for starts, _, _ in match_buffer) > MATCHES_PER_BATCH:
                yield from flush()
        if match_buffer:
            yield from flush()

    def cut_texts(self, rows: pa.Table, matches: pa.Table) -> pa.Table:
        shard = _Shard(rows, self.method)
        _, starts, windows, ref_offsets = parcels.decode_entries(MATCH_DTYPE, matches)
        is_direct = ref_offsets == 0
        removed = _span_mask(
            *merge_spans(starts[is_direct], (starts + windows)[is_direct]), shard.size
        )
        positions = concat_ranges(starts[~is_direct], windows[~is_direct])
        removed[positions] = removed[
            positions + np.repeat(ref_offsets[~is_direct], windows[~is_direct])
        ]

        starts, windows = run_starts_and_lengths(run_start_mask(removed))
        ends = starts + windows + self.method.window - 1
        starts, ends = starts[removed[starts]], ends[removed[starts]]
        span_bounds = np.searchsorted(starts, shard.units.bounds)
        results = []
        for doc_index, text in enumerate(shard.texts):
            doc_slice = slice(span_bounds[doc_index], span_bounds[doc_index + 1])
            spans = merge_spans(starts[doc_slice], ends[doc_slice])
            results.append(self.method.cut(text, shard.units, doc_index, *spans))
        table = pa.Table.from_pylist(results, self.method.results)
        return table.add_column(0, "row", to_utc_timestamps(shard.rows["row"]))

    def _pieces(self, units: TextUnits) -> list[np.ndarray]:
        """Return the start position, window count and anchor key of each chunk."""
        window = self.method.window
        n_units = int(units.bounds[-1])
        doc_starts = units.bounds[:-1]
        doc_ends = units.bounds[1:]
        within_doc = _span_mask(
            doc_starts, np.maximum(doc_ends - window + 1, doc_starts), n_units
        )
        chunks = [[np.empty(0, np.int64)] * 3]
        for block_start in range(0, n_units - window + 1, WINDOWS_PER_BLOCK):
            block_end = min(block_start + WINDOWS_PER_BLOCK + window - 1, n_units)
            anchors, is_start = self.method.anchors(units, block_start, block_end)
            valid = within_doc[block_start : block_start + len(anchors)]
            is_start |= run_start_mask(valid)
            counts = run_starts_and_lengths(is_start)[1]
            is_start[
                np.flatnonzero(np.repeat(counts > WINDOWS_PER_CHUNK, counts))[
                    ::WINDOWS_PER_CHUNK
                ]
            ] = True
            chunk_starts, counts = run_starts_and_lengths(is_start)
            chunk_starts, counts = (
                chunk_starts[valid[chunk_starts]],
                counts[valid[chunk_starts]],
            )
            hashes = mix64(anchors[chunk_starts])
            keys = (hashes >> 32) % self.shards << 32 | hashes & LOW_32_MASK
            chunks.append((block_start + chunk_starts, counts, keys.view(np.int64)))
        return [np.concatenate(values) for values in zip(*chunks)]

    def _compare_within(
        self, shard: "_Shard", shared_keys: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Deduplicate shared-key chunks locally; return the chunks to shuffle and local matches."""
        starts, windows, keys = self._pieces(shard.units)
        order = np.flatnonzero(_is_in(keys, shared_keys))
        order = order[np.argsort(keys[order], kind="stable")]
        sizes = run_starts_and_lengths(run_start_mask(keys[order]))[1]
        unique, repeated = (
            order[np.repeat(mask, sizes)] for mask in (sizes == 1, sizes > 1)
        )
        outgoing = [(starts[unique], windows[unique], keys[unique])]
        local_matches = [[unique[:0]] * 3]
        for batch in batch_slices(windows[repeated] + self.method.window, BATCH_UNITS):
            indices = repeated[batch]
            removed, canonical = self.method.compare(
                shard.pieces(starts[indices], windows[indices])
            )
            positions = concat_ranges(starts[indices], windows[indices])
            ref_offsets = np.where(removed, 0, positions[canonical] - positions)
            is_canonical = positions[canonical] == positions
            local_matches.append(
                _run_length_encode(
                    positions[removed | ~is_canonical],
                    ref_offsets[removed | ~is_canonical],
                )
            )
            run_starts, counts, indices = _run_length_encode(
                positions[is_canonical],
                np.repeat(indices, windows[indices])[is_canonical],
            )
            outgoing.append((run_starts, counts, keys[indices]))
        return (
            list(map(np.concatenate, zip(*parts)))
            for parts in (outgoing, local_matches)
        )


class _Shard:
    """A shard's documents, sorted so their order is deterministic across steps and retries."""

    def __init__(self, rows: pa.Table, strategy: DedupStrategy):
        self.number = rows["shard"][0].as_py()
        self.rows = rows.sort_by([("owner", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].to_pylist()
        self.units = strategy.split(self.texts)
        self.size = int(self.units.bounds[-1])
        self._owners = self.rows["owner"].to_numpy()
        self._window = strategy.window

    def pieces(self, starts: np.ndarray, windows: np.ndarray) -> Pieces:
        doc_indices = np.searchsorted(self.units.bounds, starts, side="right") - 1
        contents = self.units.phrases(starts, starts + windows + self._window - 1)
        return Pieces(contents, windows, self._owners[doc_indices])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask from sorted, non-overlapping spans."""
    edges = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def _run_length_encode(
    places: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, length and value of each run of consecutive positions with equal values."""
    run_starts, counts = run_starts_and_lengths(
        run_start_mask(places - np.arange(len(places)), values)
    )
    return places[run_starts], counts, values[run_starts]
