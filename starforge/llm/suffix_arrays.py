"""Exact substring deduplication across documents using suffix arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.arrays import (
    run_start_mask,
    offsets,
    concat_ranges,
    run_starts_and_lengths,
)
from starforge.llm.repeats import HOT_ANCHOR_CHUNKS, Pieces, remove_duplicate_spans

# Terminates each piece and never matches another symbol. Byte b is encoded as symbol b + 1.
SENTINEL = 0
# Beyond this depth most groups hold a few duplicates already in order, which favors merge sort.
NEARLY_SORTED_DEPTH = 10
SUFFIXES_PER_LANE = 28
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    text_col: str = "text",
    id_col: str = "doc_id",
    shard_bytes: int | None = None,
    crowded: int = HOT_ANCHOR_CHUNKS,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Adds
    ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges, as half-open byte offsets) and
    ``kept_bytes``. The text is replaced by the remainder, dropping characters split by a span.

    Only pieces of text with a repeated minimizer can contain duplicates; `repeats` finds and shards
    them. Each shard builds a suffix array and an LCP array to get its duplicates and its sorted
    first occurrences, which are then merged across shards by binary search. ``shard_bytes`` and
    ``crowded`` only tune performance and never change the result.

    Null text is treated as empty. Ids are integers, and null ids sort last. Duplicates within a
    document, or between rows with the same id, are kept. Long texts are processed in blocks, and
    empty input returns an empty DataFrame.
    """
    if min_bytes < 8:
        raise ValueError("Strings must have at least 8 bytes")
    return remove_duplicate_spans(
        docs, _SuffixArrayStrategy(min_bytes), text_col, id_col, shard_bytes, crowded
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling (Larsson and Sadakane, 2007).

    A suffix's rank is the start index of its group of equal prefixes. Each pass sorts the
    unresolved groups by the rank ``depth`` symbols ahead, doubling the sorted prefix length.
    Requires fewer than 2**21 symbols, so that two ranks and a position fit in one sort key.
    """
    size = len(symbols)
    bits = size.bit_length()
    if 3 * bits > 63:
        raise ValueError("Too many symbols for one suffix array")
    # Pack as many symbols as fit into the initial key, using the compacted alphabet size as base.
    codes = _compact_alphabet(symbols)
    base, depth = int(codes.max()) + 1, 0
    padded = np.append(codes, np.zeros(64, codes.dtype))
    keys = np.zeros(size, np.int64)
    active = np.ones(size, bool)
    while base ** (depth + 1) <= 1 << 63 - bits:
        next_codes = padded[depth : depth + size]
        active &= next_codes != SENTINEL
        keys *= base
        keys += next_codes * active
        depth += 1

    ranks = np.empty(size, np.int32)
    positions = np.arange(size, dtype=np.int32)
    keys = np.sort(keys << bits | positions)
    terminated = ~active.take(keys & (1 << bits) - 1)
    while len(positions):
        suffixes = keys & (1 << bits) - 1
        is_group_start = run_start_mask(keys >> bits) | terminated
        ranks[suffixes] = groups = np.maximum.accumulate(positions * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        positions = positions.take(unresolved)
        suffixes = suffixes.take(unresolved)
        keys = groups.take(unresolved).astype(np.int64)
        for key_part in (ranks[depth:].take(suffixes), suffixes):
            keys <<= bits
            keys |= key_part
        keys.sort(kind="stable" if depth > NEARLY_SORTED_DEPTH else None)
        depth, terminated = 2 * depth, False
    suffix_array = np.empty(size, np.int32)
    suffix_array[ranks] = np.arange(size, dtype=np.int32)
    return suffix_array, ranks


def build_lcp_array(
    symbols, suffix_array, ranks, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, indexed by rank (Kasai et al., 2001).

    Covers the first ``counts`` suffixes of the pieces at ``starts``; other entries are 0. The LCP
    drops by at most one between consecutive text positions, so comparison resumes from there. The
    text is split into short lanes that advance in lockstep, which vectorizes the loop.
    """
    codes = _compact_alphabet(symbols)
    width = 8 // codes.itemsize
    ends = np.flatnonzero(symbols == SENTINEL)
    padded = np.append(codes, np.zeros(width, codes.dtype))
    packed = np.ndarray(len(codes), "<u8", padded, strides=codes.itemsize).copy()
    lcp = np.zeros(len(symbols), np.int32)
    n_lanes = -(-counts // SUFFIXES_PER_LANE)
    stops = (starts + counts).repeat(n_lanes)
    ends = ends[ends.searchsorted(starts)].repeat(n_lanes)
    pos = np.repeat(starts, n_lanes) + SUFFIXES_PER_LANE * concat_ranges(
        np.zeros_like(n_lanes), n_lanes
    )
    lane_lcp = np.zeros(len(pos), np.int64)
    for _ in range(SUFFIXES_PER_LANE):
        lane_ranks = ranks.take(pos)
        active, curr = np.arange(len(pos)), pos + lane_lcp
        prev = suffix_array.take(lane_ranks - 1) + lane_lcp
        limits = ends
        match_ends = np.empty_like(pos)
        while len(active):
            diff_bits = packed.take(curr) ^ packed.take(prev)
            n_matched = np.bitwise_count(~diff_bits & diff_bits - 1) // (
                8 * codes.itemsize
            )
            match_ends[active] = curr = curr + n_matched
            keep = np.flatnonzero((diff_bits == 0) & (curr < limits))
            active = active[keep]
            curr = curr[keep]
            prev = prev[keep] + width
            limits = limits[keep]
        lcp[lane_ranks] = lane_lcp = np.minimum(match_ends, ends) - pos
        keep = np.flatnonzero(pos + 1 < stops)
        pos = pos[keep] + 1
        lane_lcp = np.maximum(lane_lcp[keep] - 1, 0)
        stops = stops[keep]
        ends = ends[keep]
    return lcp


def _compact_alphabet(symbols: np.ndarray) -> np.ndarray:
    """Map symbols to dense, order-preserving codes in the smallest dtype that fits."""
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    return codes.astype(np.min_scalar_type(codes[-1])).take(symbols)


class _ByteUnits(NamedTuple):
    data: bytes
    bounds: np.ndarray

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class _Run(NamedTuple):
    """A sorted run of strings, each with its occurrences in the earliest document seen so far."""

    strings: np.ndarray
    owners: np.ndarray
    addresses: np.ndarray

    def merge(self, other: "_Run") -> tuple["_Run", np.ndarray]:
        """Return the merged run and the addresses dropped as duplicates of an earlier document."""
        if not len(self.strings):
            return other, self.addresses
        positions = np.searchsorted(self.strings, other.strings)
        nearest = np.minimum(positions, len(self.strings) - 1)
        is_match = self.strings[nearest] == other.strings
        is_later = is_match & (other.owners > self.owners[nearest])
        is_earlier = (
            is_match
            & (other.owners < self.owners[nearest])
            & run_start_mask(is_match, positions)
        )
        ends = np.searchsorted(self.strings, other.strings[is_earlier], side="right")
        superseded = concat_ranges(positions[is_earlier], ends - positions[is_earlier])

        to_insert = np.flatnonzero(~is_later)
        merge_order = np.insert(
            np.delete(np.arange(len(self.strings)), superseded),
            (positions - np.searchsorted(superseded, positions))[to_insert],
            len(self.strings) + to_insert,
        )
        merged = _Run(
            *(np.concatenate(pair).take(merge_order) for pair in zip(self, other))
        )
        return merged, np.concatenate(
            [self.addresses[superseded], other.addresses[is_later]]
        )


@dataclass(frozen=True)
class _SuffixArrayStrategy:
    window: int

    results = pa.schema(
        {
            "text": pa.string(),
            "n_bytes": pa.int64(),
            "n_removed": pa.int64(),
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            "kept_bytes": pa.binary(),
        }
    )

    def split(self, texts: list[bytes]) -> _ByteUnits:
        return _ByteUnits(b"".join(texts), offsets([len(text) for text in texts]))

    def anchors(
        self, units: _ByteUnits, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each window's minimizer: the minimum hash of its roughly half-length substrings."""
        block_hashes = (
            np.ndarray(end - start - 7, "<u8", units.data, start, strides=1)
            * GOLDEN_RATIO
        )
        block_hashes ^= block_hashes >> 32
        length = 8 * max(self.window // 16, 1)
        hashes = np.zeros(len(block_hashes) - length + 8, np.uint64)
        for offset in range(0, length, 8):
            hashes += block_hashes[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO
        n_compared = 1
        n_candidates = self.window - length + 1
        while step := min(n_compared, n_candidates - n_compared):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_compared += step
        return hashes, run_start_mask(hashes)

    def compare(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        window_ids, is_group_start, is_duplicate = self._sorted_windows(pieces)
        group_starts, group_sizes = run_starts_and_lengths(is_group_start)
        first_ids = np.minimum.reduceat(
            np.where(is_duplicate, len(window_ids), window_ids), group_starts
        )
        removed = np.empty_like(is_duplicate)
        canonical_ids = np.empty_like(window_ids)
        removed[window_ids], canonical_ids[window_ids] = is_duplicate, np.repeat(
            first_ids, group_sizes
        )
        return removed, canonical_ids

    def merge(
        self, stream: Iterable[tuple[Pieces, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        string_dtype = f"S{self.window}"
        empty = np.empty(0, np.int64)
        merged = _Run(np.empty(0, string_dtype), empty, empty)
        for pieces, addresses in stream:
            window_ids, _, is_duplicate = self._sorted_windows(pieces)
            earliest = window_ids[~is_duplicate]
            data = b"".join(pieces.contents)
            strings = np.ndarray(
                len(data) - self.window + 1, string_dtype, data, strides=1
            )
            positions = concat_ranges(
                offsets(pieces.windows + self.window - 1)[:-1], pieces.windows
            )
            doc_ids = np.repeat(pieces.owners, pieces.windows)
            run = _Run(
                strings[positions[earliest]], doc_ids[earliest], addresses[earliest]
            )
            merged, dropped_addresses = merged.merge(run)
            yield np.concatenate(
                [addresses[window_ids[is_duplicate]], dropped_addresses]
            )

    def cut(
        self, text: bytes, units: _ByteUnits, text_index: int, starts, ends
    ) -> dict:
        starts, ends = (
            (positions - units.bounds[text_index]).tolist()
            for positions in (starts, ends)
        )
        parts = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        return {
            "text": "".join(part.decode(errors="ignore") for part in parts),
            "n_bytes": len(text),
            "n_removed": sum(ends) - sum(starts),
            "spans": list(zip(starts, ends)),
            "kept_bytes": b"".join(parts),
        }

    def _sorted_windows(
        self, pieces: Pieces
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window ids in suffix order, with masks marking each new string and duplicates."""
        bounds = offsets(pieces.windows + self.window)
        symbols = np.frombuffer(
            b" ".join([*pieces.contents, b""]), np.uint8
        ) + np.int16(1)
        symbols[bounds[1:] - 1] = SENTINEL
        suffix_array, ranks = build_suffix_array(symbols)
        lcp = build_lcp_array(symbols, suffix_array, ranks, bounds[:-1], pieces.windows)

        window_ranks = ranks[concat_ranges(bounds[:-1], pieces.windows)]
        ids_by_rank = np.full(len(symbols), -1, np.int32)
        ids_by_rank[window_ranks] = np.arange(len(window_ranks))
        window_ranks = np.flatnonzero(ids_by_rank >= 0)
        window_ids = ids_by_rank[window_ranks]
        is_group_start = lcp[window_ranks] < self.window
        group_starts, group_sizes = run_starts_and_lengths(is_group_start)
        doc_ids = np.repeat(pieces.owners, pieces.windows)[window_ids]
        return (
            window_ids,
            is_group_start,
            doc_ids
            > np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes),
        )
