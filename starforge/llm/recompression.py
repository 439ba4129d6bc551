"""Remove long repeated word sequences from a corpus using recompression."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from starforge.llm.arrays import (
    run_start_mask,
    offsets,
    concat_ranges,
    run_starts_and_lengths,
    mix64,
)
from starforge.llm.repeats import HOT_ANCHOR_CHUNKS, Pieces, remove_duplicate_spans
from starforge.llm.texts import Words, split_words

# A symbol's anchor priority packs its size, the high bits of its hash and its index.
SIZE_BITS = 8
SERIAL_BITS = 24


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    text_col: str = "text",
    id_col: str = "doc_id",
    shard_bytes: int | None = None,
    crowded: int = HOT_ANCHOR_CHUNKS,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document. Words are split on ASCII
    whitespace and matched exactly against the original input. Adds ``n_words``, ``n_removed`` and
    ``spans`` (the maximal removed spans, as half-open word index ranges). Each word is removed
    along with its trailing whitespace.

    Each round of recompression (Jeż, 2015) replaces runs and pairs of symbols with new symbols.
    Symbols are identified by content hash, so tasks need no shared dictionary, and identical
    passages get the same symbols except near their boundaries. A window's anchor is the largest
    symbol determined solely by its own words. `repeats` groups windows by anchor, and duplicates
    are verified by comparing their words. ``shard_bytes`` and ``crowded`` (the hot anchor
    threshold) only tune performance and never affect the result.

    Null text is treated as empty. Integer ids are only used for partitioning and may be null or
    non-unique; duplicate rows are treated like any other repeated text. Long texts are processed
    in blocks, and an empty input returns an empty DataFrame.
    """
    if min_words < 2:
        raise ValueError("A passage has at least 2 words")
    return remove_duplicate_spans(
        docs,
        _RepeatedPassageStrategy(min_words),
        text_col,
        id_col,
        shard_bytes,
        crowded,
    )


class Symbols(NamedTuple):
    """A sequence of symbols, with their hashes (``names``) and word counts (``sizes``).

    Each symbol is fully determined by the words from ``low`` to ``high``, regardless of the
    surrounding text.
    """

    names: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in self))

    def fuse(self, starts, lengths, lookbehind, lookahead, n_words: int) -> "Symbols":
        """Merge each group into one symbol, tracking any neighbours its boundaries depend on."""
        last_indices = starts + lengths - 1
        sizes = np.diff(np.cumsum(self.sizes)[last_indices], prepend=0)
        low = np.append(self.low, -1)[starts - lookbehind]
        high = np.append(self.high, n_words)[last_indices + lookahead]
        return Symbols(self.names[starts], sizes, low, high)


def recompress(hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the word symbols, then each step's new symbols, while any context fits ``window``."""
    n_words = len(hashes)
    symbols = Symbols(
        hashes, np.ones(n_words, np.int64), np.arange(n_words), np.arange(n_words)
    )
    yield symbols
    for level in count():
        starts, lengths = run_starts_and_lengths(run_start_mask(symbols.names))
        # One adjacent word usually determines a run's boundary, whichever symbol contains it.
        bounds = offsets(symbols.sizes)[np.append(starts, len(symbols.sizes))]
        before = hashes.take(bounds - 1, mode="clip")
        after = hashes.take(bounds, mode="clip")
        ambiguous = before[:-1] == before[1:], after[:-1] == after[1:]
        symbols = symbols.fuse(starts, lengths, *ambiguous, n_words)
        np.minimum(symbols.low, bounds[:-1] - 1, out=symbols.low)
        np.maximum(symbols.high, bounds[1:], out=symbols.high)
        merged = np.flatnonzero(lengths > 1)
        symbols.names[merged] = mix64(
            symbols.names[merged] + lengths[merged].view(np.uint64)
        )
        if not np.any((symbols.high - symbols.low < window) & (symbols.low >= 0)):
            return
        yield symbols.take(merged)

        # One hash bit assigns each symbol to the left or right side, so pairs never overlap.
        is_left = (symbols.names >> level % 64 & 1).astype(bool)
        is_start = np.append(True, ~is_left[:-1] | is_left[1:])
        starts, lengths = run_starts_and_lengths(is_start)
        unpaired = lengths == 1
        merged = np.flatnonzero(lengths > 1)
        right_hashes = symbols.names[~is_start]
        symbols = symbols.fuse(
            starts, lengths, ~is_left[starts], unpaired & is_left[starts], n_words
        )
        symbols.names[merged] = mix64(mix64(symbols.names[merged]) + right_hashes)
        yield symbols.take(merged)


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and index of the largest symbol fully determined by each window."""
    n_windows = len(hashes) - window + 1
    symbols = Symbols(*map(np.concatenate, zip(*recompress(hashes, window))))
    priorities = (
        np.minimum(symbols.sizes, (1 << SIZE_BITS) - 1).view(np.uint64)
        << 64 - SIZE_BITS
    )
    priorities |= symbols.names >> SIZE_BITS + SERIAL_BITS << SERIAL_BITS
    priorities |= np.arange(len(priorities), dtype=np.uint64)

    # Reverse sparse table: cover each symbol's range of windows with two power-of-two blocks,
    # then propagate each block's maximum priority down to its halves.
    starts = np.maximum(symbols.high - window + 1, 0)
    ends = np.minimum(symbols.low + 1, n_windows)
    levels = np.frexp(np.maximum(ends - starts, 0))[1] - 1
    max_priority = np.zeros(n_windows, np.uint64)
    for level in reversed(range(window.bit_length())):
        width = 1 << level
        selected = np.flatnonzero(levels == level)
        max_priority[width:] = np.maximum(max_priority[width:], max_priority[:-width])
        np.maximum.at(max_priority, starts[selected], priorities[selected])
        np.maximum.at(max_priority, ends[selected] - width, priorities[selected])
    symbol_indices = (max_priority & (1 << SERIAL_BITS) - 1).view(np.int64)
    return symbols.names[symbol_indices], symbol_indices


@dataclass(frozen=True)
class _RepeatedPassageStrategy:
    window: int

    results = pa.schema(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        }
    )

    def split(self, texts: list[bytes]) -> Words:
        return split_words(texts)

    def anchors(
        self, units: Words, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        buffers = [
            None,
            pa.py_buffer(units.starts[start : end + 1]),
            pa.py_buffer(units.data),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), end - start, buffers
        ).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
        anchors, symbol_indices = window_anchors(
            hashes[words.indices.to_numpy()], self.window
        )
        return anchors, run_start_mask(symbol_indices)

    def compare(self, chunks: Pieces) -> tuple[np.ndarray, np.ndarray]:
        canonical = np.fromiter(
            map({}.setdefault, self._windows(chunks), count()), np.int64
        )
        return np.bincount(canonical)[canonical] > 1, canonical

    def merge(
        self, batches: Iterable[tuple[Pieces, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        seen = {}
        for chunks, addresses in batches:
            lookups = map(seen.setdefault, self._windows(chunks), addresses.tolist())
            first_seen = np.fromiter(lookups, np.int64)
            is_duplicate = first_seen != addresses
            yield np.concatenate(
                [addresses[is_duplicate], np.unique(first_seen[is_duplicate])]
            )

    def cut(self, text: bytes, units: Words, number: int, starts, ends) -> dict:
        doc_start, doc_end = units.bounds[number : number + 2]
        starts = starts - doc_start
        ends = ends - doc_start
        byte_offsets = np.append(units.origins[doc_start:doc_end], len(text))
        retained_spans = zip(
            [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
        )
        return {
            "text": b"".join(text[start:stop] for start, stop in retained_spans).decode(
                errors="replace"
            ),
            "n_words": doc_end - doc_start,
            "n_removed": (ends - starts).sum(),
            "spans": list(zip(starts.tolist(), ends.tolist())),
        }

    def _windows(self, chunks: Pieces) -> list[bytes]:
        words = split_words(chunks.contents)
        starts = concat_ranges(words.bounds[:-1], chunks.windows)
        return words.phrases(starts, starts + self.window)
