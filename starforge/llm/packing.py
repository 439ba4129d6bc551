"""Best-fit decreasing packing of training sequences, splitting only oversized documents."""

import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import column, pack_row, unpack_row, utf8
from starforge.llm.texts import text_udf
from starforge.llm.tokens import ID_BYTES, TextEncoder, pack_ids
from starforge.operators.numbering import add_row_number
from starforge.sources.scratch import materialize
from starforge.sources.tables import create_small_df

CHUNK_SCHEMA = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
MAX_BROADCAST_STEPS = 1_000_000


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = True,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per chunk with only ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length``, ``ids_crc32`` and, if ``with_ids`` is set, ``ids``.
    A null or empty text produces just ``end_id``. Rows with null or duplicate document IDs are
    processed normally.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    fields = f"{CHUNK_SCHEMA}, ids: array<int>" if with_ids else CHUNK_SCHEMA
    chunk_udf = text_udf(
        partial(_chunk_texts, encoder, capacity, end_id, with_ids),
        f"array<struct<{fields}>>",
    )
    chunks_df = docs.select(
        column(id_col).alias("doc_id"), chunk_udf(utf8(text_col)).alias("pieces")
    )
    return chunks_df.select("doc_id", F.inline("pieces"))


def pack_chunks(chunks_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit decreasing.

    Packing is global rather than per partition, with the longest chunks first. Chunks of equal
    length are interchangeable, so `plan_best_fit` needs only a length histogram with at most
    ``capacity`` entries. Chunks are then ranked by a distributed sort and joined to the plan.
    Ties are broken by ``doc_id``, ``piece`` and ``ids_crc32``, so the result does not depend on
    partitioning. Empty input produces no rows.
    """
    chunks_df = materialize(chunks_df.select(pack_row(chunks_df), "length"))
    steps = plan_best_fit(dict(chunks_df.groupBy("length").count().collect()), capacity)
    plan_df = create_small_df(
        chunks_df.sparkSession,
        steps,
        ", ".join(f"{name} bigint" for name in PackingStep._fields),
    )
    sort_keys = [F.desc("length"), "row.doc_id", "row.piece", "row.ids_crc32"]
    packed_df = (
        add_row_number(chunks_df, sort_keys, "rank")
        .join(
            F.broadcast(plan_df) if len(steps) <= MAX_BROADCAST_STEPS else plan_df,
            "length",
        )
        .filter("rank >= first_rank AND rank < first_rank + sequences * each")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "filled + (rank - first_rank) % each * length AS offset",
        )
    )
    return unpack_row(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with chunk ``offsets`` and ``doc_ids`` for masking."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids"),
        sorted_chunks["offset"].alias("offsets"),
        sorted_chunks["doc_id"].alias("doc_ids"),
    )


class PackingStep(NamedTuple):
    """An assignment of consecutively ranked chunks to a range of sequences.

    Every sequence in the range already holds ``filled`` tokens and receives ``each`` chunks.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    filled: int


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Build a best-fit decreasing plan from chunk counts by length. Ranks start at 1.

    A sequence remains the best fit until the current chunk length no longer fits. A range of
    equally full sequences is therefore handled in one step, and runtime does not grow with counts.
    """
    if not all(0 < length <= capacity for length in length_counts):
        raise ValueError(f"Pieces must have between 1 and {capacity} tokens")
    open_sequences = OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(length_counts.values())))
    steps, rank = [], 1
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space, sequences = open_sequences.take_tightest(length)
            chunks_per_seq = min(free_space // length, remaining)
            assigned = sequences[: remaining // chunks_per_seq]
            steps.append(
                PackingStep(
                    length,
                    rank,
                    assigned.start,
                    len(assigned),
                    chunks_per_seq,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space, sequences[len(assigned) :])
            open_sequences.add(free_space - chunks_per_seq * length, assigned)
            rank = rank + chunks_per_seq * len(assigned)
            remaining = remaining - chunks_per_seq * len(assigned)
    return steps


class OpenSequences:
    """Sequence ranges grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._ranges = [deque() for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range with the least free space that fits ``length``, in logarithmic time."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._ranges[free_space].popleft()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def _chunk_texts(
    encoder: TextEncoder, capacity: int, end_id: int, with_ids: bool, texts
) -> Iterator[list]:
    for text in texts:
        token_bytes = encoder.encode(text) + pack_ids([end_id])
        chunks = []
        for chunk_index, start in enumerate(
            range(0, len(token_bytes) // ID_BYTES, capacity)
        ):
            chunk_bytes = token_bytes[start * ID_BYTES : (start + capacity) * ID_BYTES]
            chunk = (
                chunk_index,
                start,
                len(chunk_bytes) // ID_BYTES,
                zlib.crc32(chunk_bytes),
            )
            chunks.append(
                (*chunk, np.frombuffer(chunk_bytes, "<i4")) if with_ids else chunk
            )
        yield chunks
