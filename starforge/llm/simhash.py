"""Detect near-duplicate documents with SimHash, using a covering code to find candidate pairs."""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.arrays import batch_slices, concat_ranges, spanning_forest_edges
from starforge.llm.columns import column, pack_row, unpack_row, utf8
from starforge.llm.texts import make_translation_table, split_words, text_udf
from starforge.llm.tiles import TILE_COLUMNS, assign_tiles
from starforge.operators.graph import connected_components
from starforge.operators.joins import lookup_join
from starforge.sources.scratch import materialize

SEED = 42
LOWERCASE_TABLE = make_translation_table(lower_case=True)
HALF_BITS = 32
COVERING_RADIUS = 1
# Above this Hamming distance, each fingerprint would probe thousands of anchors.
MAX_DISTANCE = 5

TILE_ROWS = 2048
PROBES_PER_GROUP = 20_000
BATCH_SHINGLES = 1 << 15
BATCH_PAIRS = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null binary text column as a signed 64-bit integer.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. A text shorter than ``shingle_words`` is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    text_col: str = "text",
    id_col: str = "doc_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row, with only ``doc_id``, ``text_hash`` (to distinguish rows that
    share an id), ``fingerprint``, ``group`` (the group's minimum fingerprint) and ``component_id``
    (its minimum id; null only if all its ids are null). Fingerprints are deduplicated first, so
    exact duplicates add no comparisons.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated. Duplicate rows are preserved, and an empty input returns an empty DataFrame.
    """
    fingerprints_df = materialize(
        docs.select(
            column(id_col).alias("doc_id"),
            F.xxhash64(utf8(text_col)).alias("text_hash"),
            fingerprint(utf8(text_col), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance, tile_rows)
    )
    grouped_df = distinct_df.join(
        components_df, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    grouped_df = materialize(grouped_df)
    min_ids_df = grouped_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = lookup_join(grouped_df.drop("first_id"), min_ids_df, ["group"])
    return lookup_join(fingerprints_df, labels_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, columns unchanged."""
    groups_df = find_near_duplicate_groups(
        docs, max_distance, shingle_words, text_col, id_col
    )

    # Use a string key: Spark would cast a struct for the join, then shuffle again for the window.
    def build_join_key(doc_id: Column, text_hash: Column) -> Column:
        return F.concat_ws(" ", text_hash, doc_id)

    canonical_keys_df = (
        groups_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group")
        .agg(
            F.min(build_join_key(F.col("doc_id"), F.col("text_hash"))).alias("identity")
        )
    )
    join_key = build_join_key(column(id_col), F.xxhash64(utf8(text_col))).alias(
        "identity"
    )
    canonical_df = docs.select(pack_row(docs), join_key).join(
        canonical_keys_df, "identity", "left_semi"
    )
    dedup_window = Window.partitionBy("identity").orderBy(F.xxhash64(F.to_json("row")))
    return unpack_row(
        canonical_df.withColumn("copy", F.row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ``fingerprint`` values within the Hamming distance.

    Two such values differ by at most half the distance in one of their 32-bit halves. For each
    half, the anchors are the codewords of a Hamming code, so every value is within one bit of an
    anchor. Each fingerprint is indexed under that anchor and probes every anchor within the
    covering radius plus half the distance, which guarantees that it finds all its neighbours.
    Indexed fingerprints are compared with probes per anchor, and a spanning forest is emitted
    instead of all matching pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE}")
    flip_masks = flips_by_syndrome(COVERING_RADIUS + max_distance // 2)
    halves_df = distinct_df.select(
        "fingerprint", F.explode(F.lit([0, HALF_BITS])).alias("shift")
    )
    half = F.expr(f"shiftrightunsigned(fingerprint, shift) & {(1 << HALF_BITS) - 1}")
    # The nearest anchor appears twice: first as the index entry, then as a probe.
    probe_masks = F.from_json(
        F.lit(str([[masks[0], *masks] for masks in flip_masks])), "array<array<bigint>>"
    )
    probes_df = halves_df.select(
        "*", F.posexplode(probe_masks[_syndrome(half)]).alias("stop", "flip")
    ).select(
        (half.bitwiseXOR(F.col("flip")) + F.col("shift") * (1 << HALF_BITS)).alias(
            "anchor"
        ),
        "fingerprint",
        (F.col("stop") == 0).alias("resident"),
    )
    # Most anchors have only a few rows, so batch many anchors into each UDF call.
    n_groups = math.ceil(
        (distinct_df.count() + 1) * 2 * len(flip_masks[1]) / PROBES_PER_GROUP
    )
    return (
        assign_tiles(probes_df, ["anchor"], "fingerprint", tile_rows)
        .withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(n_groups)))
        .groupBy("group", *TILE_COLUMNS)
        .applyInArrow(_make_tile_comparator(max_distance), "a bigint, b bigint")
    )


def flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of up to ``radius`` bits that yield an anchor.

    Masks are ordered by increasing Hamming weight. A value's syndrome is the XOR of the positions
    of its set bits. Anchors have syndrome 0.
    """
    flip_masks = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(HALF_BITS), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return flip_masks


def _syndrome(half: Column) -> Column:
    parity_bits = [1 << bit for bit in range(HALF_BITS.bit_length() - 1)]
    masks = {
        p: sum(1 << position for position in range(HALF_BITS) if position & p)
        for p in parity_bits
    }
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * bit for bit, mask in masks.items()
    )


def _make_tile_comparator(max_distance: int):
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("anchor")
        is_indexed = tile["resident"].to_numpy()
        anchors = tile["anchor"].to_numpy()
        fingerprints = tile["fingerprint"].to_numpy()
        indexed = fingerprints[is_indexed]
        probes = fingerprints[~is_indexed]
        starts = np.searchsorted(anchors[~is_indexed], anchors[is_indexed])
        counts = (
            np.searchsorted(anchors[~is_indexed], anchors[is_indexed], side="right")
            - starts
        )
        edges = fingerprints[:0], fingerprints[:0]
        for batch in batch_slices(counts, BATCH_PAIRS):
            a = np.repeat(indexed[batch], counts[batch])
            b = probes[concat_ranges(starts[batch], counts[batch])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a < b
            )
            edges = spanning_forest_edges(
                np.append(edges[0], a[is_match]), np.append(edges[1], b[is_match])
            )
        return pa.table(list(edges), names=["a", "b"])

    return compare_tile


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Iterator[int]:
    words = split_words(texts, LOWERCASE_TABLE)
    for doc_start, doc_end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        size = min(shingle_words, doc_end - doc_start)
        n_shingles = doc_end - doc_start - size + 1 if size else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(doc_start, doc_start + n_shingles, BATCH_SHINGLES):
            starts = np.arange(
                start, min(start + BATCH_SHINGLES, doc_start + n_shingles)
            )
            hashes = [
                xxh64_intdigest(text, SEED)
                for text in words.phrases(starts, starts + size)
            ]
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        yield np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()
