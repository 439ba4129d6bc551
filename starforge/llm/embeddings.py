"""Near-duplicate embedding detection using a product-quantized index and exact verification."""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import offsets, spanning_forest_edges
from starforge.llm.columns import column
from starforge.llm.quantizer import (
    BLOCK_ROWS,
    ROWS_PER_CENTROID,
    DISTANCE_TOLERANCE,
    Quantizer,
)
from starforge.llm.tiles import TILE_COLUMNS, assign_tiles
from starforge.operators.graph import connected_components
from starforge.operators.joins import lookup_join
from starforge.sources.scratch import materialize

TILE_ROWS = 1024
# Mean inverted list size grows with sqrt(row count) up to this cap; then only the list count grows.
LIST_ROWS = 1024
# The difference between near duplicates has a random direction. Probe up to this many standard
# deviations of its component normal to a list boundary, and at least this fraction of its length.
PROBE_STDDEVS = 2.0
MIN_PROBE_RADIUS = 0.2


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    label_col: str | None = "label",
    probe_reach: float | None = None,
    subspaces: int = 16,
    sample_rows: int = 32_768,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link vectors with the same label and dimension and cosine similarity >= ``min_cosine``.

    Returns one row per input row with only ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the minimum id in the connected component) and ``kept`` (whether
    ``vec_id`` equals ``component_id``).

    The quantizer is trained on at most ``sample_rows`` vectors, then all vectors are indexed. Each
    probes every inverted list whose boundary is within ``probe_reach`` times the link distance,
    with no cap on the probe count. A value of 1 guarantees full recall. The default depends on the
    dimension; use `measure_link_recall` to check its recall on a dataset. Lookup-table distances
    prune a candidate only after allowing for its quantization error, and the rest are verified in
    double precision, so there are no false positives. Identical vectors are indexed once, and
    large lists are split into tiles that emit link counts and a spanning forest.

    A row has no links if its label or vector is null, or the vector is empty, zero or has a null or
    non-finite element. If ``label_col`` is None, labels are ignored. Rows with null or duplicate
    ids are processed like any other. Empty input returns an empty DataFrame.
    """
    keyed_df = _with_block_and_node_keys(vectors, vector_col, id_col, label_col)
    distinct_df = materialize(
        keyed_df.filter("node IS NOT NULL")
        .groupBy("node", "block", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    matches_df = materialize(
        _search_neighbors(
            distinct_df, min_cosine, probe_reach, subspaces, sample_rows, tile_rows
        )
    )
    edges_df = matches_df.filter("root IS NOT NULL").selectExpr(
        "node AS a", "root AS b"
    )
    nodes_df = materialize(
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids_df = nodes_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clustered_df = lookup_join(
        keyed_df,
        lookup_join(nodes_df, component_ids_df, ["component"]),
        ["node"],
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return clustered_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_link_recall(vectors: DataFrame, **options) -> float:
    """Return the fraction of true links found by `find_near_duplicate_vectors` with ``options``."""
    found_links, true_links = (
        find_near_duplicate_vectors(vectors, **settings)
        .agg(F.sum("n_links"))
        .first()[0]
        for settings in (options, {**options, "probe_reach": 1.0})
    )
    return found_links / true_links if true_links else 1.0


def _with_block_and_node_keys(
    vectors: DataFrame, vector_col: str, id_col: str, label_col: str | None
) -> DataFrame:
    """Add the blocking key ``block`` and the vector hash ``node`` (null for invalid rows)."""
    label = column(label_col) if label_col else F.lit(0)
    df = vectors.select(
        column(id_col).alias("vec_id"),
        label.alias("label"),
        column(vector_col).alias("vector"),
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_valid = (
        F.col("label").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    block_key = F.concat_ws(" ", F.size("vector"), F.col("label").cast("string"))
    hashes = (F.hex(F.xxhash64(F.lit(seed), block_key, "vector")) for seed in range(2))
    node_key = F.when(
        is_valid, F.unhex(F.concat(*(F.lpad(h, 16, "0") for h in hashes)))
    )
    return df.select(
        "vec_id", block_key.alias("block"), "vector", node_key.alias("node")
    )


def _search_neighbors(
    distinct_df: DataFrame, min_cosine, reach, subspaces, sample_rows, tile_rows
) -> DataFrame:
    """Return rows pairing a ``node`` with a partial ``links`` count or a spanning tree ``root``."""
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    row_count = distinct_df.count()
    sample = _sample_unit_vectors(distinct_df, row_count, sample_rows)
    rows_per_list = min(max(math.sqrt(row_count) / 2, ROWS_PER_CENTROID), LIST_ROWS)
    quantizer = Quantizer.fit(
        sample, math.ceil(row_count / rows_per_list) or 1, subspaces, spacing=radius
    )
    if reach is None:
        reach = min(
            max(PROBE_STDDEVS / math.sqrt(sample.shape[1]), MIN_PROBE_RADIUS), 1
        )

    nodes_df = distinct_df.drop("first_id")
    index_fields_ddl = "lists array<bigint>, code binary, error float"
    index_df = materialize(
        nodes_df.mapInArrow(
            partial(_encode_vectors, quantizer, reach * radius),
            f"{nodes_df.schema.toDDL()}, {index_fields_ddl}",
        )
    )
    probes_df = (
        index_df.select(
            *nodes_df.columns,
            "code",
            "error",
            F.posexplode("lists").alias("stop", "list"),
        )
        .withColumn("resident", F.col("stop") == 0)
        .withColumn("code", F.when(F.col("resident"), F.col("code")))
        .drop("stop")
    )
    tiles = assign_tiles(probes_df, ["block", "list"], "node", tile_rows).groupBy(
        "block", "list", *TILE_COLUMNS
    )
    return tiles.applyInArrow(
        _make_tile_comparator(quantizer, min_cosine, radius),
        "node binary, links bigint, root binary",
    )


def _sample_unit_vectors(
    distinct_df: DataFrame, row_count: int, sample_rows: int
) -> np.ndarray:
    """Sample unit vectors in pseudorandom hash order, keeping only the most common dimension."""
    # Downsample first so that each task does not have to send a full-size sample.
    downsampled_df = distinct_df.filter(
        F.pmod(F.xxhash64("node"), F.lit(row_count + 1)) < 2 * sample_rows
    )
    sample = (
        downsampled_df.orderBy("node")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.ones((1, 1))
    dims = pc.list_value_length(sample).to_numpy()
    return _l2_normalize(
        _to_scaled_matrix(sample.filter(dims == Counter(dims).most_common(1)[0][0]))
    )


def _encode_vectors(
    quantizer: Quantizer, reach: float, rows: Iterator[pa.RecordBatch]
) -> Iterator:
    """Append each vector's list ids (assigned, then all probed), PQ code and quantization error."""
    for batch in rows:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), BLOCK_ROWS):
                chunk = same_dim_batch.slice(start, BLOCK_ROWS)
                points = quantizer.project(
                    _l2_normalize(_to_scaled_matrix(chunk["vector"]))
                )
                assigned_lists, row_idx, probed_lists = quantizer.probes(points, reach)
                codes, errors = quantizer.encode(points, assigned_lists)
                probe_counts = np.bincount(row_idx)
                list_ids = np.insert(
                    probed_lists, offsets(probe_counts)[:-1], assigned_lists
                )
                list_ids = pa.ListArray.from_arrays(offsets(probe_counts + 1), list_ids)
                yield (
                    chunk.append_column("lists", list_ids)
                    .append_column("code", pa.array(list(map(bytes, codes))))
                    .append_column("error", pa.array(errors))
                )


def _make_tile_comparator(quantizer: Quantizer, min_cosine: float, radius: float):
    def compare_tile(tile: pa.Table) -> pa.Table:
        is_indexed = tile["resident"].to_numpy()
        indexed_rows = np.flatnonzero(is_indexed)
        query_rows = np.flatnonzero(~is_indexed)
        nodes, ranks = np.unique(tile["node"].to_numpy(), return_inverse=True)
        vectors = _to_scaled_matrix(tile["vector"])
        codes = np.frombuffer(
            b"".join(tile["code"].take(indexed_rows).to_pylist()), np.uint8
        )
        distances = quantizer.distances(
            quantizer.project(_l2_normalize(vectors[query_rows])),
            tile["list"][0].as_py(),
            codes.reshape(len(indexed_rows), -1),
        )
        is_candidate = (
            distances
            <= radius + tile["error"].to_numpy()[indexed_rows] + DISTANCE_TOLERANCE
        )
        # Compare each pair only once, in the list that indexes the node with the larger hash.
        is_candidate &= ranks[query_rows, None] < ranks[indexed_rows]
        query_mask = is_candidate.any(axis=1)
        indexed_mask = is_candidate.any(axis=0)
        left = query_rows[query_mask]
        right = indexed_rows[indexed_mask]
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_linked = is_candidate[query_mask][:, indexed_mask] & (cosines >= min_cosine)

        copy_counts = tile["copies"].to_numpy()
        link_counts = np.concatenate(
            [is_linked @ copy_counts[right], copy_counts[left] @ is_linked]
        )
        linked_ranks = ranks[np.concatenate([left, right])][link_counts > 0]
        pairs = np.nonzero(is_linked)
        children, roots = spanning_forest_edges(
            ranks[left][pairs[0]], ranks[right][pairs[1]]
        )
        return pa.table(
            {
                "node": pa.array([*nodes[linked_ranks], *nodes[children]], pa.binary()),
                "links": pa.array(
                    [*link_counts[link_counts > 0], *[None] * len(children)], pa.int64()
                ),
                "root": pa.array(
                    [*[None] * len(linked_ranks), *nodes[roots]], pa.binary()
                ),
            }
        )

    return compare_tile


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64, scaling rows losslessly by powers of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
