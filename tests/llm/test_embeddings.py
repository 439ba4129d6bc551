import math
from collections import Counter

import numpy as np
import pytest

from starforge.llm import queries
from starforge.llm.embeddings import measure_link_recall, find_near_duplicate_vectors
from starforge.llm.quantizer import Quantizer
from starforge.sources.tables import create_small_df
from tests.llm import plain
from tests.llm.corpora import read_stored_rows, with_clashing_columns
from tests.support import collect_multiset

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_dedup(rows):
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    adjacency = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    adjacency_rows = adjacency.tolist()
    components = plain.groups(len(rows), lambda a, b: adjacency_rows[a][b])
    canonical_ids = [
        min(rows[member][0] for member in component) for component in components
    ]
    return Counter(
        (row[0], num_links - 1, canonical_id, canonical_id == row[0])
        for row, num_links, canonical_id in zip(
            rows, adjacency.sum(axis=1).tolist(), canonical_ids
        )
    )


def make_near_duplicate_vectors(pairs, heap):
    """Generate pairs around the similarity threshold, a dense cluster of size ``heap``, and exact duplicates."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(pairs, 64))
    near_duplicates = 3 * (points + rng.normal(size=points.shape) * 0.19)
    cluster = points[0] + rng.normal(size=(heap, 64)) * 0.12
    vectors = np.vstack(
        [points, near_duplicates, cluster, cluster[: heap // 10], cluster[: heap // 10]]
    )
    return [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]


def test_lookup_distance_error_is_bounded_by_quantization_error():
    points = np.random.default_rng(1).normal(size=(2000, 30)) / 6
    quantizer = Quantizer.fit(points, lists=1, subspaces=8, spacing=0.1)
    points = quantizer.project(points[:300])
    codes, errors = quantizer.encode(points, np.zeros(300, int))
    exact_distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert np.all(
        np.abs(quantizer.distances(points, 0, codes) - exact_distances) <= errors + 1e-3
    )
    assert errors.mean() < exact_distances.mean() / 3


def normalize_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_high_dimensional_vectors_spread_across_lists_without_splitting_dense_cluster():
    rng = np.random.default_rng(2)
    scattered = normalize_vectors(rng.normal(size=(6000, 768)))
    cluster = normalize_vectors(scattered[0] + rng.normal(size=(2000, 768)) / 500)
    sample = rng.permutation(np.vstack([scattered, cluster]))
    quantizer = Quantizer.fit(sample, lists=40, subspaces=2, spacing=0.2)
    scattered_lists, cluster_lists = (
        quantizer.probes(quantizer.project(p), 0)[0] for p in (scattered, cluster)
    )
    assert np.bincount(scattered_lists).max() < len(scattered) / 10
    assert len(set(cluster_lists)) == 1


def test_recall_stays_high_with_more_lists_than_training_samples():
    rng = np.random.default_rng(3)
    points = normalize_vectors(rng.normal(size=(20_000, 64)))
    near_duplicates = normalize_vectors(
        points + 0.2 * normalize_vectors(rng.normal(size=points.shape))
    )
    quantizer = Quantizer.fit(points[:800], lists=4000, subspaces=2, spacing=0.2)
    assigned_lists, query_indices, probed_lists = quantizer.probes(
        quantizer.project(points), reach=0.05
    )
    assert len(set(assigned_lists)) > 3000
    num_comparisons = np.bincount(assigned_lists, minlength=probed_lists.max() + 1)[
        probed_lists
    ].sum()
    assert num_comparisons < len(points) ** 2 / 100
    duplicate_lists = quantizer.probes(quantizer.project(near_duplicates), reach=0)[0]
    assert np.sum(duplicate_lists[query_indices] == probed_lists) > 0.98 * len(points)


@pytest.mark.parametrize(
    "options", [{}, {"tile_rows": 40}, {"sample_rows": 64}], ids=str
)
def test_full_probing_matches_brute_force(spark, options):
    rows = make_near_duplicate_vectors(pairs=60, heap=200)
    df = create_small_df(spark, rows, VECTOR_SCHEMA)
    assert collect_multiset(
        find_near_duplicate_vectors(df, probe_reach=1, **options)
    ) == brute_force_dedup(rows)


def test_default_probing_has_high_recall_near_threshold(spark):
    rows = make_near_duplicate_vectors(pairs=1500, heap=0)
    expected = {row[0]: row[1] for row in brute_force_dedup(rows)}
    df = create_small_df(spark, rows, VECTOR_SCHEMA)
    actual = dict(find_near_duplicate_vectors(df).select("vec_id", "n_links").collect())
    assert all(actual[vec_id] <= num_links for vec_id, num_links in expected.items())
    assert (
        measure_link_recall(df) == sum(actual.values()) / sum(expected.values()) > 0.99
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (None, [3e38, 0.0], 1),
        (30, [1e-40, 0.0], 1),
    ]
    result = find_near_duplicate_vectors(
        with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    )
    expected_linked = [(vec_id, 3, 30, vec_id == 30) for vec_id in (31, 31, None, 30)]
    assert collect_multiset(result) == Counter(expected_singletons + expected_linked)


def test_empty_table_has_no_links(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    assert collect_multiset(
        queries.embedding_near_dedup(spark, small_dir)
    ) == brute_force_dedup(rows)
