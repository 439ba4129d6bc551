import random
from fractions import Fraction
from itertools import combinations, pairwise, product

from pyspark.sql import functions as F

from starforge.operators import graph
from starforge.operators.cooccurrence import (
    build_memberships,
    compute_pagerank,
    find_cooccurring_pairs,
)
from starforge.operators.joins import tiled_join
from starforge.operators.similarity import find_one_edit_pairs, find_similar_sets
from starforge.plans.analytics.actors import compute_degrees_of_separation
from starforge.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_multiset
from tests.traffic import measure_shuffle


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges_df = create_small_df(
        spark, [*pairwise(chain), (500, 500), (601, 600)], "a int, b int"
    )
    expected = [(node, 0, 300) for node in chain] + [
        (500, 500, 1),
        (600, 600, 2),
        (601, 600, 2),
    ]
    assert_same_rows(graph.connected_components(edges_df).collect(), expected)


def test_bfs_handles_arbitrary_depth_and_cycles(spark):
    cycle_length = graph.MAX_SEPARATE_LEVELS + 3

    def get_successors(frontier_df):
        return frontier_df.withColumn("node", (F.col("node") + 1) % cycle_length)

    visited_df = graph.breadth_first_search(
        create_small_df(spark, [(0, "x")], "node int, label string"), get_successors
    )
    assert sorted(visited_df.collect()) == [
        (node, "x", node) for node in range(cycle_length)
    ]


def test_deeper_bfs_does_not_reshuffle_all_casts(spark, many_partitions):
    def count_shuffled_rows(depth):
        casts = [["Star", f"Extra {i}"] for i in range(1000)]
        casts += map(list, pairwise(["Star", *(f"Link {i}" for i in range(depth))]))
        films_df = create_small_df(
            spark, [(cast,) for cast in casts], "actors array<string>"
        )
        return measure_shuffle(lambda: compute_degrees_of_separation(films_df)).rows

    assert count_shuffled_rows(6) < 1.05 * count_shuffled_rows(2)


def test_undirected_bfs_traverses_long_cycle_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_SEPARATE_LEVELS", 3)

    def get_neighbors(frontier_df):
        neighbors = F.array((F.col("node") + 1) % 13, (F.col("node") + 12) % 13)
        return frontier_df.withColumn("node", F.explode(neighbors))

    start_df = create_small_df(spark, [(0, "x")], "node int, label string")
    visited_df = graph.breadth_first_search(start_df, get_neighbors, undirected=True)
    assert sorted(visited_df.collect()) == [
        (node, "x", min(node, 13 - node)) for node in range(13)
    ]


def test_large_group_is_not_expanded_into_pairs(spark):
    group_size = 100_000
    groups_df = create_small_df(
        spark, [(list(range(group_size)),), ([1, 2],)], "members array<int>"
    )
    memberships_df = build_memberships(groups_df, "members")

    pairs_df = find_cooccurring_pairs(memberships_df).select(
        "member_a", "member_b", "shared"
    )
    assert pairs_df.collect() == [(1, 2, 2)]
    ranks_df = compute_pagerank(memberships_df, iterations=2)
    assert collect_multiset(ranks_df.select("partners", F.round("score", 9))) == {
        (group_size - 1, 1.0): group_size
    }


def test_overlapping_large_groups_yield_all_pairs_of_shared_members(spark):
    groups = [(list(range(600)),), (list(range(300, 1000)),)]
    memberships_df = build_memberships(
        create_small_df(spark, groups, "members array<int>"), "members"
    )
    pairs_df = find_cooccurring_pairs(memberships_df).select("member_a", "member_b")
    assert sorted(pairs_df.collect()) == list(combinations(range(300, 600), 2))


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "aé🎬"
    texts = {
        "".join(letters) for n in range(5) for letters in product(alphabet, repeat=n)
    }
    expected = {
        tuple(sorted([text, edited]))
        for text in texts
        for i in range(len(text))
        for edited in (text[:i] + letter + text[i + 1 :] for letter in ["", *alphabet])
        if edited != text
    }
    pairs_df = find_one_edit_pairs(
        create_small_df(spark, [(text,) for text in texts], "text string")
    )
    assert_same_rows(map(sorted, pairs_df.collect()), expected)


def test_one_edit_pairs_are_found_across_multiple_tiles(spark):
    texts = [f"Li {chr(code_point)}" for code_point in range(0x4E00, 0x4E00 + 300)]
    pairs_df = find_one_edit_pairs(
        create_small_df(spark, [(text,) for text in texts], "text string")
    )
    assert sorted(pairs_df.collect()) == list(combinations(texts, 2))


def test_similar_sets_match_brute_force_jaccard(spark, many_partitions):
    rng = random.Random(2)
    sets = [set(rng.sample(range(11), rng.randint(1, 10))) for _ in range(250)]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 5 * len(a & b) >= 3 * len(a | b)
    ]
    sets_df = create_small_df(
        spark, enumerate(map(list, sets)), "id int, items array<int>"
    )
    assert_same_rows(find_similar_sets(sets_df, Fraction(3, 5)).collect(), expected)


def test_tiled_join_matches_inner_join(spark, many_partitions):
    left_df = spark.range(60).select(
        F.least("id", F.lit(5)).alias("key"), F.col("id").alias("left")
    )
    right_df = left_df.toDF("key", "right")
    assert collect_multiset(
        tiled_join(left_df, right_df, "key", tile_rows=4)
    ) == collect_multiset(left_df.join(right_df, "key"))
