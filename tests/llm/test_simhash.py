import random
from collections import Counter
from math import comb

import pytest

from starforge.llm import queries, simhash
from starforge.sources.tables import create_small_df
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def make_near_duplicate_corpus():
    rng = random.Random(2)
    words, versions = prose(rng, 900).split(), []
    for i in range(25):
        words[rng.randrange(900)] = "EDIT"
        versions.append((900 - i, " ".join(words)))
    return make_edge_case_corpus() + versions


def test_covering_code_has_radius_one():
    assert [len(flips) for flips in simhash.flips_by_syndrome(1)] == [2] + [1] * 31
    assert sum(map(len, simhash.flips_by_syndrome(2))) == 1 + 32 + comb(32, 2)


@pytest.mark.parametrize(
    "distance, tile_rows", [(3, 2048), (3, 16), (1, 2048), (4, 64)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, tile_rows):
    rng = random.Random(distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randrange(1, 6))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    hashes = sorted({*hashes, *range(100)})
    fingerprints_df = create_small_df(
        spark, [(to_signed_int64(value),) for value in hashes], "fingerprint bigint"
    )

    edges = {
        frozenset(row)
        for row in simhash.link_fingerprints(
            fingerprints_df, distance, tile_rows
        ).collect()
    }

    assert plain.groups(
        len(hashes),
        lambda a, b: {to_signed_int64(hashes[a]), to_signed_int64(hashes[b])} in edges,
    ) == plain.groups(
        len(hashes), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= distance
    )


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    fingerprints, groups = plain.simhash_groups(rows)
    assert any(len({fingerprints[member] for member in group}) > 3 for group in groups)
    groups_df = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    )
    assert collect_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == Counter(
        (
            doc_id,
            to_signed_int64(fingerprint),
            plain.min_non_null(rows[member][0] for member in group),
        )
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_corpus()
    groups = {frozenset(group) for group in plain.simhash_groups(rows)[1]}
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df.select("doc_id")) == Counter(
        (plain.min_non_null(rows[member][0] for member in group),) for group in groups
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert collect_multiset(queries.simhash_near_dedup(spark, small_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", min(rows[member][0] for member in group))
        for (doc_id, _), fingerprint, group in zip(rows, *plain.simhash_groups(rows))
    )
