import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import queries, repeats
from starforge.llm.arrays import offsets
from starforge.llm.suffix_arrays import (
    build_lcp_array,
    remove_duplicate_substrings,
    build_suffix_array,
)
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset


@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 256]), min_size=1, max_size=60), min_size=1
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(sequences):
    sequences = sequences + sequences[:2]
    symbols = np.array(
        [symbol for sequence in sequences for symbol in [*sequence, 0]], np.int16
    )
    with_unique_sentinels = [
        symbol or position - len(symbols)
        for position, symbol in enumerate(symbols.tolist())
    ]
    suffixes = sorted(
        (with_unique_sentinels[start:], start) for start in range(len(symbols))
    )
    lengths = np.array([len(sequence) for sequence in sequences])

    suffix_array, ranks = build_suffix_array(symbols)
    lcp_array = build_lcp_array(
        symbols, suffix_array, ranks, offsets(lengths + 1)[:-1], lengths
    )

    assert suffix_array.tolist() == [start for _, start in suffixes]
    assert lcp_array[1:].tolist() == [
        len(os.path.commonprefix([a, b]))
        for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize(
    "min_bytes, shard_bytes, crowded, batch_units",
    [(50, 1 << 22, 10_000, 250_000), (50, 30_000, 2, 5000), (21, 1 << 18, 50, 1500)],
)
def test_removal_matches_brute_force_across_partition_settings(
    spark, monkeypatch, min_bytes, shard_bytes, crowded, batch_units
):
    monkeypatch.setattr(repeats, "BATCH_UNITS", batch_units)
    rows = make_edge_case_corpus()
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes, shard_bytes=shard_bytes, crowded=crowded
    )
    assert Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            bytes(r.kept_bytes),
        )
        for r in deduped_df.collect()
    ) == Counter(
        (
            doc_id,
            len(text),
            sum(removed),
            tuple(plain.flags_to_spans(removed)),
            bytes(plain.kept(text, removed)),
        )
        for (doc_id, _), (text, removed) in zip(
            rows, plain.find_duplicate_substrings(rows, min_bytes)
        )
    )


def test_shared_passage_is_kept_only_in_first_document(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(1)
    passage = prose(rng, 30)
    rows = [(i, f"{prose(rng, 9)} {passage} {prose(rng, 9)}") for i in range(300)]
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), shard_bytes=9000, crowded=40
    ).collect()
    assert [row.doc_id for row in deduped_rows if passage[:60] in row.text] == [0]
    assert {row.doc_id: row.n_removed for row in deduped_rows} == {
        doc_id: sum(removed)
        for doc_id, (_, removed) in enumerate(plain.find_duplicate_substrings(rows))
    }


def test_partial_utf8_character_is_dropped_from_text(spark):
    shared_text = "0123456789" * 5
    deduped_df = remove_duplicate_substrings(
        documents(spark, [(1, shared_text + "é"), (2, f"<{shared_text}è>")])
    )
    row = deduped_df.filter("doc_id = 2").first()
    assert (row.text, row.kept_bytes) == ("<>", b"<\xa8>")


def test_texts_are_shuffled_once(spark):
    deduped_df = remove_duplicate_substrings(
        documents(spark, [(1, "x" * 60), (2, "x" * 60)])
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange [shard") == 2


def test_handles_empty_input_and_column_name_collisions(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    row = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, [(1, None)]))
    ).first()
    assert (row.text, row.spans, row.shard, row["odd.name"]) == (
        "",
        [],
        "shard",
        "odd.name",
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert collect_multiset(queries.suffix_array_dedup(spark, small_dir)) == Counter(
        (
            doc_id,
            len(text),
            sum(removed),
            len(plain.flags_to_spans(removed)),
            plain.digest(bytes(plain.kept(text, removed))),
        )
        for (doc_id, _), (text, removed) in zip(
            rows, plain.find_duplicate_substrings(rows)
        )
    )
