from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.arrays import mix64
from starforge.llm.recompression import remove_repeated_passages, window_anchors
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset

WORDS = st.integers(1, 3)


def compute_anchors(words, window_size):
    return window_anchors(mix64(np.array(words, np.uint64)), window_size)


@given(st.lists(WORDS), st.lists(WORDS, min_size=2, max_size=40), st.lists(WORDS))
def test_anchor_depends_only_on_window_contents(prefix, passage, suffix):
    standalone_anchors, _ = compute_anchors(passage, len(passage))
    embedded_anchors, _ = compute_anchors(prefix + passage + suffix, len(passage))
    assert embedded_anchors[len(prefix)] == standalone_anchors[0]


def test_anchors_are_sparse_and_rarely_collide():
    anchor_hashes, anchor_ids = compute_anchors(
        np.random.default_rng(0).integers(1, 500, 20_000), 35
    )
    assert len(set(anchor_ids)) < len(anchor_ids) / 6
    assert len(set(anchor_hashes)) > 0.99 * len(set(anchor_ids))


@pytest.mark.parametrize(
    "min_words, shard_bytes, crowded",
    [(35, 1 << 22, 10_000), (35, 30_000, 2), (4, 1 << 17, 20)],
)
def test_removal_matches_brute_force_across_partition_settings(
    spark, min_words, shard_bytes, crowded
):
    rows = make_edge_case_corpus(seed=1)
    deduped_df = remove_repeated_passages(
        documents(spark, rows), min_words, shard_bytes=shard_bytes, crowded=crowded
    )
    assert Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            *r.text.encode().split(),
        )
        for r in deduped_df.collect()
    ) == Counter(
        (
            doc_id,
            len(words),
            sum(removed),
            tuple(plain.flags_to_spans(removed)),
            *plain.kept(words, removed),
        )
        for (doc_id, _), (words, removed) in zip(
            rows, plain.find_repeated_passages(rows, min_words)
        )
    )


def test_removes_overlapping_repeats_and_preserves_whitespace(spark):
    rows = [(1, "Title\n\n" + "no " * 36 + "\nthe\tend"), (2, "yes " * 35)]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "Title\n\nthe\tend",
        2: "yes " * 35,
    }


def test_handles_empty_input_and_column_name_collisions(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    row = remove_repeated_passages(
        with_clashing_columns(documents(spark, [(1, None)]))
    ).first()
    assert (row.text, row.n_words, row.owner) == ("", 0, "owner")


def test_preserves_passthrough_columns_in_non_utc_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    extra_columns = "TIMESTAMP '2026-01-01 10:00', TIMESTAMP_NTZ '2026-01-01 10:00', map('a', 1), NULL"
    docs_df = spark.sql(
        f"SELECT 1 AS number, 'other' AS text, {extra_columns}, 'words' AS body"
    )
    row = remove_repeated_passages(docs_df, text_col="body", id_col="number").first()
    assert row[: len(docs_df.columns)] == docs_df.first()


def test_query_matches_brute_force(spark, small_dir, tmp_path):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text") + [
        (-1, "\x0b a b\r\n\x0cc ")
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(queries.substring_dedup(spark, str(tmp_path))) == Counter(
        (
            doc_id,
            len(words),
            sum(removed),
            plain.digest(b" ".join(plain.kept(words, removed))),
        )
        for (doc_id, _), (words, removed) in zip(
            rows, plain.find_repeated_passages(rows)
        )
    )
