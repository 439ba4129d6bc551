from collections import Counter

import pytest

from starforge.llm import queries
from starforge.llm.decontamination import find_contamination
from starforge.sources.tables import create_small_df
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 3000])
def test_hits_match_brute_force_with_single_or_multiple_scans(spark, automaton_bytes):
    rows = make_edge_case_corpus()
    sources = [text for _, text in rows if text and 200 < len(text) < 900]
    items = [
        (10, sources[0][:200].upper()),
        (9, sources[1][:300]),
        (9, sources[1][:300]),
    ]
    items += [
        (2, "La, la!"),
        (3, None),
        (4, " ?! "),
        (None, "do re"),
        (100, sources[1][100:220]),
    ]

    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), automaton_bytes=automaton_bytes
    )

    expected = Counter()
    for doc_id, text in rows:
        hit_mask, item_ids = plain.contamination(text, items)
        expected[
            doc_id,
            len(hit_mask),
            sum(hit_mask),
            tuple(item_ids),
            tuple(plain.flags_to_spans(hit_mask)),
        ] += 1
    assert expected == Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            tuple(r.item_ids),
            tuple(span[:2] for span in r.spans),
        )
        for r in result.collect()
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "Größe 😀 first.  What IS\n the—capital, of Pérou?? Next; thewhat is the—capital of Pérou"
    items = benchmark(spark, [(1, "what is the—capital of Pérou")])
    row = find_contamination(documents(spark, [(1, text)]), items).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "What IS\n the—capital, of Pérou"
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [
        (num_words, "answer" + " filler" * (num_words - 1)) for num_words in (20, 21)
    ] + [(0, None)]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, "Answer")])
    )
    assert dict(result.select("doc_id", "contaminated").collect()) == {
        20: True,
        21: False,
        0: False,
    }


def test_question_and_answer_columns_are_matched_separately(spark):
    items = create_small_df(
        spark, [("q1", "who won", "the owl")], "name string, q string, a string"
    )
    docs = documents(spark, [(1, "won the owl")])
    row = find_contamination(
        docs, items, item_col="name", item_text_cols=["q", "a"]
    ).first()
    assert (row.n_hit, row.item_ids) == (2, ["q1"])


def test_handles_empty_tables_and_column_name_collisions(spark):
    docs = documents(spark, [(1, "a b")])
    items = benchmark(spark, [(1, "b")])
    assert find_contamination(documents(spark, []), items).count() == 0
    assert find_contamination(docs, benchmark(spark, [])).first().n_hit == 0
    row = find_contamination(
        with_clashing_columns(docs), with_clashing_columns(items)
    ).first()
    assert (row.n_words, row.n_hit, row.score, row["odd.name"]) == (
        2,
        1,
        "score",
        "odd.name",
    )


def test_query_matches_brute_force(spark, small_dir):
    items = read_stored_rows(small_dir, "benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        hit_mask, item_ids = plain.contamination(text, items)
        digest = plain.digest(",".join(item_ids).encode())
        is_contaminated = 20 * sum(hit_mask) >= len(hit_mask) > 0
        expected[
            doc_id, len(hit_mask), sum(hit_mask), len(item_ids), digest, is_contaminated
        ] += 1
    assert any(row[-1] for row in expected)
    assert (
        collect_multiset(queries.benchmark_decontamination(spark, small_dir))
        == expected
    )
