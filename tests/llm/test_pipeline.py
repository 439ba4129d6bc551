from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.sources.scratch import materialize
from starforge.sources.tables import read_table
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset


def run_and_check_stages(spark, docs, data_dir):
    """Run the stages, check them against brute force on their own inputs, and return their outputs."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_clashing_columns(docs), data_dir))
        results.append(docs)
    assert all(
        result.columns == corpus_pipeline.DOCUMENT_COLUMNS for result in results[:-1]
    )
    non_toxic, near_deduped, substring_deduped, decontaminated = (
        [row[:2] for row in result.collect()] for result in results[:-1]
    )

    groups = {frozenset(group) for group in plain.simhash_groups(non_toxic)[1]}
    canonical_ids = Counter(
        plain.min_non_null(non_toxic[member][0] for member in group) for group in groups
    )
    assert Counter(doc_id for doc_id, _ in near_deduped) == canonical_ids

    expected = Counter()
    for (doc_id, _), (text, removal_mask) in zip(
        near_deduped, plain.find_duplicate_substrings(near_deduped)
    ):
        retained_spans = plain.flags_to_spans(
            [not is_removed for is_removed in removal_mask]
        )
        retained_text = "".join(
            text[start:end].decode(errors="ignore") for start, end in retained_spans
        )
        expected.update(
            [(doc_id, retained_text)] if retained_text or not any(removal_mask) else []
        )
    assert Counter(substring_deduped) == expected
    assert results[2].filter("n_chars != length(text)").isEmpty()

    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    hit_masks = [plain.contamination(text, items)[0] for _, text in substring_deduped]
    assert Counter(decontaminated) == Counter(
        row
        for row, hit_mask in zip(substring_deduped, hit_masks)
        if not 20 * sum(hit_mask) >= len(hit_mask) > 0
    )
    assert collect_multiset(
        results[-1].filter("piece = 0").select("doc_id")
    ) == Counter(r[:1] for r in decontaminated)
    return results


def test_stages_filter_documents_and_match_end_to_end_run(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    non_toxic, near_deduped, substring_deduped, decontaminated, packed = (
        run_and_check_stages(spark, docs, small_dir)
    )
    assert (
        docs.count()
        > non_toxic.count()
        > near_deduped.count()
        >= substring_deduped.count()
        > decontaminated.count()
    )
    non_toxic_labels = read_table(spark, small_dir, "labels").filter("toxic = 0")
    assert non_toxic_labels.join(non_toxic, "doc_id", "left_anti").isEmpty()
    assert collect_multiset(corpus_pipeline.run(spark, small_dir)) == collect_multiset(
        packed
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_corpus(), []], ids=["awkward", "empty"]
)
def test_handles_edge_case_and_empty_inputs(spark, small_dir, rows):
    null_string = F.lit(None).cast("string")
    null_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.lit(None).cast("bigint"),
    }
    run_and_check_stages(
        spark, documents(spark, rows).withColumns(null_columns), small_dir
    )
