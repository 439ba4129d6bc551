"""Compare corpus queries with reference SQL, where SQL can express the exact result."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge.llm import queries
from starforge.registry import get_reference_sql
from tests.llm.corpora import make_edge_case_corpus
from tests.support import assert_same_rows, run_sql

QUERIES = (
    queries.benchmark_decontamination,
    queries.suffix_array_dedup,
    queries.substring_dedup,
)


@pytest.fixture(scope="module")
def awkward_corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [text for _, text in make_edge_case_corpus(seed=3)]
    items = [
        None,
        "",
        "?!",
        "X",
        "Do, re: DO",
        *[text[:150] for text in texts[:9] if text] * 2,
    ]
    for name, id_col, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        table = pa.table({id_col: range(len(values)), "text": values})
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_corpus_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    columns, expected = run_sql(data_dir, get_reference_sql(query.__name__))
    result = query(spark, data_dir)

    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    assert any(
        0 < flagged_count < total_count
        for _, total_count, flagged_count, *_ in expected
    )
