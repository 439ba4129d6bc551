from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from starforge.llm import queries
from starforge.llm.__main__ import main
from starforge.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset

SHARD_NAMES = [f"shard-{i}" for i in range(20)]


def test_maglev_table_is_balanced_and_order_independent():
    table = build_maglev_table(SHARD_NAMES, 2003)
    assert set(Counter(table).values()) == {100, 101}
    assert build_maglev_table([*reversed(SHARD_NAMES), SHARD_NAMES[3]], 2003) == table


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_maglev_table({"small": 1, "large": 3}, 4001))
    assert slot_counts["small"] == pytest.approx(1000, abs=1)


def test_removing_shard_reassigns_few_other_slots():
    before = build_maglev_table(SHARD_NAMES)
    after = build_maglev_table(SHARD_NAMES[1:])
    reassigned_count = sum(
        old != new for old, new in zip(before, after) if old != SHARD_NAMES[0]
    )
    assert reassigned_count < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (SHARD_NAMES, 7), (SHARD_NAMES, 100), ({"a": 0}, 7)]
)
def test_maglev_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(shards, slots)


def test_rows_are_sharded_by_hash_and_round_trip(spark, tmp_path):
    rows = make_edge_case_corpus()
    table = build_maglev_table(SHARD_NAMES, 101)

    def compute_slot(doc_id):
        unsigned = 42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42)
        return (unsigned - (unsigned >> 63 << 64)) % 101

    write_shards(assign_shards(documents(spark, rows), table), str(tmp_path / "shards"))
    assert collect_multiset(spark.read.parquet(str(tmp_path / "shards"))) == Counter(
        (doc_id, text, compute_slot(doc_id), table[compute_slot(doc_id)])
        for doc_id, text in rows
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert assign_shards(documents(spark, []), ["only"]).collect() == []
    row = assign_shards(
        with_clashing_columns(documents(spark, [(1, None)])), ["only"]
    ).first()
    assert (row.slot, row.shard, row.row) == (0, "only", "row")


def test_query_assigns_every_document_without_shuffle(spark, small_dir):
    sharded_df = queries.shard_placement(spark, small_dir)
    assert collect_multiset(sharded_df.select("doc_id")) == Counter(
        read_stored_rows(small_dir, "documents", "doc_id")
    )
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["shard_placement", "--data", small_dir, "--output", f"{tmp_path}/placed"])
    output_df = spark.read.parquet(f"{tmp_path}/placed")
    assert collect_multiset(output_df) == collect_multiset(
        queries.shard_placement(spark, small_dir)
    )
