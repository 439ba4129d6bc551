"""Tests that history feeds merge each source row exactly once and never drop rows silently."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.errors import SchemaMismatchError
from starforge.plans.history.feed import HistoryFeed
from starforge.plans.history.merge import merge_into
from starforge.plans.history.rules import run_merge_rules
from starforge.schemas import MERGE_RULES
from starforge.sources.tables import create_small_df
from tests.plain_warehouse import concatenated, merge
from tests.support import collect_multiset, jan

SOURCE_SCHEMA = "k string, g string, snapshot_date date"
HISTORY_SCHEMA = (
    "k string, g string, valid_from_uda date, valid_to_uda date, is_current_uda boolean"
)


@pytest.fixture
def feed(warehouse):
    return HistoryFeed(
        warehouse.table("landing.things"), warehouse.table("bronze.things"), ["k"]
    )


@pytest.fixture
def land(spark, feed):
    """Provide a function that overwrites source partitions by day. Row "ax" is key a, value x."""

    def overwrite_snapshots(snapshots):
        rows = [
            (*row, jan(day))
            for day, encoded_rows in snapshots.items()
            for row in encoded_rows.split()
        ]
        feed.source.replace_partitions(
            create_small_df(spark, rows, SOURCE_SCHEMA), "snapshot_date"
        )

    return overwrite_snapshots


def merge_snapshots_sequentially(snapshots):
    history = []
    for day, encoded_rows in sorted(snapshots.items()):
        history = merge(
            history, list(map(tuple, encoded_rows.split())), jan(day), concatenated
        )
    return Counter(history)


def make_merge_rules_df(spark, *targets):
    rows = [("landing", "things", "bronze", name, key, "SCD2") for name, key in targets]
    return create_small_df(spark, rows, MERGE_RULES)


def test_merges_overwritten_and_backfilled_snapshots(feed, land):
    landed_snapshots = {}
    for snapshots in [
        {1: "ax cx cy", 3: "ay bx cx cy"},
        {2: "az ex", 3: "ay cx cy dx", 4: "dy"},
    ]:
        land(snapshots)
        landed_snapshots |= snapshots
        feed.merge()
        assert collect_multiset(feed.target.read()) == merge_snapshots_sequentially(
            landed_snapshots
        )

    land({3: landed_snapshots[3]})
    feed.merge()
    version_before = feed.target.version()
    feed.merge()
    assert (collect_multiset(feed.target.read()), feed.target.version()) == (
        merge_snapshots_sequentially(landed_snapshots),
        version_before,
    )
    assert not feed.quarantine.exists()


def test_rows_that_cannot_be_replayed_are_quarantined_once(spark, feed, land, caplog):
    land({2: "ax"})
    feed.merge()
    merge_into(
        create_small_df(spark, [("a", "edited", jan(3))], SOURCE_SCHEMA),
        feed.target,
        ["k"],
    )
    rows_before = collect_multiset(feed.target.read())

    land({1: "ay", 2: "ax bx"})
    for _ in range(2):
        feed.merge()

    assert collect_multiset(feed.target.read()) == rows_before
    assert collect_multiset(feed.quarantine.read()) == Counter(
        [("a", "y", jan(1)), ("b", "x", jan(2))]
    )
    assert "too late" in caplog.text


def test_dropping_old_source_snapshots_preserves_history(spark, feed, land):
    land({1: "ax bx"})
    feed.merge()
    feed.source.replace(
        create_small_df(spark, [("a", "y", jan(2))], SOURCE_SCHEMA), "snapshot_date"
    )
    feed.merge()
    assert collect_multiset(feed.target.read()) == merge_snapshots_sequentially(
        {1: "ax bx", 2: "ay"}
    )


def test_target_table_names_are_case_sensitive(spark, warehouse):
    initial_history_df = create_small_df(
        spark, [(key, "x", jan(1), None, True) for key in "abc"], HISTORY_SCHEMA
    )
    results_df = run_merge_rules(
        warehouse,
        make_merge_rules_df(spark, ("things", "k"), ("Things", "k"), ("things", "k")),
        sources={
            "things": create_small_df(spark, [(None, "x", jan(2))], SOURCE_SCHEMA)
        },
        starting_histories={"things": initial_history_df},
    )
    table_sizes = collect_multiset(results_df.select("target_table", "total_rows"))
    assert table_sizes == {("things", 4): 2, ("Things", 1): 1}


def test_rule_with_different_merge_key_does_not_modify_existing_history(
    spark, warehouse, feed, land
):
    land({1: "ax bx"})
    run_merge_rules(warehouse, make_merge_rules_df(spark, ("things", "k")))
    version_before = feed.target.version()

    for _ in range(2):
        run_merge_rules(
            warehouse, make_merge_rules_df(spark, ("things", "g"), ("things_by_g", "g"))
        )

    assert feed.target.version() == version_before
    assert len([table for table in warehouse.tables() if table.layer == "bronze"]) == 3
    with pytest.raises(SchemaMismatchError, match="history by"):
        merge_into(feed.source.read(), feed.target, ["g"])


def test_large_rule_set_returns_one_status_row_per_rule(spark, warehouse, land):
    land({1: "ax"})
    exploded_df = make_merge_rules_df(spark, ("things", "k")).withColumn(
        "n", F.expr("explode(sequence(0, 100000))")
    )
    rules_df = exploded_df.withColumn(
        "merge_pattern", F.expr("if(n = 100000, 'SCD2', 'COPY')")
    ).drop("n")
    status_counts_df = run_merge_rules(warehouse, rules_df).groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"IGNORED": 100_000, "MERGED": 1}
