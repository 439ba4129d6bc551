"""Test that jobs do not shuffle unchanged rows."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import joins, scd2
from starforge.plans.history.merge import overwrite_history
from starforge.plans.runs import maintenance
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.tables import create_small_df
from tests.support import collect_multiset, make_history_df, jan, listing
from tests.traffic import measure_shuffle


@pytest.mark.parametrize("words, kind", [(1, "int"), (1024, "int"), (1024, "long")])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, kind):
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)
    keys = [None, *range(0, 500, 20)]
    df = create_small_df(
        spark, [("x", key) for key in [None, *range(500)] * 2], "x string, key int"
    )
    keys_df = create_small_df(spark, [(key,) for key in keys * 2], f"key {kind}")
    candidates_df, unmatched_df = joins.prefilter_by_keys(df, keys_df, ["key"])

    assert collect_multiset(candidates_df) + collect_multiset(
        unmatched_df
    ) == collect_multiset(df)
    assert collect_multiset(joins.semi_join(df, keys_df, ["key"])) == {
        ("x", key): 2 for key in keys
    }


def test_maintenance_does_not_shuffle_unchanged_row_payloads(
    spark, warehouse, many_partitions
):
    cast = "Somebody, " * 1000
    history_df = make_history_df(
        spark, [listing(f"f{n}", jan(20), cast=cast) for n in range(100)]
    )
    feed = maintenance.get_snapshot_feed(warehouse)
    stored_df = overwrite_history(feed.target, history_df)
    payload_bytes = 100 * len(cast)

    def make_snapshots(*days):
        dates = F.explode(F.lit([jan(day) for day in days])).alias("snapshot_date")
        return stored_df.select(*LANDING_COLUMNS, dates)

    maintenance.deliver(warehouse, make_snapshots(1, 3, 4, 5))
    assert measure_shuffle(feed.merge).size < payload_bytes / 2
    repair_metrics = measure_shuffle(
        lambda: maintenance.repair_history(warehouse, make_snapshots(2))
    )
    assert repair_metrics.size < 3 * payload_bytes
    assert (
        measure_shuffle(lambda: maintenance.compact_history(warehouse)).size
        < payload_bytes / 2
    )
    assert collect_multiset(feed.target.read()) == collect_multiset(history_df)


def test_daily_merge_shuffles_each_row_at_most_once(spark, many_partitions):
    snapshot_df = spark.range(1000).withColumn("value", F.hex("id"))
    history_df = scd2.initialize_history(snapshot_df, jan(1))
    metrics = measure_shuffle(
        lambda: scd2.merge_snapshot(history_df, snapshot_df, ["id"], jan(2))
    )
    assert metrics.rows <= 2000
