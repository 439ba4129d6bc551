import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.latest import latest_per_key
from starforge.operators.numbering import add_row_number, add_row_number_per_key
from starforge.plans.star.integrity import register_actors
from starforge.sources.tables import create_small_df
from tests.support import collect_multiset, jan


@pytest.fixture
def load(spark):
    def assign_keys(names, existing_keys):
        members_df = create_small_df(spark, [(name,) for name in names], "name string")
        existing_df = create_small_df(
            spark, existing_keys.items(), "name string, sk bigint"
        )
        return dict(
            assign_surrogate_keys(members_df, existing_df, ["name"], "sk").collect()
        )

    return assign_keys


def test_existing_keys_are_preserved_and_new_keys_start_after_max(load):
    assert load(["Di", "Ann", "Cy"], {"Ann": 1, "Bo": 5}) == {
        "Ann": 1,
        "Cy": 6,
        "Di": 7,
    }
    assert load(["b", None, "a"], {}) == {"a": 1, "b": 2, None: 3}
    assert load([None, ""], {None: 2**40}) == {None: 2**40, "": 2**40 + 1}


def test_deleted_max_key_is_reused_unless_key_map_is_cumulative(load):
    initial_keys = {"Ann": 1, "Bo": 2}
    assert load(["Ann", "Cy"], load(["Ann"], initial_keys))["Cy"] == 2
    assert load(["Ann", "Cy"], initial_keys)["Cy"] == 3


@pytest.mark.parametrize("count", [0, 3, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, count):
    values = random.Random(count).sample(range(10_000), count)
    df = create_small_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(5)
    numbered_rows = (
        add_row_number(df, [F.desc("value")], "n").select("n", "value").collect()
    )
    assert numbered_rows == list(enumerate(sorted(values, reverse=True), start=1))


def test_identical_rows_are_numbered_across_multiple_partitions(spark, many_partitions):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        (F.col("id") * 0).alias("value")
    )
    numbered_df = add_row_number(duplicates_df, ["value"], "n")
    assert [row.n for row in numbered_df.collect()] == list(range(1, 4001))
    assert (
        max(collect_multiset(numbered_df.select(F.spark_partition_id())).values())
        <= 1000
    )


def test_row_numbers_restart_for_each_key(spark, many_partitions):
    df = spark.range(300).withColumn("group", F.nullif(F.col("id") % 3, F.lit(0)))
    numbered_df = add_row_number_per_key(df, ["group"], ["id"], "n")
    assert {row.id: row.n for row in numbered_df.collect()} == {
        i: i // 3 + 1 for i in range(300)
    }


def test_latest_per_key_keeps_whole_row_and_breaks_ties_deterministically(spark):
    rows = [("k", 1, "z"), ("k", 2, None), ("l", None, "a"), ("l", None, "b")]
    for ordered_rows in (rows, rows[::-1]):
        df = create_small_df(
            spark, ordered_rows, "key string, version int, value string"
        )
        latest_df = latest_per_key(df, ["key"], ["version"], copies=F.count("*"))
        assert set(collect_multiset(latest_df)) == {
            ("k", 2, None, 2),
            ("l", None, "b", 2),
        }


def test_actor_registry_retains_removed_names_and_loads_idempotently(spark, warehouse):
    registry_table = warehouse.table("silver.registry")
    for snapshot in [
        ("Bo, Ann", jan(1)),
        ("Cy", jan(2)),
        ("Cy", jan(2)),
        ("Al, Bo", jan(3)),
    ]:
        snapshot_df = create_small_df(
            spark, [snapshot], "cast_members string, snapshot_date date"
        )
        register_actors(registry_table, snapshot_df)
    assert sorted(registry_table.read().collect()) == [
        ("Al", 4, jan(3)),
        ("Ann", 1, jan(1)),
        ("Bo", 2, jan(1)),
        ("Cy", 3, jan(2)),
    ]
