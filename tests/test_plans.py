"""Test physical plan properties that query results on small datasets would not reveal."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.operators import scd2
from starforge.operators.joins import lookup_join
from starforge.operators.similarity import find_one_edit_pairs
from starforge.plans.analytics.queries import top_actors_per_genre
from starforge.plans.history.merge import overwrite_history
from starforge.plans.history.queries import films_as_of, release_reschedules
from starforge.plans.ingestion import extract
from starforge.plans.runs.daily import filter_by_fetch_dates
from starforge.sources.scratch import materialize
from starforge.sources.tables import read_table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def skewed(spark, settings, many_partitions):
    """Return a DataFrame with a third of its rows on one key, lowering AQE thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(60_000, numPartitions=8).select(
        key, F.md5(F.hex("id")).alias("value")
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = (
        lookup_join(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_scd2_merge_uses_skew_join(skewed):
    history_df = scd2.initialize_history(
        skewed.filter("key > 0"), date(2026, 1, 1)
    ).limit(10)
    merged_df = scd2.merge_snapshot(history_df, skewed, ["key"], date(2026, 1, 2))
    assert len(merged_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(merged_df)


@pytest.mark.parametrize(
    "output", [extract.releases, extract.rejects, extract.flat_entries]
)
def test_extraction_parses_each_page_once_and_never_shuffles(spark, small_dir, output):
    plan = get_physical_plan(
        output(extract.page_items(read_table(spark, small_dir, "calendar_pages")))
    )
    assert plan.count("from_json(") == plan.count("split(html") == 1
    assert "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "LessThanOrEqual(valid_from_uda,2025-09-30)" in get_physical_plan(
        films_as_of(spark, small_dir)
    )
    pruned_schema = (
        "ReadSchema: struct<release_date:date,imdb_id_ref:string,valid_from_uda:date>"
    )
    assert pruned_schema in get_physical_plan(release_reschedules(spark, small_dir))


def test_fetch_date_filter_is_pushed_down(spark, small_dir):
    fetch_dates = [date(2026, 1, 12), date(2026, 1, 14)]
    plan = get_physical_plan(
        filter_by_fetch_dates(
            read_table(spark, small_dir, "calendar_pages"), fetch_dates
        )
    )
    assert (
        "GreaterThanOrEqual(fetched_at,2026-01-12T00:00), LessThan(fetched_at,2026-01-15"
        in plan
    )


def test_reading_current_versions_uses_partition_pruning(spark, small_dir, warehouse):
    history_df = read_table(spark, small_dir, "release_history")
    stored_df = overwrite_history(warehouse.table("bronze.history"), history_df)
    assert "PartitionFilters: [isnotnull(is_current_uda" in get_physical_plan(
        stored_df.filter(scd2.IS_CURRENT)
    )


def test_exploded_rows_are_not_broadcast_based_on_source_size(spark):
    texts_df = materialize(spark.range(10).select(F.hex("id").alias("text")))
    assert "Broadcast" not in get_physical_plan(find_one_edit_pairs(texts_df))


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_actors_per_genre(spark, small_dir)
    )
