"""Approximate snapshot statistics for warehouse sizing, computed with fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import split_names
from starforge.operators.star import explode_list_items

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# Number of intermediate groups used to combine per-task sketches before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_members(snapshots: DataFrame) -> DataFrame:
    """Return total and approximate distinct counts of listings, films and actors per snapshot.

    HyperLogLog sketches are mergeable, so ``members_to_date`` needs no second pass over the data.
    """
    mentions = (
        snapshots.select(
            "snapshot_date",
            F.array("uk_release_id").alias("listing"),
            F.array("imdb_id_ref").alias("film"),
            split_names("cast_members").alias("actor"),
        )
        .unpivot("snapshot_date", None, "kind", "members")
        .select("snapshot_date", "kind", F.explode_outer("members").alias("member"))
        .filter(F.col("member").isNotNull())
    )
    # Members are hashed because the sketch would ignore an empty string.
    sketches = mentions.groupBy("snapshot_date", "kind").agg(
        F.count("*").alias("mentions"),
        F.hll_sketch_agg(F.xxhash64("member"), HLL_PRECISION).alias("sketch"),
    )
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("snapshot_date")
    )
    estimates = {
        "members": F.hll_sketch_estimate("sketch"),
        "members_to_date": F.hll_sketch_estimate(cumulative),
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_lead_time_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate per-genre quantiles of the lead time in days from snapshot to release."""
    lead_times = snapshots.withColumn(
        "lead", F.datediff("release_date", "snapshot_date")
    )
    quantiles = F.percentile_approx("lead", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        explode_list_items(lead_times, "genres", "genre_name", keep=["lead"])
        .groupBy("genre_name")
        .agg(
            F.count("*").alias("listings"),
            F.min("lead").alias("min_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("lead").alias("max_days"),
        )
    )


def estimate_frequent_actors(
    snapshots: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find heavy hitters: actors with at least a ``min_support`` fraction of all credits.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. This one
    is sized for an error below a quarter of ``min_support``, and the cutoff is set at three
    quarters, so no actor below half of ``min_support`` is returned.
    """

    def call_top_k(step: str, column: str, size: float) -> Column:
        return F.call_function(
            f"approx_top_k_{step}", F.col(column), F.lit(math.ceil(size))
        )

    capacity = 16 / min_support
    max_candidates = 2 / min_support
    merged_sketch = (
        explode_list_items(snapshots, "cast_members", "actor_name")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_top_k("accumulate", "actor_name", capacity).alias("part"),
            F.count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows rather than a null sketch.
        .groupBy(F.lit(True))
        .agg(
            call_top_k("combine", "part", capacity).alias("whole"),
            F.sum("n").alias("total_credits"),
        )
    )
    top_actors = F.inline(call_top_k("estimate", "whole", max_candidates)).alias(
        "actor_name", "credits"
    )
    is_frequent = F.col("credits") >= 0.75 * min_support * F.col("total_credits")
    return merged_sketch.select(top_actors, "total_credits").filter(is_frequent)
