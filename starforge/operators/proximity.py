"""Aggregations over centred date windows that avoid row-level range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import tiled_join


def _explode_nearby_days(df: DataFrame, radius_days: int, output_col: str) -> DataFrame:
    window_dates = F.sequence(
        F.date_sub("day", radius_days), F.date_add("day", radius_days)
    )
    return df.withColumn(output_col, F.explode(window_dates))


def nearby_totals(df: DataFrame, radius_days: int, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``weight`` per group and ``day``, both for that day and for the surrounding window.

    ``same_day`` is the day's total. ``nearby`` is the total within ``radius_days``, including
    the day itself.
    """
    daily_totals = df.groupBy(*by, "day").agg(F.sum("weight").alias("weight"))
    same_day_weight = F.when(F.col("_centre") == F.col("day"), F.col("weight"))
    return (
        _explode_nearby_days(daily_totals, radius_days, "_centre")
        .groupBy(*by, "_centre")
        .agg(F.sum(same_day_weight).alias("same_day"), F.sum("weight").alias("nearby"))
        .filter(F.col("same_day").isNotNull())
        .withColumnRenamed("_centre", "day")
    )


def nearby_with_shared_label(profiles: DataFrame, radius_days: int) -> DataFrame:
    """For each profile, sum the weights of profiles within ``radius_days`` that share a label.

    ``profiles`` has one row per ``day`` and sorted ``labels`` array, with a ``weight``.
    Returns ``day``, ``labels`` and ``sharing``, which includes the profile's own weight and
    counts each matching profile once. Profiles without labels are excluded.

    Profiles are self-joined on day and label, with salting for hot keys. Each pair is kept only
    for its smallest shared label to avoid double counting. Pairs are partially aggregated in the
    join task and are never shuffled.
    """

    def explode_labels(df: DataFrame, day_col: str) -> DataFrame:
        exploded = df.withColumn("label", F.explode("labels"))
        return exploded.withColumn(
            "meeting", F.struct(F.col(day_col).alias("day"), "label")
        )

    left = explode_labels(
        _explode_nearby_days(profiles, radius_days, "near"), "near"
    ).select("meeting", "day", "labels")
    right = explode_labels(profiles, "day").select(
        "meeting", F.col("labels").alias("theirs"), "weight"
    )
    return (
        tiled_join(left, right, "meeting")
        .filter(
            F.col("meeting.label") == F.array_min(F.array_intersect("labels", "theirs"))
        )
        .groupBy("day", "labels")
        .agg(F.sum("weight").alias("sharing"))
    )
