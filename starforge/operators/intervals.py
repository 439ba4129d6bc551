"""Merge overlapping or adjacent intervals (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: int | timedelta,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    slot: Column | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    Bounds must not be null. ``measures`` maps additional columns to aggregate functions that can
    be reapplied to partial results, such as ``sum`` and ``max``.

    Intervals that start in the same time bucket (``slot``) are pre-aggregated before the shuffle,
    so the window sees one row per bucket even for hot keys. ``slot`` defaults to the start
    column, and its buckets must be no wider than ``gap``.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {
            start_col: F.min,
            end_col: F.max,
            **(measures or {}),
        }.items()
    ]
    buckets = df.groupBy(
        *keys, (F.col(start_col) if slot is None else slot).alias("_slot")
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.agg(*agg_exprs)
        .withColumn("_detached", F.col(start_col) > prev_max_end + F.lit(gap))
        .withColumn("_island", F.count_if("_detached").over(window))
        .groupBy(*keys, "_island")
        .agg(*agg_exprs)
        .drop("_island")
    )
