"""Detect streaks of consecutive failures (gaps and islands) in time series of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_failure_streaks(
    results: DataFrame, keys: Sequence[str], time_column: str, failed_column: str
) -> DataFrame:
    """Find every maximal streak of failures, given one result per key and timestamp.

    Returns the keys, ``started_at``, ``last_failed_at``, ``failed_results`` and
    ``recovered_at``, the timestamp of the success that ended the streak, if any.

    Streaks are first computed per hour so that no task processes an entire series. Only an hour's
    first and last segments can cross an hour boundary, so only those are then merged by key.
    """
    segments = results.select(
        *keys,
        F.col(time_column).alias("_begins"),
        F.when(F.col(failed_column), F.col(time_column)).alias("last_failed_at"),
        F.col(failed_column).cast("long").alias("failed_results"),
        F.when(~F.col(failed_column), F.col(time_column)).alias("recovered_at"),
        (F.unix_date(F.to_date(time_column)) * 24 + F.hour(time_column)).alias("_hour"),
    )
    has_failures = F.col("failed_results") > 0
    is_complete = (F.col("_recoveries") > 0) & F.col("recovered_at").isNotNull()
    hourly_segments = (
        _merge_streak_segments(segments, [*keys, "_hour"])
        .filter(has_failures | ~is_complete)
        .withColumn("_alone", F.when(is_complete, F.col("_begins")))
    )
    return (
        _merge_streak_segments(hourly_segments, [*keys, "_alone"])
        .filter(has_failures)
        .withColumnRenamed("_begins", "started_at")
        .drop("_alone", "_recoveries")
    )


def _merge_streak_segments(
    segments: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Merge consecutive segments per partition key, ending each merged segment at a recovery."""
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_begins")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "_recoveries", F.count("recovered_at").over(preceding_window)
        )
        .groupBy(*partition_keys, "_recoveries")
        .agg(
            F.min("_begins").alias("_begins"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failed_results").alias("failed_results"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )
