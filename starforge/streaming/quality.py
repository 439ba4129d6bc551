"""Streaming jobs that aggregate the data quality log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.calendar import collect_distinct_dates
from starforge.operators.checks import FAIL, PASS
from starforge.operators.intervals import merge_intervals
from starforge.plans import layout
from starforge.sources.warehouse import Warehouse
from starforge.streaming.runner import MicroBatch, start_stream

RUN_GAP = timedelta(minutes=30)


def count_weekly(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain pass and fail counts per check over seven-day windows starting at each midnight.

    The state store holds one row per day and check name, which is small enough to accept late
    data indefinitely. Each batch rolls every day up into the seven windows that contain it.
    """
    counts_table = warehouse.table(layout.WEEKLY_CHECK_COUNTS)
    is_failed = F.col("check_status") == FAIL
    daily_df = log.groupBy(F.to_date("run_time").alias("day"), "check_name").agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("check_status") == PASS).alias("passed"),
        F.count_if(is_failed).alias("failed"),
        F.max(F.when(is_failed, F.col("run_time"))).alias("last_failure"),
    )

    def write_batch(batch: MicroBatch) -> None:
        weekly_df = (
            batch.rows.withColumn(
                "week_start", F.explode(F.sequence(F.date_sub("day", 6), "day"))
            )
            .groupBy("week_start", "check_name")
            .agg(
                *(F.sum(name).alias(name) for name in ("checks", "passed", "failed")),
                F.max("last_failure").alias("last_failure"),
            )
        )
        # Complete output mode emits all counts in every batch, so the overwrite is idempotent.
        counts_table.replace(weekly_df)

    return start_stream(
        daily_df,
        warehouse,
        "count_weekly",
        write_batch,
        interval,
        output_mode="complete",
    )


def reconstruct_runs(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each job's check results into runs, splitting on gaps of over 30 minutes.

    Each incoming result starts as its own run and is merged with existing runs within that gap,
    so a late result can bridge two runs. Runs are partitioned by the ``week`` they ended in, and
    partitions too old for the batch to affect are not rewritten.
    """
    runs_table = warehouse.table(layout.JOB_RUNS)
    results_df = log.select(
        "job_name",
        F.col("run_time").alias("started_at"),
        F.col("run_time").alias("ended_at"),
        F.lit(1).alias("checks"),
        F.col("check_status").eqNullSafe(FAIL).cast("int").alias("failed"),
    )

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(runs_table):
            return
        runs_df, affected_weeks = batch.rows, []
        if runs_table.exists():
            (min_week,) = runs_df.agg(
                _week_start(F.min("started_at") - F.lit(RUN_GAP))
            ).first()
            existing_df = runs_table.read().filter(F.col("week") >= min_week)
            affected_weeks = collect_distinct_dates(existing_df, "week")
            runs_df = runs_df.unionByName(existing_df.drop("week"))
        merged_df = _sessionize_runs(runs_df).withColumn(
            "week", _week_start(F.col("ended_at"))
        )
        runs_table.replace_partitions(merged_df, "week", affected_weeks, batch.marks)

    return start_stream(
        results_df, warehouse, "reconstruct_runs", write_batch, interval
    )


def _week_start(timestamp: Column) -> Column:
    return F.trunc(F.to_date(timestamp), "week")


def _sessionize_runs(runs_df: DataFrame) -> DataFrame:
    """Merge partial runs per job, pre-aggregating by half hour to avoid skew from busy jobs."""
    minute_of_day = F.hour("started_at") * 60 + F.minute("started_at")
    time_bucket = F.floor(minute_of_day / (RUN_GAP / timedelta(minutes=1)))
    return merge_intervals(
        runs_df,
        ["job_name"],
        "started_at",
        "ended_at",
        gap=RUN_GAP,
        measures={"checks": F.sum, "failed": F.sum},
        slot=F.struct(F.to_date("started_at"), time_bucket),
    )
