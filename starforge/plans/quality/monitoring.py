"""Quality log analysis that detects issues individual checks cannot reveal."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_range, start_of_day
from starforge.operators.checks import FAIL, NO_SOURCE, PASS, ROW_COUNT_CHECK
from starforge.operators.graph import breadth_first_search
from starforge.operators.joins import lookup_join
from starforge.operators.latest import latest_per_key
from starforge.operators.recurrence import expand_due_dates
from starforge.operators.streaks import find_failure_streaks
from starforge.sources.scratch import materialize

TABLE = "target_table_name"


def find_failure_incidents(log: DataFrame) -> DataFrame:
    """Group consecutive failures per table and check into incidents, with their recovery time.

    Only PASS and FAIL results are considered. Results with the same timestamp are combined into
    one, which fails if any of them failed.
    """
    group_cols = [TABLE, "check_name"]
    results = (
        log.filter(F.col("check_status").isin(PASS, FAIL))
        .groupBy(*group_cols, "run_time")
        .agg(F.bool_or(F.col("check_status") == FAIL).alias("failed"))
    )
    return find_failure_streaks(results, group_cols, "run_time", "failed")


def get_daily_row_counts(log: DataFrame) -> DataFrame:
    """Return each table's ``row_count`` per ``log_date``, from that day's latest row count check."""
    counts = log.filter(
        (F.col("check_name") == ROW_COUNT_CHECK) & F.col("actual_2").isNotNull()
    ).select(
        TABLE,
        F.to_date("run_time").alias("log_date"),
        "run_time",
        F.col("actual_2").alias("row_count"),
    )
    return latest_per_key(counts, [TABLE, "log_date"], ["run_time", "row_count"]).drop(
        "run_time"
    )


def detect_row_count_drift(
    log: DataFrame, lookback: int = 7, min_history: int = 3, tolerance: float = 0.25
) -> DataFrame:
    """Compare each daily row count with ``baseline``, the median of the prior ``lookback`` counts.

    ``is_drift`` is true where the relative difference from the baseline exceeds ``tolerance``.
    This catches cases where source and target counts match but are both wrong.
    """
    lookback_window = (
        Window.partitionBy(TABLE).orderBy("log_date").rowsBetween(-lookback, -1)
    )
    baseline = F.col("baseline")
    return (
        get_daily_row_counts(log)
        .withColumn(
            "recent", F.sort_array(F.collect_list("row_count").over(lookback_window))
        )
        .filter(F.size("recent") >= min_history)
        .withColumn(
            "baseline", _median_of_sorted(F.col("recent").cast("array<double>"))
        )
        .withColumn(
            "is_drift",
            F.abs(F.col("row_count") - baseline) > F.abs(baseline) * tolerance,
        )
        .drop("recent")
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    return (values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]) / 2


def find_missed_runs(schedule: DataFrame, log: DataFrame) -> DataFrame:
    """Find the dates in the log's date range on which a step was due but its job logged nothing.

    Only the gaps between each job's run dates are matched against the schedule.
    ``last_run_date`` is the day before the gap began.
    """
    job_runs = log.groupBy(F.col("job_name").alias("notebook_path")).agg(
        F.sort_array(F.collect_set(F.to_date("run_time"))).alias("run_dates")
    )
    run_dates = F.coalesce("run_dates", F.array())
    gap_bounds = F.arrays_zip(
        F.array_prepend(run_dates, F.lit(None).cast("date")).alias("last_run_date"),
        run_dates.alias("next_run_date"),
    )
    log_bounds = log.agg(
        F.struct(F.min("run_time").alias("start"), F.max("run_time").alias("end"))
    )
    gaps = (
        lookup_join(schedule, job_runs, ["notebook_path"], "left")
        .select(*schedule.columns, F.inline(gap_bounds))
        .withColumn("span", log_bounds.scalar())
    )
    gap_dates = date_range(
        F.coalesce(F.date_add("last_run_date", 1), F.to_date("span.start")),
        F.coalesce(F.date_sub("next_run_date", 1), F.to_date("span.end")),
    )
    return expand_due_dates(gaps, gap_dates).select(
        "step_id", "due_date", "notebook_path", "last_run_date"
    )


def build_lineage(log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Build table lineage from the log, with one edge per source table, target table and job.

    Each edge has its first and last log times, its failed check count and its job's lowest active
    ``step_id``. A null ``step_id`` means that the job is no longer scheduled.
    """
    active_steps = (
        schedule.filter("is_active")
        .groupBy(F.col("notebook_path").alias("job_name"))
        .agg(F.min("step_id").alias("step_id"))
    )
    edges = (
        log.filter(F.col("source_table_name") != NO_SOURCE)
        .groupBy("source_table_name", TABLE, "job_name")
        .agg(
            F.min("run_time").alias("first_logged"),
            F.max("run_time").alias("last_logged"),
            F.count_if(F.col("check_status") == FAIL).alias("failed_checks"),
        )
    )
    return lookup_join(edges, active_steps, ["job_name"], "left")


def trace_downstream_impact(log: DataFrame, since: date) -> DataFrame:
    """Return the tables that failed a check since a date, and all tables downstream of them.

    Lineage is derived from the sources and targets in the entire log. ``hops`` is each table's
    distance from its ``nearest_failure``.
    """
    edges = materialize(
        log.filter(F.col("source_table_name") != NO_SOURCE)
        .select(F.col("source_table_name").alias("node"), TABLE)
        .distinct()
    )
    failures = log.filter(
        (F.col("check_status") == FAIL) & (F.col("run_time") >= start_of_day(since))
    )
    start_nodes = failures.select(
        F.col(TABLE).alias("node"), F.col(TABLE).alias("label")
    ).distinct()

    def get_downstream_nodes(frontier: DataFrame) -> DataFrame:
        return lookup_join(edges, frontier, ["node"]).select(
            F.col(TABLE).alias("node"), "label"
        )

    return breadth_first_search(start_nodes, get_downstream_nodes).select(
        F.col("node").alias("table_name"),
        "hops",
        F.col("label").alias("nearest_failure"),
    )
