"""Run pipeline steps according to the schedule in a control table."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.numbering import add_row_number
from starforge.operators.recurrence import expand_due_dates_between
from starforge.plans import layout
from starforge.plans.ingestion.extract import page_items
from starforge.plans.quality.gate import utc_now
from starforge.plans.runs.steps import FAILED, STEPS, SUCCESS, WarehouseRun, run_log
from starforge.sources.tables import create_buffered_df
from starforge.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

NOT_RUN = "NOT_RUN"
NOT_DUE = "NOT_DUE"

# Steps with a single target table, whose row count is logged with the step's status.
STEP_TARGETS = {
    "ingest": layout.LANDING,
    "merge": layout.HISTORY,
    "calendar": layout.DATE_DIM,
    "films": layout.FILM_DIM,
    "fact": layout.RELEASE_FACT,
}


@dataclass(frozen=True)
class ScheduleOutcome:
    steps: DataFrame
    """Every step with its ``status``, its ``run_order`` if due, and its target's ``table_rows``."""

    failed: bool


def run_schedule(
    control_df: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    run_time: datetime | None = None,
) -> ScheduleOutcome:
    """Run the steps due on ``run_date`` in ``step_id`` order, stopping at the first failure.

    A step's ``notebook_path`` identifies its job; an unknown job fails the step. Due steps after
    a failure are marked NOT_RUN. The outcome of every due step is written to the run log with
    ``run_time``, which defaults to the current UTC time.
    """
    run = WarehouseRun(warehouse, run_date, run_time or utc_now(), page_items(pages))
    due_df = expand_due_dates_between(control_df, run_date, run_date).select(
        "step_id", "notebook_path"
    )
    due_df = add_row_number(due_df, ["step_id"], "run_order")
    schema = "step_id bigint, status string, table_rows bigint"
    attempted_df = create_buffered_df(
        warehouse.spark, _run_due_steps(run, due_df), schema
    )
    outcomes = due_df.join(attempted_df, "step_id", "left").fillna({"status": NOT_RUN})

    failed = not attempted_df.filter(F.col("status") == FAILED).isEmpty()
    if failed:
        logger.error("The run of %s failed", run_date)
        run_log(warehouse).append(
            outcomes.filter(F.col("status") == NOT_RUN).select(
                F.lit(run_date).alias("run_date"),
                F.lit(run.run_time.isoformat()).cast("timestamp_ntz").alias("run_time"),
                F.col("notebook_path").alias("step"),
                "step_id",
                "status",
            )
        )
    steps = control_df.join(outcomes.drop("notebook_path"), "step_id", "left").select(
        "step_id",
        "notebook_path",
        "status",
        F.col("run_order").cast("int"),
        "table_rows",
    )
    return ScheduleOutcome(steps.fillna({"status": NOT_DUE}), failed)


def _run_due_steps(run: WarehouseRun, due_df: DataFrame) -> Iterator[tuple]:
    for step_id, job, _ in due_df.toLocalIterator():
        started_at = utc_now()
        status, table_rows, message = _try_run_job(run, job)
        run.record(
            job,
            status,
            started_at,
            step_id=step_id,
            table_rows=table_rows,
            message=message,
        )
        yield step_id, status, table_rows
        if status == FAILED:
            return


def _try_run_job(
    run: WarehouseRun, job: str | None
) -> tuple[str, int | None, str | None]:
    """Run one job and return its status, target row count and error message, if any."""
    if job not in STEPS:
        logger.error("There is no job %r", job)
        return FAILED, None, f"There is no job {job!r}"
    try:
        run.perform(job)
    except Exception as error:
        logger.exception("The job %s failed", job)
        return FAILED, None, str(error)
    if job not in STEP_TARGETS:
        return SUCCESS, None, None
    target_df = run.warehouse.table(STEP_TARGETS[job]).find()
    return SUCCESS, 0 if target_df is None else target_df.count(), None
