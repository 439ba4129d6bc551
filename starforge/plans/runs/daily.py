"""Resumable daily pipeline, from fetched pages to the star schema, report and views."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import start_of_day
from starforge.operators.calendar import collect_distinct_dates
from starforge.plans.ingestion.extract import page_items
from starforge.plans.ingestion.landing import get_landed_date, materialize_page_items
from starforge.plans.quality.gate import utc_now
from starforge.plans.runs.steps import FAILED, SUCCESS, WarehouseRun, run_log
from starforge.sources.warehouse import Warehouse

DAILY_STEPS = (
    "ingest",
    "merge",
    "calendar",
    "films",
    "bridges",
    "fact",
    "upcoming",
    "views",
)


class RunStopped(Exception):
    """Raised when a run is stopped on request between steps. Rerun it to resume."""


def run_warehouse(
    pages: DataFrame,
    warehouse: Warehouse,
    run_date: date | None = None,
    *,
    rules: DataFrame | None = None,
    view_specs: DataFrame | None = None,
    parsed: DataFrame | None = None,
    run_time: datetime | None = None,
    stop_before: Callable[[date, str], bool] | None = None,
) -> None:
    """Run the pipeline for one date, or for every fetch date since the last landed date.

    Completed steps are recorded in the run log and skipped on reruns. An interrupted run resumes
    at its first incomplete step before any later date starts, and rerunning a completed run is a
    no-op. The first failing step aborts the run with its error. A date with no usable releases
    stops after its ingest step; pass it as ``run_date`` to retry with refetched pages.

    ``rules`` and ``view_specs`` configure the merges and the gold views, and are reread for each
    date. ``parsed`` holds the page items, if the caller has already parsed them.

    Log entries use ``run_time``, which defaults to the current time. ``stop_before`` is called
    before every step, for example to check for a maintenance window. If it returns true, the run
    raises :class:`RunStopped`.
    """
    pending_steps = _get_pending_steps(pages, warehouse, run_date)
    ingest_dates = [day for day, steps in pending_steps.items() if "ingest" in steps]
    if parsed is None:
        ingest_pages = filter_by_fetch_dates(pages, ingest_dates)
        parsed = (
            materialize_page_items(ingest_pages)
            if len(ingest_dates) > 1
            else page_items(ingest_pages)
        )

    for day, steps in pending_steps.items():
        run = WarehouseRun(
            warehouse, day, run_time or utc_now(), parsed, rules, view_specs
        )
        for step in steps:
            if step != "ingest" and get_landed_date(warehouse) != day:
                break
            if stop_before and stop_before(day, step):
                raise RunStopped(f"Stopped before {step} of {day}")
            _run_and_log_step(run, step)


def filter_by_fetch_dates(pages: DataFrame, dates: list[date]) -> DataFrame:
    """Filter pages by fetch date. The range filter enables predicate pushdown to skip old data."""
    if dates:
        start = start_of_day(min(dates))
        end = start_of_day(max(dates) + timedelta(days=1))
        pages = pages.filter(
            (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
        )
    return pages.filter(F.to_date("fetched_at").isin(dates))


def _run_and_log_step(run: WarehouseRun, step: str) -> None:
    started_at = utc_now()
    try:
        run.perform(step)
    except Exception as error:
        run.record(step, FAILED, started_at, message=str(error))
        raise
    run.record(step, SUCCESS, started_at)


def _get_pending_steps(
    pages: DataFrame, warehouse: Warehouse, run_date: date | None
) -> dict[date, list[str]]:
    """Return the pending steps for each date, in ascending date order."""
    landed_date = get_landed_date(warehouse)
    requested_dates = (
        [run_date] if run_date else collect_distinct_dates(pages, "fetched_at")
    )
    new_dates = {
        day for day in requested_dates if landed_date is None or day > landed_date
    }
    dates = sorted((new_dates | {landed_date, run_date}) - {None})

    log_entries = run_log(warehouse).read()
    successes = log_entries.filter(
        F.col("run_date").isin(dates) & (F.col("status") == SUCCESS)
    )
    completed = {
        tuple(row) for row in successes.select("run_date", "step").distinct().collect()
    }
    if run_date in new_dates:
        completed -= {(run_date, step) for step in DAILY_STEPS}
    return {
        day: [step for step in DAILY_STEPS if (day, step) not in completed]
        for day in dates
    }
