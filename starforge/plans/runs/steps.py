"""Pipeline steps for a warehouse run, and the run log that records their outcomes.

Steps share state only through persisted tables, so any step can run in a later session. A step
whose input is missing is a no-op and still succeeds.
"""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.views import View
from starforge.plans import layout
from starforge.plans.history.feed import HistoryFeed
from starforge.plans.history.merge import LISTING_KEY
from starforge.plans.history.rules import run_merge_rules
from starforge.plans.ingestion import landing
from starforge.plans.quality.gate import quality_log, utc_now
from starforge.plans.reports import weekly_quality
from starforge.plans.reports.releases import write_upcoming_report
from starforge.plans.star import views
from starforge.plans.star.loads import StarLoader, read_film_dimension
from starforge.sources.scratch import cached, is_materialized, scratch_scope
from starforge.sources.warehouse import LogTable, Warehouse

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Maps the table names used in merge rules and view specs to warehouse tables.
CONFIGURED_TABLES = {
    "release_history": layout.HISTORY,
    "quality_log": layout.QUALITY_LOG,
    **{name: dimension for dimension, name in layout.KEY_TABLES.items()},
}
CONFIGURED_LANDING = "release_snapshots"


def run_log(warehouse: Warehouse) -> LogTable:
    return warehouse.log(layout.RUN_LOG, schemas.RUN_LOG)


@dataclass(frozen=True)
class WarehouseRun:
    """Execution context for one daily warehouse run."""

    warehouse: Warehouse
    run_date: date
    run_time: datetime
    page_items: DataFrame
    """Items extracted from the fetched pages. Used only by the ingest step."""

    rules: DataFrame | None = None
    """Optional merge rules that override the default landing-to-history merge."""

    view_specs: DataFrame | None = None
    """Optional view specs to publish instead of the seven default gold views."""

    @property
    def loader(self) -> StarLoader:
        return StarLoader(self.warehouse, self.run_time)

    @property
    def history(self) -> DataFrame | None:
        return self.warehouse.table(layout.HISTORY).find()

    def perform(self, step: str) -> None:
        with scratch_scope():
            STEPS[step](self)

    def record(
        self, step: str | None, status: str, started_at: datetime, **details
    ) -> None:
        """Log the outcome of a step that just finished. ``details`` sets additional columns."""
        ended_at = utc_now()
        entry = {
            "run_date": self.run_date,
            "run_time": self.run_time,
            "step": step,
            "status": status,
            "started_at": started_at,
            "ended_at": ended_at,
            "seconds": (ended_at - started_at).total_seconds(),
        }
        run_log(self.warehouse).note([entry | details])


def _ingest(run: WarehouseRun) -> None:
    landed_date = landing.get_landed_date(run.warehouse)
    if landed_date and landed_date > run.run_date:
        raise ValueError(
            f"The warehouse has reached {landed_date} and cannot go back to {run.run_date}"
        )
    cache_context = nullcontext if is_materialized(run.page_items) else cached
    with cache_context(
        run.page_items.filter(F.col("snapshot_date") == run.run_date)
    ) as items:
        landing.quarantine(run.warehouse, items, [run.run_date])
        landing.replace_landing(run.warehouse, items, run.run_date)


def _merge(run: WarehouseRun) -> None:
    source = run.warehouse.table(layout.LANDING)
    if run.rules is not None:
        sources = {CONFIGURED_LANDING: source}
        initial_targets = {"release_history": run.history}
        run_merge_rules(
            run.warehouse, run.rules, run.run_date, sources, initial_targets
        )
    elif source.exists():
        HistoryFeed(source, run.warehouse.table(layout.HISTORY), LISTING_KEY).merge(
            run.run_date
        )


def _publish_views(run: WarehouseRun) -> None:
    warehouse = run.warehouse

    def find_source(_layer: str | None, table: str | None) -> str | None:
        if table in CONFIGURED_TABLES:
            return views.find_in_warehouse(
                warehouse, *CONFIGURED_TABLES[table].split(".")
            )
        if table != CONFIGURED_LANDING or not warehouse.table(layout.LANDING).expose():
            return None
        date_column = f"DATE '{landing.get_landed_date(warehouse)}'", "snapshot_date"
        dated_view = View(
            [*zip(schemas.LANDING_COLUMNS, schemas.LANDING_COLUMNS), date_column]
        )
        layer, name = layout.DATED_LANDING.split(".")
        views.create_view(warehouse, name, dated_view, layout.LANDING, layer)
        return layout.DATED_LANDING

    if run.view_specs is None:
        views.publish_gold_views(warehouse)
    else:
        views.publish_configured_views(warehouse, run.view_specs, find_source)


def _write_quality_reports(run: WarehouseRun) -> None:
    log_df = quality_log(run.warehouse).read(
        since=run.run_date - weekly_quality.LOOKBACK
    )
    weekly_quality.write_detail(run.warehouse, log_df, run.run_date)
    weekly_quality.write_summary(run.warehouse, log_df, run.run_date)


STEPS: dict[str, Callable[[WarehouseRun], object]] = {
    "ingest": _ingest,
    "merge": _merge,
    "calendar": lambda run: run.loader.load_calendar(run.run_date),
    "films": lambda run: run.loader.load_films(run.history),
    "bridges": lambda run: run.loader.load_lists(read_film_dimension(run.warehouse)),
    "fact": lambda run: run.loader.load_fact(
        run.history, read_film_dimension(run.warehouse)
    ),
    "upcoming": lambda run: write_upcoming_report(run.warehouse, run.run_date),
    "views": _publish_views,
    "quality": _write_quality_reports,
}
