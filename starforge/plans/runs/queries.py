"""End-to-end warehouse runs over a directory of input tables."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.calendar import get_date_bounds
from starforge.operators.numbering import add_row_number_per_key
from starforge.operators.recurrence import expand_due_dates_between
from starforge.plans import layout
from starforge.plans.history.merge import is_late, overwrite_history
from starforge.plans.ingestion import extract, landing
from starforge.plans.quality.gate import quality_log
from starforge.plans.reports.quarters import build_quarterly_summary
from starforge.plans.runs import inspection, maintenance, start
from starforge.plans.runs.daily import RunStopped, run_warehouse
from starforge.plans.runs.scheduled import run_schedule
from starforge.plans.star.loads import StarLoader, get_next_run_date
from starforge.plans.star.views import publish_gold_views
from starforge.sources.tables import read_table
from starforge.sources.warehouse import Warehouse


def _create_imported_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    start.import_tables(warehouse, data_dir)
    return warehouse


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_imported_warehouse(spark, data_dir)
    history = warehouse.table(layout.HISTORY).read()
    StarLoader(warehouse).load_all(history, get_next_run_date(history))
    return warehouse


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for each fetch date and return the films in the final star schema."""
    warehouse = _create_imported_warehouse(spark, data_dir)
    run_warehouse(read_table(spark, data_dir, "calendar_pages"), warehouse)
    return inspection.build_film_overview(warehouse)


def configured_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with configured merge rules and view specs, and return output row counts."""
    warehouse = _create_imported_warehouse(spark, data_dir)
    run_warehouse(
        read_table(spark, data_dir, "calendar_pages"),
        warehouse,
        rules=read_table(spark, data_dir, "merge_rules"),
        view_specs=read_table(spark, data_dir, "view_specs"),
    )
    return inspection.build_configured_inventory(warehouse)


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, reopen it under a new catalog prefix, and return its quarterly summary."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    publish_gold_views(warehouse)
    prefix = f"{warehouse.catalog_prefix}reopened_"
    return build_quarterly_summary(
        maintenance.open_warehouse(spark, warehouse.location, prefix)
    )


def warehouse_rollback(
    spark: SparkSession, data_dir: str, last_good_date: date = date(2025, 12, 24)
) -> DataFrame:
    """Roll back the loads after a date, reload the star schema, and report how each film changed."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    before = inspection.get_film_states(warehouse)
    maintenance.roll_back(warehouse, last_good_date)
    return inspection.diff_film_states(before, inspection.get_film_states(warehouse))


def warehouse_upkeep_run(
    spark: SparkSession, data_dir: str, missed_date: date = date(2026, 1, 4)
) -> DataFrame:
    """Backfill late rows and a missed snapshot, compact the history, and merge the latest day."""
    warehouse = Warehouse.fresh(spark)
    feed = maintenance.get_snapshot_feed(warehouse)
    overwrite_history(feed.target, read_table(spark, data_dir, "release_history"))
    snapshots = read_table(spark, data_dir, "release_snapshots")
    _, latest_date = get_date_bounds(snapshots, "snapshot_date") or (None, None)
    prior_snapshots = snapshots.filter(F.col("snapshot_date") < latest_date)
    needs_backfill = is_late() | (F.col("snapshot_date") == missed_date)

    maintenance.deliver(warehouse, prior_snapshots.filter(~needs_backfill))
    feed.merge()
    maintenance.repair_history(warehouse, prior_snapshots.filter(needs_backfill))
    maintenance.compact_history(warehouse)
    maintenance.deliver(
        warehouse, snapshots.filter(F.col("snapshot_date") == latest_date)
    )
    feed.merge()
    return feed.target.read()


def warehouse_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from archived snapshots only, and return its silver check results."""
    warehouse = Warehouse.fresh(spark)
    start.cold_start(warehouse, read_table(spark, data_dir, "release_snapshots"))
    return inspection.get_logged_silver_checks(warehouse)


def warehouse_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop before the last day's star load, resume, and return the inventory."""
    warehouse = _create_imported_warehouse(spark, data_dir)
    pages = read_table(spark, data_dir, "calendar_pages")
    items = landing.materialize_page_items(pages)
    date_bounds = get_date_bounds(extract.releases(items), "snapshot_date")
    stop_point = (date_bounds[1], "calendar") if date_bounds else None
    with suppress(RunStopped):
        run_warehouse(
            pages, warehouse, parsed=items, stop_before=lambda *step: step == stop_point
        )

    reopened = Warehouse(spark, warehouse.location, warehouse.catalog_prefix)
    run_warehouse(pages, reopened)
    return inspection.build_inventory(reopened)


def scheduled_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 12)
) -> DataFrame:
    """Run the control table's due steps in order, stopping at the first failure."""
    warehouse = _create_imported_warehouse(spark, data_dir)
    quality_log(warehouse).append(read_table(spark, data_dir, "quality_log"))
    control_table = read_table(spark, data_dir, "run_steps")
    pages = read_table(spark, data_dir, "calendar_pages")
    return run_schedule(control_table, pages, warehouse, run_date).steps


def schedule_due_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 1, 1),
    end_date: date = date(2026, 3, 31),
) -> DataFrame:
    """Expand daily, weekly and monthly rules into a run plan, with each day's execution order."""
    due_steps = expand_due_dates_between(
        read_table(spark, data_dir, "job_schedule"), start_date, end_date
    )
    run_plan = due_steps.select("step_id", "due_date", "frequency")
    return add_row_number_per_key(run_plan, ["due_date"], ["step_id"], "run_order")
