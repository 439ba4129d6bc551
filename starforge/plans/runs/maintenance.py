"""Idempotent maintenance jobs to run on a stored warehouse between daily runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.scd2 import VALID_FROM
from starforge.plans import layout
from starforge.plans.history import upkeep
from starforge.plans.history.feed import (
    HistoryFeed,
    compute_content_hash,
    get_rollback_metadata,
)
from starforge.plans.history.merge import LISTING_KEY, overwrite_history
from starforge.plans.quality.gate import quality_log
from starforge.plans.runs.steps import run_log
from starforge.plans.star.loads import StarLoader
from starforge.plans.star.views import register_stored_views
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.scratch import scratch_scope
from starforge.sources.warehouse import Warehouse

LAST_DELIVERY_KEY = "last_delivery"
ROLLBACK_KEY = "wound_back"


def open_warehouse(
    spark: SparkSession, location: str, catalog_prefix: str = ""
) -> Warehouse:
    """Register a stored warehouse's tables, logs and views in the catalog without writing data."""
    warehouse = Warehouse(spark, location, catalog_prefix)
    for table in [*warehouse.tables(), quality_log(warehouse), run_log(warehouse)]:
        table.expose()
    register_stored_views(warehouse)
    return warehouse


def get_snapshot_feed(warehouse: Warehouse) -> HistoryFeed:
    """Return the feed that merges dated landing snapshots into the listing history."""
    tables = map(warehouse.table, (layout.LANDING_SNAPSHOTS, layout.HISTORY))
    return HistoryFeed(*tables, LISTING_KEY)


def deliver(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch to the landing snapshots by date, unless it duplicates the previous batch."""
    table = warehouse.table(layout.LANDING_SNAPSHOTS)
    batch = batch.select("snapshot_date", *LANDING_COLUMNS)
    if table.mark(LAST_DELIVERY_KEY) != (content_hash := compute_content_hash(batch)):
        table.append(batch, "snapshot_date", {LAST_DELIVERY_KEY: content_hash})


def repair_history(warehouse: Warehouse, late_rows: DataFrame | None = None) -> None:
    """Backfill the history as if every landed row had arrived on its snapshot date."""
    with scratch_scope():
        if late_rows is not None:
            deliver(warehouse, late_rows)
        if (feed := get_snapshot_feed(warehouse)).source.exists():
            feed.merge()


def compact_history(warehouse: Warehouse) -> None:
    """Merge consecutive versions with identical content in the stored history."""
    with scratch_scope():
        if (history_table := warehouse.table(layout.HISTORY)).exists():
            upkeep.compact_stored_history(history_table)


def roll_back(warehouse: Warehouse, last_good_date: date) -> None:
    """Roll back every load after a date and reload the star schema, preserving surrogate keys.

    The removed versions are quarantined. Later landing snapshots are treated as unmerged, so
    correct them before the next merge.
    """
    history_table, quarantine_table = map(
        warehouse.table, (layout.HISTORY, layout.ROLLED_BACK_VERSIONS)
    )
    history = history_table.read()
    version = history_table.version().number
    with scratch_scope():
        if history_table.mark(ROLLBACK_KEY) != [version, last_good_date.isoformat()]:
            metadata = {ROLLBACK_KEY: [version + 1, last_good_date.isoformat()]}
            if quarantine_table.mark(ROLLBACK_KEY) != metadata[ROLLBACK_KEY]:
                quarantine_table.append(
                    history.filter(F.col(VALID_FROM) > last_good_date), marks=metadata
                )
            metadata |= get_rollback_metadata(history_table, last_good_date)
            history = overwrite_history(
                history_table,
                upkeep.roll_back_history(history, last_good_date),
                metadata,
            )
        StarLoader(warehouse).load_all(history, last_good_date + timedelta(days=1))
        # The loader skips an empty history, so truncate the star tables to avoid leaving stale rows.
        for table in map(
            warehouse.table, layout.STAR_TABLES[1:] if history.isEmpty() else []
        ):
            if table.exists():
                table.replace(table.read().limit(0))
