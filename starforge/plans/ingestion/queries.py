"""Ingestion queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.joins import union_all
from starforge.plans import layout
from starforge.plans.ingestion import extract, landing
from starforge.sources.scratch import list_partition_dates
from starforge.sources.tables import or_empty, read_table, table_path
from starforge.sources.warehouse import Warehouse


def _read_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.page_items(read_table(spark, data_dir, "calendar_pages"))


def ingest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest calendar pages into daily landing snapshots and return the stored rows."""
    warehouse = Warehouse.fresh(spark)
    landing.ingest(table_path(data_dir, "calendar_pages"), warehouse)
    snapshots = warehouse.table(layout.LANDING_SNAPSHOTS).find()
    return or_empty(spark, snapshots, f"snapshot_date date, {schemas.LANDING}")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and entries, and return them with their rejection reasons."""
    table = Warehouse.fresh(spark).table(layout.INGEST_REJECTS)
    table.replace(
        extract.rejects(_read_page_items(spark, data_dir)), partition_by="snapshot_date"
    )
    return table.read().drop("snapshot_date")


def landing_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landing table with each daily extract in turn and return its final state."""
    warehouse = Warehouse.fresh(spark)
    items = landing.materialize_page_items(
        read_table(spark, data_dir, "calendar_pages")
    )
    for snapshot_date in list_partition_dates(items):
        landing.replace_landing(warehouse, items, snapshot_date)
    table_name = warehouse.catalog_name(layout.LANDING)
    releases = (
        spark.table(table_name) if spark.catalog.tableExists(table_name) else None
    )
    return or_empty(spark, releases, schemas.LANDING)


def page_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar page or other web page has a valid payload."""
    pages = union_all(
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source"), "page_id", "html"
        )
        for name in ("calendar_pages", "pages")
    )
    return extract.audit_payloads(pages)


def page_entries_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page entry, unfiltered and with its title type, for inspection."""
    return extract.flat_entries(_read_page_items(spark, data_dir))


def page_credit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link films to actors using the pages' credit arrays, preserving names that contain commas."""
    return extract.extract_credits(_read_page_items(spark, data_dir))


def ingest_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's fetched entries by outcome, to help diagnose low landing row counts."""
    return extract.compute_daily_funnel(_read_page_items(spark, data_dir))
