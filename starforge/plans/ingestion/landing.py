"""Write extracted releases to the landing layer and quarantine rejected records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans import layout
from starforge.plans.ingestion import extract
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.pages import read_pages
from starforge.sources.scratch import materialize, list_partition_dates
from starforge.sources.warehouse import Warehouse

LANDED_DATE_KEY = "snapshot_date"
"""Commit metadata key for the landing table's current snapshot date."""


def materialize_page_items(pages: DataFrame) -> DataFrame:
    """Materialize page items, partitioned by date, to avoid rescanning and reparsing the pages."""
    return materialize(extract.page_items(pages), partition_by="snapshot_date")


def ingest(source: str, warehouse: Warehouse, page_format: str = "parquet") -> None:
    """Write one landing snapshot of releases for each fetch date in ``source``.

    Each snapshot overwrites its date's partition. Dates with no releases keep their snapshot.
    """
    items = materialize_page_items(read_pages(warehouse.spark, source, page_format))
    quarantine(warehouse, items, list_partition_dates(items))
    snapshots = extract.releases(items).drop(*extract.ENTRY_KEY)
    warehouse.table(layout.LANDING_SNAPSHOTS).replace_partitions(
        snapshots, "snapshot_date"
    )


def quarantine(warehouse: Warehouse, items: DataFrame, dates: Sequence[date]) -> None:
    """Write rejected items to quarantine, overwriting the partitions for ``dates``."""
    table = warehouse.table(layout.INGEST_REJECTS)
    table.replace_partitions(extract.rejects(items), "snapshot_date", dates)


def get_landed_date(warehouse: Warehouse) -> date | None:
    """Return the landing table's current snapshot date, or None if there is none."""
    landed_date = warehouse.table(layout.LANDING).mark(LANDED_DATE_KEY)
    return date.fromisoformat(landed_date) if landed_date else None


def replace_landing(
    warehouse: Warehouse, items: DataFrame, snapshot_date: date
) -> None:
    """Overwrite the landing table with the releases for ``snapshot_date``.

    An empty extract indicates failed fetches rather than no upcoming films, so it leaves the
    table unchanged.
    """
    releases = extract.releases(
        items.filter(F.col("snapshot_date") == snapshot_date)
    ).select(LANDING_COLUMNS)
    if not releases.isEmpty():
        warehouse.table(layout.LANDING).replace(
            releases, marks={LANDED_DATE_KEY: snapshot_date.isoformat()}
        )
