"""Streaming jobs that load the landing layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.calendar import collect_distinct_dates
from starforge.operators.joins import lookup_join
from starforge.plans import layout
from starforge.plans.ingestion import extract
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.scratch import cached
from starforge.sources.warehouse import Warehouse
from starforge.streaming.runner import MicroBatch, start_stream

GRACE_DAYS = 2


def ingest_pages(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append releases extracted from incoming pages to the landing table and quarantine rejects."""
    outputs = [
        (warehouse.table(layout.INGEST_REJECTS), extract.rejects),
        (warehouse.table(layout.LANDING_ENTRIES), extract.releases),
    ]

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as items_df:
            for table, extract_rows in outputs:
                if batch.is_new_to(table):
                    table.append(extract_rows(items_df), "snapshot_date", batch.marks)

    return start_stream(
        extract.page_items(pages), warehouse, "ingest_pages", write_batch, interval
    )


def deduplicate_landing(
    snapshots_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate rows per snapshot and quarantine those arriving over two days after its date.

    Each batch is anti-joined only against the partitions for its own dates, which the grace period
    limits to a few. Unlike a watermark, this loses no data when files arrive out of order.
    """
    landing = warehouse.table(layout.LANDING_DISTINCT)
    quarantine = warehouse.table(layout.LATE_ROWS)
    is_late = F.datediff(F.to_date("arrived_at"), "snapshot_date") > GRACE_DAYS

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(quarantine):
            quarantine.append(batch.rows.filter(is_late), "snapshot_date", batch.marks)
        if batch.is_new_to(landing):
            df = batch.rows.filter(~is_late).select("snapshot_date", *LANDING_COLUMNS)
            if landing.exists():
                date_filter = F.col("snapshot_date").isin(
                    collect_distinct_dates(df, "snapshot_date")
                )
                existing_df = landing.read().filter(date_filter)
                df = lookup_join(df, existing_df, df.columns, "left_anti")
            landing.append(df.distinct(), "snapshot_date", batch.marks)

    return start_stream(
        snapshots_df, warehouse, "deduplicate_landing", write_batch, interval
    )
