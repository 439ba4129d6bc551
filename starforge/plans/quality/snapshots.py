"""Publishing snapshots through a quality gate."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.errors import QualityCheckError
from starforge.operators import checks
from starforge.plans.ingestion.landing import LANDED_DATE_KEY
from starforge.plans.quality.gate import QualityGate
from starforge.sources.scratch import materialize, drop_materialized
from starforge.sources.tables import create_buffered_df
from starforge.sources.warehouse import Table

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    "snapshot_date date, duplicates bigint, check_status string, log_message string, "
    "published_date string, published_rows bigint"
)


def publish_snapshots(
    snapshots: DataFrame, target: Table, gate: QualityGate
) -> DataFrame:
    """Publish snapshots to the target in date order, rejecting any with duplicate rows.

    Each date is an independent run: its check result is logged first, and a failure aborts only
    that run. Returns each date's result with the target's resulting snapshot date and row count.
    """
    partitioned = materialize(snapshots, partition_by="snapshot_date")
    outcomes = create_buffered_df(
        target.spark, _publish_in_order(partitioned, target, gate), OUTCOME_SCHEMA
    )
    drop_materialized(partitioned)
    return outcomes.withColumn("published_date", F.to_date("published_date"))


def _publish_in_order(
    snapshots: DataFrame, target: Table, gate: QualityGate
) -> Iterator[tuple]:
    row_counts = snapshots.groupBy("snapshot_date").agg(F.count("*").alias("rows"))
    results = checks.duplicate_rows(snapshots, by=["snapshot_date"]).join(
        row_counts, "snapshot_date"
    )
    published_count = target.read().count() if target.exists() else None
    for result in results.orderBy("snapshot_date").toLocalIterator():
        snapshot_date = result.snapshot_date
        try:
            gate.enforce(target, [result])
        except QualityCheckError as error:
            logger.error(
                "The snapshot of %s was not published. %s", snapshot_date, error
            )
        else:
            snapshot = snapshots.filter(F.col("snapshot_date") == snapshot_date).drop(
                "snapshot_date"
            )
            target.replace(snapshot, marks={LANDED_DATE_KEY: snapshot_date.isoformat()})
            published_count = result.rows
        check_fields = (result.actual_1, result.check_status, result.log_message)
        yield snapshot_date, *check_fields, target.mark(
            LANDED_DATE_KEY
        ), published_count
