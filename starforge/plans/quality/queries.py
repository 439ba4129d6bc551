"""Quality check and monitoring queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import checks
from starforge.operators.joins import union_all
from starforge.operators.profile import profile_completeness
from starforge.plans import layout
from starforge.plans.history.merge import is_late
from starforge.plans.quality import monitoring
from starforge.plans.quality.gate import QualityGate
from starforge.plans.quality.snapshots import publish_snapshots
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.scratch import checkpoint
from starforge.sources.tables import read_table
from starforge.sources.warehouse import Warehouse

TABLES_WITHOUT_DUPLICATES = (
    "release_snapshots",
    "release_history",
    "quality_log",
    "calendar_pages",
    "film_keys",
)
EXPECTED_KEYS = {
    "release_snapshots": ["uk_release_id", "snapshot_date"],
    "release_history": ["imdb_id_ref", "valid_to_uda"],
    "actor_keys": ["sk_actor"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}


def _with_target_table(table_name: str, results: DataFrame) -> DataFrame:
    return results.select(F.lit(table_name).alias("target_table_name"), "*")


def _log_results(results: DataFrame, job_name: str) -> DataFrame:
    """Checkpoint the results to compute them once, and log them. Audit failures do not raise."""
    checkpointed = checkpoint(results)
    QualityGate(Warehouse.fresh(results.sparkSession), job_name, stage="Audit").record(
        checkpointed
    )
    return checkpointed


def check_row_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's row count with the rows received by the end of its snapshot date."""
    table_name = "release_snapshots"
    snapshots = read_table(spark, data_dir, table_name)
    on_time_rows = snapshots.filter(~is_late())
    results = checks.row_count_match(
        snapshots, on_time_rows, table_name, by=["snapshot_date"]
    )
    logged_results = _log_results(
        _with_target_table(table_name, results), "check_row_count_match"
    )
    return logged_results.drop("target_table_name", "source_table_name")


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tables for duplicate rows, comparing all columns."""
    results = union_all(
        _with_target_table(
            name, checks.duplicate_rows(read_table(spark, data_dir, name))
        )
        for name in TABLES_WITHOUT_DUPLICATES
    )
    return _log_results(results, "check_duplicate_rows")


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tables for duplicate single-column and composite keys."""
    results = union_all(
        _with_target_table(
            name, checks.duplicate_keys(read_table(spark, data_dir, name), keys)
        )
        for name, keys in EXPECTED_KEYS.items()
    )
    return _log_results(results, "check_duplicate_keys")


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's log entries for missing dates."""
    log = read_table(spark, data_dir, "quality_log")
    results = checks.check_daily_coverage(log, "run_time", by=["target_table_name"])
    return _log_results(results, "check_date_range").drop("source_table_name")


def gated_snapshot_publish(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = True
) -> DataFrame:
    """Publish each snapshot only if it passes its check, keeping the last valid one otherwise."""
    warehouse = Warehouse.fresh(spark)
    snapshots = read_table(spark, data_dir, "release_snapshots").drop("arrived_at")
    gate = QualityGate(
        warehouse, "publish_snapshots", "Landing", raise_on_failure=raise_on_failure
    )
    return publish_snapshots(snapshots, warehouse.table(layout.LANDING), gate)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landing columns per snapshot date, to detect when the source stops populating one."""
    snapshots = read_table(spark, data_dir, "release_snapshots")
    return profile_completeness(
        snapshots.select("snapshot_date", *LANDING_COLUMNS), by=["snapshot_date"]
    )


def quality_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents, with their recovery time."""
    return monitoring.find_failure_incidents(read_table(spark, data_dir, "quality_log"))


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a table's logged row count deviates from its rolling baseline."""
    return monitoring.detect_row_count_drift(read_table(spark, data_dir, "quality_log"))


def missed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a silver job was due but has no quality log entries."""
    silver_steps = read_table(spark, data_dir, "job_schedule").filter(
        F.col("layer") == "silver"
    )
    return monitoring.find_missed_runs(
        silver_steps, read_table(spark, data_dir, "quality_log")
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged lineage edge between tables, with its job and step."""
    log, schedule = (
        read_table(spark, data_dir, name) for name in ("quality_log", "job_schedule")
    )
    return monitoring.build_lineage(log, schedule)


def failure_downstream_impact(
    spark: SparkSession, data_dir: str, since: date = date(2026, 1, 12)
) -> DataFrame:
    """Trace recent check failures through the logged lineage to every table they may affect."""
    return monitoring.trace_downstream_impact(
        read_table(spark, data_dir, "quality_log"), since
    )
