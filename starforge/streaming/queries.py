"""Entry points that run streaming jobs over the data currently available in an input folder.

Each returns the contents of its target table, which is empty until data has arrived. Passing the
warehouse from an earlier call resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import layout
from starforge.plans.films import get_current_films
from starforge.schemas import LANDING
from starforge.sources.tables import or_empty, read_table, stream_table
from starforge.sources.warehouse import Warehouse
from starforge.streaming import landing, quality, snapshots

# Split a backlog into batches so that a restart reprocesses at most one. Streams that need
# snapshots in order set no limit, because backlog files may have been written in any order.
FILES_PER_BATCH = 10_000

RESULT_SCHEMAS = {
    layout.LANDING_ENTRIES: (
        f"page_id bigint, group_no int, entry_no int, snapshot_date date, {LANDING}"
    ),
    layout.LANDING_DISTINCT: f"snapshot_date date, {LANDING}",
    layout.LATEST_LISTINGS: f"{LANDING}, first_seen date, last_seen date, sk_film_release bigint",
    layout.RESCHEDULE_ALERTS: (
        "imdb_id_ref string, snapshot_date date, alert string, old_date date, new_date date"
    ),
    layout.WEEKLY_CHECK_COUNTS: (
        "week_start date, check_name string, checks bigint, passed bigint, failed bigint, "
        "last_failure timestamp_ntz"
    ),
    layout.JOB_RUNS: (
        "job_name string, started_at timestamp_ntz, ended_at timestamp_ntz, checks bigint, "
        "failed bigint"
    ),
}


def _read_result(warehouse: Warehouse, name: str) -> DataFrame:
    return or_empty(warehouse.spark, warehouse.table(name).find(), RESULT_SCHEMAS[name])


def stream_page_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract releases from incoming pages and append them to the landing table."""
    warehouse = warehouse or Warehouse.fresh(spark)
    pages = stream_table(spark, data_dir, "calendar_pages", FILES_PER_BATCH)
    landing.ingest_pages(pages, warehouse).awaitTermination()
    return _read_result(warehouse, layout.LANDING_ENTRIES)


def stream_landing_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the landing stream and quarantine rows that arrive after the grace period."""
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshots_df = stream_table(spark, data_dir, "release_snapshots", FILES_PER_BATCH)
    landing.deduplicate_landing(snapshots_df, warehouse).awaitTermination()
    return _read_result(warehouse, layout.LANDING_DISTINCT)


def stream_history_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge incoming snapshots into the SCD Type 2 history table."""
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshots_df = stream_table(spark, data_dir, "release_snapshots")
    initial_history = read_table(spark, data_dir, "release_history")
    snapshots.merge_history(snapshots_df, warehouse, initial_history).awaitTermination()
    history_table = warehouse.table(layout.HISTORY)
    return history_table.read() if history_table.exists() else initial_history


def stream_film_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest listing for each film, handling late and out-of-order rows."""
    warehouse = warehouse or Warehouse.fresh(spark)
    listings = stream_table(spark, data_dir, "release_snapshots", FILES_PER_BATCH)
    film_keys = read_table(spark, data_dir, "film_keys")
    snapshots.upsert_films(listings, warehouse, film_keys).awaitTermination()
    return _read_result(warehouse, layout.LATEST_LISTINGS)


def stream_reschedule_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit an alert when a snapshot adds a new film or changes a known film's release date."""
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshots_df = stream_table(spark, data_dir, "release_snapshots")
    films = get_current_films(
        read_table(spark, data_dir, "release_history"), up_to="release_date"
    )
    snapshots.alert_on_reschedules(snapshots_df, warehouse, films).awaitTermination()
    return _read_result(warehouse, layout.RESCHEDULE_ALERTS)


def stream_quality_weekly_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain rolling seven-day pass and fail counts for each data quality check."""
    warehouse = warehouse or Warehouse.fresh(spark)
    log = stream_table(spark, data_dir, "quality_log", FILES_PER_BATCH)
    quality.count_weekly(log, warehouse).awaitTermination()
    return _read_result(warehouse, layout.WEEKLY_CHECK_COUNTS)


def stream_job_run_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconstruct job runs by sessionizing the stream of check results, which has no run ID."""
    warehouse = warehouse or Warehouse.fresh(spark)
    log = stream_table(spark, data_dir, "quality_log", FILES_PER_BATCH)
    quality.reconstruct_runs(log, warehouse).awaitTermination()
    return _read_result(warehouse, layout.JOB_RUNS).drop("week")
