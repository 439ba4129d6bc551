"""History jobs that run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.content import Comparison, exact_values, fingerprint
from starforge.operators.latest import latest_per_key
from starforge.operators.scd2 import IS_CURRENT, build_history_from_states, is_valid_on
from starforge.plans import layout
from starforge.plans.films import get_current_films, latest_listings
from starforge.plans.history import changes, upkeep
from starforge.plans.history.merge import (
    LISTING_KEY,
    is_late,
    merge_into,
    repair_late_rows,
    overwrite_history,
)
from starforge.plans.history.rules import run_merge_rules
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.tables import find_table, read_table
from starforge.sources.warehouse import Warehouse

AUDITED_ATTRIBUTES = ["movie_title", "poster_url", "genres", "cast_members"]


def _merge_all(
    spark: SparkSession,
    data_dir: str,
    compare: Comparison,
    run_date: date | None = None,
) -> DataFrame:
    return merge_into(
        read_table(spark, data_dir, "release_snapshots"),
        Warehouse.fresh(spark).table(layout.HISTORY),
        LISTING_KEY,
        run_date,
        compare=compare,
        starting_history=find_table(spark, data_dir, "release_history"),
    )


def release_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily snapshot into the listing history and return the stored result."""
    return _merge_all(spark, data_dir, fingerprint)


def history_merge_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots using exact column comparison, so null to empty counts as a change."""
    return _merge_all(spark, data_dir, exact_values)


def history_merge_same_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 12)
) -> DataFrame:
    """Catch up after an outage by merging all pending snapshots on one run date.

    A version opened and superseded within the run is kept, ending the day before it starts.
    """
    return _merge_all(spark, data_dir, fingerprint, run_date)


def merge_rules_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every merge configured in the rules table and report each target's row counts."""
    return run_merge_rules(
        Warehouse.fresh(spark),
        find_table(spark, data_dir, "merge_rules"),
        sources={"release_snapshots": read_table(spark, data_dir, "release_snapshots")},
        starting_histories={
            "release_history": read_table(spark, data_dir, "release_history")
        },
    )


def late_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the on-time rows, apply the late-arriving rows, and return the corrections."""
    snapshots = read_table(spark, data_dir, "release_snapshots")
    history = read_table(spark, data_dir, "release_history")
    target = Warehouse.fresh(spark).table(layout.HISTORY)
    merge_into(
        snapshots.filter(~is_late()), target, LISTING_KEY, starting_history=history
    )
    return repair_late_rows(snapshots, target, LISTING_KEY, history)


def film_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history table keyed by film from archived snapshots."""
    history = upkeep.build_film_history(
        read_table(spark, data_dir, "release_snapshots")
    )
    return overwrite_history(Warehouse.fresh(spark).table(layout.FILM_HISTORY), history)


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history table by merging overlapping or adjacent versions with equal content."""
    history = Warehouse.fresh(spark).table(layout.HISTORY)
    overwrite_history(history, read_table(spark, data_dir, "release_history"))
    return upkeep.compact_stored_history(history)


def user_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 history of each user's daily state: the type of the day's last event."""
    events = (
        read_table(spark, data_dir, "events")
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", "event_type", "ts", "event_id", F.to_date("ts").alias("day"))
    )
    states = latest_per_key(
        events, ["user_id", "day"], ["ts", "event_id", "event_type"]
    )
    return build_history_from_states(states.drop("ts", "event_id"), ["user_id"], "day")


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every landing row's content, for change detection in other systems."""
    content_columns = [name for name in LANDING_COLUMNS if name not in LISTING_KEY]
    return read_table(spark, data_dir, "release_snapshots").select(
        *LISTING_KEY, "snapshot_date", fingerprint(content_columns).alias("fingerprint")
    )


def latest_release_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's latest current row, with a count of its current rows."""
    return get_current_films(
        read_table(spark, data_dir, "release_history"), current_rows=F.count("*")
    )


def films_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 30)
) -> DataFrame:
    """Return the point-in-time film list for the ``as_of`` date."""
    history = read_table(spark, data_dir, "release_history")
    return latest_listings(history.filter(is_valid_on(as_of)).drop(IS_CURRENT))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with overlapping versions, gaps or inconsistent current flags."""
    return upkeep.audit_history_integrity(
        read_table(spark, data_dir, "release_history"), LISTING_KEY
    )


def stale_current_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future releases that are still current although the source no longer lists them."""
    return upkeep.find_stale_releases(
        read_table(spark, data_dir, "release_history"),
        read_table(spark, data_dir, "release_snapshots"),
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a daily feed of added, changed, released and removed listings from full snapshots."""
    return changes.build_change_feed(read_table(spark, data_dir, "release_snapshots"))


def history_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each listing's attribute changes, with the change date and the old and new values."""
    history = read_table(spark, data_dir, "release_history")
    return changes.find_attribute_changes(history, LISTING_KEY, AUDITED_ATTRIBUTES)


def history_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, ended and valid versions and valid films per day."""
    return changes.compute_daily_activity(
        read_table(spark, data_dir, "release_history")
    )


def release_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change to a film's release date, with its shift and cumulative shift in days."""
    return changes.find_reschedules(read_table(spark, data_dir, "release_history"))


def month_end_slate(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Count upcoming releases as of each month end, and how many changed month by year end."""
    return changes.build_month_end_slates(
        read_table(spark, data_dir, "release_history"), year
    )
