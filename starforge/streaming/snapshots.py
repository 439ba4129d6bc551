"""Streaming queries that consume release snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.calendar import collect_distinct_dates
from starforge.operators.joins import union_all
from starforge.plans import layout
from starforge.plans.films import FILM_ID, latest_listings
from starforge.plans.history.feed import HistoryFeed
from starforge.plans.history.merge import LISTING_KEY
from starforge.plans.star.loads import FILM_KEY
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.warehouse import Table, Warehouse
from starforge.streaming.runner import MicroBatch, start_stream

LAST_SNAPSHOT_KEY = "last_snapshot_date"
"""Table metadata key for the latest snapshot date written by a stream (its high-water mark)."""


def merge_history(
    snapshots: DataFrame,
    warehouse: Warehouse,
    starting_history: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge snapshots into the history table as their files arrive, in micro-batches of any size.

    Rows are appended to a landing table first, so if a snapshot is split across triggers, the keys
    in the later batch can be re-merged. Snapshots older than the last one merged are quarantined.
    ``starting_history`` seeds the history table if it does not exist yet.
    """
    landing_table = warehouse.table(layout.STREAMED_SNAPSHOTS)
    history_table = warehouse.table(layout.HISTORY)
    feed = HistoryFeed(
        landing_table, history_table, LISTING_KEY, starting_history=starting_history
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(landing_table):
            if dates := _quarantine_outdated_and_get_dates(
                batch, landing_table, warehouse.table(layout.OUTDATED_SNAPSHOTS)
            ):
                on_time_rows = batch.rows.filter(F.col("snapshot_date") >= dates[0])
                marks = {**batch.marks, LAST_SNAPSHOT_KEY: dates[-1].isoformat()}
                landing_table.append(on_time_rows, "snapshot_date", marks)
        if landing_table.exists():
            feed.merge()

    return start_stream(snapshots, warehouse, "merge_history", process_batch, every)


def upsert_films(
    listings: DataFrame,
    warehouse: Warehouse,
    film_keys: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each film's latest listing, first and last seen dates, and surrogate key.

    Existing and incoming rows are deduplicated by snapshot date, so the result is unaffected by
    arrival order or duplicates. The table is partitioned by ``last_seen`` and a batch overwrites
    only the partitions containing its films, which avoids rewriting films no longer on the calendar.
    """
    films_table = warehouse.table(layout.LATEST_LISTINGS)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(films_table):
            return
        candidates, affected_dates = batch.rows, []
        if films_table.exists():
            existing = films_table.read()
            matched = existing.join(
                batch.rows.select(FILM_ID).distinct(), FILM_ID, "left_semi"
            )
            affected_dates = collect_distinct_dates(matched, "last_seen")
            affected_rows = existing.filter(
                F.col("last_seen").isin(affected_dates)
            ).drop(FILM_KEY)
            candidates = candidates.unionByName(affected_rows)
        latest = latest_listings(
            candidates, loaded_on="last_seen", first_seen=F.min("first_seen")
        )
        keyed = latest.join(film_keys, FILM_ID, "left").select(
            *latest.columns, FILM_KEY
        )
        films_table.replace_partitions(keyed, "last_seen", affected_dates, batch.marks)

    seen_date_cols = [
        F.col("snapshot_date").alias(name) for name in ("first_seen", "last_seen")
    ]
    dated_listings = listings.select(*LANDING_COLUMNS, *seen_date_cols)
    return start_stream(dated_listings, warehouse, "upsert_films", process_batch, every)


def alert_on_reschedules(
    snapshots: DataFrame,
    warehouse: Warehouse,
    known_films: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Emit an alert when a new film is ANNOUNCED or a known film is DELAYED or ADVANCED.

    A film's date in a snapshot is its latest listed release date. Additional rows for the latest
    snapshot recompute its alerts, so redelivery is idempotent; older snapshots are quarantined.
    The dates in ``known_films`` are persisted on the first run. After that, a film's known date
    comes from its latest alert, which keeps dates and alerts consistent.
    """
    alerts_table, listed_dates_table = map(
        warehouse.table, (layout.RESCHEDULE_ALERTS, layout.LISTED_DATES)
    )
    starting_dates_table = warehouse.table(layout.STARTING_DATES)
    if not starting_dates_table.exists():
        starting_dates_table.replace(
            known_films.select(FILM_ID, F.col("release_date").alias("new_date"))
        )

    def process_batch(batch: MicroBatch) -> None:
        quarantine = warehouse.table(layout.OUTDATED_DATES)
        dates = (
            _quarantine_outdated_and_get_dates(batch, alerts_table, quarantine)
            if batch.is_new_to(alerts_table)
            else []
        )
        if not dates:
            return
        is_on_time = F.col("snapshot_date") >= dates[0]
        if batch.is_new_to(listed_dates_table):
            listed_dates_table.append(
                batch.rows.filter(is_on_time), "snapshot_date", batch.marks
            )
        listings = listed_dates_table.read().filter(is_on_time)
        previous_alerts = (
            [alerts_table.read().filter(~is_on_time)] if alerts_table.exists() else []
        )
        known_dates = union_all([starting_dates_table.read(), *previous_alerts])
        known_dates = known_dates.join(
            listings.select(FILM_ID).distinct(), FILM_ID, "left_semi"
        )
        marks = {**batch.marks, LAST_SNAPSHOT_KEY: dates[-1].isoformat()}
        alerts_table.replace_partitions(
            _detect_date_changes(known_dates, listings), "snapshot_date", dates, marks
        )

    listings = snapshots.filter(F.col(FILM_ID).isNotNull())
    release_dates = listings.select(FILM_ID, "snapshot_date", "release_date")
    return start_stream(
        release_dates, warehouse, "alert_on_reschedules", process_batch, every
    )


def _quarantine_outdated_and_get_dates(
    batch: MicroBatch, target: Table, quarantine: Table
) -> list[date]:
    """Quarantine rows older than the target's high-water mark and return the remaining dates."""
    dates = collect_distinct_dates(batch.rows, "snapshot_date")
    on_time_dates = [
        day
        for day in dates
        if day.isoformat() >= (target.mark(LAST_SNAPSHOT_KEY) or "")
    ]
    if on_time_dates != dates and batch.is_new_to(quarantine):
        quarantine.append(
            batch.rows.filter(~F.col("snapshot_date").isin(on_time_dates)),
            marks=batch.marks,
        )
    return on_time_dates


def _detect_date_changes(known_dates: DataFrame, listings: DataFrame) -> DataFrame:
    listed_dates = listings.groupBy(FILM_ID, "snapshot_date").agg(
        F.max("release_date").alias("new_date"), F.lit(True).alias("is_listed")
    )
    old_date = F.col("old_date")
    new_date = F.col("new_date")
    alert_type = (
        F.when(old_date.isNull(), "ANNOUNCED")
        .when(new_date > old_date, "DELAYED")
        .otherwise("ADVANCED")
    )
    # Nulls sort first, so the order is: starting date, previous alerts, current listings.
    film_window = Window.partitionBy(FILM_ID).orderBy("is_listed", "snapshot_date")
    return (
        union_all([known_dates, listed_dates])
        .withColumn("old_date", F.lag(new_date).over(film_window))
        .filter(F.col("is_listed") & ~old_date.eqNullSafe(new_date))
        .select(FILM_ID, "snapshot_date", alert_type.alias("alert"), old_date, new_date)
    )
