"""Change detection over SCD2 history tables and consecutive snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_range
from starforge.operators.calendar import collect_distinct_dates
from starforge.operators.intervals import merge_intervals
from starforge.operators.joins import union_all
from starforge.operators.latest import latest_per_key
from starforge.operators.scd2 import (
    VALID_FROM,
    VALID_TO,
    has_nonempty_interval,
    is_valid_on,
)
from starforge.plans.films import FILM_ID
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.tables import create_small_df


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the listings ADDED, CHANGED, RELEASED or REMOVED between consecutive snapshots.

    Listings are compared by their distinct rows, so duplicates do not count as changes. A listing
    that disappears after its release date is RELEASED. Rows are shuffled as a SHA-256 hash of
    their JSON encoding, which represents every value unambiguously.
    """
    # Each snapshot belongs to at most two pairs, so this lookup has at most two rows per day.
    date_pairs = pairwise(collect_distinct_dates(snapshots, "snapshot_date"))
    pair_lookup = create_small_df(
        snapshots.sparkSession,
        [(day, *pair) for pair in date_pairs for day in pair],
        "taken_on date, previous_date date, snapshot_date date",
    )
    pair_keys = ["snapshot_date", "previous_date"]
    is_before = F.col("taken_on") == F.col("previous_date")
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    listing_diffs = (
        snapshots.withColumnRenamed("snapshot_date", "taken_on")
        .withColumn(
            "content", F.unhex(F.sha2(F.to_json(F.struct(*LANDING_COLUMNS)), 256))
        )
        .join(F.broadcast(pair_lookup), "taken_on")
        .groupBy(*pair_keys, "uk_release_id", "release_date", "content")
        .agg(
            F.count_if(is_before).alias("rows_before"),
            F.count_if(~is_before).alias("rows_after"),
        )
        .groupBy(*pair_keys, "uk_release_id")
        .agg(
            F.sum(rows_before).alias("rows_before"),
            F.sum(rows_after).alias("rows_after"),
            F.bool_or((rows_before == 0) | (rows_after == 0)).alias("differs"),
            F.max("release_date").alias("last_release"),
        )
    )
    change = (
        F.when(rows_before == 0, "ADDED")
        .when(rows_after > 0, "CHANGED")
        .when(F.col("last_release") < F.col("snapshot_date"), "RELEASED")
        .otherwise("REMOVED")
    )
    return listing_diffs.filter("differs").select(
        "snapshot_date",
        "uk_release_id",
        "previous_date",
        change.alias("change"),
        rows_before,
        rows_after,
    )


def find_attribute_changes(
    history: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return an audit trail with one row per key, load date and changed attribute.

    Versions loaded on the same day are deduplicated, keeping the highest by ``attributes``.
    """
    versions = history.filter(has_nonempty_interval()).select(
        *keys, VALID_FROM, *attributes
    )
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        latest_per_key(versions, [*keys, VALID_FROM], attributes)
        .withColumn("previous", F.lag(F.struct(VALID_FROM, *attributes)).over(window))
        .filter(F.col("previous").isNotNull())
        .select(
            *keys,
            F.col(VALID_FROM).alias("changed_on"),
            F.inline(F.array(comparisons)),
            F.datediff(VALID_FROM, f"previous.{VALID_FROM}").alias(
                "days_since_previous"
            ),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_reschedules(history: DataFrame) -> DataFrame:
    """Return each change to a film's release date, with its shift and cumulative shift in days.

    If a load contains several release dates for a film, the latest is used.
    """
    window = Window.partitionBy(FILM_ID).orderBy("changed_on")
    return (
        history.filter(F.col(FILM_ID).isNotNull())
        .groupBy(FILM_ID, F.col(VALID_FROM).alias("changed_on"))
        .agg(F.max("release_date").alias("new_date"))
        .withColumn("old_date", F.lag("new_date").over(window))
        .filter(F.col("old_date") != F.col("new_date"))
        .select(
            FILM_ID,
            "changed_on",
            "old_date",
            "new_date",
            F.datediff("new_date", "old_date").alias("shift_days"),
            F.row_number().over(window).alias("move_no"),
            F.datediff("new_date", F.first("old_date").over(window)).alias(
                "total_shift_days"
            ),
        )
    )


def compute_daily_activity(history: DataFrame) -> DataFrame:
    """Count opened, ended and valid versions and valid films per day, from first to last load.

    Valid counts are running sums of daily start and end counts (one row per calendar day), which
    avoids a range join between versions and dates.
    """
    versions = history.filter(has_nonempty_interval()).select(
        FILM_ID, VALID_FROM, F.coalesce(VALID_TO, F.lit(date.max)).alias(VALID_TO)
    )
    film_versions = versions.filter(F.col(FILM_ID).isNotNull())
    film_intervals = merge_intervals(
        film_versions, [FILM_ID], VALID_FROM, VALID_TO, gap=1
    )
    date_spine = history.agg(
        date_range(F.min(VALID_FROM), F.max(VALID_FROM)).alias("days")
    )
    events = union_all(
        [
            date_spine.select(
                F.explode("days").alias("activity_date"),
                F.lit("in_span").alias("event"),
            ),
            _unpivot_interval_bounds(versions, "opened", "ended"),
            _unpivot_interval_bounds(film_intervals, "films_in", "films_out"),
        ]
    )
    event_types = ["in_span", "opened", "ended", "films_in", "films_out"]
    daily_counts = events.groupBy("activity_date").agg(
        *(
            F.count_if(F.col("event") == event_type).alias(event_type)
            for event_type in event_types
        )
    )

    def count_valid(starts: Column, ends: Column) -> Column:
        return F.sum(starts - ends).over(Window.orderBy("activity_date")) + ends

    return (
        daily_counts.withColumn(
            "valid_versions", count_valid(F.col("opened"), F.col("ended"))
        )
        .withColumn("valid_films", count_valid(F.col("films_in"), F.col("films_out")))
        .filter(F.col("in_span") > 0)
        .drop("in_span", "films_in", "films_out")
    )


def _unpivot_interval_bounds(
    intervals: DataFrame, start_event: str, end_event: str
) -> DataFrame:
    bounds = intervals.select(
        F.col(VALID_FROM).alias(start_event), F.col(VALID_TO).alias(end_event)
    )
    return bounds.unpivot([], None, "event", "activity_date")


def build_month_end_slates(history: DataFrame, year: int) -> DataFrame:
    """Count upcoming films per release month, as of each month end in ``year``.

    ``kept``, ``later`` and ``earlier`` count the films whose release month was unchanged, delayed
    or brought forward as of year end. One aggregation by film computes all twelve as-of values.
    """
    month_ends = [date(year, month, 1) - timedelta(days=1) for month in range(2, 13)]
    month_ends.append(date(year, 12, 31))

    def get_release_as_of(day: date) -> Column:
        latest = F.max(F.when(is_valid_on(day), F.struct(VALID_FROM, "release_date")))
        return F.struct(
            F.lit(day).alias("month_end"), latest["release_date"].alias("known_date")
        )

    release_month = F.trunc("known_date", "month")
    final_month = F.col("final_month")
    return (
        history.filter(
            F.col(FILM_ID).isNotNull() & (F.col(VALID_FROM) <= month_ends[-1])
        )
        .groupBy(FILM_ID)
        .agg(F.array([get_release_as_of(day) for day in month_ends]).alias("known"))
        .select(
            F.inline("known"),
            F.trunc(F.element_at("known", -1)["known_date"], "month").alias(
                "final_month"
            ),
        )
        .filter(F.col("known_date") > F.col("month_end"))
        .groupBy("month_end", release_month.alias("release_month"))
        .agg(
            F.count("*").alias("films"),
            F.count_if(final_month == release_month).alias("kept"),
            F.count_if(final_month > release_month).alias("later"),
            F.count_if(final_month < release_month).alias("earlier"),
        )
    )
