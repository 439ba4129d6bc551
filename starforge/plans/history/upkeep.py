"""Audit, compact and rebuild SCD2 history tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.intervals import merge_intervals
from starforge.operators.joins import lookup_join, prefilter_by_keys
from starforge.operators.latest import latest_per_key
from starforge.operators.scd2 import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    VALIDITY_COLUMNS,
    has_nonempty_interval,
    build_history_from_states,
)
from starforge.plans.films import FILM_ID, LISTING_ORDER
from starforge.plans.history.merge import SOURCE_RULE_KEY, overwrite_history
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.scratch import materialize
from starforge.sources.warehouse import Table

COMPACTED_VERSION_KEY = "compacted_version"


def audit_history_integrity(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with overlapping versions, gaps, empty intervals or inconsistent current flags.

    Open-ended versions are capped at the latest load date. A sweep line avoids exploding intervals
    into days: each version adds 1 on its first day and subtracts 1 after its last, so the running
    sum is the number of versions covering each segment.
    """
    bounds = F.array(VALID_FROM, F.date_add(F.coalesce(VALID_TO, "_latest_load"), 1))
    is_start = F.col("_bound") == 0
    conditions = {
        "current_rows": F.col(IS_CURRENT),
        "flag_conflicts": F.col(IS_CURRENT) == F.col(VALID_TO).isNotNull(),
        "empty_intervals": ~has_nonempty_interval(),
    }
    boundary_counts = (
        history.withColumn("_latest_load", history.agg(F.max(VALID_FROM)).scalar())
        .select("*", F.posexplode(bounds).alias("_bound", "day"))
        .groupBy(*keys, "day")
        .agg(
            F.count_if(has_nonempty_interval() & is_start).alias("opened"),
            F.count_if(has_nonempty_interval() & ~is_start).alias("closed"),
            *(
                F.count_if(is_start & condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )

    window = Window.partitionBy(*keys).orderBy("day")
    cumulative_opened = F.sum("opened").over(window)
    total_opened = F.sum("opened").over(Window.partitionBy(*keys))
    segments = boundary_counts.withColumns(
        {
            "depth": cumulative_opened - F.sum("closed").over(window),
            "between_versions": (cumulative_opened > 0)
            & (cumulative_opened < total_opened),
            "days": F.datediff(F.lead("day").over(window), "day"),
        }
    )

    def sum_days_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("days")).otherwise(0))

    metrics = segments.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in conditions),
        sum_days_if(F.col("depth") > 1).alias("overlap_days"),
        sum_days_if((F.col("depth") == 0) & F.col("between_versions")).alias(
            "gap_days"
        ),
    )
    max_violations = F.greatest(
        "flag_conflicts", "empty_intervals", "overlap_days", "gap_days"
    )
    return metrics.filter((F.col("current_rows") != 1) | (max_violations > 0))


def compact(history: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent versions with equal content, counting them in ``fused_rows``.

    Versions with an empty validity interval are dropped. The content valid on any day is unchanged.
    """
    content_columns = [
        name
        for name in history.columns
        if name not in (*VALIDITY_COLUMNS, "fused_rows")
    ]
    bounded = history.filter(has_nonempty_interval()).withColumns(
        {
            "_is_open": F.col(VALID_TO).isNull(),
            VALID_TO: F.coalesce(VALID_TO, F.lit(date.max)),
            "fused_rows": F.lit(1),
        }
    )
    measures = {IS_CURRENT: F.max, "fused_rows": F.sum, "_is_open": F.max}
    # Only duplicate content can be merged, so prefilter by hash to avoid shuffling the other rows.
    hashed = bounded.withColumn("_content", F.xxhash64(*content_columns))
    duplicate_hashes = hashed.groupBy("_content").count().filter(F.col("count") > 1)
    candidates, unique_rows = prefilter_by_keys(hashed, duplicate_hashes, ["_content"])
    merged = merge_intervals(
        candidates, content_columns, VALID_FROM, VALID_TO, gap=1, measures=measures
    )
    merged = merged.unionByName(unique_rows.drop("_content"))
    return merged.withColumn(
        VALID_TO, F.when(~F.col("_is_open"), F.col(VALID_TO))
    ).drop("_is_open")


def compact_stored_history(history: Table) -> DataFrame:
    """Atomically overwrite a history table with its compacted rows.

    The table schema is unchanged; only the returned DataFrame has ``fused_rows``. Compaction is
    skipped if the table has not changed since it was last compacted.
    """
    version = history.version()
    if version.marks.get(COMPACTED_VERSION_KEY) == version.number:
        return history.read(version).withColumn("fused_rows", F.lit(1).cast("long"))
    compacted = materialize(compact(history.read(version)))
    metadata = {
        COMPACTED_VERSION_KEY: version.number + 1,
        SOURCE_RULE_KEY: version.marks.get(SOURCE_RULE_KEY),
    }
    overwrite_history(history, compacted.drop("fused_rows"), metadata)
    return compacted


def roll_back_history(history: DataFrame, day: date) -> DataFrame:
    """Roll back loads after ``day``: drop the versions they opened and reopen those they closed."""
    should_reopen = ~F.col(IS_CURRENT) & (F.col(VALID_TO) >= day)
    return history.filter(F.col(VALID_FROM) <= day).withColumns(
        {
            VALID_TO: F.when(should_reopen, None).otherwise(F.col(VALID_TO)),
            IS_CURRENT: F.when(should_reopen, True).otherwise(F.col(IS_CURRENT)),
        }
    )


def build_film_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD2 history keyed by film, so a release date change closes the previous version."""
    listings = snapshots.filter(F.col(FILM_ID).isNotNull()).select(
        *LANDING_COLUMNS, "snapshot_date"
    )
    states = latest_per_key(listings, [FILM_ID, "snapshot_date"], LISTING_ORDER)
    return build_history_from_states(states, [FILM_ID], "snapshot_date")


def find_stale_releases(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return future releases that are current in the history but missing from the latest snapshot.

    These stay current because merges never close listings deleted at the source. The ``reason`` is
    RESPELLED if the film is still listed for that date, MOVED if only for others, else UNLISTED.
    """
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    last_seen = snapshots.groupBy("uk_release_id").agg(
        F.max("snapshot_date").alias("last_seen")
    )
    listed_releases = (
        snapshots.filter(
            (F.col("snapshot_date") == latest_date) & F.col(FILM_ID).isNotNull()
        )
        .select(FILM_ID, "release_date", F.lit(True).alias("_same_date"))
        .distinct()
    )
    listed_dates = listed_releases.groupBy(FILM_ID).agg(
        F.max("release_date").alias("listed_date")
    )
    stale_releases = (
        history.filter(F.col(IS_CURRENT) & (F.col("release_date") >= latest_date))
        .select("uk_release_id", FILM_ID, "release_date")
        .distinct()
        .transform(lookup_join, last_seen, ["uk_release_id"], "left")
        .filter(~F.col("last_seen").eqNullSafe(latest_date))
    )
    reason = (
        F.when(F.col("_same_date"), "RESPELLED")
        .when(F.col("listed_date").isNotNull(), "MOVED")
        .otherwise("UNLISTED")
    )
    return (
        stale_releases.transform(
            lookup_join, listed_releases, [FILM_ID, "release_date"], "left"
        )
        .transform(lookup_join, listed_dates, [FILM_ID], "left")
        .withColumn("reason", reason)
        .select(
            "uk_release_id",
            FILM_ID,
            "release_date",
            "reason",
            "listed_date",
            "last_seen",
        )
    )
