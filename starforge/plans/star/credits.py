"""Derive the date intervals during which each actor was credited on each film."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.intervals import merge_intervals
from starforge.operators.latest import latest_per_key
from starforge.operators.scd2 import VALID_FROM, VALID_TO, has_nonempty_interval
from starforge.operators.star import explode_list_items
from starforge.plans.films import FILM_ID, LISTING_ORDER


def build_credit_intervals(history: DataFrame) -> DataFrame:
    """Return one row per film, actor and contiguous interval in which the actor was credited.

    The cast on any date comes from the film's latest valid listing, falling back to an older,
    still valid listing when a newer one expires. Rather than exploding to one row per day, each
    film's timeline is split at version boundaries and each segment is assigned to one listing.
    Versions are first deduplicated per validity interval to keep windows small for hot keys.
    """
    versions = history.filter(F.col(FILM_ID).isNotNull() & has_nonempty_interval())
    dedup_keys = [FILM_ID, VALID_FROM, VALID_TO]
    versions = latest_per_key(
        versions.select(*dedup_keys, *LISTING_ORDER), dedup_keys, LISTING_ORDER
    )

    film_window = Window.partitionBy(FILM_ID)
    boundaries = (
        F.collect_set(col).over(film_window)
        for col in (VALID_FROM, F.date_add(VALID_TO, 1))
    )
    end_date = F.coalesce(VALID_TO, F.lit(date.max))
    candidates = (
        versions.withColumn("cuts", F.sort_array(F.array_union(*boundaries)))
        .select("*", F.posexplode("cuts").alias("cut", "credited_from"))
        .filter(F.col("credited_from").between(F.col(VALID_FROM), end_date))
        .withColumn("credited_to", F.date_sub(F.get("cuts", F.col("cut") + 1), 1))
        .drop("cuts", "cut", VALID_TO)
    )
    interval_cols = ["credited_from", "credited_to"]
    segments = latest_per_key(
        candidates, [FILM_ID, *interval_cols], [VALID_FROM, *LISTING_ORDER]
    )
    credits = explode_list_items(
        segments, "cast_members", "actor_name", [FILM_ID, *interval_cols]
    ).withColumns(
        {
            "open": F.isnull("credited_to"),
            "credited_to": F.coalesce("credited_to", "credited_from"),
        }
    )
    keys = [FILM_ID, "actor_name"]
    return merge_intervals(
        credits, keys, *interval_cols, gap=1, measures={"open": F.max}
    ).select(
        *keys,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("credited_from"))
        .alias("spell_no"),
        "credited_from",
        F.when(~F.col("open"), F.col("credited_to")).alias("credited_to"),
    )
