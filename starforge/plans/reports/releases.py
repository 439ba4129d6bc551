"""Reports on film releases."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import DISPLAY_DATE, date_key
from starforge.functions.text import is_link, ranked_label, unicode_label
from starforge.operators.numbering import add_row_number
from starforge.plans import layout
from starforge.plans.films import FILM_ID
from starforge.plans.star.loads import FILM_ATTRIBUTES, FILM_KEY
from starforge.sources.scratch import checkpoint
from starforge.sources.warehouse import Warehouse

UPCOMING_COUNT = 20
RELEASE_ORDER = ["release_date", FILM_ID]
UPCOMING_SCHEMA = (
    "position int, imdb_id_ref string, movie_title string, release_date date, poster_url string, "
    "genres string, cast_members string, sheet_label string, has_poster boolean"
)


def upcoming(
    fact: DataFrame,
    film_dim: DataFrame,
    date_dim: DataFrame,
    run_date: date,
    limit: int = UPCOMING_COUNT,
) -> DataFrame:
    """Return the next ``limit`` releases, from the run date to the end of the date dimension.

    Releases are selected using only their keys, so the wide film attributes are never shuffled.
    Both broadcasts are bounded in size: one row per calendar day, and at most ``limit`` releases.
    """
    dates = date_dim.select("sk_date", F.col("date_actual").alias("release_date"))
    next_releases = (
        fact.filter(F.col("sk_date") >= date_key(F.lit(run_date)))
        .join(F.broadcast(dates), "sk_date")
        .join(film_dim.select(FILM_KEY, FILM_ID), FILM_KEY)
        .orderBy(RELEASE_ORDER)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(RELEASE_ORDER)))
    )
    position = F.col("position")
    return (
        film_dim.join(F.broadcast(next_releases), [FILM_KEY, FILM_ID])
        .orderBy(position)
        .limit(limit)
        .select(
            position,
            FILM_ID,
            "movie_title",
            "release_date",
            "poster_url",
            "genres",
            "cast_members",
            ranked_label(position, "movie_title").alias("sheet_label"),
            is_link("poster_url").alias("has_poster"),
        )
    )


def write_upcoming_report(warehouse: Warehouse, run_date: date) -> DataFrame | None:
    """Write upcoming releases to one sorted file; return None if the star schema is not loaded."""
    table_names = (layout.RELEASE_FACT, layout.FILM_DIM, layout.DATE_DIM)
    star_tables = [warehouse.table(name).find() for name in table_names]
    if any(table is None for table in star_tables):
        return None
    report_df = checkpoint(upcoming(*star_tables, run_date))
    warehouse.report("upcoming_releases").replace(report_df)
    return report_df


def add_report_labels(films: DataFrame) -> DataFrame:
    """Number all films in release order and add labels for sheets, links and file names."""
    projected = films.select(
        FILM_ID,
        "release_date",
        "movie_title",
        is_link("poster_url").alias("has_poster"),
    )
    return add_row_number(projected, RELEASE_ORDER, "position").select(
        FILM_ID,
        "position",
        ranked_label(F.col("position"), "movie_title").alias("sheet_label"),
        unicode_label("movie_title").alias("unicode_label"),
        "has_poster",
    )


def export_release_list(warehouse: Warehouse, films: DataFrame) -> DataFrame:
    """Overwrite the CSV export of all films and return the rows read back from the files."""
    formatted_date = F.date_format("release_date", DISPLAY_DATE).alias(
        "release_date_text"
    )
    report = warehouse.report("release_list")
    report.replace(films.select(FILM_ID, formatted_date, *FILM_ATTRIBUTES))
    return report.read()
