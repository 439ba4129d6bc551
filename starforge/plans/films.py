"""Shared deduplication logic for every job that needs one row per film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import split_names
from starforge.operators.latest import latest_per_key
from starforge.operators.scd2 import IS_CURRENT, VALID_FROM, VALID_TO

FILM_ID = "imdb_id_ref"

# Tie-breaker columns for listings of the same film loaded on the same day.
LISTING_ORDER = (
    "release_date",
    "uk_release_id",
    "movie_title",
    "poster_url",
    "genres",
    "cast_members",
)


def latest_listings(
    listings: DataFrame, loaded_on: str = VALID_FROM, **aggs: Column
) -> DataFrame:
    """Return the most recently loaded listing per film, dropping listings with a null film id."""
    order_by = [
        name for name in (loaded_on, *LISTING_ORDER) if name in listings.columns
    ]
    return latest_per_key(
        listings.filter(F.col(FILM_ID).isNotNull()), [FILM_ID], order_by, **aggs
    )


def get_current_films(
    history: DataFrame, up_to: str = LISTING_ORDER[-1], **aggs: Column
) -> DataFrame:
    """Return the latest current version of each film.

    A listing stays current after its film is rescheduled, so a film can have many current versions.

    Spark cannot prune tie-breaker columns. However, columns after ``up_to`` in ``LISTING_ORDER``
    never affect the values selected for earlier ones, so jobs that do not need them can set
    ``up_to`` to avoid reading them.
    """
    unused_columns = LISTING_ORDER[LISTING_ORDER.index(up_to) + 1 :]
    current_versions = history.filter(IS_CURRENT).drop(
        VALID_TO, IS_CURRENT, *unused_columns
    )
    return latest_listings(current_versions, **aggs)


def get_film_profiles(history: DataFrame) -> DataFrame:
    """Return current films with cast and genres parsed as ``actors`` and ``genre_names`` arrays."""
    return get_current_films(history).select(
        FILM_ID,
        "movie_title",
        "release_date",
        split_names("cast_members").alias("actors"),
        split_names("genres").alias("genre_names"),
    )


def get_genre_profiles(history: DataFrame) -> DataFrame:
    """Return each current film's id, release date and genres, without reading the cast column."""
    films = get_current_films(history, up_to="genres")
    return films.select(
        FILM_ID, "release_date", split_names("genres").alias("genre_names")
    )
