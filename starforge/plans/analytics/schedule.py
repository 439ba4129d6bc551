"""Release distribution by date and genre. All functions take film profiles."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.calendar import days
from starforge.operators.joins import lookup_join
from starforge.operators.proximity import nearby_totals, nearby_with_shared_label
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize

ALL_GENRES = ""
YOY_OFFSET_DAYS = 364


def count_by_period_and_genre(
    films: DataFrame, calendar_range: tuple[date, date]
) -> DataFrame:
    """Count films in ``calendar_range`` per month, quarter, year and ALL, by genre and overall.

    A film is counted once in each of its genres, so ``films`` is not additive across genres.
    ``allocated_films`` splits each film evenly across its genres and is additive.
    """
    genre, month = F.col("genre_name"), F.col("month")
    weight = F.when(genre == ALL_GENRES, 1.0).otherwise(1 / F.size("genre_names"))
    monthly_counts = (
        films.filter(F.col("release_date").between(*calendar_range))
        .withColumn("genre_name", F.explode(F.array_append("genre_names", ALL_GENRES)))
        .groupBy(F.trunc("release_date", "month").alias("month"), genre)
        .agg(F.count("*").alias("films"), F.sum(weight).alias("allocated_films"))
    )
    periods = [
        F.date_format(month, pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    return (
        monthly_counts.withColumn("period", F.explode(F.array(*periods, F.lit("ALL"))))
        .groupBy("period", genre)
        .agg(
            F.sum("films").alias("films"),
            F.sum("allocated_films").alias("allocated_films"),
        )
    )


def compute_daily_release_counts(
    films: DataFrame, calendar_range: tuple[date, date]
) -> DataFrame:
    """Count releases per day, with running totals and the prior year's same-weekday count."""
    daily_counts = films.groupBy(F.col("release_date").alias("date_actual")).count()
    # The windows run after aggregation, so they process only one row per calendar day.
    date_window = Window.orderBy("date_actual")
    month_window = Window.partitionBy(F.trunc("date_actual", "month")).orderBy(
        "date_actual"
    )
    return (
        days(films.sparkSession, *calendar_range)
        .join(daily_counts, "date_actual", "left")
        .select("date_actual", F.zeroifnull("count").alias("releases"))
        .withColumns(
            {
                "releases_7_days": F.sum("releases").over(
                    date_window.rowsBetween(-6, 0)
                ),
                "month_to_date": F.sum("releases").over(month_window),
                "releases_year_before": F.lag("releases", YOY_OFFSET_DAYS).over(
                    date_window
                ),
            }
        )
    )


def count_competing_releases(
    films: DataFrame, since: date, window_days: int = 3
) -> DataFrame:
    """Count each film's competing releases on the same day and within ``window_days`` days.

    Returns films released on or after ``since``. Films with the same date and genres have the same
    counts, so they are pre-aggregated into one profile. This avoids a film-level self-join,
    however many films share a release date.
    """
    releases = materialize(
        films.select(
            FILM_ID,
            F.col("release_date").alias("day"),
            F.sort_array("genre_names").alias("labels"),
        ).filter(F.col("day") >= F.date_sub(F.lit(since), window_days))
    )
    profiles = materialize(
        releases.groupBy("day", "labels").agg(F.count("*").alias("weight"))
    )
    same_genre_counts = nearby_with_shared_label(profiles, window_days)
    return (
        releases.filter(F.col("day") >= since)
        .transform(lookup_join, nearby_totals(profiles, window_days), ["day"])
        .transform(lookup_join, same_genre_counts, ["day", "labels"], "left")
        .select(
            FILM_ID,
            F.col("day").alias("release_date"),
            (F.col("same_day") - 1).alias("same_day"),
            (F.col("nearby") - 1).alias("nearby"),
            F.zeroifnull(F.col("sharing") - 1).alias("nearby_same_genre"),
        )
    )


def genre_affinity(films: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every ordered pair of co-occurring genres.

    Films are pre-aggregated by genre set, so pairs are generated once per set rather than per film.
    """
    genre_sets = materialize(
        films.groupBy(F.sort_array("genre_names").alias("mix")).count()
    )
    total_with_genres = (
        genre_sets.filter(F.size("mix") > 0).agg(F.sum("count")).scalar()
    )
    exploded_genres = genre_sets.withColumn("genre_a", F.explode("mix"))
    genre_totals = exploded_genres.groupBy("genre_a").agg(
        F.sum("count").alias("films_a")
    )
    confidence = F.col("films") / F.col("films_a")
    return (
        exploded_genres.withColumn(
            "genre_b", F.explode(F.array_remove("mix", F.col("genre_a")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("films"))
        .join(genre_totals, "genre_a")
        .join(genre_totals.toDF("genre_b", "films_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "films",
            (F.col("films") / total_with_genres).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("films_b") / total_with_genres)).alias("lift"),
        )
    )
