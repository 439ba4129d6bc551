"""Queries that train and apply models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.films import get_film_profiles, get_genre_profiles
from starforge.plans.models import genres, growth, rescheduling, segments, suggestions
from starforge.plans.quality.monitoring import get_daily_row_counts
from starforge.sources.tables import read_table


def _read_film_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_film_profiles(read_table(spark, data_dir, "release_history"))


def genre_prediction(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict a film's primary genre from its title and cast, to impute missing genres."""
    return genres.predict_genres(_read_film_profiles(spark, data_dir), training_cutoff)


def reschedule_risk(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = date(2025, 7, 1),
    as_of_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Predict the probability that a film is rescheduled within 90 days of its first listing."""
    history = read_table(spark, data_dir, "release_history")
    return rescheduling.predict_reschedules(history, training_cutoff, as_of_date)


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into eight programming segments by genre combination."""
    return segments.segment_films(
        get_genre_profiles(read_table(spark, data_dir, "release_history"))
    )


def row_count_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2026, 1, 8)
) -> DataFrame:
    """Forecast a week of row counts per table from the quality log, as a baseline for checks."""
    return growth.forecast_row_counts(
        get_daily_row_counts(read_table(spark, data_dir, "quality_log")), start_date
    )


def related_film_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Recommend five upcoming films for each film, based on shared actors and genres."""
    return suggestions.recommend_related_films(
        _read_film_profiles(spark, data_dir), run_date
    )
