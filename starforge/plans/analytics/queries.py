"""Entry points that run the analytics queries on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.analytics import actors, estimates, matching, schedule
from starforge.plans.films import (
    get_current_films,
    get_film_profiles,
    get_genre_profiles,
)
from starforge.plans.star.loads import get_calendar_range
from starforge.sources.tables import read_table

RUN_DATE = date(2026, 1, 1)


def _load_film_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_film_profiles(read_table(spark, data_dir, "release_history"))


def _load_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_genre_profiles(read_table(spark, data_dir, "release_history"))


def releases_by_period_and_genre(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count releases by month, quarter, year and genre, without double counting in the totals."""
    return schedule.count_by_period_and_genre(
        _load_genre_profiles(spark, data_dir), get_calendar_range(run_date)
    )


def release_calendar_density(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count releases per calendar day, with running totals and a year-over-year comparison."""
    films = get_current_films(
        read_table(spark, data_dir, "release_history"), up_to="release_date"
    )
    return schedule.compute_daily_release_counts(films, get_calendar_range(run_date))


def release_competition(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count competing releases within three days of each upcoming film."""
    return schedule.count_competing_releases(
        _load_genre_profiles(spark, data_dir), since=run_date
    )


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which genres co-occur more often than expected by chance."""
    return schedule.genre_affinity(_load_genre_profiles(spark, data_dir))


def top_actors_per_genre(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank the top ten actors in each genre by film count."""
    return actors.busiest_per_genre(_load_film_profiles(spark, data_dir), run_date)


def actor_release_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each actor's film count, main genre and next release."""
    return actors.summarize_careers(_load_film_profiles(spark, data_dir), run_date)


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of actors who appear together in more than one film."""
    return actors.find_frequent_costars(_load_film_profiles(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actors into the connected components of the co-star graph."""
    return actors.find_costar_networks(_load_film_profiles(spark, data_dir))


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph."""
    return actors.compute_actor_pagerank(_load_film_profiles(spark, data_dir))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most credits."""
    return actors.compute_degrees_of_separation(_load_film_profiles(spark, data_dir))


def actor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of the same actor's name."""
    return matching.find_name_variants(_load_film_profiles(spark, data_dir))


def similar_cast_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films with nearly the same cast, such as sequels and re-releases."""
    return matching.find_similar_casts(_load_film_profiles(spark, data_dir))


def duplicate_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films recorded under multiple ids and assign each a canonical id."""
    return matching.find_duplicate_films(_load_film_profiles(spark, data_dir))


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts of listings, films and actors."""
    return estimates.estimate_distinct_members(
        read_table(spark, data_dir, "release_snapshots")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-genre quantiles of the lead time from listing to release."""
    return estimates.estimate_lead_time_quantiles(
        read_table(spark, data_dir, "release_snapshots")
    )


def approx_frequent_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently credited actors, who will skew the actor bridge table."""
    return estimates.estimate_frequent_actors(
        read_table(spark, data_dir, "release_snapshots")
    )
