"""Duplicate detection and fuzzy matching. All functions take film profiles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import normalize_text
from starforge.operators.graph import connected_components
from starforge.operators.joins import lookup_join
from starforge.operators.similarity import find_one_edit_pairs, find_similar_sets
from starforge.plans.analytics.actors import explode_cast
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize


def find_name_variants(films: DataFrame) -> DataFrame:
    """Find pairs of actor names with a case-insensitive edit distance of at most 1.

    The spelling with more films is returned as ``preferred``.
    """
    names = materialize(
        explode_cast(films)
        .groupBy("actor_name")
        .count()
        .withColumn("text", F.lower("actor_name"))
    )
    normalized = names.groupBy("text").count()
    case_variants = normalized.filter(F.col("count") > 1).select(
        F.col("text").alias("text_a"),
        F.col("text").alias("text_b"),
        F.lit(0).alias("distance"),
    )
    edit_variants = find_one_edit_pairs(normalized.select("text")).withColumn(
        "distance", F.lit(1)
    )

    spellings = names.select("text", F.struct("actor_name", "count"))
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    preferred = F.when(second["count"] > first["count"], second).otherwise(first)
    return (
        case_variants.unionByName(edit_variants)
        .join(spellings.toDF("text_a", "one"), "text_a")
        .join(spellings.toDF("text_b", "other"), "text_b")
        .filter((F.col("distance") == 1) | (F.col("one") < F.col("other")))
        .select(
            first["actor_name"].alias("name_a"),
            second["actor_name"].alias("name_b"),
            "distance",
            first["count"].alias("films_a"),
            second["count"].alias("films_b"),
            preferred["actor_name"].alias("preferred"),
        )
    )


def find_similar_casts(
    films: DataFrame, threshold: Fraction = Fraction(3, 5), min_cast_size: int = 3
) -> DataFrame:
    """Find all pairs of films whose casts have a Jaccard similarity of at least ``threshold``."""
    casts = films.select(F.col(FILM_ID).alias("id"), F.col("actors").alias("items"))
    pairs = find_similar_sets(casts.filter(F.size("items") >= min_cast_size), threshold)
    return pairs.toDF("film_a", "film_b", "shared_actors", "similarity")


def find_duplicate_films(films: DataFrame) -> DataFrame:
    """Cluster films recorded under multiple ids, using the minimum id as ``canonical_id``.

    Films match if they have the same normalized alphanumeric title and share an actor. Matches are
    transitive. Each film is linked only to the minimum id with the same title and actor, so a
    common title adds one edge per film rather than one per pair.
    """
    match_keys = ["title", "actor_name"]
    credits = materialize(
        explode_cast(films.withColumn("title", normalize_text("movie_title")))
        .filter(F.col("title") != "")
        .select(F.col(FILM_ID).alias("a"), *match_keys)
    )
    duplicate_groups = (
        credits.groupBy(match_keys)
        .agg(F.min("a").alias("b"), F.count("*").alias("films"))
        .filter(F.col("films") > 1)
    )
    edges = lookup_join(credits, duplicate_groups, match_keys).filter(
        F.col("a") != F.col("b")
    )
    return connected_components(edges).toDF(FILM_ID, "canonical_id", "cluster_size")
