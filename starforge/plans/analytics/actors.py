"""Actor credit and co-star network analytics. All functions take film profiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.cooccurrence import (
    build_memberships,
    compute_pagerank,
    find_cooccurring_pairs,
)
from starforge.operators.graph import breadth_first_search, connected_components
from starforge.operators.joins import prefilter_by_keys, semi_join
from starforge.operators.latest import top_per_key
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize, drop_materialized


def explode_cast(films: DataFrame) -> DataFrame:
    """Return one row per film and ``actor_name``."""
    # A plain explode would make Spark split every cast twice, once just to check if it is empty.
    credits = films.withColumn("actor_name", F.explode_outer("actors")).drop("actors")
    return credits.filter(F.col("actor_name").isNotNull())


def busiest_per_genre(films: DataFrame, run_date: date, top_n: int = 10) -> DataFrame:
    """Rank each genre's top actors by film count, then name, and count their upcoming films."""
    is_upcoming = F.col("release_date") >= run_date
    film_counts = (
        explode_cast(films)
        .withColumn("genre_name", F.explode("genre_names"))
        .groupBy("genre_name", "actor_name")
        .agg(
            F.count("*").alias("films"), F.count_if(is_upcoming).alias("upcoming_films")
        )
    )
    ranked = top_per_key(
        film_counts, ["genre_name"], [F.desc("films"), "actor_name"], top_n
    )
    return ranked.select(
        "genre_name", "position", "actor_name", "films", "upcoming_films"
    )


def summarize_careers(films: DataFrame, run_date: date) -> DataFrame:
    """Return each actor's film count, first and last release dates, main genre and next film."""
    # Each film has one row per genre (one if it has none). Count the first to avoid duplicates.
    is_first_genre = F.zeroifnull("genre_no") == 0
    upcoming = F.when(
        F.col("release_date") >= run_date, F.struct("release_date", FILM_ID)
    )
    genre_stats = (
        explode_cast(films)
        .select("*", F.posexplode_outer("genre_names").alias("genre_no", "genre"))
        .groupBy("actor_name", "genre")
        .agg(
            F.count("*").alias("in_genre"),
            F.count_if(is_first_genre).alias("films"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.min(upcoming).alias("next"),
        )
    )
    genre_sort_key = F.when(
        F.col("genre").isNotNull(), F.struct(-F.col("in_genre"), "genre")
    )
    return genre_stats.groupBy("actor_name").agg(
        F.sum("films").alias("films"),
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
        F.min(genre_sort_key)["genre"].alias("main_genre"),
        F.min("next")[FILM_ID].alias("next_film"),
        F.min("next")["release_date"].alias("next_release"),
    )


def find_frequent_costars(films: DataFrame) -> DataFrame:
    """Find actor pairs sharing at least two films, with the Jaccard similarity of their credits."""
    casts = build_memberships(films.select("actors", "release_date"), "actors")
    union_size = F.col("groups_a") + F.col("groups_b") - F.col("shared")
    return find_cooccurring_pairs(casts, value="release_date").select(
        F.col("member_a").alias("actor_a"),
        F.col("member_b").alias("actor_b"),
        F.col("shared").alias("shared_films"),
        F.col("greatest").alias("latest_release"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def find_costar_networks(films: DataFrame) -> DataFrame:
    """Find the co-star graph's connected components, each labeled with its minimum actor name."""
    # Linking each cast to one of its members gives the same connectivity as linking all pairs.
    edges = films.select(
        F.array_min("actors").alias("a"), F.explode("actors").alias("b")
    )
    return connected_components(edges).toDF("actor_name", "network", "network_size")


def compute_actor_pagerank(films: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every actor with a co-star. Scores have a mean of 1."""
    casts = build_memberships(films.select("actors"), "actors")
    return compute_pagerank(casts, iterations).toDF("actor_name", "costars", "score")


def compute_degrees_of_separation(films: DataFrame) -> DataFrame:
    """Compute each actor's distance in ``hops`` from the actor with the most credits.

    ``via`` is the predecessor on the shortest path. Both are null for unreachable actors. The
    search traverses the bipartite actor-film graph, so casts are never expanded into pairs. Each
    hop shuffles only the credits it traverses, so a deeper search does not reshuffle all casts.
    """
    casts = build_memberships(films.select("actors"), "actors").withColumnRenamed(
        "member", "node"
    )
    actors = casts.groupBy("node").count()
    top_actor = actors.orderBy(F.desc("count"), "node").limit(1)
    intermediates = []

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        frontier_films = materialize(
            semi_join(casts, frontier, ["node"])
            .groupBy("group")
            .agg(F.min("node").alias("label"))
        )
        intermediates.append(frontier_films)
        credits, _ = prefilter_by_keys(casts, frontier_films, ["group"])
        return credits.join(frontier_films, "group")

    start_node = top_actor.withColumn("label", F.lit(None).cast("string"))
    distances = breadth_first_search(start_node, expand_frontier, undirected=True)
    drop_materialized(*intermediates)
    return actors.join(distances, "node", "left").select(
        F.col("node").alias("actor_name"), "hops", F.col("label").alias("via")
    )
