"""Cluster films by genre combination."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize

SEED = 1
NUM_HASH_FEATURES = 1 << 14


def segment_films(films: DataFrame, num_segments: int = 8) -> DataFrame:
    """Assign each film with a genre to a ``segment``, with its squared centroid ``distance``.

    Films are multi-hot encoded by genre. K-means runs on the distinct genre sets, weighted by film
    count, which has the same optimum on far fewer rows. Feature hashing supports any number of
    genres without dropping any; distances are computed on the unhashed genres.
    """
    genre_set = F.sort_array("genre_names").alias("mix")
    film_genres = materialize(
        films.select(FILM_ID, genre_set).filter(F.size("mix") > 0)
    )
    clustered = materialize(
        _assign_clusters(materialize(film_genres.groupBy("mix").count()), num_segments)
    )
    return lookup_join(film_genres, _with_centroid_distance(clustered), ["mix"]).select(
        FILM_ID, F.size("mix").alias("genre_count"), "segment", "distance"
    )


def _assign_clusters(genre_sets: DataFrame, num_segments: int) -> DataFrame:
    if genre_sets.isEmpty():
        return genre_sets.withColumn("segment", F.lit(0))
    hashing_tf = HashingTF(
        inputCol="mix", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    vectors = hashing_tf.transform(genre_sets)
    # Use the row solver because the block solver fails with fewer points than clusters.
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        seed=SEED,
        solver="row",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _with_centroid_distance(genre_sets: DataFrame) -> DataFrame:
    """Add the squared distance to the centroid m: ||m||^2 plus 1 - 2 * m[g] per genre g present."""
    genres = genre_sets.withColumn("genre", F.explode("mix"))
    segment_sizes = genre_sets.groupBy("segment").agg(F.sum("count").alias("size"))
    centroids = (
        genres.groupBy("segment", "genre")
        .agg(F.sum("count").alias("films"))
        .join(segment_sizes, "segment")
        .select("segment", "genre", (F.col("films") / F.col("size")).alias("mean"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("mean") ** 2).alias("squares")
    )
    return (
        lookup_join(genres, centroids, ["segment", "genre"])
        .groupBy("mix", "segment")
        .agg(F.sum(1 - 2 * F.col("mean")).alias("own"))
        .join(squared_norms, "segment")
        .withColumn("distance", F.greatest(F.col("squares") + F.col("own"), F.lit(0.0)))
    )
