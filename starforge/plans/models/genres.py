"""Predict a film's primary genre from its title and cast."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join, force_shuffle_join
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize

# Pseudocount for each word and actor, distributed across genres in proportion to their priors.
SMOOTHING = 8.0

FILMS_PER_BLOCK = 25_000


def _feature_tokens() -> Column:
    """Return a film's distinct title words and actors, with actors prefixed to avoid collisions."""
    words = F.regexp_extract_all(
        F.lower("movie_title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_union(
        words, F.transform("actors", lambda name: F.concat(F.lit("@"), name))
    )


def predict_genres(films: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on labeled films released before ``training_cutoff`` and predict genres for the rest.

    The label, ``known_genre``, is a film's first listed genre. The model is naive Bayes, stored
    as one row per observed token and genre pair, so it scales to any number of actors. A token
    seen n times in a genre multiplies that genre's odds by 1 + n / (SMOOTHING * prior).
    ``confidence`` is the posterior probability of the predicted genre.

    Common words occur in nearly every genre, so one row per film and genre would be larger than
    the input. Instead, films are scored in blocks, each with only the weights for its tokens.
    """
    known_genre = F.get("genre_names", 0)
    examples = materialize(
        films.select(
            FILM_ID,
            known_genre.alias("known_genre"),
            _feature_tokens().alias("clues"),
            (known_genre.isNotNull() & (F.col("release_date") < training_cutoff)).alias(
                "teaches"
            ),
        )
    )
    training = examples.filter("teaches").withColumnRenamed("known_genre", "genre")
    prior = F.count("*") / training.agg(F.count("*")).scalar()
    priors = materialize(training.groupBy("genre").agg(prior.alias("prior")))
    weights = (
        training.select("genre", F.explode("clues").alias("clue"))
        .groupBy("clue", "genre")
        .count()
        .transform(lookup_join, priors, ["genre"])
        .withColumn("weight", F.log1p(F.col("count") / (SMOOTHING * F.col("prior"))))
    )
    films_to_score = examples.filter(~F.col("teaches")).drop("teaches")
    num_blocks = films_to_score.count() // FILMS_PER_BLOCK + 1
    block_id = F.pmod(F.xxhash64(FILM_ID), F.lit(num_blocks))
    block_weights = (
        films_to_score.select(
            block_id.alias("for_block"), F.explode("clues").alias("clue")
        )
        .distinct()
        .transform(lookup_join, force_shuffle_join(weights), ["clue"])
        .select(
            "for_block", "clue", "genre", "weight", F.log("prior").alias("log_prior")
        )
    )
    num_partitions = max(num_blocks, films.sparkSession.sparkContext.defaultParallelism)
    scored = _score_blocks(
        films_to_score.withColumn("block", block_id).repartition(
            num_partitions, "block"
        ),
        block_weights.repartition(num_partitions, "for_block"),
    )
    return _select_best_genre(scored, priors)


def _score_blocks(films: DataFrame, block_weights: DataFrame) -> DataFrame:
    """Return each film's highest-scoring ``genre`` among those that match any of its tokens.

    ``score`` is the unnormalized log posterior, and ``total`` is the log-sum-exp over all genres.
    """

    def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
        # Sort so that floating-point sums match across blocks and ties go to the last genre name.
        model = model.sort_by([("genre", "ascending"), ("weight", "ascending")])
        tokens = pc.list_flatten(block["clues"])
        vocabulary = pc.unique(tokens)
        film_token_ids, model_token_ids = (
            pc.index_in(c, vocabulary).to_numpy() for c in (tokens, model["clue"])
        )
        films_by_token = pc.list_parent_indices(block["clues"]).to_numpy()[
            np.argsort(film_token_ids)
        ]
        token_counts = np.bincount(film_token_ids)
        token_ends = np.cumsum(token_counts)
        weights = model["weight"].to_numpy()
        log_priors = model["log_prior"].to_numpy()
        genres = pc.run_end_encode(model["genre"].combine_chunks())

        best_scores = np.full(len(block), -np.inf)
        best_genres = np.full(len(block), -1)
        # The priors sum to 1, so start at log(1) and add each genre's increase over its prior.
        log_norm, start = np.zeros(len(block)), 0
        for genre_idx, end in enumerate(genres.run_ends.to_pylist()):
            token_ids = model_token_ids[start:end]
            offsets = np.repeat(
                token_ends[token_ids] - np.cumsum(token_counts[token_ids]),
                token_counts[token_ids],
            )
            film_indices = films_by_token[offsets + np.arange(len(offsets))]
            weight_sums = np.bincount(
                film_indices, np.repeat(weights[start:end], token_counts[token_ids])
            )
            matched = np.flatnonzero(weight_sums)
            scores = log_priors[start] + weight_sums[matched]
            log_norm[matched] = np.logaddexp(
                log_norm[matched], scores + np.log(-np.expm1(-weight_sums[matched]))
            )
            is_best = scores >= best_scores[matched]
            best_scores[matched[is_best]], best_genres[matched[is_best]] = (
                scores[is_best],
                genre_idx,
            )
            start = end
        return pa.table(
            {
                FILM_ID: block[FILM_ID],
                "known_genre": block["known_genre"],
                "genre": genres.values.take(
                    pa.array(best_genres, mask=best_genres < 0)
                ),
                "score": best_scores,
                "total": log_norm,
            }
        )

    schema = films.select(FILM_ID, "known_genre").schema.toNullable()
    schema = schema.add("genre", "string").add("score", "double").add("total", "double")
    return (
        films.groupBy("block")
        .cogroup(block_weights.groupBy("for_block"))
        .applyInArrow(score_block, schema)
    )


def _select_best_genre(scored: DataFrame, priors: DataFrame) -> DataFrame:
    """Select each film's most likely genre. Genres with no matching token use their prior alone."""
    candidate = F.struct("score", "genre")
    majority_class = (
        priors.withColumn("score", F.log("prior")).agg(F.max(candidate)).scalar()
    )
    return scored.withColumn("best", F.greatest(candidate, majority_class)).select(
        FILM_ID,
        "known_genre",
        F.col("best.genre").alias("predicted_genre"),
        F.least(1 / F.exp(F.col("total") - F.col("best.score")), F.lit(1.0)).alias(
            "confidence"
        ),
    )
