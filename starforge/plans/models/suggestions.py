"""Recommend related upcoming films for each film.

Films get integer IDs in release order, and features (``trait``) from most to least frequent, so
the search shuffles only numbers. The ``own`` column holds the features that a film shares with at
least one other film, sorted by feature ID.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import (
    lookup_join,
    force_shuffle_join,
    tiled_join,
    union_all,
)
from starforge.operators.latest import top_per_key
from starforge.operators.numbering import add_row_number
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize

# A feature's ``actor`` and ``genre`` are 1-based indexes into the film's arrays, or one of these.
NONE, WHOLE = 0, -1

# Performance tuning only; these do not affect the result.
CROWD = 16
MANY_GENRES = 8
MANY_ACTORS = 256
FILMS_PER_TASK = 25_000

# An itemset is a set of features, keyed by its rarest feature and its feature IDs.
ITEMSET_KEY = ("rarest", "traits")


def _film_features() -> Column:
    """Build a film's features, each with a label to display as the recommendation reason."""

    def make_feature(
        reason: Column, actor: Column | int = NONE, genre: Column | int = NONE
    ) -> Column:
        positions = F.lit(actor).alias("actor"), F.lit(genre).alias("genre")
        return F.struct(reason.alias("reason"), *positions)

    def make_item_features(kind: str, names_col: str) -> Column:
        prefix = F.lit(f"{kind}: ")
        return F.transform(
            names_col,
            lambda name, i: make_feature(F.concat(prefix, name), **{kind: i + 1}),
        )

    def make_set_feature(prefix: str, kind: str, names_col: str) -> Column:
        label = F.concat(F.lit(prefix), F.array_join(F.sort_array(names_col), ", "))
        singleton = F.array(make_feature(label, **{kind: WHOLE}))
        return F.when(F.size(names_col) > 1, singleton).otherwise(F.array())

    def cross_with_genres(feature: Column) -> Column:
        prefix = F.concat(feature.reason, F.lit(", in "))
        return F.transform(
            "genre_names",
            lambda name, i: make_feature(F.concat(prefix, name), feature.actor, i + 1),
        )

    return F.concat(
        make_set_feature("cast: ", "actor", "actors"),
        F.flatten(
            F.transform(make_item_features("actor", "actors"), cross_with_genres)
        ),
        make_item_features("actor", "actors"),
        make_set_feature("genres: ", "genre", "genre_names"),
        make_item_features("genre", "genre_names"),
    )


def recommend_related_films(
    films: DataFrame, run_date: date, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` most similar upcoming films for each film.

    Features are actors, genres, actor-genre crosses, the full cast and the full genre set. Each
    is weighted by inverse document frequency (IDF): ln(films / films with the feature). ``score``
    sums the weights of all shared features, so three shared actors outweigh one, and a sequel's
    cast outweighs a single star. ``reason`` is the rarest shared feature. Ties are broken by
    earliest release.

    The result matches an all-pairs comparison, but avoids a self-join on frequent genres or
    actors. Instead, each film enumerates the itemsets it can share with another. For each itemset,
    only the earliest upcoming films are candidates, since they score at least as high on it as
    later films and win ties. Itemsets combine genres with no actor, one actor or a frequent actor
    pair. Films that share an infrequent pair, or three actors, are compared directly.
    """
    profiles = add_row_number(
        films.drop("movie_title"), ["release_date", FILM_ID], "film"
    )
    film_features, feature_labels = _index_shared_features(profiles, run_date)
    # Request one extra candidate because a film can match itself.
    candidates = _generate_candidates(film_features, places=top_k + 1)
    num_partitions = (
        films.sparkSession.sparkContext.defaultParallelism
        + film_features.count() // FILMS_PER_TASK
    )
    # A pair can also match on a subset of its shared features, which never outscores the full set.
    scored = (
        candidates.repartition(num_partitions, "film")
        .withColumn("other", F.explode(F.array_remove("others", F.col("film"))))
        .groupBy("film", "other")
        .agg(F.max("score").alias("score"), F.max("rarest").alias("trait"))
    )
    film_lookup = profiles.select("film", FILM_ID, "release_date")
    film_lookup = film_lookup.toDF("other", "suggested_id", "release_date")
    return (
        top_per_key(scored, ["film"], [F.desc("score"), "other"], top_k)
        .join(force_shuffle_join(profiles.select("film", FILM_ID)), "film")
        .transform(lookup_join, force_shuffle_join(film_lookup), ["other"])
        .transform(lookup_join, force_shuffle_join(feature_labels), ["trait"])
        .select(FILM_ID, "position", "suggested_id", "release_date", "score", "reason")
    )


def _index_shared_features(
    profiles: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return each film's shared features (``own``) and a lookup from feature ID to ``reason``."""
    is_upcoming = F.coalesce(F.col("release_date") >= run_date, F.lit(False))
    features = profiles.select(
        "film", is_upcoming.alias("upcoming"), F.inline(_film_features())
    )
    num_films = profiles.agg(F.count("*")).scalar()
    idf_weights = materialize(
        features.groupBy("reason")
        .count()
        .filter(F.col("count") > 1)
        .select("reason", F.log(num_films / F.col("count")).alias("worth"))
    )
    feature_index = add_row_number(idf_weights, ["worth", "reason"], "trait")
    sorted_features = F.sort_array(
        F.collect_list(F.struct("trait", "worth", "actor", "genre"))
    )
    shared_features = lookup_join(
        features, force_shuffle_join(feature_index), ["reason"]
    ).repartition("film")
    film_features = materialize(
        shared_features.groupBy("film", "upcoming").agg(sorted_features.alias("own"))
    )
    return film_features, feature_index.drop("worth")


def _actor_features() -> Column:
    return F.filter("own", lambda x: (x.actor > NONE) & (x.genre == NONE))


def _genre_features() -> Column:
    return F.filter("own", lambda x: (x.genre > NONE) & (x.actor == NONE))


def _generate_candidates(film_features: DataFrame, places: int) -> DataFrame:
    """Return candidates (``others``) per film, with lower bounds on ``score`` and ``rarest``."""
    is_oversized = (F.size(_genre_features()) > MANY_GENRES) | (
        F.size(_actor_features()) > MANY_ACTORS
    )
    oversized_films = materialize(
        film_features.filter(is_oversized).select(
            "film", "upcoming", F.explode("own.trait").alias("trait")
        )
    )
    has_oversized = not oversized_films.isEmpty()
    regular_films = (
        film_features.filter(~is_oversized) if has_oversized else film_features
    )

    def add_oversized_matches(itemsets: DataFrame) -> DataFrame:
        return (
            union_all([itemsets, _match_contained_itemsets(oversized_films, itemsets)])
            if has_oversized
            else itemsets
        )

    actor_pairs = materialize(
        _with_earliest_upcoming(
            add_oversized_matches(_build_actor_pairs(regular_films)), CROWD + 1
        )
    )
    is_frequent = F.size("others") > CROWD
    itemsets = add_oversized_matches(
        _build_itemsets(
            _build_actor_subsets(regular_films, actor_pairs.filter(is_frequent))
        )
    )

    # If all pairs among three shared actors are frequent, the rarest actor is in two of them.
    pair_counts = (
        actor_pairs.filter(is_frequent)
        .groupBy("film", F.col("rarest").alias("trait"))
        .count()
    )
    blocking_keys = union_all(
        [pair_counts.filter(F.col("count") > 1), oversized_films]
    ).select("film", "trait")
    pairs = [
        actor_pairs.filter(~is_frequent).select(
            "film", F.explode("others").alias("other")
        ),
        _pair_by_shared_feature(materialize(blocking_keys), film_features, places),
    ]
    itemset_candidates = _with_earliest_upcoming(itemsets, places).select(
        "film", "others", "score", "rarest"
    )
    return union_all(
        [itemset_candidates, _score_pairs(union_all(pairs), film_features)]
    )


def _build_actor_pairs(film_features: DataFrame) -> DataFrame:
    """Return one itemset for each pair of actors in a film."""
    return (
        film_features.select("film", "upcoming", _actor_features().trait.alias("cast"))
        .select("*", F.posexplode_outer("cast").alias("commoner", "rarest"))
        .withColumn("partner", F.explode(F.slice("cast", 1, "commoner")))
        .select(
            "film", "upcoming", "rarest", F.array("partner", "rarest").alias("traits")
        )
    )


def _build_actor_subsets(film_features: DataFrame, actor_pairs: DataFrame) -> DataFrame:
    """Filter a film's features to each actor subset: no actors, each actor and each given pair.

    A pair that makes up the full cast is emitted twice, with and without the full-cast feature.
    """
    singletons = F.transform(_actor_features(), lambda x: F.array(x.actor))
    small_subsets = film_features.withColumn(
        "team", F.explode(F.concat(singletons, F.array(F.array())))
    )

    pair = F.filter("own", lambda x: F.array_contains("traits", x.trait)).actor
    is_full_cast = F.array_contains("own.actor", WHOLE) & (
        F.array_max("own.actor") == 2
    )
    pair_variants = F.when(
        is_full_cast, F.array(pair, F.array_append(pair, WHOLE))
    ).otherwise(F.array(pair))
    pair_subsets = film_features.join(
        force_shuffle_join(actor_pairs.select("film", "traits")), "film"
    )
    pair_subsets = pair_subsets.withColumn("team", F.explode(pair_variants)).drop(
        "traits"
    )

    subset_features = F.filter(
        "own", lambda x: (x.actor == NONE) | F.array_contains("team", x.actor)
    )
    return union_all([small_subsets, pair_subsets]).select(
        "film", "upcoming", subset_features.alias("own")
    )


def _build_itemsets(actor_subsets: DataFrame) -> DataFrame:
    """Build scored itemsets from each actor subset with every genre subset and the full genre set.

    A genre is excluded if any actor in the subset has no other film in that genre.
    """

    def is_shared(genre: Column) -> Column:
        return F.size(F.filter("own", lambda x: x.genre == genre)) > F.col("team_size")

    def extend_power_set(acc: Column, genre: Column) -> Column:
        return F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, genre))
        )

    genre_subsets = F.aggregate(
        "usable", F.lit([[NONE]]).cast("array<array<int>>"), extend_power_set
    )
    has_full_genre_set = F.array_contains("own.genre", WHOLE) & (
        F.size("usable") == F.array_max("own.genre")
    )
    full_genre_set = F.when(has_full_genre_set, F.array("own.genre")).otherwise(
        F.array()
    )
    itemsets = F.transform(
        F.concat(genre_subsets, full_genre_set),
        lambda subset: F.filter("own", lambda x: F.array_contains(subset, x.genre)),
    )
    return (
        actor_subsets.withColumn("team_size", F.size(_actor_features()))
        .withColumn("usable", F.filter(_genre_features().genre, is_shared))
        .withColumn(
            "bundle", F.explode(F.filter(itemsets, lambda itemset: F.size(itemset) > 0))
        )
        .select(
            "film",
            "upcoming",
            F.array_max("bundle.trait").alias("rarest"),
            F.col("bundle.trait").alias("traits"),
            _sum_weights("bundle.worth").alias("score"),
        )
    )


def _match_contained_itemsets(
    oversized_films: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Match films with too many features to enumerate to the existing itemsets they contain."""
    itemset_features = (
        itemsets.drop("film", "upcoming")
        .distinct()
        .withColumn("trait", F.explode("traits"))
    )
    match_counts = (
        tiled_join(itemset_features, oversized_films, "trait")
        .groupBy(itemsets.columns)
        .count()
    )
    return match_counts.filter(F.col("count") == F.size("traits")).drop("count")


def _with_earliest_upcoming(itemsets: DataFrame, places: int) -> DataFrame:
    """Add each itemset's earliest upcoming films as ``others``; drop rows with no other match."""
    upcoming = itemsets.filter("upcoming").select("film", *ITEMSET_KEY)
    candidates = (
        top_per_key(upcoming, ITEMSET_KEY, ["film"], places)
        .groupBy(*ITEMSET_KEY)
        .agg(F.collect_list("film").alias("others"))
    )
    matched = lookup_join(itemsets, force_shuffle_join(candidates), ITEMSET_KEY)
    return matched.filter(F.col("others") != F.array("film"))


def _pair_by_shared_feature(
    blocking_keys: DataFrame, film_features: DataFrame, places: int
) -> DataFrame:
    """Pair each film with the upcoming films that share one of its blocking keys (``trait``)."""
    # Among films with identical features, keep only the earliest; later ones cannot outrank them.
    candidates = (
        film_features.filter("upcoming")
        .select("film", F.col("own.trait").alias("traits"))
        .join(blocking_keys, "film", "left_semi")
        .transform(top_per_key, ["traits"], ["film"], places)
        .join(blocking_keys, "film")
        .select(F.col("film").alias("other"), "trait")
    )
    return tiled_join(blocking_keys, candidates, "trait").select("film", "other")


def _score_pairs(pairs: DataFrame, film_features: DataFrame) -> DataFrame:
    """Drop self-pairs and duplicates, then score each pair on all of its shared features."""
    other_features = film_features.select("film", "own.trait").toDF("other", "theirs")
    return (
        pairs.filter(F.col("other") != F.col("film"))
        .distinct()
        .transform(lookup_join, force_shuffle_join(other_features), ["other"])
        .join(force_shuffle_join(film_features), "film")
        .withColumn(
            "both", F.filter("own", lambda x: F.array_contains("theirs", x.trait))
        )
        .select(
            "film",
            F.array("other").alias("others"),
            _sum_weights("both.worth").alias("score"),
            F.array_max("both.trait").alias("rarest"),
        )
    )


def _sum_weights(weights_col: str) -> Column:
    """Sum weights, which must be sorted ascending so equal sets give equal floating-point sums."""
    return F.aggregate(weights_col, F.lit(0.0), lambda acc, weight: acc + weight)
