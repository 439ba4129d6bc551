"""Evaluate models on held-out data or against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from starforge import schemas
from starforge.plans.films import get_film_profiles
from starforge.plans.models import (
    genres,
    growth,
    queries,
    rescheduling,
    segments,
    suggestions,
)
from starforge.sources.tables import read_table, create_small_df
from tests.support import (
    assert_same_rows,
    current,
    jan,
    listing,
    make_profiles_df,
    run_sql,
)
from tests.traffic import measure_shuffle

PROFILES_SCHEMA = (
    "imdb_id_ref string, movie_title string, release_date date, "
    "actors array<string>, genre_names array<string>"
)


def films_in(spark, data_dir):
    return get_film_profiles(read_table(spark, data_dir, "release_history"))


def test_genre_accuracy_beats_majority_class_baseline_by_20_points(spark, medium_dir):
    films = films_in(spark, medium_dir).collect()
    label_counts = Counter(
        f.genre_names[0] for f in films if f.genre_names and f.release_date < jan(1)
    )
    result = queries.genre_prediction(spark, medium_dir).collect()

    assert len(result) == len(films) - label_counts.total()
    assert all(
        row.predicted_genre in label_counts and 0 < row.confidence <= 1
        for row in result
    )
    labeled_rows = [row for row in result if row.known_genre]
    accuracy = fmean(row.predicted_genre == row.known_genre for row in labeled_rows)
    baseline_accuracy = fmean(
        row.known_genre == label_counts.most_common(1)[0][0] for row in labeled_rows
    )
    assert accuracy >= baseline_accuracy + 0.2


def test_genre_prediction_has_no_label_leakage(spark, awkward_dir):
    films_df = films_in(spark, awkward_dir)
    masked_genres = F.when(F.col("release_date") < jan(1), F.col("genre_names"))
    unmasked_predictions, masked_predictions = (
        genres.predict_genres(df, jan(1)).drop("known_genre").collect()
        for df in (films_df, films_df.withColumn("genre_names", masked_genres))
    )
    assert_same_rows(unmasked_predictions, masked_predictions)


def test_predicted_genre_is_null_without_training_data(spark):
    films_df = make_profiles_df(spark, [listing("f", jan(9), "", genres=" , War")])
    assert genres.predict_genres(films_df, jan(1)).collect() == [
        ("f", "War", None, 0.0)
    ]


def test_reschedule_risk_meets_auc_threshold(spark, medium_dir):
    result = queries.reschedule_risk(spark, medium_dir).collect()
    positive_scores, negative_scores = (
        [row.risk for row in result if row.moved is label] for label in (True, False)
    )
    assert all(0 <= row.risk <= 1 for row in result)
    assert (
        fmean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.65
    )


def test_reschedule_labels_match_reference_sql(spark, awkward_dir):
    _, expected = run_sql(
        awkward_dir, "FROM ${moved_films} WHERE first_listed >= '2025-07-01'"
    )
    assert_same_rows(
        queries.reschedule_risk(spark, awkward_dir).drop("risk").collect(), expected
    )


def test_reschedule_window_includes_day_90_and_risk_defaults_without_training_data(
    spark,
):
    first_listed = date(2025, 8, 1)
    rows = [
        current(listing(f"after {days}", release_date), valid_from)
        for days in (90, 91)
        for release_date, valid_from in [
            (jan(9), first_listed),
            (jan(16), first_listed + timedelta(days)),
        ]
    ]
    history_df = create_small_df(spark, rows, schemas.HISTORY)
    result = rescheduling.predict_reschedules(
        history_df, date(2025, 7, 1), date(2025, 12, 31)
    ).collect()
    assert sorted(result) == [
        ("after 90", first_listed, True, 0.5),
        ("after 91", first_listed, False, 0.5),
    ]


def squared_distances(points):
    """Return each set's squared distance to the centroid, treating sets as multi-hot vectors."""
    counts = Counter(feature for point in points for feature in point)
    return [
        sum(
            ((feature in point) - count / len(points)) ** 2
            for feature, count in counts.items()
        )
        for point in points
    ]


def test_segments_explain_at_least_20_percent_of_variance(spark, medium_dir):
    films = films_in(spark, medium_dir).collect()
    genre_sets = {
        film.imdb_id_ref: frozenset(film.genre_names)
        for film in films
        if film.genre_names
    }
    result = queries.film_segments(spark, medium_dir).collect()

    assert {row[0]: row.genre_count for row in result} == {
        film_id: len(names) for film_id, names in genre_sets.items()
    }
    assert len({(genre_sets[row[0]], row.segment) for row in result}) == len(
        set(genre_sets.values())
    )
    assert {row.segment for row in result} == set(range(8))
    for segment in range(8):
        segment_rows = [row for row in result if row.segment == segment]
        expected = squared_distances(
            [genre_sets[row.imdb_id_ref] for row in segment_rows]
        )
        assert [row.distance for row in segment_rows] == pytest.approx(expected)
    assert sum(row.distance for row in result) <= 0.8 * sum(
        squared_distances(genre_sets.values())
    )


@pytest.mark.parametrize("lists", [[None], ["A, B", "B, A, A"], ["A", "B", " , "]])
def test_distances_are_zero_with_fewer_genre_sets_than_segments(spark, lists):
    films_df = make_profiles_df(
        spark, [listing(str(n), jan(9), genres=g) for n, g in enumerate(lists)]
    )
    distances = [row.distance for row in segments.segment_films(films_df).collect()]
    assert distances == [0.0] * sum(
        bool(names and names.strip(" ,")) for names in lists
    )


def test_forecasts_beat_last_value_baseline(spark, medium_dir):
    training_query = (
        "FROM ${daily_table_sizes} WHERE log_date < '2026-01-08' ORDER BY log_date"
    )
    row_counts = defaultdict(list)
    for table, _, row_count in run_sql(medium_dir, training_query)[1]:
        row_counts[table].append(row_count)
    result = queries.row_count_forecast(spark, medium_dir).collect()

    assert sorted(row[:3] for row in result) == [
        (table, jan(day), len(row_counts[table]))
        for table in sorted(row_counts)
        if len(row_counts[table]) >= 14
        for day in range(8, 15)
    ]
    eval_rows = [row for row in result if (row.actual_rows or 0) > 0]
    median_error = median(
        abs(row.forecast_rows / row.actual_rows - 1) for row in eval_rows
    )
    assert median_error < median(
        abs(row_counts[row[0]][-1] / row.actual_rows - 1) for row in eval_rows
    )


def test_forecasts_ignore_outliers_and_future_data_and_are_non_negative(spark):
    outliers = {3: 2**62, 14: 0, 15: 7}
    rows = [
        ("growing", jan(day), outliers.get(day, 100 + 10 * day)) for day in range(1, 16)
    ]
    rows += [("shrinking", jan(day), 155 - 10 * day) for day in range(1, 15)]
    rows += [("young", jan(day), 5) for day in range(2, 15)]
    row_counts_df = create_small_df(
        spark, rows, "target_table_name string, log_date date, row_count bigint"
    )
    assert_same_rows(
        growth.forecast_row_counts(row_counts_df, jan(15), days=2).collect(),
        [
            ("growing", jan(15), 14, 7, 250.0),
            ("growing", jan(16), 14, None, 260.0),
            ("shrinking", jan(15), 14, None, 5.0),
            ("shrinking", jan(16), 14, None, 0.0),
        ],
    )


def test_recommendation_score_sums_idf_of_shared_features(spark, awkward_dir):
    films = films_in(spark, awkward_dir).collect()
    features_by_film = {
        film.imdb_id_ref: {
            *(
                (actor, genre)
                for actor in [None, *film.actors]
                for genre in film.genre_names
            ),
            *((actor, None) for actor in film.actors),
            *(
                frozenset(names)
                for names in (film.actors, film.genre_names)
                if len(names) > 1
            ),
        }
        for film in films
    }
    doc_freq = Counter(
        feature for features in features_by_film.values() for feature in features
    )

    result = queries.related_film_recommendations(spark, awkward_dir).collect()

    assert result
    for row in result:
        shared = features_by_film[row.imdb_id_ref] & features_by_film[row.suggested_id]
        assert row.score == pytest.approx(
            sum(math.log(len(films) / doc_freq[feature]) for feature in shared)
        )
        assert row.suggested_id != row.imdb_id_ref and row.release_date >= jan(1)


def brute_force_top_matches(films):
    features_by_film = {
        film.imdb_id_ref: {
            *(
                (actor, genre)
                for actor in [None, *film.actors]
                for genre in film.genre_names
            ),
            *((actor, None) for actor in film.actors),
            *(
                (key, frozenset(film[key]))
                for key in ("actors", "genre_names")
                if film[key][1:]
            ),
        }
        for film in films
    }
    doc_freq = Counter(
        feature for features in features_by_film.values() for feature in features
    )
    upcoming = [film for film in films if film.release_date >= jan(1)]
    for film_id, features in features_by_film.items():
        ranking = []
        for candidate in upcoming:
            if candidate.imdb_id_ref != film_id and (
                shared := features & features_by_film[candidate.imdb_id_ref]
            ):
                *_, score = accumulate(
                    sorted(
                        math.log(len(films) / doc_freq[feature]) for feature in shared
                    )
                )
                ranking.append((-score, candidate.release_date, candidate.imdb_id_ref))
        for rank, (negated_score, _, candidate_id) in enumerate(sorted(ranking)[:5], 1):
            yield film_id, rank, candidate_id, -negated_score


def test_recommendations_match_brute_force(spark, many_partitions):
    rng = random.Random(0)
    lead_actors = [f"Star {letter}" for letter in "ABCDEFGH"]
    genre_names = ["Drama", "Comedy", "Horror"]
    rows = [
        (
            f"f{i}",
            "Title",
            jan(1) + timedelta(rng.randrange(-10, 30)),
            rng.sample(lead_actors, rng.randrange(4)) + [f"Extra {i // 4}"] * (i % 2),
            rng.sample(genre_names, rng.randrange(3)),
        )
        for i in range(400)
    ]
    films_df = create_small_df(
        spark,
        rows,
        "imdb_id_ref string, movie_title string, release_date date, "
        "actors array<string>, genre_names array<string>",
    )
    result_df = suggestions.recommend_related_films(films_df, jan(1)).drop(
        "release_date", "reason"
    )
    assert_same_rows(result_df.collect(), brute_force_top_matches(films_df.collect()))


def test_recommendations_are_exact_for_recurring_casts_and_films_with_many_features(
    spark, monkeypatch
):
    for name, value in {"CROWD": 7, "MANY_GENRES": 3, "MANY_ACTORS": 4}.items():
        monkeypatch.setattr(suggestions, name, value)
    rng = random.Random(1)
    rows = [
        (
            f"f{i}",
            "Title",
            jan(1) + timedelta(rng.randrange(-10, 30)),
            rng.sample("ABCDEFGH", rng.randrange(6)) + [f"Extra {i // 6}"] * (i % 2),
            rng.sample("VWXYZ", rng.randrange(5)),
        )
        for i in range(400)
    ]
    films_df = create_small_df(spark, rows, PROFILES_SCHEMA)
    result_df = suggestions.recommend_related_films(films_df, jan(1)).drop(
        "release_date", "reason"
    )
    assert_same_rows(result_df.collect(), brute_force_top_matches(films_df.collect()))


def test_prolific_actor_does_not_cause_quadratic_shuffle(spark):
    def measure_shuffled_rows_per_film(num_supporting_actors):
        films = []
        for i in range(num_supporting_actors):
            films.append((date(2025, 6, 1), ["Star"], ["Drama", "War"]))
            films.append((jan(9), ["Star", f"Support {i}"], ["Drama", "Comedy"]))
            films += [(jan(9), [f"Support {i}"], ["War", "Comedy"])] * 7
        films_df = create_small_df(
            spark,
            [(f"f{n}", "", *film) for n, film in enumerate(films)],
            PROFILES_SCHEMA,
        )
        return measure_shuffle(
            lambda: suggestions.recommend_related_films(films_df, jan(1))
        ).rows / len(films)

    assert measure_shuffled_rows_per_film(600) < 1.1 * measure_shuffled_rows_per_film(
        100
    )


def test_recommendation_hit_rate_on_held_out_actors_beats_genre_baseline(
    spark, medium_dir
):
    films_df = films_in(spark, medium_dir)
    films_by_id = {film.imdb_id_ref: film for film in films_df.collect()}
    eval_films = [
        f for _, f in sorted(films_by_id.items())[::5] if f.actors[1:] and f.genre_names
    ]
    held_out_count = (
        F.col("imdb_id_ref").isin([film.imdb_id_ref for film in eval_films]).cast("int")
    )
    masked_df = films_df.withColumn(
        "actors", F.slice("actors", 1, F.size("actors") - held_out_count)
    )
    recommendations = defaultdict(list)
    for row in suggestions.recommend_related_films(masked_df, jan(1)).collect():
        recommendations[row.imdb_id_ref].append(films_by_id[row.suggested_id])
    upcoming = [
        film for _, film in sorted(films_by_id.items()) if film.release_date >= jan(1)
    ]
    upcoming.sort(key=lambda film: film.release_date)

    def recommend_by_genre(film):
        return [
            f for f in upcoming if film.genre_names[0] in f.genre_names and f != film
        ][:5]

    def compute_hit_rate(recommend):
        return fmean(
            any(f.actors[-1] in candidate.actors for candidate in recommend(f))
            for f in eval_films
        )

    assert compute_hit_rate(
        lambda film: recommendations[film.imdb_id_ref]
    ) > 2 * compute_hit_rate(recommend_by_genre)
