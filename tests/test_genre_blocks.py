"""Block-wise genre scoring matches naive Bayes without creating a row per film-genre pair."""

import math
import random
from collections import Counter
from datetime import date

from starforge.plans.models import genres
from tests.support import assert_same_rows, jan, listing, make_profiles_df
from tests.traffic import measure_shuffle

PAST_DATE = date(2025, 6, 1)


def test_word_shared_by_all_genres_does_not_inflate_shuffle(spark):
    rows = [
        listing(f"old {n}", PAST_DATE, "The", genres=f"Genre {n}") for n in range(100)
    ]
    rows += [listing(f"new {n}", jan(9), "The") for n in range(1000)]
    metrics = measure_shuffle(
        lambda: genres.predict_genres(make_profiles_df(spark, rows), jan(1))
    )
    assert metrics.rows < 5 * len(rows)


def test_multi_block_predictions_match_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(genres, "FILMS_PER_BLOCK", 4)
    rng = random.Random(0)
    training_data = [
        (rng.sample("abcdefgh", 2), rng.choice("WWWXXYZ")) for _ in range(60)
    ]
    training_data += [(["tie"], "Rare A"), (["tie"], "Rare B")]
    titles = [rng.sample("abcdefghij", rng.randrange(4)) for _ in range(40)] + [["tie"]]
    genre_counts = Counter(genre for _, genre in training_data)
    word_genre_counts = Counter(
        (word, genre) for words, genre in training_data for word in words
    )

    def predict(words):
        scores = []
        for genre, film_count in genre_counts.items():
            prior = film_count / len(training_data)
            factors = (
                1 + word_genre_counts[word, genre] / (genres.SMOOTHING * prior)
                for word in words
            )
            scores.append((prior * math.prod(factors), genre))
        best_score, genre = max(scores)
        return genre, best_score / sum(score for score, _ in scores)

    rows = [
        listing(f"old {n}", PAST_DATE, " ".join(w), genres=g)
        for n, (w, g) in enumerate(training_data)
    ]
    rows += [
        listing(f"new {n}", jan(9), " ".join(words)) for n, words in enumerate(titles)
    ]
    expected = [(f"new {n}", None, *predict(words)) for n, words in enumerate(titles)]
    assert_same_rows(
        genres.predict_genres(make_profiles_df(spark, rows), jan(1)).collect(), expected
    )
