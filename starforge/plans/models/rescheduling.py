"""Predict from a film's first listing whether its release will be rescheduled."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import is_filled
from starforge.operators.scd2 import VALID_FROM
from starforge.plans.films import FILM_ID
from starforge.sources.scratch import materialize

HORIZON_DAYS = 90
WORKING_TITLE_PATTERN = r"(?i)\b(untitled|working title)\b"


def _feature_columns() -> list[Column]:
    """Return the listing features used to predict a release date change."""
    lead_days = F.greatest(F.datediff("release_date", VALID_FROM), F.lit(0))
    return [
        lead_days / 365,
        F.log1p(lead_days),
        (F.month("release_date") == 12) & (F.dayofmonth("release_date") == 31),
        F.weekday("release_date") == 4,
        F.col("movie_title").rlike(WORKING_TITLE_PATTERN),
        is_filled("poster_url"),
        is_filled("genres"),
        is_filled("cast_members"),
    ]


def build_first_listing_features(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each film's ``first_listed`` date, its features then (``signals``) and its label.

    The label, ``moved``, is true if a release date absent from the film's first load appeared
    within the horizon. It is null if the horizon extends past ``as_of_date``.
    """
    features = F.array([feature.cast("double") for feature in _feature_columns()])
    first_listing = F.min(
        F.struct(F.col(VALID_FROM).alias("day"), features.alias("signals"))
    )
    films = (
        history.filter(F.col(FILM_ID).isNotNull())
        .groupBy(FILM_ID, "release_date")
        .agg(first_listing.alias("first"))
        .groupBy(FILM_ID)
        .agg(
            F.min("first").alias("first"),
            F.collect_set("first.day").alias("new_date_days"),
        )
    )
    first_listed = F.col("first.day")
    is_rescheduled = F.exists(
        "new_date_days",
        lambda day: F.datediff(day, first_listed).between(1, HORIZON_DAYS),
    )
    is_label_known = first_listed <= as_of_date - timedelta(days=HORIZON_DAYS)
    return films.select(
        FILM_ID,
        first_listed.alias("first_listed"),
        F.when(is_label_known, is_rescheduled).alias("moved"),
        "first.signals",
    )


def predict_reschedules(
    history: DataFrame, training_cutoff: date, as_of_date: date
) -> DataFrame:
    """Fit a logistic regression on films first listed before the cutoff and score the rest.

    If the training set does not contain both classes, no model is fitted and every ``risk`` is
    the Laplace-smoothed reschedule rate.
    """
    films = materialize(build_first_listing_features(history, as_of_date)).withColumns(
        {
            "features": array_to_vector(F.col("signals")),
            "label": F.col("moved").cast("double"),
        }
    )
    is_before_cutoff = F.col("first_listed") < training_cutoff
    training = films.filter(is_before_cutoff & F.col("moved").isNotNull())
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if("moved")
    ).first()

    films_to_score = films.filter(~is_before_cutoff)
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        scored = model.transform(films_to_score).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = films_to_score.withColumn(
            "risk", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(FILM_ID, "first_listed", "moved", "risk")
