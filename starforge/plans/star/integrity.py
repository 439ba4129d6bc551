"""Maintain stable surrogate keys and audit referential integrity against the history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import union_all
from starforge.operators.keys import generate_surrogate_keys
from starforge.operators.star import explode_list_items
from starforge.plans.films import FILM_ID, get_film_profiles
from starforge.sources.warehouse import Table


def register_actors(registry: Table, snapshots: DataFrame) -> DataFrame:
    """Append new actors from the snapshots to the key registry and return the updated registry.

    A dimension drops members that leave the source and may reuse their keys. The registry is
    append-only, so a returning actor keeps their original key. Assigning keys by first-seen date
    gives the same result as loading the snapshots sequentially, but in a single pass.
    """
    existing_keys = registry.find()
    # Casts repeat across snapshots, so deduplicate them before exploding.
    casts = snapshots.groupBy("cast_members").agg(
        F.min("snapshot_date").alias("added_on")
    )
    actors = (
        explode_list_items(casts, "cast_members", "actor_name", keep=["added_on"])
        .groupBy("actor_name")
        .agg(F.min("added_on").alias("added_on"))
    )
    new_actors = (
        actors
        if existing_keys is None
        else actors.join(existing_keys, "actor_name", "left_anti")
    )
    new_keys = generate_surrogate_keys(
        new_actors, existing_keys, "sk_actor", ["added_on", "actor_name"]
    )
    registry.append(new_keys.select("actor_name", "sk_actor", "added_on"))
    return registry.read()


def audit_dimensions(
    history: DataFrame,
    film_keys: DataFrame,
    actor_keys: DataFrame,
    genre_keys: DataFrame,
    calendar: tuple[date, date],
) -> DataFrame:
    """Return mismatches between the dimensions and the films in the history.

    A ``member``'s ``problem`` is NO_KEY if it is missing from its dimension, UNUSED_KEY if no
    film references it, or OUTSIDE_CALENDAR for a release date outside the ``calendar`` range.
    """
    release_date = F.col("release_date")
    film_references = (
        get_film_profiles(history)
        .select(
            F.array(FILM_ID).alias("film"),
            F.col("actors").alias("actor"),
            F.col("genre_names").alias("genre"),
            F.when(
                ~release_date.between(*calendar), F.array(release_date.cast("string"))
            ).alias("date"),
        )
        .unpivot([], None, "dimension", "members")
        .select(
            "dimension",
            F.explode("members").alias("member"),
            F.lit(False).alias("is_key"),
        )
    )

    def select_members(
        dimension: str, keys_df: DataFrame, member_col: str
    ) -> DataFrame:
        return keys_df.select(F.lit(dimension), member_col, F.lit(True)).toDF(
            *film_references.columns
        )

    all_members = union_all(
        [
            film_references,
            select_members("film", film_keys, FILM_ID),
            select_members("actor", actor_keys, "actor_name"),
            select_members("genre", genre_keys, "genre_name"),
        ]
    )
    problem = (
        F.when(F.col("dimension") == "date", "OUTSIDE_CALENDAR")
        .when(~F.col("has_key"), "NO_KEY")
        .when(F.col("films") == 0, "UNUSED_KEY")
    )
    return (
        all_members.groupBy("dimension", "member")
        .agg(
            F.count_if(~F.col("is_key")).alias("films"),
            F.bool_or("is_key").alias("has_key"),
        )
        .select("dimension", problem.alias("problem"), "member", "films")
        .dropna(subset="problem")
    )
