"""Inspection of warehouse state after a run."""

from collections.abc import Iterator
from itertools import product
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.checks import (
    DATE_RANGE_CHECK,
    DUPLICATE_KEYS_CHECK,
    DUPLICATE_ROWS_CHECK,
    ROW_COUNT_CHECK,
)
from starforge.operators.joins import union_all
from starforge.operators.scd2 import IS_CURRENT
from starforge.plans import layout
from starforge.plans.films import FILM_ID
from starforge.plans.history.rules import get_merge_rule
from starforge.plans.quality.gate import quality_log
from starforge.plans.star.loads import (
    ACTORS,
    FILM_ATTRIBUTES,
    FILM_KEY,
    GENRES,
    MultivaluedDimension,
)
from starforge.plans.star.views import read_view_definitions, view_name
from starforge.sources.tables import create_buffered_df, create_small_df
from starforge.sources.warehouse import Warehouse

# Maps each inventory label to its table name and, for dimensions, its surrogate key.
INVENTORY_TABLES = {
    "landing": (layout.LANDING, None),
    "history": (layout.HISTORY, None),
    "date_dim": (layout.DATE_DIM, "sk_date"),
    "film_release_dim": (layout.FILM_DIM, FILM_KEY),
    "actor_dim": (layout.ACTOR_DIM, ACTORS.surrogate),
    "genre_dim": (layout.GENRE_DIM, GENRES.surrogate),
    "film_actor_bridge": (layout.ACTOR_BRIDGE, None),
    "film_genre_bridge": (layout.GENRE_BRIDGE, None),
    "film_release_fact": (layout.RELEASE_FACT, None),
}

# Quality checks for one star schema load, in execution order, as (table, check, key).
SILVER_CHECKS = (
    ("date_dim", DUPLICATE_KEYS_CHECK, "sk_date"),
    ("date_dim", DATE_RANGE_CHECK, ""),
    ("film_release_dim", DUPLICATE_ROWS_CHECK, ""),
    ("film_release_dim", DUPLICATE_KEYS_CHECK, FILM_KEY),
    ("film_release_dim", DUPLICATE_KEYS_CHECK, FILM_ID),
    ("film_actor_bridge", DUPLICATE_ROWS_CHECK, ""),
    ("film_genre_bridge", DUPLICATE_ROWS_CHECK, ""),
    ("film_release_fact", ROW_COUNT_CHECK, ""),
    ("film_release_fact", DUPLICATE_ROWS_CHECK, ""),
    ("film_release_fact", DUPLICATE_KEYS_CHECK, FILM_KEY),
)

FILM_OVERVIEW_SCHEMA = (
    "imdb_id_ref string, sk_film_release bigint, movie_title string, sk_date int, "
    "actor_count bigint, genre_count bigint, highest_sk_actor bigint, highest_sk_genre bigint"
)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``row_count`` (0 if missing) and each dimension's ``highest_key``."""

    def compute_table_stats(
        label: str, df: DataFrame | None, surrogate_key: str | None = None
    ) -> DataFrame:
        if df is None:
            df, surrogate_key = warehouse.spark.range(0), None
        return df.agg(
            F.lit(label).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.max(surrogate_key) if surrogate_key else F.lit(None))
            .cast("long")
            .alias("highest_key"),
        )

    table_stats = [
        compute_table_stats(label, warehouse.table(name).find(), surrogate_key)
        for label, (name, surrogate_key) in INVENTORY_TABLES.items()
    ]
    return union_all(
        [*table_stats, compute_table_stats("check_log", quality_log(warehouse).read())]
    )


def get_logged_silver_checks(warehouse: Warehouse) -> DataFrame:
    """Return the logged star schema checks, numbered in execution order, with table row counts."""
    check_order = create_small_df(
        warehouse.spark,
        [(check_no, *check) for check_no, check in enumerate(SILVER_CHECKS, start=1)],
        "check_no int, target_table_name string, check_name string, key string",
    )
    row_counts = build_inventory(warehouse).select(
        F.col("table_name").alias("target_table_name"),
        F.col("row_count").alias("table_rows"),
    )
    return (
        quality_log(warehouse)
        .read()
        .join(check_order, ["target_table_name", "check_name"])
        .filter(F.col("log_message").contains(F.col("key")))
        .join(row_counts, "target_table_name")
        .select(
            "check_no",
            "target_table_name",
            "check_name",
            "check_status",
            "actual_1",
            "actual_2",
            "log_message",
            "table_rows",
        )
    )


def build_film_overview(warehouse: Warehouse) -> DataFrame:
    """Return each film in the star schema with its date key and actor and genre bridge stats."""
    empty_df = create_small_df(warehouse.spark, [], FILM_OVERVIEW_SCHEMA)
    fact = warehouse.table(layout.RELEASE_FACT).find()
    if fact is None:
        return empty_df

    def aggregate_bridge(dimension: MultivaluedDimension, count_col: str) -> DataFrame:
        bridge = warehouse.table(dimension.bridge).read()
        key = dimension.surrogate
        return bridge.groupBy(FILM_KEY).agg(
            F.count("*").alias(count_col), F.max(key).alias(f"highest_{key}")
        )

    return (
        fact.join(warehouse.table(layout.FILM_DIM).read(), FILM_KEY)
        .join(aggregate_bridge(ACTORS, "actor_count"), FILM_KEY, "left")
        .join(aggregate_bridge(GENRES, "genre_count"), FILM_KEY, "left")
        .fillna({"actor_count": 0, "genre_count": 0})
        .select(empty_df.columns)
    )


def build_configured_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row counts for history tables with a merge rule, star schema tables and gold views."""
    spark = warehouse.spark

    def iter_inventory_rows() -> Iterator[tuple]:
        for table in warehouse.tables():
            if rule := get_merge_rule(table):
                row_counts = (
                    table.read().agg(F.count("*"), F.count_if(IS_CURRENT)).first()
                )
                yield *rule.values(), *row_counts
            elif table.name in layout.STAR_TABLES:
                yield table.layer, table.short_name, "", table.read().count(), None
        for layer, name in map(
            itemgetter("layer", "view"), read_view_definitions(warehouse)
        ):
            if layer == layout.GOLD:
                yield layer, name, "", spark.table(
                    view_name(warehouse, name)
                ).count(), None

    schema = "layer string, name string, merge_key string, row_count bigint, current_rows bigint"
    return create_buffered_df(spark, iter_inventory_rows(), schema)


def get_film_states(warehouse: Warehouse) -> DataFrame:
    """Return the current ``content``, date key and actor count of each film in the star schema."""
    fact = warehouse.table(layout.RELEASE_FACT).find()
    if fact is None:
        schema = f"{FILM_ID} string, {FILM_KEY} bigint, content string, sk_date int, actors bigint"
        return create_small_df(warehouse.spark, [], schema)
    actor_counts = warehouse.table(layout.ACTOR_BRIDGE).read().groupBy(FILM_KEY).count()
    content = F.to_json(F.struct(*FILM_ATTRIBUTES, "sk_date")).alias("content")
    return (
        fact.join(warehouse.table(layout.FILM_DIM).read(), FILM_KEY)
        .join(actor_counts, FILM_KEY, "left")
        .select(
            FILM_ID, FILM_KEY, content, "sk_date", F.zeroifnull("count").alias("actors")
        )
    )


def diff_film_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff `get_film_states` across a rollback, labeling films REMOVED, RESTORED, REVERTED or KEPT."""
    change_type = (
        F.when(F.isnull("after.content"), "REMOVED")
        .when(F.isnull("before.content"), "RESTORED")
        .when(F.col("before.content") != F.col("after.content"), "REVERTED")
        .otherwise("KEPT")
    )
    compared_cols = product(("sk_date", "actors"), ("before", "after"))
    return (
        before.alias("before")
        .join(after.alias("after"), FILM_ID, "full")
        .select(
            FILM_ID,
            F.coalesce(f"before.{FILM_KEY}", f"after.{FILM_KEY}").alias(FILM_KEY),
            change_type.alias("change"),
            *(
                F.col(f"{side}.{column}").alias(f"{column}_{side}")
                for column, side in compared_cols
            ),
        )
    )
