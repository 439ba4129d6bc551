"""Queries that load the star schema and publish views from a directory of input tables."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.plans.films import FILM_ID, get_current_films
from starforge.plans.layout import ACTOR_REGISTRY, CREDIT_HISTORY, FILM_DIM, KEY_TABLES
from starforge.plans.star import credits, integrity, views
from starforge.plans.star.loads import (
    ACTORS,
    FILM_ATTRIBUTES,
    FILM_KEY,
    GENRES,
    MultivaluedDimension,
    StarLoader,
    get_calendar_range,
    get_next_run_date,
    import_keys,
    build_film_dimension,
)
from starforge.sources.tables import find_table, or_empty, read_table, table_path
from starforge.sources.warehouse import Warehouse

PREVIEW_ROWS = 5


def _create_loader(spark: SparkSession, data_dir: str, *dimensions: str) -> StarLoader:
    """Create a loader for a new warehouse, seeding ``dimensions`` with keys from ``data_dir``."""
    warehouse = Warehouse.fresh(spark)
    for dimension in dimensions:
        import_keys(
            warehouse, dimension, read_table(spark, data_dir, KEY_TABLES[dimension])
        )
    return StarLoader(warehouse)


def _load_name_dimension(
    spark: SparkSession, data_dir: str, dim_spec: MultivaluedDimension
) -> DataFrame:
    history = find_table(spark, data_dir, "release_history")
    items = None if history is None else dim_spec.split(get_current_films(history))
    dimension_df = _create_loader(spark, data_dir, dim_spec.dimension).load_names(
        dim_spec, items
    )
    return or_empty(
        spark, dimension_df, f"{dim_spec.name} string, {dim_spec.surrogate} bigint"
    )


def _load_bridge(
    spark: SparkSession, data_dir: str, dim_spec: MultivaluedDimension
) -> DataFrame:
    history = find_table(spark, data_dir, "release_history")
    items = dim_spec.split(
        build_film_dimension(history, read_table(spark, data_dir, "film_keys"))
    )
    existing_keys = read_table(spark, data_dir, KEY_TABLES[dim_spec.dimension])
    dimension_df = None if items is None else dim_spec.keyed_names(items, existing_keys)
    bridge_df = _create_loader(spark, data_dir).load_bridge(
        dim_spec, items, dimension_df
    )
    return or_empty(spark, bridge_df, f"{FILM_KEY} bigint, {dim_spec.surrogate} bigint")


def date_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and overwrite the date dimension as of the day after the latest load."""
    run_date = get_next_run_date(read_table(spark, data_dir, "release_history"))
    return _create_loader(spark, data_dir).load_calendar(run_date)


def film_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate, overwrite and preview the film dimension, preserving existing keys."""
    loader = _create_loader(spark, data_dir, FILM_DIM)
    films = loader.load_films(find_table(spark, data_dir, "release_history"))
    columns = [f"{name} string" for name in (FILM_ID, *FILM_ATTRIBUTES)]
    dimension_df = or_empty(spark, films, ", ".join([*columns, f"{FILM_KEY} bigint"]))
    dimension_df.show(PREVIEW_ROWS)
    return dimension_df


def actor_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and overwrite the actor dimension from film casts, preserving existing keys."""
    return _load_name_dimension(spark, data_dir, ACTORS)


def genre_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and overwrite the genre dimension from film genres, preserving existing keys."""
    return _load_name_dimension(spark, data_dir, GENRES)


def actor_bridge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and overwrite the film-actor bridge table."""
    return _load_bridge(spark, data_dir, ACTORS)


def genre_bridge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and overwrite the film-genre bridge table."""
    return _load_bridge(spark, data_dir, GENRES)


def credit_history_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and overwrite the effective-dated film-actor bridge, one row per credit interval."""
    bridge = Warehouse.fresh(spark).table(CREDIT_HISTORY)
    bridge.replace(
        credits.build_credit_intervals(read_table(spark, data_dir, "release_history"))
    )
    return bridge.read()


def release_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and overwrite the release fact: one row per film, with film and date keys."""
    history = find_table(spark, data_dir, "release_history")
    if history is not None:
        history = history.drop(*FILM_ATTRIBUTES)
    films = build_film_dimension(history, read_table(spark, data_dir, "film_keys"))
    fact_df = _create_loader(spark, data_dir).load_fact(history, films)
    return or_empty(
        spark, fact_df, f"{FILM_KEY} bigint, sk_date int, release_count bigint"
    )


def gold_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish its seven gold views, and profile their columns."""
    loader = _create_loader(spark, data_dir, *KEY_TABLES)
    history = read_table(spark, data_dir, "release_history")
    loader.load_all(history, get_next_run_date(history))
    return views.profile_gold_views(
        loader.warehouse, views.publish_gold_views(loader.warehouse)
    )


def configured_views_publish(
    spark: SparkSession, data_dir: str, spec_file: str | None = None
) -> DataFrame:
    """Create views over the input tables from specs, continuing if a spec is invalid.

    Specs are read from the CSV file ``spec_file`` if given, or from the ``view_specs`` table.
    """
    warehouse = Warehouse.fresh(spark)

    @cache
    def register_input(name: str | None) -> str | None:
        df = find_table(spark, data_dir, name) if name and name.isidentifier() else None
        if df is None:
            return None
        warehouse.register(f"inputs.{name}", table_path(data_dir, name), df.schema)
        return f"inputs.{name}"

    if spec_file:
        specs = views.read_view_specs(spark, spec_file)
    else:
        specs = read_table(spark, data_dir, "view_specs")
    return views.publish_configured_views(
        warehouse, specs, lambda _, name: register_input(name)
    )


def actor_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an append-only registry of actor keys so that no key is lost or reused."""
    registry = Warehouse.fresh(spark).table(ACTOR_REGISTRY)
    existing_keys = read_table(spark, data_dir, "actor_keys")
    registry.replace(existing_keys.withColumn("added_on", F.lit(None).cast("date")))
    return integrity.register_actors(
        registry, read_table(spark, data_dir, "release_snapshots")
    )


def composite_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dimension keyed by film and date from the history, then reload it from snapshots.

    The film ID is nullable. ``is_new`` flags members that were not in the initial load.
    """
    keys = [FILM_ID, "release_date"]

    def build_dimension(source: str, existing_keys: DataFrame | None) -> DataFrame:
        members = read_table(spark, data_dir, source).select(keys).distinct()
        return assign_surrogate_keys(members, existing_keys, keys, "sk_release")

    initial_df = build_dimension("release_history", None)
    max_key = initial_df.agg(F.zeroifnull(F.max("sk_release"))).scalar()
    return build_dimension("release_snapshots", initial_df).select(
        "sk_release", *keys, (F.col("sk_release") > max_key).alias("is_new")
    )


def star_integrity_audit(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Report mismatches between the history and the stored dimensions or calendar range."""
    history = read_table(spark, data_dir, "release_history")
    key_tables = {
        name: read_table(spark, data_dir, name) for name in KEY_TABLES.values()
    }
    return integrity.audit_dimensions(
        history, **key_tables, calendar=get_calendar_range(run_date)
    )
