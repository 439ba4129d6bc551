"""The gold layer: catalog views that expose warehouse tables under display names.

Views reference their source tables by name, so they reflect later loads without republishing.
View definitions are persisted in the warehouse so that later sessions can re-register them.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.joins import union_all
from starforge.operators.profile import profile_completeness
from starforge.operators.views import View
from starforge.plans import layout
from starforge.sources import files
from starforge.sources.catalog import quoted, slugify, slugify_with_hash
from starforge.sources.tables import create_buffered_df, create_small_df
from starforge.sources.warehouse import Warehouse, table_name

logger = logging.getLogger(__name__)

SourceFinder = Callable[[str | None, str | None], str | None]
"""Registers a spec's (layer, table) in the catalog and returns its name, or None if not found."""

# The seven gold views, each with its silver source table and a mapping from source columns
# to the display names used in reports.
GOLD_VIEWS = {
    "Film Dimension": (
        layout.FILM_DIM,
        {
            "sk_film_release": "sk_film_release",
            "movie_title": "Movie Title",
            "poster_url": "Poster URL",
            "genres": "Genre List",
            "cast_members": "Cast Members",
            "imdb_id_ref": "IMDb ID",
        },
    ),
    "Calendar Dimension": (
        layout.DATE_DIM,
        {
            "sk_date": "sk_date",
            "date_actual": "Date",
            "day_name": "Day Name",
            "month_name": "Month Name",
            "year_actual": "Year",
            "quarter_actual": "Quarter",
            "week_of_year": "Week Number",
            "is_weekend": "Is Weekend",
            "day_offset": "Day Offset",
            "month_offset": "Month Offset",
            "year_offset": "Year Offset",
        },
    ),
    "Actor Dimension": (
        layout.ACTOR_DIM,
        {"sk_actor": "sk_actor", "actor_name": "Actor Name"},
    ),
    "Genre Dimension": (
        layout.GENRE_DIM,
        {"sk_genre": "sk_genre", "genre_name": "Genre Name"},
    ),
    "Film Actor Link": (
        layout.ACTOR_BRIDGE,
        {"sk_film_release": "sk_film_release", "sk_actor": "sk_actor"},
    ),
    "Film Genre Link": (
        layout.GENRE_BRIDGE,
        {"sk_film_release": "sk_film_release", "sk_genre": "sk_genre"},
    ),
    "Release Facts": (
        layout.RELEASE_FACT,
        {
            "sk_film_release": "sk_film_release",
            "sk_date": "sk_date",
            "release_count": "Release Count",
        },
    ),
}

SPEC_OUTCOME_SCHEMA = (
    "line_no bigint, view_name string, status string, position int, column_name string, "
    "row_count bigint, filled_count bigint"
)


def view_name(warehouse: Warehouse, name: str, layer: str = layout.GOLD) -> str:
    """Return a view's qualified SQL name, such as ``gold.film_dimension``.

    Names are slugified because catalogs disallow spaces and are case-insensitive. If two slugs
    collide, the view published second gets a hash suffix.
    """
    return f"{warehouse.catalog_name(layer)}.{quoted(_resolve_view_slug(warehouse, name, layer))}"


def create_view(
    warehouse: Warehouse, name: str, view: View, source: str, layer: str = layout.GOLD
) -> None:
    """Create or replace a view over ``source`` (``<layer>.<table>``) and persist its definition."""
    record = {"view": name, "layer": layer, "source": source, **asdict(view)}
    record["columns"] = list(map(list, view.columns))
    _register(warehouse, record)
    folder = f"{warehouse.path(layer)}/{_resolve_view_slug(warehouse, name, layer)}"
    if files.read_record(warehouse.spark, folder) != record:
        files.write_record(warehouse.spark, folder, record)


def read_view_definitions(warehouse: Warehouse) -> list[dict]:
    """Read all view definitions, with gold views last because they may depend on the others."""
    records = (
        files.read_record(warehouse.spark, folder) for folder in warehouse.folders()
    )
    views = [record for record in records if record and "view" in record]
    return sorted(views, key=lambda record: record["layer"] == layout.GOLD)


def register_stored_views(warehouse: Warehouse) -> None:
    """Register the stored views in the catalog, skipping any whose source table is missing."""
    for record in read_view_definitions(warehouse):
        warehouse.create_layer(record["layer"])
        try:
            _register(warehouse, record)
        except AnalysisException as error:
            logger.warning("%s is not available: %s", record["view"], error)


def _resolve_view_slug(warehouse: Warehouse, name: str, layer: str) -> str:
    existing = files.read_record(
        warehouse.spark, f"{warehouse.path(layer)}/{slugify(name)}"
    )
    return (
        slugify(name)
        if existing is None or existing.get("view") == name
        else slugify_with_hash(name)
    )


def _register(warehouse: Warehouse, record: dict) -> None:
    name = view_name(warehouse, record["view"], record["layer"])
    view = View(record["columns"], record["condition"])
    source = record["source"]
    definition = view.definition(warehouse.catalog_name(source))
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {definition}")


def publish_gold_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the gold views, skipping failures, and return the published names."""
    warehouse.create_layer(layout.GOLD)
    published = []
    for name, (table, display_names) in GOLD_VIEWS.items():
        if warehouse.table(table).expose() is None:
            logger.warning("%s is not published: %s has not been loaded", name, table)
            continue
        try:
            create_view(warehouse, name, View(list(display_names.items())), table)
            published.append(name)
        except AnalysisException as error:
            logger.warning("%s is not published: %s", name, error)
    return published


def profile_gold_views(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Query the given views and return the row count and distinct count for each column."""
    spark = warehouse.spark
    views = {name: spark.table(view_name(warehouse, name)) for name in names}
    columns_df = create_small_df(
        spark,
        [
            (name, *column)
            for name in names
            for column in enumerate(views[name].columns, start=1)
        ],
        "view_name string, position int, column_name string",
    )
    profiles = union_all(
        profile_completeness(view).withColumn("view_name", F.lit(name))
        for name, view in views.items()
    )
    counts = (
        F.zeroifnull(name).alias(name) for name in ("row_count", "distinct_count")
    )
    return columns_df.join(profiles, ["view_name", "column_name"], "left").select(
        *columns_df.columns, *counts
    )


def read_view_specs(spark: SparkSession, path: str) -> DataFrame:
    """Read view specs from a single CSV file and add ``line_no``. Raises if the file is missing."""
    specs = spark.read.csv(
        path,
        schemas.VIEW_SPEC_FILE,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
    )
    return specs.select((F.monotonically_increasing_id() + 1).alias("line_no"), "*")


def publish_configured_views(
    warehouse: Warehouse, specs: DataFrame, find_source: SourceFinder | None = None
) -> DataFrame:
    """Create views from ``specs`` in line order and return the outcome of each spec.

    A spec is SKIPPED if its source and target columns cannot be paired, and FAILED if it has no
    name or Spark cannot resolve or evaluate it. In both cases processing continues and any
    existing view with that name is left unchanged. A CREATED spec yields one row per column,
    with row and non-null counts.

    Sources resolve to the warehouse's tables and logs unless ``find_source`` is provided.
    """
    find_source = find_source or partial(find_in_warehouse, warehouse)
    warehouse.create_layer(layout.GOLD)
    outcomes = (
        (spec.line_no, spec.target_view_name, *outcome)
        for spec in specs.orderBy("line_no").toLocalIterator()
        for outcome in _publish_spec(warehouse, spec, find_source)
    )
    return create_buffered_df(warehouse.spark, outcomes, SPEC_OUTCOME_SCHEMA)


def find_in_warehouse(
    warehouse: Warehouse, layer: str | None, table: str | None
) -> str | None:
    """Register a warehouse table or log in the catalog and return its name, or None if missing."""
    if layer is None or table is None:
        return None
    name = table_name(layer, table)
    log_schemas = {
        layout.QUALITY_LOG: schemas.QUALITY_LOG,
        layout.RUN_LOG: schemas.RUN_LOG,
    }
    source = (
        warehouse.log(name, log_schemas[name])
        if name in log_schemas
        else warehouse.table(name)
    )
    return source.expose() and name


def _publish_spec(
    warehouse: Warehouse, spec: Row, find_source: SourceFinder
) -> list[tuple]:
    def reject_spec(status: str, reason: object) -> list[tuple]:
        logger.warning("The view on line %s is %s: %s", spec.line_no, status, reason)
        return [(status, 0, None, None, None)]

    view = View.from_lists(
        spec.source_columns, spec.target_columns, spec.filter_condition
    )
    if view is None:
        return reject_spec("SKIPPED", "its column lists do not pair up")
    if spec.target_view_name is None:
        return reject_spec("FAILED", "it has no name")
    source = find_source(spec.source_schema, spec.source_table)
    if source is None:
        return reject_spec("FAILED", f"there is no table {spec.source_table}")
    try:
        df = view.apply(warehouse.spark.table(warehouse.catalog_name(source)))
        row_count, *non_null_counts = df.agg(
            *map(F.count, ["*", *map(quoted, df.columns)])
        ).first()
        create_view(warehouse, spec.target_view_name, view, source)
    except PySparkException as error:
        return reject_spec("FAILED", error)
    return [
        ("CREATED", position, name, row_count, count)
        for position, ((_, name), count) in enumerate(
            zip(view.columns, non_null_counts), start=1
        )
    ]
