"""Load the seven silver tables of the star schema.

Each load is a full refresh that atomically replaces its target table. Dimensions reuse the
surrogate keys of the table they replace. A load returns the persisted table, or None if its
input is missing or empty, in which case the target is left unchanged.
"""

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators import checks, star
from starforge.operators.calendar import build_calendar_dimension, get_date_bounds
from starforge.operators.scd2 import IS_CURRENT, VALID_FROM
from starforge.plans import layout
from starforge.plans.films import FILM_ID, get_current_films
from starforge.plans.quality.gate import QualityGate, utc_now
from starforge.sources.scratch import materialize, scratch_scope
from starforge.sources.tables import has_rows
from starforge.sources.warehouse import Warehouse

# The date dimension spans from this date to 730 days after the run date.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_HORIZON = timedelta(days=730)

FILM_KEY = "sk_film_release"
FILM_ATTRIBUTES = ("movie_title", "poster_url", "genres", "cast_members")

KEYS_ONLY_FLAG = "keys_only"
"""Flags a film dimension that contains only imported keys and has not been loaded yet."""


@dataclass(frozen=True)
class MultivaluedDimension:
    """A multivalued film column and the dimension and bridge tables derived from it."""

    column: str
    name: str
    surrogate: str
    dimension: str
    bridge: str

    def split(self, films: DataFrame | None) -> DataFrame | None:
        """Explode the list column into one row per film and name.

        The result is materialized for reuse by the dimension and bridge loads. Returns None if
        there are no films or the column is missing, and an empty DataFrame if all lists are empty.
        """
        if films is None or self.column not in films.columns:
            return None
        key_cols = [FILM_KEY] if FILM_KEY in films.columns else []
        items = materialize(
            star.explode_list_items(films, self.column, self.name, key_cols, outer=True)
        )
        return items.dropna(subset=self.name) if has_rows(items) else None

    def keyed_names(
        self, items: DataFrame, existing_keys: DataFrame | None
    ) -> DataFrame:
        """Build the dimension: one row per distinct name, with its surrogate key."""
        return star.build_value_dimension(
            items, existing_keys, self.name, self.surrogate
        )

    def links(self, items: DataFrame, names: DataFrame) -> DataFrame:
        """Build the bridge table that maps film keys to this dimension's surrogate keys."""
        return star.bridge(items, names, FILM_KEY, self.name, self.surrogate)


ACTORS = MultivaluedDimension(
    "cast_members", "actor_name", "sk_actor", layout.ACTOR_DIM, layout.ACTOR_BRIDGE
)
GENRES = MultivaluedDimension(
    "genres", "genre_name", "sk_genre", layout.GENRE_DIM, layout.GENRE_BRIDGE
)


def get_calendar_range(run_date: date) -> tuple[date, date]:
    return CALENDAR_START, run_date + CALENDAR_HORIZON


def get_next_run_date(history: DataFrame) -> date:
    """Return the day after the latest valid-from date, or CALENDAR_START for an empty history."""
    date_bounds = get_date_bounds(history, VALID_FROM)
    return date_bounds[1] + timedelta(days=1) if date_bounds else CALENDAR_START


def build_film_dimension(
    history: DataFrame | None, existing_keys: DataFrame | None
) -> DataFrame | None:
    """Build the film dimension, or return None if the history is missing or empty.

    New surrogate keys are assigned to the most recently loaded films first.
    """
    if not has_rows(history):
        return None
    return star.build_entity_dimension(
        get_current_films(history),
        existing_keys,
        keys=[FILM_ID],
        attributes=FILM_ATTRIBUTES,
        surrogate=FILM_KEY,
        order_by=[F.desc(VALID_FROM)],
        members=history.filter(IS_CURRENT)
        .groupBy(FILM_ID)
        .agg(F.max(VALID_FROM).alias(VALID_FROM)),
    )


def import_keys(warehouse: Warehouse, dimension: str, keys_df: DataFrame) -> None:
    """Seed a dimension with keys from a previous warehouse, unless the table already exists."""
    table = warehouse.table(dimension)
    if not table.exists():
        table.replace(
            keys_df,
            marks={KEYS_ONLY_FLAG: True} if dimension == layout.FILM_DIM else None,
        )


def read_film_dimension(warehouse: Warehouse) -> DataFrame | None:
    """Read the film dimension, or return None if it is missing or has only imported keys."""
    table = warehouse.table(layout.FILM_DIM)
    return None if table.mark(KEYS_ONLY_FLAG) else table.find()


@dataclass(frozen=True)
class StarLoader:
    """Loads the silver tables for one run, logging all quality checks with the same run time."""

    warehouse: Warehouse
    run_time: datetime = field(default_factory=utc_now)

    def load_all(self, history: DataFrame | None, run_date: date) -> None:
        """Load the star schema. A failed check leaves its table and all later ones unchanged."""
        self.load_calendar(run_date)
        films = self.load_films(history)
        self.load_lists(films)
        self.load_fact(history, films)

    def load_calendar(self, run_date: date) -> DataFrame:
        """Load the date dimension, checking key uniqueness and row count."""
        start_date, end_date = get_calendar_range(run_date)
        return self._gate("calendar").publish(
            self.warehouse.table(layout.DATE_DIM),
            build_calendar_dimension(
                self.warehouse.spark, start_date, end_date, run_date
            ),
            lambda df: [
                checks.duplicate_keys(df, ["sk_date"]),
                checks.check_date_range_count(df, start_date, end_date),
            ],
        )

    def load_films(self, history: DataFrame | None) -> DataFrame | None:
        """Load the film dimension, checking for duplicate rows, surrogate keys and natural keys."""
        table = self.warehouse.table(layout.FILM_DIM)
        films = build_film_dimension(history, table.find())
        if films is None:
            return None
        return self._gate("films").publish(
            table,
            films,
            lambda df: [
                checks.duplicate_rows(df),
                checks.duplicate_keys(df, [FILM_KEY]),
                checks.duplicate_keys(df, [FILM_ID]),
            ],
            marks={KEYS_ONLY_FLAG: False},
        )

    def load_lists(self, films: DataFrame | None) -> None:
        """Load the actor and genre dimensions and their bridge tables."""
        for dim_spec in (ACTORS, GENRES):
            with scratch_scope():
                items = dim_spec.split(films)
                self.load_bridge(dim_spec, items, self.load_names(dim_spec, items))

    def load_names(
        self, dim_spec: MultivaluedDimension, items: DataFrame | None
    ) -> DataFrame | None:
        """Load the actor or genre dimension from the exploded list items."""
        if items is None:
            return None
        table = self.warehouse.table(dim_spec.dimension)
        table.replace(dim_spec.keyed_names(items, table.find()))
        return table.read()

    def load_bridge(
        self,
        dim_spec: MultivaluedDimension,
        items: DataFrame | None,
        names: DataFrame | None,
    ) -> DataFrame | None:
        """Load the actor or genre bridge table, checking for duplicate key pairs."""
        if items is None or names is None:
            return None
        return self._gate("bridges").publish(
            self.warehouse.table(dim_spec.bridge),
            dim_spec.links(items, names),
            lambda df: [checks.duplicate_rows(df)],
        )

    def load_fact(
        self, history: DataFrame | None, films: DataFrame | None
    ) -> DataFrame | None:
        """Load the release fact table, checking for exactly one row per film in the dimension."""
        if not (has_rows(films) and has_rows(history)):
            return None
        releases = get_current_films(history, up_to="release_date")
        return self._gate("fact").publish(
            self.warehouse.table(layout.RELEASE_FACT),
            star.build_event_fact(
                releases, films, [FILM_ID], FILM_KEY, "release_date", "release_count"
            ),
            lambda df: [
                checks.row_count_match(df, films, source_name="film_release_dim"),
                checks.duplicate_rows(df),
                checks.duplicate_keys(df, [FILM_KEY]),
            ],
        )

    def _gate(self, job_name: str) -> QualityGate:
        return QualityGate(self.warehouse, job_name, "Silver", self.run_time)
