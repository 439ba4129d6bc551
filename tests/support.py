"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pytest

from starforge import schemas
from starforge.plans.films import get_film_profiles
from starforge.plans.ingestion.extract import PAYLOAD_TAG
from starforge.registry import expand_sql
from starforge.sources.tables import create_small_df


def jan(day):
    return date(2026, 1, day)


def collect_multiset(df):
    """Collect a DataFrame into a Counter of row tuples, keeping duplicates and ignoring order."""
    return Counter(tuple(row) for row in df.collect())


def assert_same_rows(actual, expected):
    """Assert that two row collections match in any order, with a relative tolerance for floats."""

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def with_float_tolerance(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    assert sorted(map(tuple, actual), key=non_float_sort_key) == [
        with_float_tolerance(row) for row in sorted(expected, key=non_float_sort_key)
    ]


def run_sql(data_dir, statement):
    """Run DuckDB SQL over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(expand_sql(statement))
        return list(result.columns), result.fetchall()


def listing(film_id, day, title="Title", poster=None, genres=None, cast=None):
    """Build a listing row with the seven landing columns."""
    return (f"{film_id}_{day}", title, day, film_id, poster, genres, cast)


def current(row, since=date(2025, 6, 1)):
    """Append the SCD2 columns that mark a listing row as the current version."""
    return (*row, since, None, True)


def make_history_df(spark, listings):
    return create_small_df(spark, map(current, listings), schemas.HISTORY)


def make_profiles_df(spark, listings):
    return get_film_profiles(make_history_df(spark, listings))


def make_html(payload):
    return f"<html><script>x()</script>{PAYLOAD_TAG}{payload}</script><p>Calendar</p></html>"


def make_page(*groups):
    """Build an HTML page whose JSON payload has one group per list of entries."""
    props = {"pageProps": {"groups": [{"entries": entries} for entries in groups]}}
    return make_html(json.dumps({"props": props}))


def entry(film_id, day, title="Title", **fields):
    return {"id": film_id, "titleText": title, "releaseDate": day, **fields}
