"""Discover the built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGE_FOLDER = Path(__file__).parent
QUERY_MODULES = ("plans/*/queries.py", "streaming/queries.py")


def all_queries() -> dict[str, Query]:
    """Return the built-in queries by name. Each takes a SparkSession and a data directory."""
    queries = {}
    for path in sorted(
        path for pattern in QUERY_MODULES for path in PACKAGE_FOLDER.glob(pattern)
    ):
        parts = path.relative_to(PACKAGE_FOLDER.parent).with_suffix("").parts
        module = import_module(".".join(parts))
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in PACKAGE_FOLDER.rglob("*.sql")}


def expand_sql(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the statement in ``name.sql``, as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_reference_sql(match[1])})", statement
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a query's expected result from the input tables."""
    return expand_sql(find_sql_files()[name].read_text(encoding="utf-8"))
