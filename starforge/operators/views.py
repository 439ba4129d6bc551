"""Views defined by configuration: expressions, display names and an optional filter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.catalog import quoted


@dataclass(frozen=True)
class View:
    """A projection of one table. The expressions and filter are treated as trusted Spark SQL."""

    columns: Sequence[tuple[str, str]]
    """``(expression, alias)`` pairs to select from the source."""

    condition: str | None = None
    """Row filter predicate. It references source columns, not their aliases."""

    @classmethod
    def from_lists(
        cls, expressions: str | None, names: str | None, condition: str | None
    ) -> View | None:
        """Parse two pipe-delimited lists. Return None if either is missing or lengths differ."""
        if (
            expressions is None
            or names is None
            or expressions.count("|") != names.count("|")
        ):
            return None
        aliases = [name.strip() for name in names.replace('"', "").split("|")]
        return cls(list(zip(expressions.split("|"), aliases)), condition or None)

    def apply(self, source: DataFrame) -> DataFrame:
        """Filter and project ``source``. Spark raises here on an invalid expression or filter."""
        filtered = source.filter(self.condition) if self.condition else source
        return filtered.select(
            [F.expr(sql).alias(name) for sql, name in self._unique_columns()]
        )

    def definition(self, source_name: str) -> str:
        """Return the SQL query that defines the view over a catalog table."""
        select_list = ", ".join(
            f"{sql}\nAS {quoted(name)}" for sql, name in self._unique_columns()
        )
        return (
            f"SELECT {select_list} FROM {source_name} WHERE {self.condition or 'true'}"
        )

    def _unique_columns(self) -> list[tuple[str, str]]:
        """Return the columns, appending ``_`` to empty or duplicate names that catalogs reject."""
        columns = {}
        for sql, name in self.columns:
            while not name or name.lower() in columns:
                name += "_"
            columns[name.lower()] = (sql, name)
        return list(columns.values())
