"""Helpers that prevent name collisions between input columns and an operator's own columns."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("string").cast("binary"), F.lit(b""))


def pack_row(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack the columns into a ``row`` struct so they cannot collide with temporary columns."""
    return F.struct(
        *(column(name) for name in _exclude_columns(df.columns, exclude_cols))
    ).alias("row")


def to_utc_timestamps(rows: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Cast packed rows' timestamps to UTC. Spark sends the session zone but expects UTC back."""
    return rows.cast(
        to_arrow_type(from_arrow_type(rows.type, prefer_timestamp_ntz=True))
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct, followed by the result columns."""
    passthrough_cols = _exclude_columns(df.schema["row"].dataType.names, result_cols)
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *map(column, result_cols)
    )


def with_result_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Append the result columns, dropping any input columns with the same names."""
    result_cols = (expr.alias(name) for name, expr in results.items())
    return df.select(*map(column, _exclude_columns(df.columns, results)), *result_cols)


def _exclude_columns(names, exclude_cols) -> list[str]:
    excluded_lower = {name.lower() for name in exclude_cols}
    return [name for name in names if name.lower() not in excluded_lower]
