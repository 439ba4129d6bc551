"""Helpers for registering file-based datasets in the Spark catalog."""

import re
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

SLUG_LENGTH = 80
DIGEST_LENGTH = 16


def slugify(name: str) -> str:
    """A readable name that catalogs accept: ``Film Dimension`` is ``film_dimension``."""
    return "_".join(re.findall("[a-z0-9]+", name.lower()[:SLUG_LENGTH])) or "x"


def slugify_with_hash(name: str) -> str:
    """Return the slug plus a hash of the original name. Never collides with a plain slug."""
    return f"{slugify(name)}__{sha256(name.encode()).hexdigest()[:DIGEST_LENGTH]}"


def identifier(name: str) -> str:
    """Return a catalog- and path-safe identifier, unique even for names differing only in case."""
    return name if name == slugify(name) else slugify_with_hash(name)


def quoted(name: str) -> str:
    """Escape and backtick-quote a string as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_literal(location)}")


def register_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType, **options: str
) -> None:
    """Register ``name`` as an external Parquet table at ``location`` without modifying any files.

    If the table already exists with the same schema, its location is updated atomically so that
    it stays available to readers and dependent views.
    """
    table_type = _get_table_type(spark, name)
    if table_type == "TABLE" and spark.table(name).schema == schema.toNullable():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(location)}")
        return
    if table_type:
        spark.sql(f"DROP {table_type} {name}")
    spark.catalog.createTable(name, location, "parquet", schema.toNullable(), **options)


def register_parquet_view(
    spark: SparkSession,
    name: str,
    root: str,
    folders: Sequence[str],
    schema: StructType,
) -> None:
    """Create or atomically replace a view over the given Parquet folders under ``root``."""
    pattern = quoted(f"{root}/{{{','.join(folders)}}}")
    source = (
        f"parquet.{pattern} WITH (basePath = {_sql_literal(root)})"
        if folders
        else "range(0)"
    )
    columns = ", ".join(
        f"CAST({quoted(field.name) if folders else 'NULL'} AS {field.dataType.simpleString()}) "
        f"AS {quoted(field.name)}"
        for field in schema
    )
    if _get_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {source}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return TABLE, VIEW or None. Raise for a managed table, as dropping it deletes its files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{name} already exists and does not belong to the warehouse")
    return "TABLE" if table_type == "EXTERNAL" else table_type
