"""Read input tables stored as ``<name>.parquet`` in a data folder; build small control tables."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.schemas import INPUT_TABLES
from starforge.sources import files
from starforge.sources.scratch import materialize

MAX_BUFFERED_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_TABLES[name]) if name in INPUT_TABLES else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an optional input table with an inferred schema, or return None if it does not exist.

    A table that exists but cannot be read still raises an error.
    """
    path = table_path(data_dir, name)
    return spark.read.parquet(path) if files.exists(spark, path) else None


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def has_rows(df: DataFrame | None) -> bool:
    """Return whether an input is present and non-empty. Jobs skip inputs that are not."""
    return df is not None and not df.isEmpty()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, single-partition DataFrame, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def create_buffered_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from an iterable of any size, materializing each full chunk of rows."""
    rows, chunk_dfs = iter(rows), []
    while len(chunk := list(islice(rows, MAX_BUFFERED_ROWS))) == MAX_BUFFERED_ROWS:
        chunk_dfs.append(materialize(create_small_df(spark, chunk, schema)))
    chunk_dfs.append(create_small_df(spark, chunk, schema))
    return reduce(lambda acc, df: acc.union(df), chunk_dfs)


def or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    """Return ``df``, or an empty DataFrame with the given schema if it is None."""
    return create_small_df(spark, [], schema) if df is None else df
