"""Checkpoint, materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import date
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starforge.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starforge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table has accurate size statistics, so Spark broadcasts it only if
    it is small. It also supports column and partition pruning.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    materialized_df = (
        materialized_df.select(rows.columns) if partition_by else materialized_df
    )
    _folders[materialized_df] = folder
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether a DataFrame came from :func:`materialize` and is thus cheap to reread."""
    return rows in _folders


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).remove()


def list_partition_dates(df: DataFrame) -> list[date]:
    """List the partition dates of a :func:`materialize` result, ascending, without scanning it."""
    names = files.list_names(df.sparkSession, f"{_folders[df].path}/rows")
    return [
        date.fromisoformat(name.rpartition("=")[2])
        for name in names
        if name[-1].isdigit()
    ]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, to limit storage use in long runs.

    Write out results inside the block: DataFrames derived from those tables are invalid after it.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
