"""Versioned tables, append-only logs and reports stored under one root location.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses
the table. Each load is therefore written to a new folder and committed with a small manifest
that lists the folders making up the table::

    <location>/<layer>/<table>/load=<id>/...
    <location>/<layer>/<table>/_versions/00000007.json

Commits are atomic, and old versions are never deleted. Each table supports only one writer
at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from io import BytesIO
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.errors import SchemaMismatchError
from starforge.sources import catalog, files
from starforge.sources.csv_files import read_csv, write_csv
from starforge.sources.scratch import get_shared_folder

CommitMetadata = Mapping[str, Any]
"""JSON-serializable key-value pairs stored with a commit."""


def table_name(layer: str, table: str) -> str:
    """Build ``<layer>.<table>`` from configured names, escaping any dots in the layer."""
    return ".".join([layer.replace("%", "%25").replace(".", "%2e"), table])


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a schema by name. Fill missing columns with null; reject unknown ones."""
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise SchemaMismatchError(f"The target has no column for {unknown_columns}")
    return df.to(schema.toNullable())


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version: its folders, schema, partitioning and commit metadata."""

    number: int
    folders: list[str]
    schema_json: dict
    partition_by: str | None
    marks: CommitMetadata
    name: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


def _read_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> TableVersion | None:
    stem = f"{number:08d}" if number else "*"
    manifest = files.find_last_match(spark, f"{folder}/_versions/{stem}.json")
    return (
        TableVersion(**json.loads(files.read_text(spark, manifest)))
        if manifest
        else None
    )


class Warehouse:
    """A storage location containing tables named ``<layer>.<table>``.

    Each layer is also a database in the session's catalog, so the tables can be queried by
    name. ``catalog_prefix`` prevents name collisions between warehouses that share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, catalog_prefix: str = ""):
        self.spark = spark
        self.location = files.qualify_path(spark, str(location))
        self.catalog_prefix = catalog_prefix

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder, for runs that do not specify one."""
        name = f"warehouse_{uuid4().hex[:12]}"
        return cls(
            spark, f"{get_shared_folder(spark)}/{name}", catalog_prefix=f"{name}_"
        )

    def table(self, name: str) -> Table:
        return Table(self, name)

    def folders(self) -> list[str]:
        """List the storage paths of all tables, logs, views and reports."""
        layers = (
            f"{self.location}/{name}"
            for name in files.list_names(self.spark, self.location)
        )
        return [
            f"{path}/{name}"
            for path in layers
            for name in files.list_names(self.spark, path)
        ]

    def tables(self) -> list[Table]:
        """List all tables with a committed version, excluding reports."""
        names = (
            version.name or ".".join(folder.split("/")[-2:])
            for folder in self.folders()
            if (version := _read_version(self.spark, folder))
        )
        return [self.table(name) for name in names if not name.startswith("reports.")]

    def report(self, name: str) -> CsvReport:
        return CsvReport(self, f"reports.{name}")

    def log(self, name: str, schema: str) -> LogTable:
        return LogTable(self, name, schema)

    def path(self, name: str) -> str:
        return "/".join([self.location, *map(catalog.identifier, name.split(".", 1))])

    def catalog_name(self, name: str) -> str:
        """Return the quoted SQL identifier of a layer or table in this warehouse."""
        parts = map(catalog.identifier, f"{self.catalog_prefix}{name}".split(".", 1))
        return ".".join(map(catalog.quoted, parts))

    def create_layer(self, layer: str) -> None:
        catalog.create_database(self.spark, self.catalog_name(layer), self.path(layer))

    def register(
        self, name: str, location: str, schema: StructType, **options: str
    ) -> None:
        """Register Parquet files, inside or outside the warehouse, as an external table."""
        self.create_layer(name.partition(".")[0])
        catalog.register_external_table(
            self.spark, self.catalog_name(name), location, schema, **options
        )


class Table:
    """A versioned Parquet table with atomic commits.

    A commit can set ``marks``: metadata, such as the last batch applied, that becomes visible
    together with the data and carries forward until a later commit overwrites it. Jobs use it
    to detect completed work, which makes reruns idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.layer, _, self.short_name = name.partition(".")
        self.location = warehouse.path(name)

    def version(self, number: int | None = None) -> TableVersion | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        return _read_version(self.spark, self.location, number)

    def exists(self) -> bool:
        return self.version() is not None

    def mark(self, name: str) -> Any:
        version = self.version()
        return version.marks.get(name) if version else None

    def find(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        version = self.version()
        return self.read(version) if version else None

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version (the latest by default). Later commits do not affect the result."""
        version = version or self.version()
        if version is None:
            raise FileNotFoundError(f"{self.name} has not been loaded")
        return self._read(
            [f"{self.location}/{folder}" for folder in version.folders], version
        )

    def stage(self, df: DataFrame, partition_by: str | None = None) -> TableVersion:
        """Write the table's next version, which stays invisible to readers until published."""
        previous = self.version()
        marks, number = (previous.marks, previous.number + 1) if previous else ({}, 1)
        # The "x" prefix stops Spark's partition type inference from parsing some IDs as numbers.
        folder = f"load=x{uuid4().hex[:12]}"
        self._write(df, f"{self.location}/{folder}", partition_by)
        folders = [folder]
        if partition_by:
            partitions = files.list_names(self.spark, f"{self.location}/{folder}")
            folders = [f"{folder}/{partition}" for partition in partitions]
        return TableVersion(
            number, folders, df.schema.jsonValue(), partition_by, marks, self.name
        )

    def publish(
        self, staged: TableVersion, marks: CommitMetadata | None = None
    ) -> None:
        """Atomically commit a staged version. Fail if a conflicting commit is detected."""
        version = replace(staged, marks={**staged.marks, **(marks or {})})
        manifest = f"{self.location}/_versions/{version.number:08d}.json"
        files.create_file(self.spark, manifest, json.dumps(asdict(version)).encode())
        self._register(version)

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        self.publish(self.stage(df, partition_by), marks)

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append rows, matching columns by name."""
        existing_folders, staged = self._stage_addition(df, partition_by)
        self.publish(replace(staged, folders=existing_folders + staged.folders), marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_column: str,
        partition_values: Iterable[date | bool | int] | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Drop the partitions listed in ``partition_values`` and append ``df``.

        If ``partition_values`` is None, replace the partitions present in ``df`` (dynamic partition
        overwrite). Other partitions are neither read nor rewritten. No-op writes are not committed.
        """
        existing_folders, staged = self._stage_addition(df, partition_column)
        if partition_values is None:
            replaced = {path.rpartition("=")[2] for path in staged.folders}
        else:
            replaced = {str(value).lower() for value in partition_values}
        retained = [
            path for path in existing_folders if path.rpartition("=")[2] not in replaced
        ]
        if marks or retained + staged.folders != existing_folders:
            self.publish(replace(staged, folders=retained + staged.folders), marks)

    def expose(self) -> str | None:
        """Register the table and return its catalog name, or None if the table does not exist.

        Commits keep an existing catalog entry up to date, but create one only for unpartitioned,
        single-folder tables. For other tables, an entry costs a full file listing on every commit.
        """
        version = self.version()
        if version is None:
            return None
        self._register(version, requested=True)
        return self.warehouse.catalog_name(self.name)

    def _register(self, version: TableVersion, requested: bool = False) -> None:
        name = self.warehouse.catalog_name(self.name)
        self.warehouse.create_layer(self.layer)
        if len(version.folders) == 1 and not version.partition_by:
            folder = f"{self.location}/{version.folders[0]}"
            catalog.register_external_table(self.spark, name, folder, version.schema)
        elif requested or self.spark.catalog.tableExists(name):
            catalog.register_parquet_view(
                self.spark, name, self.location, version.folders, version.schema
            )

    def _stage_addition(
        self, df: DataFrame, partition_by: str | None
    ) -> tuple[list[str], TableVersion]:
        current = self.version()
        if current is None:
            return [], self.stage(df, partition_by)
        if current.partition_by != partition_by:
            raise SchemaMismatchError(
                f"{self.name} is partitioned by {current.partition_by}"
            )
        return current.folders, self.stage(
            align_by_name(df, current.schema), partition_by
        )

    def _write(self, df: DataFrame, path: str, partition_by: str | None) -> None:
        df.write.parquet(path, partitionBy=partition_by)

    def _read(self, paths: list[str], version: TableVersion) -> DataFrame:
        reader = self.spark.read.schema(version.schema)
        if not version.partition_by:
            return reader.parquet(*paths)
        df = reader.option("basePath", self.location).parquet(*paths)
        return df.select(*map(catalog.quoted, version.schema.names))


class CsvReport(Table):
    """A human-readable report, stored as CSV files with headers and overwritten in full."""

    def folder(self) -> str | None:
        """Return the folder of the current report, or None if none has been published."""
        version = self.version()
        return f"{self.location}/{version.folders[0]}" if version else None

    def _register(self, version: TableVersion, requested: bool = False) -> None:
        """Skip catalog registration, since reports are delivered as files."""

    def _write(self, df: DataFrame, path: str, partition_by: str | None) -> None:
        write_csv(df, path)

    def _read(self, paths: list[str], version: TableVersion) -> DataFrame:
        return read_csv(self.spark, paths, version.schema)


class LogTable:
    """An append-only Parquet table with a fixed schema.

    Entries are partitioned by the date of ``run_time``. Every append writes to unique paths,
    so concurrent writers are safe.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.location = warehouse.path(name)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        entries_df = align_by_name(df, self.schema).withColumn(
            "day", F.to_date("run_time")
        )
        staging = files.TemporaryFolder(self.spark, f"{self.location}/_drafts")
        entries_df.hint("rebalance", "day").write.parquet(
            f"{staging.path}/rows", partitionBy="day"
        )
        for partition in files.list_names(self.spark, f"{staging.path}/rows"):
            staging.hand_over(
                f"rows/{partition}", f"{self.location}/{partition}/{uuid4().hex}"
            )
        staging.remove()
        self._show_additions()

    def note(self, entries: Sequence[Mapping[str, Any]]) -> None:
        """Append a few entries directly from the driver, avoiding the overhead of a Spark job."""
        entries_by_day = defaultdict(list)
        for entry in entries:
            entries_by_day[entry.get("run_time") and entry["run_time"].date()].append(
                entry
            )
        for day, day_entries in entries_by_day.items():
            buffer = BytesIO()
            path = f"{self.location}/day={day}/{uuid4().hex}.parquet"
            pq.write_table(
                pa.Table.from_pylist(day_entries, to_arrow_schema(self.schema)), buffer
            )
            files.create_file(self.spark, path, buffer.getvalue())
        self._show_additions()

    def read(self, since: date = date.min) -> DataFrame:
        """Read the entries, if any, pruning partitions before ``since`` without listing them."""
        names = files.list_names(self.spark, self.location)
        paths = [
            f"{self.location}/{name}"
            for name in names
            if not "day=" < name < f"day={since}"
        ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def expose(self) -> str | None:
        """Register the log and return its catalog name, or None if nothing has been written."""
        if not files.exists(self.spark, self.location):
            return None
        self.warehouse.register(
            self.name, self.location, self.schema, recursiveFileLookup="true"
        )
        return self.warehouse.catalog_name(self.name)

    def _show_additions(self) -> None:
        name = self.warehouse.catalog_name(self.name)
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        else:
            self.expose()
