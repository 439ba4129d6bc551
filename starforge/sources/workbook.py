"""Multi-sheet reports, stored as one CSV folder per sheet and replaced atomically."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.sources import files
from starforge.sources.catalog import slugify
from starforge.sources.csv_files import read_csv, write_csv


def write_sheets(
    spark: SparkSession, location: str, sheets: Mapping[str, DataFrame]
) -> str:
    """Write all sheets as a new report version, then commit it and return its folder."""
    version_id = f"edition-{uuid4().hex[:12]}"
    for name, df in sheets.items():
        write_csv(df, f"{location}/{version_id}/{slugify(name)}")
    schemas = {name: df.schema.jsonValue() for name, df in sheets.items()}
    files.write_record(spark, location, {"edition": version_id, "sheets": schemas})
    return f"{location}/{version_id}"


def read_sheets(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the sheets of the latest report version, keyed by sheet name."""
    manifest = files.read_record(spark, location)
    if manifest is None:
        raise FileNotFoundError(f"There is no report in {location}")
    folder = f"{location}/{manifest['edition']}"
    return {
        name: read_csv(spark, f"{folder}/{slugify(name)}", StructType.fromJson(schema))
        for name, schema in manifest["sheets"].items()
    }
