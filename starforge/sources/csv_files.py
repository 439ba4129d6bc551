"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.functions.dates import DISPLAY_DATE

# RFC 4180 quoting, with whitespace preserved. Null is an empty field and the empty string is "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "dateFormat": DISPLAY_DATE,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file per partition to a new folder. File names sort in row order."""
    df.write.options(**CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_csv`."""
    # Spark reads both empty fields and values equal to nullValue as null. A random sentinel
    # that appears in no file preserves the distinction between "" and NULL.
    return (
        spark.read.options(**CSV_OPTIONS, nullValue=uuid4().hex)
        .schema(schema)
        .csv(paths)
    )
