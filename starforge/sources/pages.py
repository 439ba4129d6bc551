"""Read pages that a crawler has already fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas

PAGE_FORMATS = ("parquet", "html")


def read_pages(
    spark: SparkSession, source: str, page_format: str = "parquet"
) -> DataFrame:
    """Read ``page_id, url, fetched_at, html`` from a Parquet table or a folder of HTML files.

    For HTML files, ``url`` is the file path, ``page_id`` is a hash of that path, and
    ``fetched_at`` is the modification time in UTC.
    """
    if page_format not in PAGE_FORMATS:
        raise ValueError(
            f"Unknown page format {page_format!r}; use one of {PAGE_FORMATS}"
        )
    if page_format == "parquet":
        return spark.read.schema(schemas.PAGES).parquet(source)

    html_df = spark.read.text(
        source, wholetext=True, pathGlobFilter="*.{html,htm}", recursiveFileLookup=True
    )
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return html_df.select(
        F.xxhash64("_metadata.file_path").alias("page_id"),
        F.col("_metadata.file_path").alias("url"),
        F.timestamp_add("MICROSECOND", mtime_micros, epoch).alias("fetched_at"),
        F.col("value").alias("html"),
    )
