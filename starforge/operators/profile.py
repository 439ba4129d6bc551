"""Column profiling. Each profile is computed in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import strip
from starforge.sources.catalog import quoted

# Display width is the content length plus padding, capped at MAX_WIDTH characters.
WIDTH_PADDING = 2
MAX_WIDTH = 50


def _cast_to_string(name: str) -> Column:
    return F.col(quoted(name)).cast("string")


def profile_column_widths(df: DataFrame) -> DataFrame:
    """Return the maximum string length (``longest``) and display ``width`` per ``column_name``."""
    max_lengths = df.agg(
        *(
            F.zeroifnull(F.max(F.length(_cast_to_string(name)))).alias(name)
            for name in df.columns
        )
    )
    padded_width = F.greatest("longest", F.length("column_name")) + WIDTH_PADDING
    return max_lengths.unpivot([], None, "column_name", "longest").withColumn(
        "width", F.least(padded_width, F.lit(MAX_WIDTH))
    )


def profile_completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return row, null, blank and exact distinct non-null counts per group and ``column_name``.

    Blank values are empty or whitespace-only. Value counts are pre-aggregated before the shuffle.
    """
    string_cols = [
        _cast_to_string(name).alias(name) for name in df.columns if name not in by
    ]
    unpivoted = df.select(*by, *string_cols).unpivot(
        list(by), None, "column_name", "_value"
    )
    value_counts = unpivoted.groupBy(*by, "column_name", "_value").count()

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy(*by, "column_name").agg(
        F.sum("count").alias("row_count"),
        count_where(F.col("_value").isNull()).alias("null_count"),
        count_where(strip("_value") == "").alias("blank_count"),
        F.count("_value").alias("distinct_count"),
    )
