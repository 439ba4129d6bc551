"""Assign consecutive row numbers without moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join
from starforge.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
PARTITION_ROW_MASK = (1 << 33) - 1


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add a bigint row number starting at 1.

    A distributed sort range-partitions the data, so a row's number is its position within its
    partition plus the sizes of all preceding partitions. Only those sizes are collected to the
    driver. The sorted rows are checkpointed because recomputing the sort would sample different
    range boundaries.
    """
    # Break ties by source partition ID so a large run of tied rows can span several partitions.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed_df = checkpoint(
        sorted_df.drop("_origin").withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id().bitwiseAND(
                    PARTITION_ROW_MASK
                ),
            }
        )
    )
    sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return indexed_df.withColumn(output_col, F.col(output_col) + partition_offset).drop(
        "_range"
    )


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number rows from 1 within each key, for groups too large for a single window partition."""
    numbered = add_row_number(df, [*keys, *order_by], output_col)
    key_offsets = numbered.groupBy(*keys).agg((F.min(output_col) - 1).alias("_earlier"))
    return (
        lookup_join(numbered, key_offsets, keys)
        .withColumn(output_col, F.col(output_col) - F.col("_earlier"))
        .drop("_earlier")
    )
