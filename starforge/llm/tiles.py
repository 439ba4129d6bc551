"""Partition pairwise comparisons within a group into size-bounded tiles to limit skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join, force_shuffle_join

TILE_COLUMNS = ("resident_part", "visitor_part")


def assign_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, rows_per_tile: int
) -> DataFrame:
    """Add ``TILE_COLUMNS`` so that each build/probe row pair in a group shares exactly one tile.

    The boolean ``resident`` column is true on the build side and false on the probe (visitor) side.
    Every build row must also appear as a probe row in its group. Each side is salted by ``id_col``
    and replicated across the other side's salts, so a tile holds at most about ``rows_per_tile``
    rows per side regardless of group size. Groups with no distinct members to compare are dropped.
    """
    is_build_side = F.col("resident")
    group_sizes = (
        df.groupBy(*keys)
        .agg(
            F.count_if(is_build_side).alias("residents"),
            F.count_if(~is_build_side).alias("visitors"),
        )
        .filter("residents > 0 AND visitors > 1")
    )
    same_side_count = F.when(is_build_side, F.col("residents")).otherwise(
        F.col("visitors")
    )
    other_side_count = F.col("residents") + F.col("visitors") - same_side_count
    salted_df = lookup_join(df, force_shuffle_join(group_sizes), keys).select(
        *df.columns,
        F.pmod(F.xxhash64(id_col), F.ceil(same_side_count / rows_per_tile)).alias(
            "own"
        ),
        F.explode(
            F.sequence(F.lit(0), F.ceil(other_side_count / rows_per_tile) - 1)
        ).alias("other"),
    )
    return salted_df.select(
        *df.columns,
        F.when(is_build_side, F.col("own"))
        .otherwise(F.col("other"))
        .alias("resident_part"),
        F.when(is_build_side, F.col("other"))
        .otherwise(F.col("own"))
        .alias("visitor_part"),
    )
