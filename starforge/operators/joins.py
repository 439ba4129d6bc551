"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. Ten million keys give about 20% false positives.
SCREEN_WORDS = 1 << 19


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join, which shuffles both sides, for this DataFrame's next join.

    Spark estimates the output size of an explode from its input. With a high fan-out, it could
    otherwise mistake a very large side for one small enough to broadcast.
    """
    return rows.hint("merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key. The join is null-safe.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits
    a skewed key across tasks, but only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A plain join adjacent to an aggregation on
    the same key meets neither condition. A null-safe join uses its own partitioning expressions,
    so it always meets both.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    Only the possible matches need an exact join. Matching is null-safe, and rows with the same
    key stay together. The keys of ``lookup`` are broadcast as a Bloom filter of bounded size, so
    more keys increase the false positive rate rather than memory use.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        # Skip the filter, since equal values of different types hash differently.
        return rows, rows.limit(0)
    word_index = F.pmod(F.shiftright("_key_hash", 12), F.lit(SCREEN_WORDS))
    bit_mask = F.expr(
        "shiftleft(1L, int(_key_hash & 63)) | shiftleft(1L, int((_key_hash >> 6) & 63))"
    )
    bloom_filter = (
        lookup.select(F.xxhash64(*keys).alias("_key_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    hashed = rows.withColumn("_key_hash", F.xxhash64(*keys)).withColumn(
        "_word", word_index
    )
    joined = hashed.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    temp_cols = ("_key_hash", "_word", "_bits")
    return joined.filter(might_match).drop(*temp_cols), joined.filter(
        ~might_match
    ).drop(*temp_cols)


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join to a materialized table, prefiltering to avoid shuffling most unmatched rows."""
    candidates, _ = prefilter_by_keys(rows, lookup, keys)
    return lookup_join(candidates, lookup.select(*keys), keys, "left_semi")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str | None = None,
    tile_rows: int = 256,
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    These keys can produce very large outputs even when their input is too small to be detected
    as skewed. Each key's left rows are salted into tiles of about ``tile_rows``, and its right
    rows are replicated per tile so tiles can run in separate tasks. Smaller keys join as usual.

    Left rows are counted per key first, unless ``size`` names a column on both sides that gives
    an upper bound on that count.
    """

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        if size is None:
            key_counts = left.groupBy(key).agg(F.count("*").alias("_size"))
            rows = lookup_join(
                rows, key_counts.filter(F.col("_size") > tile_rows), [key], "left"
            )
        return rows.withColumn("_tile", salt).drop("_size")

    num_tiles = F.coalesce(F.ceil(F.col(size or "_size") / tile_rows), F.lit(1))
    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), num_tiles))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    join_keys = [key, "_tile", size] if size else [key, "_tile"]
    return salted_left.join(force_shuffle_join(replicated_right), join_keys).drop(
        "_tile"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
