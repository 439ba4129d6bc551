"""Exact similarity joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join, force_shuffle_join, tiled_join
from starforge.sources.scratch import materialize


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return unique pairs ``(text_a, text_b)`` of distinct ``text`` values at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Deleting an inserted code point yields
    the shorter string, and deleting a substituted one from both strings makes them equal. Joining
    on these deletion variants gives no false positives, so the cost scales with the output size.
    Strings that differ at just one position are counted first so that large groups can be tiled.
    """
    text = F.col("text")
    positions = F.when(text != "", F.sequence(F.lit(1), F.length(text)))
    deletions = texts.select("text", F.explode(positions).alias("position")).withColumn(
        "rest", F.overlay(text, F.lit(""), "position", 1)
    )
    # Window partitions are bounded: each (position, variant) has at most one string per code point.
    shared_variants = materialize(
        deletions.select("text", F.concat_ws(" ", "position", "rest").alias("gap"))
        .withColumn("texts", F.count("*").over(Window.partitionBy("gap")))
        .filter(F.col("texts") > 1)
    )
    sides = (
        shared_variants.withColumnRenamed("text", side) for side in ("text_a", "text_b")
    )
    substitutions = tiled_join(*sides, "gap", size="texts").filter(
        F.col("text_a") < F.col("text_b")
    )
    longer = force_shuffle_join(deletions.withColumnRenamed("text", "text_b"))
    insertions = texts.select(text.alias("text_a")).join(
        longer, F.col("text_a") == F.col("rest")
    )
    pair_columns = ["text_a", "text_b"]
    return substitutions.select(pair_columns).union(
        insertions.select(pair_columns).distinct()
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return every pair of sets whose exact Jaccard similarity is at least ``threshold``.

    ``sets`` must have a unique ``id`` and a non-empty ``items`` array without duplicates. Returns
    ``id_a`` < ``id_b``, with their ``shared`` item count and ``similarity``.

    Identical sets are deduplicated to their minimum id for the search, then expanded in the output.
    """
    normalized_sets = materialize(
        sets.select("id", F.sort_array("items").alias("items"))
    )
    distinct_sets = materialize(
        normalized_sets.groupBy("items").agg(
            F.min("id").alias("set"), F.count("*").alias("copies")
        )
    )
    self_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        F.col("set").alias("set_a"),
        F.col("set").alias("set_b"),
        F.size("items").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    id_mapping = lookup_join(normalized_sets, distinct_sets, ["items"]).select(
        "set", "id"
    )
    return (
        _find_similar_distinct_sets(distinct_sets, threshold)
        .unionByName(self_pairs)
        .transform(materialize)
        .transform(tiled_join, id_mapping.toDF("set_a", "one"), "set_a")
        .transform(materialize)
        .transform(tiled_join, id_mapping.toDF("set_b", "other"), "set_b")
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
            "shared",
            "similarity",
        )
    )


def _find_similar_distinct_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar sets using PPJoin's prefix and positional filters (Xiao et al., 2008).

    With items sorted by ascending frequency, similar sets must share an item in their prefixes.
    Only prefix items are used as join keys, which keeps very frequent items out of the join.
    """
    sorted_sets = materialize(_sort_items_by_frequency(sets))
    # Minimum overlap required, as a fraction of the sum of the two set sizes.
    overlap_ratio = threshold / (1 + threshold)
    smaller_prefixes = _prefix_items(sorted_sets, 2 * overlap_ratio, "a")
    larger_prefixes = _prefix_items(sorted_sets, threshold, "b")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    max_overlap = F.least(size_a - F.col("position_a"), size_b - F.col("position_b"))
    candidates = (
        tiled_join(smaller_prefixes, larger_prefixes, "item")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .filter(max_overlap >= _ceil_fraction(size_a + size_b, overlap_ratio))
        .select("set_a", "set_b")
        .distinct()
    )
    union_size = F.size("items_a") + F.size("items_b") - F.col("shared")
    return (
        candidates.transform(
            lookup_join, sorted_sets.toDF("set_a", "items_a"), ["set_a"]
        )
        .transform(lookup_join, sorted_sets.toDF("set_b", "items_b"), ["set_b"])
        .withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .filter(F.col("shared") >= _ceil_fraction(union_size, threshold))
        .select(
            "set_a",
            "set_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``ceil(size * fraction)`` without floating-point error."""
    return F.ceil(size.cast("long") * fraction.numerator / fraction.denominator)


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    items = sets.select("set", F.explode("items").alias("item"))
    items_with_counts = lookup_join(items, items.groupBy("item").count(), ["item"])
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))
    return items_with_counts.groupBy("set").agg(sorted_items["item"].alias("items"))


def _prefix_items(
    sorted_sets: DataFrame, min_overlap_ratio: Fraction, side: str
) -> DataFrame:
    """Explode each set's prefix, sized so any overlap of ``min_overlap_ratio`` intersects it."""
    size = F.size("items")
    prefix = F.slice(
        "items", 1, (size - _ceil_fraction(size, min_overlap_ratio) + 1).cast("int")
    )
    return sorted_sets.select(
        F.col("set").alias(f"set_{side}"),
        size.alias(f"size_{side}"),
        F.posexplode(prefix).alias(f"position_{side}", "item"),
    )
