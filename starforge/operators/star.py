"""Builders for star schema dimension, bridge and fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starforge.functions.dates import date_key
from starforge.functions.text import clean_names, split_names
from starforge.operators.joins import lookup_join
from starforge.operators.keys import assign_surrogate_keys


def build_entity_dimension(
    entities: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    attributes: Sequence[str],
    surrogate: str,
    order_by: Sequence[Column | str] = (),
    members: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 1 dimension with a business key, attributes and a surrogate key.

    Expects one row per entity. Null-key rows and attributes missing from the input are skipped.

    ``members`` optionally lists the same entities with only their key and sort columns. Surrogate
    keys are then assigned to it and joined back, to avoid materializing or sorting wide attributes.
    """
    key_source = (entities if members is None else members).dropna(subset=list(keys))
    dimension = assign_surrogate_keys(key_source, existing, keys, surrogate, order_by)
    available_attributes = [name for name in attributes if name in entities.columns]
    if members is not None and available_attributes:
        dimension = entities.join(dimension.select(*keys, surrogate), list(keys))
    return dimension.select(*keys, *available_attributes, surrogate)


def explode_list_items(
    df: DataFrame,
    list_column: str,
    item_column: str,
    keep: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Explode each row's list into one row per distinct, trimmed, non-empty item.

    The list can be a delimited string or an array. Only arrays preserve items that contain the
    delimiter, such as "Sam Doe, Jr.". With ``outer``, an empty list yields one null item.
    """
    is_array = isinstance(df.schema[list_column].dataType, ArrayType)
    items = clean_names(list_column) if is_array else split_names(list_column)
    explode = F.explode_outer if outer else F.explode
    return df.select(*keep, explode(items).alias(item_column))


def build_value_dimension(
    items: DataFrame, existing: DataFrame | None, item_column: str, surrogate: str
) -> DataFrame:
    """Build a dimension from :func:`explode_list_items`, keying new values in code-point order."""
    return assign_surrogate_keys(
        items.select(item_column).distinct(), existing, [item_column], surrogate
    )


def bridge(
    items: DataFrame,
    dimension: DataFrame,
    parent_key: str,
    item_column: str,
    surrogate: str,
) -> DataFrame:
    """Build a bridge table linking each parent to its items from :func:`explode_list_items`.

    Lists are already deduplicated within each row, so unique parents yield unique key pairs
    without an extra shuffle.
    """
    items_with_keys = lookup_join(
        items, dimension.select(item_column, surrogate), [item_column]
    )
    return items_with_keys.select(parent_key, surrogate)


def build_event_fact(
    events: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    surrogate: str,
    date_column: str,
    measure: str,
) -> DataFrame:
    """Build a fact table with one row per event: surrogate key, ``sk_date`` and a measure of 1.

    Events with no matching dimension row are dropped. The date key is computed rather than looked
    up, so dates outside the calendar are kept.
    """
    return lookup_join(events, dimension.select(*keys, surrogate), keys).select(
        surrogate,
        date_key(date_column).alias("sk_date"),
        F.lit(1).cast("long").alias(measure),
    )
