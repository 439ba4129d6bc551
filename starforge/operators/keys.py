"""Surrogate keys that are stable across loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join
from starforge.operators.numbering import add_row_number
from starforge.sources.scratch import materialize


def generate_surrogate_keys(
    new_members: DataFrame,
    existing: DataFrame | None,
    surrogate_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Assign consecutive keys to new members, starting after the maximum existing key or at 1."""
    numbered = add_row_number(new_members, order_by, surrogate_col)
    if existing is None:
        return numbered
    max_key = existing.agg(F.coalesce(F.max(surrogate_col), F.lit(0))).scalar()
    return numbered.withColumn(surrogate_col, F.col(surrogate_col) + max_key)


def assign_surrogate_keys(
    members: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    surrogate_col: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a surrogate key to ``members``. Both tables must have one row per business key.

    Members found in ``existing`` by a null-safe match keep their key. Only new members are
    sorted, and they are numbered by ``order_by`` and then the business key, nulls last. Members
    found only in ``existing`` are not returned, but still count towards the maximum key. Their
    keys can be reused once the result replaces ``existing``; to prevent that, pass a cumulative
    key map as ``existing``.
    """
    sort_cols = [*order_by, *(F.asc_nulls_last(key) for key in keys)]
    if existing is None:
        return generate_surrogate_keys(members, None, surrogate_col, sort_cols)

    joined = materialize(
        lookup_join(members, existing.select(*keys, surrogate_col), keys, "left")
    )
    is_new = F.col(surrogate_col).isNull()
    new_members = generate_surrogate_keys(
        joined.filter(is_new).drop(surrogate_col), existing, surrogate_col, sort_cols
    )
    return joined.filter(~is_new).unionByName(new_members)
