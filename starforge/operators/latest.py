"""Select the latest or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``aggregates`` over all the key's rows.

    Nulls sort lowest. Ties are broken by the remaining columns, so the selection is
    deterministic. An aggregate named after an existing column replaces it. Partial aggregation
    means each task emits one row per key, even for hot keys.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *aggregates)]
    sort_cols = dict.fromkeys([*order_by, *value_cols])
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_best"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return latest.select(
        [f"_best.{name}" if name in value_cols else name for name in output_cols]
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    position: str = "position",
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1.

    Spark applies the limit in each task before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(position, row_number).filter(F.col(position) <= count)
