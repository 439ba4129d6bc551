"""SCD Type 2 history: each change to a key's content closes one version and opens the next.

Versions have a daily grain. Both validity bounds are inclusive, and a null end date is open-ended.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.errors import SchemaMismatchError
from starforge.functions.content import Comparison, exact_values
from starforge.operators.joins import lookup_join, prefilter_by_keys, union_all
from starforge.sources.scratch import materialize

VALID_FROM = "valid_from_uda"
VALID_TO = "valid_to_uda"
IS_CURRENT = "is_current_uda"
VALIDITY_COLUMNS = (VALID_FROM, VALID_TO, IS_CURRENT)


def is_valid_on(as_of_date: date) -> Column:
    """Check whether a version is valid on ``as_of_date``, regardless of its current flag."""
    return (F.col(VALID_FROM) <= as_of_date) & (
        F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= as_of_date)
    )


def has_nonempty_interval() -> Column:
    """Check that a version does not end before it starts, as one replaced on its first day does."""
    return F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= F.col(VALID_FROM))


def initialize_history(snapshot: DataFrame, run_date: date) -> DataFrame:
    """Build the initial history, with every row current and valid from the run date."""
    return snapshot.withColumns(
        {
            VALID_FROM: F.lit(run_date),
            VALID_TO: F.lit(None).cast("date"),
            IS_CURRENT: F.lit(True),
        }
    )


def merge_snapshot(
    history: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    run_date: date,
    compare: Comparison = exact_values,
) -> DataFrame:
    """Merge one snapshot effective on the run date. See :func:`merge_snapshots` for the rules."""
    if history is None:
        return initialize_history(snapshot, run_date)
    dated_snapshot = snapshot.withColumn("_load", F.lit(run_date))
    return _merge(
        history,
        dated_snapshot,
        keys,
        "_load",
        None,
        compare,
        _detect_single_load_changes,
    )


def merge_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    keys: Sequence[str],
    date_column: str,
    run_date: date | None = None,
    compare: Comparison = exact_values,
) -> DataFrame:
    """Merge dated snapshots into the history in chronological order.

    If any snapshot row differs from any current row with the same key, all current rows for that
    key are closed as of the previous day. Every row whose key has no current row is then inserted,
    including duplicates. As a result, a key missing from a snapshot stays current, a key with
    conflicting rows gets new versions from every snapshot, and null-key rows are always inserted.

    Each snapshot takes effect on its own date, or on ``run_date`` if provided. The remaining
    snapshot columns are compared in schema order. A history column missing from the snapshots is
    not compared and is null in inserted rows; a snapshot column missing from the history raises
    ``SchemaMismatchError``.

    The merge takes two passes regardless of the number of snapshots. The first aggregates to one
    row per key and snapshot and materializes the changes. The second joins the rows to those
    changes: without a shuffle if the change set is small, otherwise with a join that Spark can
    split for skewed keys. Most rows are unchanged and are filtered out before that join. Closed
    rows bypass both passes.
    """
    return _merge(
        history, snapshots, keys, date_column, run_date, compare, _detect_changes
    )


def _merge(
    history: DataFrame | None,
    snapshots: DataFrame,
    keys: Sequence[str],
    date_column: str,
    run_date: date | None,
    compare: Comparison,
    detect_changes: Callable[[DataFrame, Sequence[str], Column], DataFrame],
) -> DataFrame:
    columns = [name for name in snapshots.columns if name != date_column]
    if history is None:
        history = initialize_history(snapshots.select(columns), date.max).limit(0)
    _require_columns(history, columns, keys)

    # Treat the existing current rows as the earliest load, with a null load date.
    is_current = F.col(IS_CURRENT)
    load_date = F.coalesce(
        date_column, F.raise_error(f"A snapshot row has no {date_column}")
    )
    incoming = snapshots.select(*columns, load_date.alias("_load"))
    rows = union_all(
        [history.filter(is_current).withColumn("_stored", F.lit(True)), incoming]
    )
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    content = compare([name for name in columns if name not in keys])
    changes = materialize(detect_changes(rows.filter(has_key), keys, content))
    version_key = [*keys, "_load"]
    candidates, unchanged = prefilter_by_keys(rows, changes, version_key)
    versions = union_all(
        [lookup_join(candidates, changes, version_key, "left"), unchanged]
    ).filter(F.col("_stored") | F.col("_opens") | ~has_key)

    def get_effective_date(column: str) -> Column:
        return (
            F.when(F.col(column).isNotNull(), F.lit(run_date))
            if run_date
            else F.col(column)
        )

    dated_versions = versions.withColumns(
        {
            VALID_FROM: F.coalesce(get_effective_date("_load"), VALID_FROM),
            VALID_TO: F.coalesce(
                F.date_sub(get_effective_date("_next_load"), 1), VALID_TO
            ),
            IS_CURRENT: F.col("_next_load").isNull(),
        }
    )
    closed_versions = history.filter(~is_current | is_current.isNull())
    return closed_versions.unionByName(dated_versions.select(history.columns))


def _require_columns(
    history: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> None:
    data_columns = set(history.columns) - set(VALIDITY_COLUMNS)
    if extra_columns := [name for name in columns if name not in data_columns]:
        raise SchemaMismatchError(
            f"The history has no place for the source columns {extra_columns}"
        )
    if missing_keys := [key for key in keys if key not in columns]:
        raise SchemaMismatchError(f"The source lacks the key columns {missing_keys}")


def _detect_changes(rows: DataFrame, keys: Sequence[str], content: Column) -> DataFrame:
    """Return the key, ``_load`` and ``_next_load`` of each version to open or close.

    After a load that contains a key, the key's current content always matches that load. A load
    is therefore a no-op if and only if all of the key's rows in it and in the key's previous load
    have identical content, so loads do not need to be processed sequentially.
    """
    loads = (
        rows.select(*keys, "_load", content.alias("_content"))
        .groupBy(*keys, "_load")
        .agg(
            F.when(F.min("_content") == F.max("_content"), F.min("_content")).alias(
                "_agreed"
            )
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_load"))
    has_changed = F.coalesce(
        F.col("_agreed") != F.lag("_agreed").over(key_window), F.lit(True)
    )
    return (
        loads.withColumn("_opens", has_changed)
        .filter("_opens")
        .select(
            *keys,
            "_load",
            "_opens",
            F.lead("_load").over(key_window).alias("_next_load"),
        )
        .filter(F.coalesce("_load", "_next_load").isNotNull())
    )


def _detect_single_load_changes(
    rows: DataFrame, keys: Sequence[str], content: Column
) -> DataFrame:
    """Single-snapshot variant of :func:`_detect_changes`, with no window and only one shuffle."""
    key_summary = (
        rows.select(*keys, "_load", content.alias("_content"))
        .groupBy(*keys)
        .agg(
            F.max("_load").alias("_day"),
            F.bool_or(F.col("_load").isNull()).alias("_known"),
            (F.min("_content") != F.max("_content")).alias("_differs"),
        )
    )
    load_date = F.col("_day")
    has_current = F.col("_known")
    is_new = F.col("_is_new")
    return (
        key_summary.filter(load_date.isNotNull() & (F.col("_differs") | ~has_current))
        .withColumn("_is_new", F.explode(F.lit([True, False])))
        .filter(is_new | has_current)
        .select(
            *keys,
            F.when(is_new, load_date).alias("_load"),
            F.lit(True).alias("_opens"),
            F.when(~is_new, load_date).alias("_next_load"),
        )
    )


def build_history_from_states(
    states: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Build an SCD2 history from at most one row per key and date, comparing exact values.

    Each key gets one current version, and its validity intervals have no overlaps or gaps.
    """
    columns = [name for name in states.columns if name != date_column]
    content = exact_values([name for name in columns if name not in keys])
    key_window = Window.partitionBy(*keys).orderBy(date_column)
    next_valid_from = F.lead(date_column).over(key_window)
    return (
        states.withColumn(
            "_changed", ~content.eqNullSafe(F.lag(content).over(key_window))
        )
        .filter("_changed")
        .select(
            *columns,
            F.col(date_column).alias(VALID_FROM),
            F.date_sub(next_valid_from, 1).alias(VALID_TO),
            next_valid_from.isNull().alias(IS_CURRENT),
        )
    )
