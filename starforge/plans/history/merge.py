"""Merge snapshots into SCD2 history tables.

History tables are partitioned by the current flag. A merge reads and overwrites only the current
partition and appends newly closed rows to the other, so closed versions are written once.
Both changes are committed atomically, so readers never see a closed version without its successor.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.errors import SchemaMismatchError
from starforge.functions.content import Comparison, fingerprint
from starforge.operators import scd2
from starforge.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    semi_join,
    union_all,
)
from starforge.sources.scratch import materialize
from starforge.sources.warehouse import CommitMetadata, Table

LISTING_KEY = ["uk_release_id"]

MERGE_KEY = "merge_key"
"""Commit metadata key for a history's merge key columns, which are fixed by the first merge."""

SOURCE_RULE_KEY = "fed_by"
"""Commit metadata key for the source table that last updated a history; None for other writers."""


def overwrite_history(
    target: Table, history: DataFrame, marks: CommitMetadata | None = None
) -> DataFrame:
    """Atomically overwrite a history table and return its new contents."""
    target.replace(history, scd2.IS_CURRENT, {SOURCE_RULE_KEY: None, **(marks or {})})
    return target.read()


def merge_into(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    run_date: date | None = None,
    *,
    compare: Comparison = fingerprint,
    starting_history: DataFrame | None = None,
    marks: CommitMetadata | None = None,
) -> DataFrame:
    """Merge ``source`` into a history table and return the table's new contents.

    A source with a ``snapshot_date`` column can hold multiple snapshots, effective on their own
    dates or all on ``run_date`` if given. Any other source is a single snapshot for ``run_date``.
    The ``arrived_at`` column is dropped and never affects change detection.

    A missing target is created from ``starting_history`` if given, otherwise from the first
    snapshot. Raises ``SchemaMismatchError`` if the target was merged on different keys.
    """
    version = target.version()
    if version and version.marks.get(MERGE_KEY, list(keys)) != list(keys):
        raise SchemaMismatchError(
            f"{target.name} is a history by {version.marks[MERGE_KEY]}"
        )
    marks = {MERGE_KEY: list(keys), SOURCE_RULE_KEY: None, **(marks or {})}
    is_incremental = version is not None and version.partition_by == scd2.IS_CURRENT
    history = target.read(version) if version else starting_history
    if is_incremental:
        history = history.filter(scd2.IS_CURRENT)

    source = source.drop("arrived_at")
    if "snapshot_date" in source.columns:
        merged = scd2.merge_snapshots(
            history, source, keys, "snapshot_date", run_date, compare
        )
    elif run_date:
        merged = scd2.merge_snapshot(history, source, keys, run_date, compare)
    else:
        raise ValueError("A source without a snapshot_date column needs a run date")

    if not is_incremental:
        return overwrite_history(target, merged, marks)
    target.replace_partitions(merged, scd2.IS_CURRENT, [True], marks)
    return target.read()


def is_late() -> Column:
    """Return a predicate for rows that arrived after their snapshot date."""
    return F.to_date("arrived_at") > F.col("snapshot_date")


def repair_late_rows(
    snapshots: DataFrame,
    target: Table,
    keys: Sequence[str],
    starting_history: DataFrame,
) -> DataFrame:
    """Apply late-arriving rows to a history that was built from ``starting_history`` without them.

    Keys are independent, so only those with a late row are replayed. Returns the versions whose
    row count changed, with the counts in ``copies_before`` and ``copies_after``.
    """
    return replay_keys(
        snapshots.filter(is_late()), snapshots, target, keys, starting_history
    )


def replay_keys(
    changed_rows: DataFrame,
    snapshots: DataFrame,
    target: Table,
    keys: Sequence[str],
    starting_history: DataFrame,
    compare: Comparison = fingerprint,
    marks: CommitMetadata | None = None,
) -> DataFrame:
    """Replay the snapshots for the keys in ``changed_rows`` and return the corrections."""
    changed_keys = materialize(changed_rows.select(*keys).distinct())

    def filter_to_changed_keys(df: DataFrame) -> DataFrame:
        return semi_join(df, changed_keys, keys)

    existing = target.read()
    # Prefiltering avoids shuffling the snapshots. False positives are dropped after the replay.
    candidate_snapshots, _ = prefilter_by_keys(
        snapshots.drop("arrived_at"), changed_keys, keys
    )
    base_history, _ = prefilter_by_keys(starting_history, changed_keys, keys)
    merged = scd2.merge_snapshots(
        base_history, candidate_snapshots, keys, "snapshot_date", compare=compare
    )
    # Avoid a semi join here: Spark would push it down below the merge.
    replayed = materialize(lookup_join(merged, changed_keys, keys))
    candidates, unaffected = prefilter_by_keys(existing, changed_keys, keys)
    unaffected = unaffected.union(
        lookup_join(candidates, changed_keys, keys, "left_anti")
    )
    overwrite_history(target, unaffected.unionByName(replayed), marks)

    combined = union_all(
        [filter_to_changed_keys(existing).withColumn("_before", F.lit(True)), replayed]
    )
    return (
        combined.groupBy(existing.columns)
        .agg(
            F.count("_before").alias("copies_before"),
            F.count_if(F.col("_before").isNull()).alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )
