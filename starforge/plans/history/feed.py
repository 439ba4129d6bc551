"""Incremental, exactly-once merges from a source table into an SCD2 history table.

Merging a snapshot twice would create new versions for every key with conflicting rows, so the
history's commit metadata tracks a watermark per source. The watermark is committed atomically
with the data and stays consistent if a run is interrupted.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.content import Comparison, packed_fingerprint
from starforge.operators.calendar import get_date_bounds, collect_distinct_dates
from starforge.operators.joins import union_all
from starforge.plans.history.merge import SOURCE_RULE_KEY, merge_into, replay_keys
from starforge.sources.scratch import materialize
from starforge.sources.warehouse import CommitMetadata, Table, TableVersion

logger = logging.getLogger(__name__)

PROGRESS_KEY_PREFIX = "progress_in_"
LAST_LOAD_KEY_PREFIX = "last_load_of_"
NO_DATE = date.min.isoformat()


@dataclass(frozen=True)
class MergeProgress:
    """Checkpoint recording that ``source_version`` is merged up to the ``through`` watermark.

    The history equals its table version ``base`` plus the snapshots after ``base_through``, so keys
    can be replayed from there. ``base`` is 0 for an empty history and None for a supplied one.
    """

    source_version: int
    through: str
    base: int | None
    base_through: str


def compute_content_hash(df: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of row hashes."""
    hashes = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)")
    return "{} rows, {}".format(*df.agg(F.count("*"), F.sum(hashes)).first())


def get_rollback_metadata(history: Table, day: date) -> CommitMetadata:
    """Return metadata with watermarks capped at ``day``, so later snapshots count as unmerged."""
    return {
        key: {**progress, "through": min(progress["through"], day.isoformat())}
        for key, progress in history.version().marks.items()
        if key.startswith(PROGRESS_KEY_PREFIX)
    }


@dataclass(frozen=True)
class HistoryFeed:
    """Incremental loader for a history table. ``starting_history`` seeds a missing target."""

    source: Table
    target: Table
    keys: Sequence[str]
    compare: Comparison = packed_fingerprint
    starting_history: DataFrame | None = None

    @property
    def quarantine(self) -> Table:
        """The table of late-arriving rows that could not be merged."""
        name = f"quarantine.late_in_{self.source.name}_for_{self.target.name}"
        return self.target.warehouse.table(name)

    def merge(self, run_date: date | None = None) -> None:
        """Merge new source data, after running :meth:`repair` for the dates already merged."""
        version = self.source.version()
        source_df = self.source.read(version)
        if "snapshot_date" not in source_df.columns:
            self._merge_load(source_df, version, run_date)
            return
        progress = self.repair()
        new_rows = source_df.filter(F.col("snapshot_date") > progress.through)
        if bounds := get_date_bounds(new_rows, "snapshot_date"):
            progress = replace(
                progress, source_version=version.number, through=bounds[1].isoformat()
            )
            # Snapshots that take effect on a run date cannot be replayed by snapshot date.
            self._merge(
                new_rows,
                run_date,
                self._marks(progress) | ({SOURCE_RULE_KEY: None} if run_date else {}),
            )

    def repair(self) -> MergeProgress:
        """Apply source inserts, updates and deletes dated on or before the watermark.

        Only affected keys are replayed, starting from the base version: the last state written
        outside this feed. Late rows that predate that state go to :attr:`quarantine`.
        """
        version = self.source.version()
        progress = self._progress()
        if progress.source_version in (0, version.number):
            return progress
        last_merged_version = self.source.version(progress.source_version)
        is_merged_date = F.col("snapshot_date") <= progress.through
        added_rows = self._only_in(version, last_merged_version).filter(is_merged_date)
        removed_rows = self._only_in(last_merged_version, version).filter(
            is_merged_date
        )
        snapshots = self.source.read(version).filter(is_merged_date)
        if dates_with_removals := collect_distinct_dates(removed_rows, "snapshot_date"):
            remaining_rows = snapshots.filter(
                F.col("snapshot_date").isin(dates_with_removals)
            )
            if (
                collect_distinct_dates(remaining_rows, "snapshot_date")
                != dates_with_removals
            ):
                progress = self._rebased(progress)
        elif added_rows.isEmpty():
            return progress

        progress = replace(progress, source_version=version.number)
        is_replayable = F.col("snapshot_date") > progress.base_through
        late_rows = changed_rows = added_rows
        if dates_with_removals:
            late_rows = materialize(added_rows.exceptAll(removed_rows))
            changed_rows = union_all([late_rows, removed_rows.exceptAll(added_rows)])
        self._set_aside(late_rows.filter(~is_replayable), version)
        changed_rows = changed_rows.filter(is_replayable)
        if not changed_rows.isEmpty():
            replay_args = (
                snapshots.filter(is_replayable),
                self.target,
                self.keys,
                self._base(progress),
            )
            replay_keys(changed_rows, *replay_args, self.compare, self._marks(progress))
        else:
            self._note(self._marks(progress))
        return progress

    def _merge_load(
        self, df: DataFrame, version: TableVersion, run_date: date | None
    ) -> None:
        """Merge an undated source once per version, skipping identical same-day reloads."""
        metadata_key = LAST_LOAD_KEY_PREFIX + self.source.name
        last_version, last_checksum = self.target.mark(metadata_key) or (0, None)
        if last_version == version.number:
            return
        checksum = f"{run_date}: {compute_content_hash(df)}"
        if checksum == last_checksum:
            self._note({metadata_key: [version.number, checksum]})
        else:
            self._merge(df, run_date, {metadata_key: [version.number, checksum]})

    def _note(self, metadata: CommitMetadata) -> None:
        target_version = self.target.version()
        self.target.publish(
            replace(target_version, number=target_version.number + 1), metadata
        )

    def _merge(
        self, df: DataFrame, run_date: date | None, metadata: CommitMetadata
    ) -> None:
        options = {"compare": self.compare, "starting_history": self.starting_history}
        merge_into(df, self.target, self.keys, run_date, marks=metadata, **options)

    def _progress(self) -> MergeProgress:
        target_version = self.target.version()
        if target_version is None:
            return MergeProgress(
                0, NO_DATE, 0 if self.starting_history is None else None, NO_DATE
            )
        checkpoint = target_version.marks.get(PROGRESS_KEY_PREFIX + self.source.name)
        progress = (
            MergeProgress(**checkpoint)
            if checkpoint
            else MergeProgress(0, NO_DATE, target_version.number, NO_DATE)
        )
        has_base = progress.base is not None or self.starting_history is not None
        is_last_writer = target_version.marks.get(SOURCE_RULE_KEY) == self.source.name
        return progress if has_base and is_last_writer else self._rebased(progress)

    def _rebased(self, progress: MergeProgress) -> MergeProgress:
        return replace(
            progress, base=self.target.version().number, base_through=progress.through
        )

    def _base(self, progress: MergeProgress) -> DataFrame:
        if progress.base is None:
            return self.starting_history
        base_history = self.target.read(self.target.version(progress.base))
        return base_history if progress.base else base_history.limit(0)

    def _marks(self, progress: MergeProgress) -> dict:
        return {
            PROGRESS_KEY_PREFIX + self.source.name: asdict(progress),
            SOURCE_RULE_KEY: self.source.name,
        }

    def _only_in(self, version: TableVersion, other: TableVersion) -> DataFrame:
        """Read the source folders that are in ``version`` but not in ``other``."""
        exclusive_folders = sorted(set(version.folders) - set(other.folders))
        return self.source.read(
            replace(self.source.version(), folders=exclusive_folders)
        )

    def _set_aside(self, df: DataFrame, version: TableVersion) -> None:
        if (
            self.quarantine.mark("source_version") != version.number
            and not df.isEmpty()
        ):
            logger.warning(
                "Rows too late for %s are in %s", self.target.name, self.quarantine.name
            )
            self.quarantine.append(df, marks={"source_version": version.number})
