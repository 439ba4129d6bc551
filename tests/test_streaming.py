"""Test that each stream matches its batch result across micro-batches, a restart and a replay."""

import os
import random
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge.plans import layout
from starforge.plans.films import get_current_films
from starforge.sources.tables import read_table, stream_table, table_path
from starforge.streaming import landing, quality, snapshots
from starforge.streaming.runner import MicroBatch
from tests.support import collect_multiset, jan, run_sql


class FileStreamFeeder:
    """Feed an input table to a file stream, one file per micro-batch."""

    def __init__(self, spark, source_dir, folder, name):
        table = pq.read_table(table_path(source_dir, name))
        self.rows = table.to_pylist()
        self.schema = table.schema
        self.folder = folder
        self.inbox = Path(table_path(folder, name))
        self.inbox.mkdir()
        self.stream = stream_table(spark, folder, name, files_per_batch=1)
        self.numbers = count(1)

    def deliver(self, rows):
        file_number = next(self.numbers)
        path = self.inbox / f"{file_number}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, self.schema), path)
        os.utime(path, (file_number, file_number))

    def shuffled(self):
        rows = random.Random(5).sample(self.rows, len(self.rows))
        return [rows[start::3] for start in range(3)]

    def whole_snapshots(self):
        return [
            [row for row in self.rows if row["snapshot_date"].day in days]
            for days in (range(1, 2), range(2, 6), range(6, 32))
        ]

    def cut_snapshots(self):
        """Return date-ordered batches that split the first and last snapshots in half."""
        rows = sorted(sum(self.shuffled(), []), key=lambda row: row["snapshot_date"])
        days = [row["snapshot_date"] for row in rows]
        first_split, second_split = (
            days.index(day) + days.count(day) // 2 for day in (days[0], days[-1])
        )
        return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]

    def run(self, start, batches):
        """Run all but the last batch, delete the latest commit to force a replay, and restart."""
        for rows in batches[:-1]:
            self.deliver(rows)
        start(self.stream).awaitTermination()
        (commits_dir,) = self.folder.glob("warehouse/_checkpoints/*/commits")
        for commit_file in list(commits_dir.glob(f"*{len(batches) - 2}*")):
            commit_file.unlink()
        self.deliver(batches[-1])
        resumed_query = start(self.stream)
        resumed_query.awaitTermination()
        assert resumed_query.recentProgress[0].batchId == len(batches) - 2


@pytest.fixture
def feed_of(spark, awkward_dir, tmp_path):
    return lambda name: FileStreamFeeder(spark, awkward_dir, tmp_path, name)


@pytest.fixture
def assert_holds(warehouse, awkward_dir):
    def assert_table_matches_query(table, query):
        columns, rows = run_sql(awkward_dir, query)
        assert collect_multiset(
            warehouse.table(table).read().select(columns)
        ) == Counter(rows)

    return assert_table_matches_query


def test_page_ingest(feed_of, warehouse, assert_holds):
    feeder = feed_of("calendar_pages")
    feeder.run(lambda df: landing.ingest_pages(df, warehouse), feeder.shuffled())
    assert_holds(layout.LANDING_ENTRIES, "FROM ${stream_page_ingest}")
    assert_holds(layout.INGEST_REJECTS, "FROM ${ingest_rejects}")


def test_landing_deduplication(feed_of, warehouse, assert_holds):
    feeder = feed_of("release_snapshots")
    feeder.run(lambda df: landing.deduplicate_landing(df, warehouse), feeder.shuffled())
    assert_holds(layout.LANDING_DISTINCT, "FROM ${stream_landing_dedup}")
    assert_holds(
        layout.LATE_ROWS, "FROM release_snapshots WHERE arrived_at >= snapshot_date + 3"
    )


def test_film_upsert(spark, awkward_dir, feed_of, warehouse, assert_holds):
    feeder = feed_of("release_snapshots")
    keys_df = read_table(spark, awkward_dir, "film_keys")
    first, second, third = feeder.shuffled()
    batches = [first, second + third[3:], third[:3]]
    feeder.run(lambda df: snapshots.upsert_films(df, warehouse, keys_df), batches)
    assert_holds(layout.LATEST_LISTINGS, "FROM ${stream_film_upsert}")


@pytest.mark.parametrize(
    "deliveries", [FileStreamFeeder.whole_snapshots, FileStreamFeeder.cut_snapshots]
)
def test_reschedule_alerts_are_unaffected_by_batch_boundaries_and_redelivery(
    spark, awkward_dir, feed_of, warehouse, assert_holds, deliveries
):
    feeder = feed_of("release_snapshots")
    current_films_df = get_current_films(
        read_table(spark, awkward_dir, "release_history")
    )
    batches = [*deliveries(feeder), feeder.rows]
    feeder.run(
        lambda df: snapshots.alert_on_reschedules(df, warehouse, current_films_df),
        batches,
    )
    assert_holds(layout.RESCHEDULE_ALERTS, "FROM ${stream_reschedule_alerts}")


def test_weekly_counts(feed_of, warehouse, assert_holds):
    feeder = feed_of("quality_log")
    feeder.run(lambda df: quality.count_weekly(df, warehouse), feeder.shuffled())
    assert_holds(layout.WEEKLY_CHECK_COUNTS, "FROM ${stream_quality_weekly_counts}")


def test_late_rows_merge_job_run_sessions(feed_of, warehouse, assert_holds):
    feeder = feed_of("quality_log")
    # 12 January is a Monday, so its first runs extend sessions stored for the previous week.
    earlier_rows = [row for row in feeder.rows if row["run_time"].date() < jan(12)]
    monday_rows = [row for row in feeder.rows if row["run_time"].date() == jan(12)]
    batches = [earlier_rows[::2], [], earlier_rows[1::2], monday_rows]
    feeder.run(lambda df: quality.reconstruct_runs(df, warehouse), batches)
    assert_holds(layout.JOB_RUNS, "FROM ${stream_job_run_sessions}")


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, warehouse):
    table = warehouse.table("landing.things")
    df = spark.range(1)
    table.append(df, marks=MicroBatch(df, 0, "feed", "old").marks)
    with pytest.raises(RuntimeError, match="checkpoint"):
        MicroBatch(df, 0, "feed", "new").is_new_to(table)
