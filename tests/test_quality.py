import csv
import random
from datetime import datetime, timedelta
from io import StringIO
from itertools import groupby
from pathlib import Path

import pytest

from starforge.errors import QualityCheckError
from starforge.operators import checks
from starforge.operators.calendar import days
from starforge.operators.profile import profile_column_widths
from starforge.operators.streaks import find_failure_streaks
from starforge.plans.quality.gate import QualityGate, quality_log
from starforge.plans.quality.snapshots import publish_snapshots
from starforge.plans.reports.weekly_quality import filter_past_week, write_detail
from starforge.sources.tables import read_table, create_small_df
from tests.support import collect_multiset, jan

RUN_TIME = datetime(2026, 1, 2, 3, 4, 5, 6)


def collect_check_result(check_df):
    return tuple(
        check_df.select("check_status", "actual_1", "actual_2", "log_message").first()
    )


def both_checks(rows):
    return [checks.duplicate_rows(rows), checks.duplicate_keys(rows, ["id"])]


@pytest.fixture
def copies(spark):
    return create_small_df(spark, [(1, None)] * 3, "id bigint, name string")


def test_failed_gate_logs_all_checks_and_leaves_table_unchanged(
    spark, warehouse, copies
):
    table = warehouse.table("silver.things")
    table.replace(spark.range(1))
    gate = QualityGate(warehouse, "job", "Silver", RUN_TIME)
    with pytest.raises(QualityCheckError, match="Found 2 duplicate rows"):
        gate.publish(table, copies, both_checks)

    assert table.read().collect() == [(0,)]
    assert set(collect_multiset(quality_log(warehouse).read())) == {
        (
            RUN_TIME,
            "job",
            check_name,
            "Silver",
            "things",
            "N/A",
            "FAIL",
            2,
            None,
            0,
            message,
        )
        for check_name, message in [
            ("Duplicate Row Check", "Found 2 duplicate rows"),
            ("Duplicate Key Check", "Found 2 duplicate keys on ['id']"),
        ]
    }


def test_non_strict_gate_logs_failures_and_still_writes(warehouse, copies):
    table = warehouse.table("silver.things")
    gate = QualityGate(warehouse, "job", "Silver", raise_on_failure=False)
    gate.publish(table, copies, both_checks)
    assert table.read().count() == 3
    assert collect_multiset(quality_log(warehouse).read().select("check_status")) == {
        ("FAIL",): 2
    }


def test_audit_logs_one_row_per_group_without_raising(spark, warehouse):
    df = create_small_df(
        spark, [("a", 1), ("b", 1), ("b", 1)], "target_table_name string, id int"
    )
    results_df = checks.duplicate_keys(df, ["id"], by=["target_table_name"])
    QualityGate(warehouse, "job", "Audit", RUN_TIME).record(results_df)
    log_df = (
        quality_log(warehouse)
        .read()
        .select("run_time", "target_table_name", "check_status")
    )
    assert sorted(log_df.collect()) == [
        (RUN_TIME, "a", "PASS"),
        (RUN_TIME, "b", "FAIL"),
    ]


@pytest.mark.parametrize(("strict", "held"), [(True, [(1,)]), (False, [(2,), (2,)])])
def test_failing_snapshot_is_published_only_by_non_strict_gate(
    spark, warehouse, strict, held
):
    rows = [(jan(1), 1), (jan(2), 2), (jan(2), 2)]
    target_table = warehouse.table("landing.things")
    gate = QualityGate(warehouse, "job", "Landing", raise_on_failure=strict)
    publish_snapshots(
        create_small_df(spark, rows, "snapshot_date date, id int"), target_table, gate
    )
    assert target_table.read().collect() == held
    assert collect_multiset(quality_log(warehouse).read().select("check_status")) == {
        ("PASS",): 1,
        ("FAIL",): 1,
    }


def test_weekly_detail_is_sorted_across_output_files(
    spark, awkward_dir, warehouse, many_partitions
):
    detail_df = write_detail(
        warehouse, read_table(spark, awkward_dir, "quality_log"), jan(12)
    )
    report_dir = Path(
        warehouse.report("quality_weekly_detail").folder().removeprefix("file:")
    )
    csv_texts = [path.read_text() for path in sorted(report_dir.glob("*.csv"))]
    records = [
        record for text in csv_texts for record in csv.DictReader(StringIO(text))
    ]
    assert len(csv_texts) > 1
    assert [int(record["position"]) for record in records] == list(
        range(1, detail_df.count() + 1)
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash function skips nulls, so these two rows have the same hash.
    df = create_small_df(
        spark, [("x", None), (None, "x")], "`a.b` string, count string"
    )
    assert collect_check_result(checks.duplicate_rows(df)) == (
        "PASS",
        0,
        None,
        "No duplicate rows found",
    )


def test_empty_table_passes_duplicate_checks(copies):
    assert [
        collect_check_result(check_df)[:2] for check_df in both_checks(copies.limit(0))
    ] == [("PASS", 0)] * 2


def test_row_count_check_compares_source_and_target(spark):
    match_df, mismatch_df = (
        checks.row_count_match(spark.range(3), spark.range(n), "s") for n in (3, 0)
    )
    assert collect_check_result(match_df) == ("PASS", 3, 3, "Counts match (3)")
    assert collect_check_result(mismatch_df) == (
        "FAIL",
        3,
        0,
        "Mismatch: Source has 3, Target has 0",
    )


def test_date_range_check_fails_on_missing_date(spark):
    calendar_df = days(spark, jan(1), jan(5)).filter("day(date_actual) <> 3")
    result_df = checks.check_date_range_count(calendar_df, jan(1), jan(5))
    assert collect_check_result(result_df) == (
        "FAIL",
        4,
        5,
        "Mismatch: Generated 4 days, expected 5",
    )


def test_past_week_filter_starts_at_midnight_and_has_no_upper_bound(spark):
    run_times = [
        datetime(2025, 12, 31, 23, 59, 59),
        datetime(2026, 1, 1),
        datetime(2026, 1, 9),
    ]
    log_df = create_small_df(
        spark, [(run_time,) for run_time in run_times], "run_time timestamp_ntz"
    )
    assert [
        row.run_time for row in filter_past_week(log_df, jan(8)).collect()
    ] == run_times[1:]


def test_column_widths_fit_header_and_are_capped(spark):
    df = create_small_df(
        spark, [(None, -123, "🎬" * 60)], "nothing string, n int, long string"
    )
    assert set(collect_multiset(profile_column_widths(df))) == {
        ("nothing", 0, 9),
        ("n", 4, 6),
        ("long", 60, 50),
    }


def test_failure_streaks_are_merged_across_hour_boundaries(spark, many_partitions):
    rng = random.Random(3)
    results, expected = [], set()
    for key, failure_rate in enumerate([0.0, 0.2, 0.5, 0.95, 1.0]):
        minutes = sorted(rng.sample(range(3000), 300))
        series = [
            (RUN_TIME + timedelta(minutes=m), rng.random() < failure_rate)
            for m in minutes
        ]
        results += [(key, *result) for result in series]
        streaks = [
            list(streak) for _, streak in groupby(series, key=lambda result: result[1])
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], [(None, False)]]):
            if streak[0][1]:
                expected.add(
                    (key, streak[0][0], streak[-1][0], len(streak), next_streak[0][0])
                )

    results_df = create_small_df(
        spark, results, "key int, time timestamp_ntz, failed boolean"
    )
    assert sorted(
        find_failure_streaks(results_df, ["key"], "time", "failed").collect()
    ) == sorted(expected)
