"""Test jobs on a persisted warehouse against the reference model and hand-computed rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from starforge.plans import layout
from starforge.plans.history.merge import overwrite_history
from starforge.plans.quality.gate import quality_log
from starforge.plans.reports import weekly_quality
from starforge.plans.runs import maintenance, queries
from starforge.plans.star.loads import StarLoader
from starforge.schemas import HISTORY, SNAPSHOTS
from starforge.sources.tables import create_small_df
from starforge.sources.workbook import read_sheets
from tests.awkward_tables import write_table
from tests.plain_warehouse import concatenated, merge
from tests.support import collect_multiset, current, jan, listing, run_sql


def dec(day):
    return date(2025, 12, day)


def write_inputs(data_dir, history):
    write_table(data_dir, "release_history", history)
    write_table(data_dir, "film_keys", [("kept", 7)])
    write_table(data_dir, "actor_keys", [])
    write_table(data_dir, "genre_keys", [])


def compact_history_reference(history):
    intervals_by_content = defaultdict(list)
    for *content, start, end, is_current in sorted(
        history, key=lambda version: version[-3]
    ):
        intervals, end = intervals_by_content[tuple(content)], end or date.max
        if start <= end and intervals and start - timedelta(1) <= intervals[-1][1]:
            intervals[-1] = (
                intervals[-1][0],
                max(intervals[-1][1], end),
                intervals[-1][2] or is_current,
            )
        elif start <= end:
            intervals.append((start, end, is_current))
    return [
        (*content, start, None if end == date.max else end, is_current)
        for content, intervals in intervals_by_content.items()
        for start, end, is_current in intervals
    ]


def test_history_after_maintenance_matches_on_time_snapshot_loads(spark, awkward_dir):
    _, history = run_sql(awkward_dir, "FROM release_history")
    _, snapshot_rows = run_sql(awkward_dir, "FROM release_snapshots")
    snapshot_dates = sorted({row[7] for row in snapshot_rows})
    for day in snapshot_dates:
        history = (
            compact_history_reference(history) if day == snapshot_dates[-1] else history
        )
        history = merge(
            history,
            [row[:7] for row in snapshot_rows if row[7] == day],
            day,
            concatenated,
        )
    assert collect_multiset(
        queries.warehouse_upkeep_run(spark, awkward_dir)
    ) == Counter(history)


def test_history_repair_and_compaction_are_idempotent(spark, warehouse):
    rows = [
        (*listing("f", jan(9), title), jan(2), datetime(2026, 1, 5)) for title in "AAB"
    ]
    history_table = warehouse.table(layout.HISTORY)
    versions = []
    for _ in range(2):
        maintenance.repair_history(warehouse, create_small_df(spark, rows, SNAPSHOTS))
        maintenance.compact_history(warehouse)
        versions.append(history_table.version())
    assert versions[0] == versions[1]
    assert collect_multiset(history_table.read()) == Counter(
        current(row[:7], jan(2)) for row in rows[1:]
    )


def test_rollback_reports_outcome_per_film(spark, tmp_path):
    history = [
        current(listing("kept", jan(9), cast="A")),
        (*listing("reverted", jan(9), poster="", cast="A, B"), dec(1), dec(24), False),
        current(listing("reverted", jan(16), cast="A"), dec(25)),
        (*listing("restored", jan(9)), dec(1), dec(30), False),
        (*listing("closed", jan(9)), dec(1), dec(23), False),
        current(listing("removed", jan(2)), dec(31)),
    ]
    write_inputs(tmp_path, history)
    assert set(collect_multiset(queries.warehouse_rollback(spark, tmp_path))) == {
        ("kept", 7, "KEPT", 20260109, 20260109, 1, 1),
        ("removed", 8, "REMOVED", 20260102, None, 0, None),
        ("reverted", 9, "REVERTED", 20260116, 20260109, 1, 2),
        ("restored", 10, "RESTORED", None, 20260109, None, 0),
    }


def test_repeated_full_rollback_empties_star_schema_and_quarantines_once(
    spark, warehouse
):
    version = current(listing("f", jan(9), genres="G", cast="A"), dec(30))
    history_df = overwrite_history(
        warehouse.table(layout.HISTORY), create_small_df(spark, [version], HISTORY)
    )
    StarLoader(warehouse).load_all(history_df, jan(1))
    for _ in range(2):
        maintenance.roll_back(warehouse, dec(24))
    assert collect_multiset(warehouse.table(layout.ROLLED_BACK_VERSIONS).read()) == {
        version: 1
    }
    non_empty_tables = [
        table.name for table in warehouse.tables() if not table.read().isEmpty()
    ]
    assert non_empty_tables == [layout.ROLLED_BACK_VERSIONS, layout.DATE_DIM]


def test_reopened_warehouse_is_queryable_through_views(spark, tmp_path):
    films = [
        listing("a", jan(9), poster="http://x", genres="Drama", cast="Zoe, Bo"),
        listing("b", date(2026, 3, 31), poster="HTTP://x", genres="Action", cast="Zoe"),
        listing("c", date(2026, 4, 1)),
        listing("d", date(2031, 1, 1), cast="Far"),
    ]
    write_inputs(tmp_path, list(map(current, films)))
    stats_by_quarter = {
        row[:2]: row[2:] for row in queries.warehouse_reopen(spark, tmp_path).collect()
    }
    assert stats_by_quarter.pop((2026, 1)) == (2, 1, 2, 2, "Zoe", "Action")
    assert stats_by_quarter.pop((2026, 2)) == (1, 0, 0, 0, None, None)
    assert list(stats_by_quarter.values()) == [(0, 0, 0, 0, None, None)] * 8


def test_quality_report_overwrites_previous_report_and_round_trips(
    spark, warehouse, tmp_path
):
    report_path = str(tmp_path / "report")
    weekly_quality.publish_report(warehouse, jan(12), report_path)
    empty_summary_df = weekly_quality.describe_report(spark, report_path)
    assert collect_multiset(empty_summary_df.select("row_count", "filled_count")) == {
        (0, 0): 7
    }

    rows = [
        (
            datetime(2026, 1, 13, 1, 2, 3, 4),
            "c",
            "t",
            "FAIL",
            'a "long"\nline' + "." * 60,
        ),
        (datetime(2026, 1, 5), "c", "t", "", ""),
        (datetime(2026, 1, 5), "c", "t", None, None),
        (datetime(2026, 1, 4, 23, 59), "c", "t", "PASS", "too old"),
    ]
    columns = ("run_time", *weekly_quality.DETAIL_COLUMNS)
    quality_log(warehouse).note([dict(zip(columns, row)) for row in rows])
    weekly_quality.publish_report(warehouse, jan(12), report_path)

    assert collect_multiset(
        read_sheets(spark, report_path)["Detailed Logs"]
    ) == Counter(rows[:3])
    assert sorted(weekly_quality.describe_report(spark, report_path).collect()) == [
        ("Dashboard", 1, "check_status", 2, 2, 2, 14),
        ("Dashboard", 2, "count", 2, 2, 1, 7),
        ("Detailed Logs", 1, "run_time", 3, 3, 2, 28),
        ("Detailed Logs", 2, "check_name", 3, 3, 1, 12),
        ("Detailed Logs", 3, "target_table_name", 3, 3, 1, 19),
        ("Detailed Logs", 4, "check_status", 3, 2, 2, 14),
        ("Detailed Logs", 5, "log_message", 3, 2, 2, 50),
    ]
