from collections import Counter

import pytest

from starforge.cli import main
from starforge.plans import layout
from tests.awkward_tables import write_table
from tests.support import collect_multiset, run_sql


@pytest.fixture
def run(warehouse):
    """Provide a function that runs the CLI on the test warehouse and returns its exit code."""
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--catalog-prefix",
        warehouse.catalog_prefix,
    ]
    return lambda *args: main([*map(str, args), *warehouse_args])


def test_schedule_exit_code_reports_failure(run, small_dir, tmp_path):
    input_args = ["--pages", f"{small_dir}/calendar_pages.parquet"]
    input_args += ["--control", tmp_path / "run_steps.parquet"]
    for job, exit_code in [("ingest", 0), ("unknown", 1)]:
        write_table(tmp_path, "run_steps", [(1, job, None, None, None, True, None)])
        assert run("schedule", "--run-date", "2026-01-12", *input_args) == exit_code


def test_ingested_snapshots_are_merged_only_once(run, warehouse, small_dir, tmp_path):
    assert run("ingest", "--pages", f"{small_dir}/calendar_pages.parquet") == 0
    table_args = ["--source", layout.LANDING_SNAPSHOTS, "--target", layout.HISTORY]
    assert run("merge", *table_args, "--key", "uk_release_id") == 0
    merged_version = warehouse.table(layout.HISTORY).version()

    rule = (
        "landing",
        "release_snapshots",
        "bronze",
        "release_history",
        "uk_release_id",
        "SCD2",
    )
    write_table(tmp_path, "merge_rules", [rule])
    assert run("merge-rules", "--rules", tmp_path / "merge_rules.parquet") == 0
    assert (
        merged_version and warehouse.table(layout.HISTORY).version() == merged_version
    )


def test_stream_resumes_without_duplicating_rows(run, warehouse, small_dir):
    for _ in range(2):
        assert run("stream", "stream_job_run_sessions", "--data", small_dir) == 0
    _, expected = run_sql(small_dir, "FROM ${stream_job_run_sessions}")
    assert collect_multiset(
        warehouse.table(layout.JOB_RUNS).read().drop("week")
    ) == Counter(expected)


def test_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    output_path = f"{tmp_path}/result"
    assert (
        main(
            ["query", "row_fingerprints", "--data", small_dir, "--output", output_path]
        )
        == 0
    )
    _, expected = run_sql(small_dir, "FROM ${row_fingerprints}")
    assert collect_multiset(spark.read.parquet(output_path)) == Counter(expected)


def test_maintenance_and_sql_commands_run_on_persisted_warehouse(
    run, small_dir, tmp_path, capsys
):
    assert run("repair", "--late-rows", f"{small_dir}/release_snapshots.parquet") == 0
    assert (
        run("compact")
        == run("roll-back", "--last-good-date", "2026-01-03")
        == run("views")
        == 0
    )
    assert (
        run(
            "quality-report",
            "--run-date",
            "2026-01-12",
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert len(list(tmp_path.glob("report/edition-*/*"))) == 3

    capsys.readouterr()
    statement = "SELECT max(valid_from_uda) AS last FROM anew_bronze.release_history"
    location = str(tmp_path / "warehouse")
    assert (
        main(["sql", statement, "--warehouse", location, "--catalog-prefix", "anew_"])
        == 0
    )
    assert capsys.readouterr().out == "last\n2026-01-03\n"
