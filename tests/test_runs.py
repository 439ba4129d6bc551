import shutil
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starforge import Warehouse, schemas
from starforge.errors import QualityCheckError
from starforge.operators.recurrence import expand_due_dates_between
from starforge.plans import layout
from starforge.plans.runs import inspection, queries
from starforge.plans.runs.daily import RunStopped, run_warehouse
from starforge.plans.runs.maintenance import open_warehouse
from starforge.plans.runs.scheduled import run_schedule
from starforge.plans.runs.start import import_tables
from starforge.plans.runs.steps import WarehouseRun, run_log
from starforge.plans.star.loads import import_keys
from starforge.plans.star.views import GOLD_VIEWS, view_name
from starforge.sources.tables import read_table, create_small_df
from tests.awkward_tables import write_table
from tests.plain_warehouse import ReferenceWarehouse, concatenated, merge
from tests.support import collect_multiset, entry, jan, make_page, run_sql


def build_reference_warehouse(data_dir, through=date.max):
    """Build the expected warehouse state, without Spark, from pages fetched through a date."""
    key_maps = (
        dict(run_sql(data_dir, f"FROM {name}")[1])
        for name in layout.KEY_TABLES.values()
    )
    reference = ReferenceWarehouse(
        run_sql(data_dir, "FROM release_history")[1], *key_maps
    )
    _, releases = run_sql(data_dir, "FROM ${ingest_releases}")
    for day in sorted({row[0] for row in releases if row[0] <= through}):
        reference.run(day, [row[1:] for row in releases if row[0] == day])
    return reference


def steps(*jobs):
    return [
        (step_id, job, None, None, None, True, None) for step_id, job in enumerate(jobs)
    ]


@pytest.fixture
def clashing_pages(spark):
    """A single day's page where film "a" has two conflicting entries with the same key."""
    html = make_page(
        [entry(film, "2026-03-01", title) for film, title in ["aX", "aY", "bZ"]]
    )
    return create_small_df(
        spark, [(1, "u", datetime(2026, 1, 12), html)], schemas.PAGES
    )


def test_daily_runs_match_reference_star_schema(spark, small_dir):
    expected = Counter(build_reference_warehouse(small_dir).overview())
    assert collect_multiset(queries.warehouse_daily_run(spark, small_dir)) == expected


def test_restarted_run_matches_reference_tables(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "one_day")
    _, pages = run_sql(
        awkward_dir, "FROM calendar_pages WHERE fetched_at < '2026-01-14'"
    )
    write_table(data_dir, "calendar_pages", pages)
    reference = build_reference_warehouse(data_dir)
    films = list(reference.overview())

    def get_dimension_stats(keys):
        return len(keys), max(keys.values())

    assert set(collect_multiset(queries.warehouse_run_restart(spark, data_dir))) == {
        ("landing", len(run_sql(data_dir, "FROM ${landing_replace}")[1]), None),
        ("history", len(reference.history), None),
        ("date_dim", 1107, 20280112),
        ("film_release_dim", *get_dimension_stats(reference.film_keys)),
        ("actor_dim", *get_dimension_stats(reference.actor_keys)),
        ("genre_dim", *get_dimension_stats(reference.genre_keys)),
        ("film_actor_bridge", sum(film[4] for film in films), None),
        ("film_genre_bridge", sum(film[5] for film in films), None),
        ("film_release_fact", len(films), None),
        ("check_log", 10, None),
    }


def test_sample_schedule_matches_reference_row_counts(spark, small_dir):
    reference = build_reference_warehouse(small_dir, through=jan(12))
    _, landing_rows = run_sql(
        small_dir, "FROM ${ingest_releases} WHERE snapshot_date = '2026-01-12'"
    )
    result_df = queries.scheduled_run(spark, small_dir).filter("table_rows IS NOT NULL")
    assert dict(result_df.select("notebook_path", "table_rows").collect()) == {
        "ingest": len(landing_rows),
        "merge": len(reference.history),
        "calendar": 1107,
        "films": len(reference.film_keys),
        "fact": len(reference.film_keys),
    }


def test_resumed_run_matches_uninterrupted_run(spark, warehouse, awkward_dir, tmp_path):
    pages_df = read_table(spark, awkward_dir, "calendar_pages")
    import_tables(warehouse, awkward_dir)
    with pytest.raises(RunStopped):
        run_warehouse(
            pages_df, warehouse, stop_before=lambda *step: step == (jan(14), "bridges")
        )
    reopened = Warehouse(spark, warehouse.location, catalog_prefix="new_session_")
    run_warehouse(pages_df, reopened)

    reference = build_reference_warehouse(awkward_dir)
    assert collect_multiset(reopened.table(layout.HISTORY).read()) == Counter(
        reference.history
    )
    assert collect_multiset(inspection.build_film_overview(reopened)) == Counter(
        reference.overview()
    )
    table_stats = {
        name: tuple(stats)
        for name, *stats in inspection.build_inventory(reopened).collect()
    }
    assert table_stats["check_log"] == (30, None)
    assert table_stats["date_dim"] == (1110, 20280115)
    assert table_stats["actor_dim"] == (
        len(reference.actor_keys),
        max(reference.actor_keys.values()),
    )
    assert all(
        spark.catalog.tableExists(view_name(reopened, name)) for name in GOLD_VIEWS
    )

    files_before = set(tmp_path.rglob("*"))
    run_warehouse(pages_df, reopened)
    assert set(tmp_path.rglob("*")) == files_before


def test_merge_is_not_repeated_after_crash_before_logging(
    warehouse, clashing_pages, monkeypatch
):
    original_record = WarehouseRun.record

    def crash_after_merge(run, step, *outcome):
        if step == "merge":
            raise SystemExit
        original_record(run, step, *outcome)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(WarehouseRun, "record", crash_after_merge)
        run_warehouse(clashing_pages, warehouse)
    with pytest.raises(RunStopped):
        run_warehouse(
            clashing_pages, warehouse, stop_before=lambda _, step: step == "calendar"
        )
    assert warehouse.table(layout.HISTORY).read().count() == 3


def test_failed_step_leaves_downstream_tables_untouched(
    spark, warehouse, clashing_pages
):
    duplicate_keys_df = create_small_df(spark, [("a", 1), ("b", 1)], schemas.FILM_KEYS)
    import_keys(warehouse, layout.FILM_DIM, duplicate_keys_df)
    with pytest.raises(QualityCheckError):
        run_warehouse(clashing_pages, warehouse, jan(12))

    statuses = dict(run_log(warehouse).read().select("step", "status").collect())
    succeeded = dict.fromkeys(["ingest", "merge", "calendar"], "SUCCESS")
    assert statuses == {**succeeded, "films": "FAILED"}
    assert not warehouse.table(layout.ACTOR_DIM).exists()
    assert not warehouse.table(layout.RELEASE_FACT).exists()


def test_failed_day_can_be_reingested_and_date_order_is_enforced(
    warehouse, clashing_pages
):
    run_warehouse(clashing_pages.withColumn("html", F.lit("")), warehouse)
    assert not warehouse.table(layout.LANDING).exists()
    with pytest.raises(RunStopped):
        run_warehouse(
            clashing_pages,
            warehouse,
            jan(12),
            stop_before=lambda _, step: step == "merge",
        )
    assert warehouse.table(layout.LANDING).read().count() == 3
    assert warehouse.table(layout.INGEST_REJECTS).read().isEmpty()

    with pytest.raises(RunStopped, match="merge of 2026-01-12"):
        run_warehouse(clashing_pages, warehouse, jan(13), stop_before=lambda *_: True)
    with pytest.raises(ValueError, match="cannot go back"):
        run_warehouse(clashing_pages, warehouse, jan(11))


def test_selects_rules_due_on_last_saturday_of_february(spark):
    due = [
        ("weekly", 6, True),
        ("Monthly", 28, True),
        (None, None, True),
        ("DAILY", 99, True),
    ]
    not_due = [
        ("MONTHLY", 31, True),
        ("WEEKLY", None, True),
        ("YEARLY", 6, True),
        ("", 6, True),
    ]
    not_due += [("DAILY ", 0, True), ("DAILY", 0, False), ("DAILY", 0, None)]
    schema = "job_frequency string, schedule_number int, is_active boolean"
    rules_df = create_small_df(spark, due + not_due, schema)
    saturday = date(2026, 2, 28)
    assert (
        expand_due_dates_between(rules_df, saturday, saturday)
        .select(rules_df.columns)
        .collect()
        == due
    )


def test_schedule_runs_in_order_and_stops_at_first_failure(
    spark, warehouse, clashing_pages
):
    schedule_rows = steps(
        "merge", "fact", "ingest", "merge", "calendar", "quality", "Films", "films"
    )
    schedule_rows.append((-1, "films", None, "WEEKLY", 5, True, None))
    outcome = run_schedule(
        create_small_df(spark, reversed(schedule_rows), schemas.SCHEDULE),
        clashing_pages,
        warehouse,
        jan(12),
    )

    assert outcome.failed
    assert sorted(outcome.steps.collect()) == [
        (-1, "films", "NOT_DUE", None, None),
        (0, "merge", "SUCCESS", 1, 0),
        (1, "fact", "SUCCESS", 2, 0),
        (2, "ingest", "SUCCESS", 3, 3),
        (3, "merge", "SUCCESS", 4, 3),
        (4, "calendar", "SUCCESS", 5, 1107),
        (5, "quality", "SUCCESS", 6, None),
        (6, "Films", "FAILED", 7, None),
        (7, "films", "NOT_RUN", 8, None),
    ]
    assert run_log(warehouse).read().count() == 8
    assert warehouse.report("quality_weekly_summary").read().collect() == [("PASS", 2)]


def test_schedule_rerun_merges_idempotently(spark, warehouse, clashing_pages):
    schedule_df = create_small_df(spark, steps("ingest", "merge"), schemas.SCHEDULE)
    for _ in range(2):
        run_schedule(schedule_df, clashing_pages, warehouse, jan(12))
    assert warehouse.table(layout.HISTORY).read().count() == 3

    refetched_df = clashing_pages.withColumn(
        "html", F.lit(make_page([entry("c", "2026-03-01")]))
    )
    run_schedule(schedule_df, refetched_df, warehouse, jan(12))
    assert warehouse.table(layout.HISTORY).read().count() == 4

    log_rows = run_log(warehouse).read().orderBy("started_at").collect()
    assert all(
        row.seconds == (row.ended_at - row.started_at).total_seconds()
        for row in log_rows
    )
    assert all(
        a.started_at < a.ended_at < b.started_at for a, b in zip(log_rows, log_rows[1:])
    )


def test_configured_run_applies_merge_rules_and_view_specs(spark, small_dir):
    reference, film_history = build_reference_warehouse(small_dir), []
    _, releases = run_sql(small_dir, "FROM ${ingest_releases}")
    for day in sorted({row[0] for row in releases}):
        landing_rows = [row[1:] for row in releases if row[0] == day]
        film_history = merge(
            film_history,
            [(r[3], *r[:3], *r[4:]) for r in landing_rows],
            day,
            concatenated,
        )
    films = list(reference.overview())
    current_count = sum(row[-1] for row in reference.history)

    rows = queries.configured_warehouse_run(spark, small_dir).collect()

    assert {tuple(row) for row in rows if row.merge_key} == {
        (
            "bronze",
            "release_history",
            "uk_release_id",
            len(reference.history),
            current_count,
        ),
        (
            "bronze",
            "film_history",
            "imdb_id_ref",
            len(film_history),
            sum(row[-1] for row in film_history),
        ),
    }
    assert {row[:2]: row.row_count for row in rows if not row.merge_key} == {
        ("silver", "date_dim"): 1109,
        ("silver", "film_release_dim"): len(films),
        ("silver", "actor_dim"): len(reference.actor_keys),
        ("silver", "genre_dim"): len(reference.genre_keys),
        ("silver", "film_actor_bridge"): sum(film[4] for film in films),
        ("silver", "film_genre_bridge"): sum(film[5] for film in films),
        ("silver", "film_release_fact"): len(films),
        ("gold", "Open Listings"): current_count,
        ("gold", "Listing Years"): sum(
            (row[4] or "").startswith("https:") for row in landing_rows
        ),
        ("gold", "Failed Checks"): 0,
        ("gold", "Performer Keys"): len(reference.actor_keys),
        ("gold", "Silent Era"): 0,
        ("gold", "Kinds"): len(reference.genre_keys),
    }


def test_configured_views_persist_across_sessions(spark, warehouse, clashing_pages):
    specs = [
        (1, "Film List", "landing", "release_snapshots", "snapshot_date", "Day", None),
        (
            2,
            "film_list",
            "bronze",
            "release_history",
            "movie_title",
            "Title",
            "movie_title > 'Y'",
        ),
    ]
    specs_df = create_small_df(spark, specs, schemas.VIEW_SPECS)
    run_warehouse(clashing_pages, warehouse, view_specs=specs_df)

    reopened = open_warehouse(spark.newSession(), warehouse.location, "later_")

    assert collect_multiset(reopened.spark.table("later_gold.film_list")) == {
        (jan(12),): 3
    }
    assert reopened.spark.table(view_name(reopened, "film_list")).collect() == [("Z",)]
    assert reopened.spark.table("later_main.run_log").count() == 8
