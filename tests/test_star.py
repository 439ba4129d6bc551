import csv
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from starforge import schemas
from starforge.errors import QualityCheckError
from starforge.operators import scd2, star
from starforge.operators.calendar import build_calendar_dimension, days
from starforge.plans import layout
from starforge.plans.films import get_current_films
from starforge.plans.quality.gate import quality_log
from starforge.plans.reports.releases import write_upcoming_report
from starforge.plans.star import views
from starforge.plans.star.loads import (
    ACTORS,
    StarLoader,
    import_keys,
    read_film_dimension,
)
from starforge.plans.star.queries import configured_views_publish
from starforge.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_history_df,
    jan,
    listing,
    run_sql,
)


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    calendar_df = build_calendar_dimension(
        spark, date(2025, 12, 29), date(2027, 1, 3), jan(2)
    )
    rows = calendar_df.select(
        "year_actual", "week_of_year", "day_name", "month_offset"
    ).collect()
    assert (rows[0], rows[-1]) == ((2025, 1, "Monday", -1), (2027, 53, "Sunday", 12))
    assert days(spark, jan(5), jan(1)).isEmpty()


def test_array_items_are_not_split_on_commas(spark):
    df = create_small_df(
        spark, [(["Sam Doe, Jr.", " Ann", "Ann", "", None],)], "cast array<string>"
    )
    assert star.explode_list_items(df, "cast", "name").collect() == [
        ("Sam Doe, Jr.",),
        ("Ann",),
    ]


def test_reverted_release_date_is_stale_unless_history_is_keyed_by_film(spark):
    rows = [
        (*listing("f", jan(release)), jan(day))
        for day, release in [(1, 20), (2, 27), (3, 20)]
    ]
    snapshots_df = create_small_df(spark, rows, f"{schemas.LANDING}, day date")
    for key, expected in [("uk_release_id", jan(27)), ("imdb_id_ref", jan(20))]:
        history_df = scd2.merge_snapshots(None, snapshots_df, [key], "day")
        assert get_current_films(history_df).first().release_date == expected


def test_loads_skip_missing_and_empty_input(spark, warehouse):
    loader = StarLoader(warehouse)
    import_keys(
        warehouse,
        layout.FILM_DIM,
        create_small_df(spark, [("f", 1)], schemas.FILM_KEYS),
    )
    assert loader.load_films(None) is None
    assert loader.load_films(make_history_df(spark, [])) is None
    assert read_film_dimension(warehouse) is None
    history_df = make_history_df(spark, [listing("f", jan(9))])
    for films_df in (None, history_df.limit(0)):
        assert loader.load_names(ACTORS, ACTORS.split(films_df)) is None
        assert (
            loader.load_bridge(ACTORS, ACTORS.split(films_df), names=history_df) is None
        )
        assert loader.load_fact(history_df, films_df) is None
    assert write_upcoming_report(warehouse, jan(1)) is None
    assert warehouse.table(layout.FILM_DIM).read().collect() == [("f", 1)]


def test_removing_all_actors_empties_dimension_and_bridge(spark, warehouse):
    for cast, expected_dim, expected_bridge in [
        ("Ann, Ann ", [("Ann", 1)], [(7, 1)]),
        (None, [], []),
    ]:
        films_df = create_small_df(
            spark, [(7, cast)], "sk_film_release bigint, cast_members string"
        )
        StarLoader(warehouse).load_lists(films_df)
        assert warehouse.table(layout.ACTOR_DIM).read().collect() == expected_dim
        assert warehouse.table(layout.ACTOR_BRIDGE).read().collect() == expected_bridge
    assert not warehouse.table(layout.GENRE_DIM).exists()


def test_film_dimension_omits_attributes_missing_from_history(spark, warehouse):
    history_df = make_history_df(spark, [listing("f", jan(9))]).drop(
        "poster_url", "cast_members"
    )
    films_df = StarLoader(warehouse).load_films(history_df)
    assert films_df.columns == [
        "imdb_id_ref",
        "movie_title",
        "genres",
        "sk_film_release",
    ]


def test_dimension_with_duplicate_surrogate_key_is_not_published(spark, warehouse):
    duplicate_keys_df = create_small_df(spark, [("a", 1), ("b", 1)], schemas.FILM_KEYS)
    import_keys(warehouse, layout.FILM_DIM, duplicate_keys_df)
    with pytest.raises(QualityCheckError, match="sk_film_release"):
        StarLoader(warehouse).load_films(
            make_history_df(spark, [listing(f, jan(9)) for f in "ab"])
        )
    assert collect_multiset(
        warehouse.table(layout.FILM_DIM).read()
    ) == collect_multiset(duplicate_keys_df)


def test_upcoming_report_is_sorted_and_limited_to_calendar_range(spark, warehouse):
    offsets = {"past": -1, "beyond": 731, "last": 730, "today_b": 0, "today_a": 0}
    history_df = make_history_df(
        spark, [listing(f, jan(2) + timedelta(n)) for f, n in offsets.items()]
    )
    loader = StarLoader(warehouse)
    loader.load_calendar(jan(2))
    assert loader.load_fact(history_df, loader.load_films(history_df)).count() == len(
        offsets
    )

    write_upcoming_report(warehouse, jan(2))
    report_dir = Path(
        warehouse.report("upcoming_releases").folder().removeprefix("file:")
    )
    (csv_path,) = report_dir.glob("*.csv")
    reader = csv.DictReader(csv_path.read_text().splitlines())
    assert [(row["imdb_id_ref"], row["release_date"]) for row in reader] == [
        ("today_a", "02-Jan-2026"),
        ("today_b", "02-Jan-2026"),
        ("last", "02-Jan-2028"),
    ]


def test_gold_views_reflect_subsequent_loads(spark, warehouse):
    loader = StarLoader(warehouse)
    loader.load_films(make_history_df(spark, [listing("f", jan(9), "Before")]))
    assert views.publish_gold_views(warehouse) == ["Film Dimension"]
    titles_query = (
        f"SELECT `Movie Title` FROM {views.view_name(warehouse, 'Film Dimension')}"
    )
    assert spark.sql(titles_query).collect() == [("Before",)]
    loader.load_films(make_history_df(spark, [listing("f", jan(9), "After")]))
    assert spark.sql(titles_query).collect() == [("After",)]


def test_publishing_reports_each_view_spec_and_keeps_last_valid_definition(
    spark, warehouse
):
    source_df = create_small_df(
        spark, [(1, "a"), (2, None), (2, None)], "id int, name string"
    )
    warehouse.table("silver.things").replace(source_df)
    specs = [
        ("My View", "things", "id", "Id", ""),
        ("My View", "things", "id * 2 | name", ' "Twice (x2)" |"a.`b`"', "id > 1"),
        ("My View", "things", "name || name", "Doubled", None),
        ("My View", "things", None, "Id", None),
        ("My View", "things", "unknown", "X", None),
        ("My View", "things", "id", "Id", "id >"),
        ("My View", "things", "id", "Shown", "Shown > 1"),
        ("My View", "things", "CAST(name AS INT)", "Number", None),
        ("My View", "nowhere", "id", "Id", None),
        (None, "things", "id", "Id", None),
        ("Vue été", "things", "id|name|1", "Same|same|", "false"),
    ]
    numbered_specs = [
        (n, name, "silver", *rest) for n, (name, *rest) in enumerate(specs, start=1)
    ]
    specs_df = create_small_df(spark, reversed(numbered_specs), schemas.VIEW_SPECS)

    outcomes = (
        views.publish_configured_views(warehouse, specs_df).drop("view_name").collect()
    )
    assert outcomes == [
        (1, "CREATED", 1, "Id", 3, 3),
        (2, "CREATED", 1, "Twice (x2)", 2, 2),
        (2, "CREATED", 2, "a.`b`", 2, 0),
        *((line, "SKIPPED", 0, None, None, None) for line in (3, 4)),
        *((line, "FAILED", 0, None, None, None) for line in range(5, 11)),
        *(
            (11, "CREATED", n, name, 0, 0)
            for n, name in enumerate(["Same", "same", ""], start=1)
        ),
    ]
    view_df = spark.table(views.view_name(warehouse, "My View"))
    assert (view_df.columns, view_df.collect()) == (
        ["Twice (x2)", "a.`b`"],
        [(4, None), (4, None)],
    )


def test_view_can_select_from_log_table(spark, warehouse):
    quality_log(warehouse).note([{"check_status": "FAIL"}])
    spec = (1, "Statuses", "main", "quality_log", "check_status", "Status", None)
    views.publish_configured_views(
        warehouse, create_small_df(spark, [spec], schemas.VIEW_SPECS)
    )
    quality_log(warehouse).note([{"check_status": "PASS"}])
    assert set(
        collect_multiset(spark.table(views.view_name(warehouse, "Statuses")))
    ) == {("FAIL",), ("PASS",)}


def test_sample_view_specs_match_duckdb_results(spark, small_dir):
    def get_expected_outcome(table, source_columns, target_columns, condition):
        if None in (source_columns, target_columns) or source_columns.count(
            "|"
        ) != target_columns.count("|"):
            return [("SKIPPED", 0, None, None, None)]
        count_exprs = ", ".join(
            f"count({expr})" for expr in ["*", *source_columns.split("|")]
        )
        try:
            query = f"SELECT {count_exprs} FROM {table} WHERE {condition or 'true'}"
            _, [(row_count, *non_null_counts)] = run_sql(small_dir, query)
        except duckdb.Error:
            return [("FAILED", 0, None, None, None)]
        names = [name.replace('"', "").strip() for name in target_columns.split("|")]
        return [
            ("CREATED", i + 1, name, row_count, non_null_counts[i])
            for i, name in enumerate(names)
        ]

    _, specs = run_sql(small_dir, "FROM view_specs")
    expected = [
        (line, name, *row)
        for line, name, _, *spec in specs
        for row in get_expected_outcome(*spec)
    ]
    assert_same_rows(configured_views_publish(spark, small_dir).collect(), expected)


def test_reads_view_specs_from_csv(spark, tmp_path):
    csv_path = tmp_path / "views.csv"
    with pytest.raises(AnalysisException):
        views.read_view_specs(spark, str(csv_path))
    csv_path.write_text(
        "target_view_name,source_schema,source_table,"
        "source_columns,target_columns,filter_condition\n"
        '"My View",silver,things,id|name,id|"Shown Name",\n'
        'Other,silver,things,"coalesce(name, \'?\')","""Name""",id > 1\n'
    )
    assert views.read_view_specs(spark, str(csv_path)).collect() == [
        (1, "My View", "silver", "things", "id|name", 'id|"Shown Name"', None),
        (2, "Other", "silver", "things", "coalesce(name, '?')", '"Name"', "id > 1"),
    ]
