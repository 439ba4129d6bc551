"""Query tests on small inputs with manually computed expected results."""

import random
from datetime import date, datetime, timedelta

import pytest

from starforge.registry import all_queries
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, current, entry, jan, listing, make_page

QUERIES = all_queries()
MARCH, APRIL, MAY = (date(2026, month, 1) for month in (3, 4, 5))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return [
            tuple(row) for row in QUERIES[query_name](spark, str(tmp_path)).collect()
        ]

    return run_query


def sep(day):
    return date(2025, 8, 31) + timedelta(day)


def version(row, start, end=None, is_current=None):
    return (*row, start, end, end is None if is_current is None else is_current)


def seen(row, *days):
    return [(*row, jan(day), datetime(2026, 1, day)) for day in days]


def make_log_row(
    day, hour=0, job="job", table="t", source="N/A", status="PASS", size=None
):
    timestamp = datetime(2026, 1, day, hour)
    return (
        timestamp,
        job,
        "Row Count Match",
        None,
        table,
        source,
        status,
        None,
        size,
        0,
        None,
    )


def step(step_id, job, frequency=None, schedule_day=None, active=True, layer="silver"):
    return (step_id, job, None, frequency, schedule_day, active, layer)


def films(*rows):
    return [
        current(listing(f"f{n}", day, genres=g, cast=c))
        for n, (day, g, c) in enumerate(rows)
    ]


def test_films_as_of(run):
    a, b = listing("a", MARCH), listing("b", MARCH)
    selected = [version(a, sep(2), sep(30), False), version(b, sep(30), sep(40))]
    excluded = [
        version(a, sep(1)),
        version(a, sep(3), sep(29), True),
        version(a, sep(31)),
    ]
    excluded += [version(b, sep(30)), version(listing(None, MARCH), sep(1))]
    excluded += [version(listing("c", MARCH), sep(30), sep(29))]
    assert_same_rows(
        run("films_as_of", release_history=selected + excluded),
        [r[:9] for r in selected],
    )


def test_history_attribute_changes(run):
    history = [
        version(listing("a", MARCH, "T"), sep(1)),
        version(listing("a", MARCH, "never valid"), sep(2), sep(1)),
        version(listing("a", MARCH, "A"), sep(5)),
        version(listing("a", MARCH, "t", poster=""), sep(5)),
    ]
    key = "a_2026-03-01", sep(5)
    expected = [(*key, "movie_title", "T", "t", 4), (*key, "poster_url", None, "", 4)]
    assert_same_rows(
        run("history_attribute_changes", release_history=history), expected
    )


def test_history_daily_activity(run):
    a = listing("a", MARCH)
    history = [version(a, sep(1), sep(2))] * 2 + [
        version(a, sep(3), sep(2)),
        version(a, sep(5)),
    ]
    history += [version(listing(None, MARCH), sep(2), sep(3), True)]
    counts = [(2, 0, 2, 1), (1, 2, 3, 1), (0, 1, 1, 0), (0, 0, 0, 0), (1, 0, 1, 1)]
    expected = [(sep(day), *row) for day, row in enumerate(counts, start=1)]
    assert_same_rows(run("history_daily_activity", release_history=history), expected)


def test_history_integrity_audit(run):
    valid, a, b = (listing(film, MARCH) for film in "sab")
    history = [version(valid, sep(1), sep(9)), version(valid, sep(10))]
    history += [
        version(a, sep(1), sep(2)),
        version(a, sep(6)),
        version(a, sep(8), sep(20), True),
    ]
    history += [version(b, sep(3), sep(2))]
    expected = [(a[0], 2, 1, 0, 3, 3), (b[0], 0, 0, 1, 0, 0)]
    assert_same_rows(run("history_integrity_audit", release_history=history), expected)


def test_month_end_slate(run):
    november = date(2025, 11, 30)
    december = date(2025, 12, 31)
    history = [
        version(listing(film, APRIL), november) for film in ("kept", "later", "earlier")
    ]
    history += [
        version(listing("later", MAY), december),
        version(listing("out", november), november),
    ]
    history += [version(listing("earlier", december), december)]
    history += [version(listing("gone", APRIL), november, november)]
    expected = [
        (november, APRIL, 4, 1, 1, 1),
        (december, APRIL, 1, 1, 0, 0),
        (december, MAY, 1, 1, 0, 0),
    ]
    assert_same_rows(run("month_end_slate", release_history=history), expected)


def test_release_reschedules(run):
    announcements = [(1, APRIL), (2, APRIL), (3, MARCH), (3, MAY), (4, MARCH)]
    history = [
        version(listing(f, day), sep(n), sep(n))
        for n, day in announcements
        for f in ("a", None)
    ]
    expected = [
        ("a", sep(3), APRIL, MAY, 30, 1, 30),
        ("a", sep(4), MAY, MARCH, -61, 2, -31),
    ]
    assert_same_rows(run("release_reschedules", release_history=history), expected)


def test_stale_current_releases(run):
    releases = [listing(film, MARCH) for film in ("listed", "respelled", "moved", None)]
    history = [
        *map(current, releases),
        current(listing("past", jan(1))),
        current(listing("due", jan(2))),
    ]
    snapshots = (
        seen(releases[0], 2)
        + seen(("other", *releases[1][1:]), 2)
        + seen(releases[2], 1)
    )
    snapshots += seen(listing("moved", MAY), 2) + seen(listing(None, MAY), 2)
    assert_same_rows(
        run(
            "stale_current_releases",
            release_history=history * 2,
            release_snapshots=snapshots,
        ),
        [
            (releases[1][0], "respelled", MARCH, "RESPELLED", MARCH, None),
            (releases[2][0], "moved", MARCH, "MOVED", MAY, jan(1)),
            (releases[3][0], None, MARCH, "UNLISTED", None, None),
            ("due_2026-01-02", "due", jan(2), "UNLISTED", None, None),
        ],
    )


def test_snapshot_change_feed(run):
    rows = seen(listing("same", MAY), 1, 3, 3) + seen(listing("new", MAY), 3)
    rows += seen(listing("c", MAY, poster=""), 1) + seen(
        listing("c", MAY, genres=""), 3, 3
    )
    rows += seen(listing("out", jan(2)), 1) + seen(listing("pulled", jan(3)), 1)
    changes = [("new_2026-05-01", "ADDED", 0, 1), ("c_2026-05-01", "CHANGED", 1, 2)]
    changes += [
        ("out_2026-01-02", "RELEASED", 1, 0),
        ("pulled_2026-01-03", "REMOVED", 1, 0),
    ]
    expected = [(jan(3), key, jan(1), *rest) for key, *rest in changes]
    assert_same_rows(run("snapshot_change_feed", release_snapshots=rows), expected)


def test_user_state_history(run):
    states = [(1, "x"), (1, "view"), (3, "view"), (5, None), (6, None), (8, "View")]
    events = [
        (n, datetime(2026, 1, day), 7, state) for n, (day, state) in enumerate(states)
    ]
    events += [(90, None, 7, "lost"), (91, datetime(2026, 1, 1), None, "lost")]
    expected = [
        ("view", jan(1), jan(4), False),
        (None, jan(5), jan(7), False),
        ("View", jan(8), None, True),
    ]
    assert_same_rows(
        run("user_state_history", events=events), [(7, *row) for row in expected]
    )


def test_film_history_backfill(run):
    a, b = listing("f", MARCH), listing("f", MAY)
    snapshots = seen(a, 1, 2, 4, 7, 9) + seen(b, 4) + seen(listing(None, MAY), 1)
    expected = [
        version(a, jan(1), jan(3)),
        version(b, jan(4), jan(6)),
        version(a, jan(7)),
    ]
    assert_same_rows(
        run("film_history_backfill", release_snapshots=snapshots), expected
    )


def test_credit_history_bridge(run):
    history = [version(listing("f", MARCH, cast="A, B"), sep(1))]
    history += [version(listing("f", MAY, cast="B, C"), sep(5), sep(7))] * 2
    intervals = [
        ("A", 1, sep(1), sep(4)),
        ("A", 2, sep(8), None),
        ("B", 1, sep(1), None),
    ]
    expected = [("f", *interval) for interval in [*intervals, ("C", 1, sep(5), sep(7))]]
    assert_same_rows(run("credit_history_bridge", release_history=history), expected)


def test_releases_by_period_and_genre(run):
    history = films(
        (MARCH, "A,  B, A", None), (APRIL, None, None), (date(2028, 1, 2), "A", None)
    )
    genre_rows = [
        (p, genre, 1, 0.5)
        for p in ("2026-03", "2026-Q1", "2026", "ALL")
        for genre in "AB"
    ]
    subtotals = [
        (period, "", 1, 1.0) for period in ("2026-03", "2026-Q1", "2026-04", "2026-Q2")
    ]
    expected = [*genre_rows, *subtotals, ("2026", "", 2, 2.0), ("ALL", "", 2, 2.0)]
    assert_same_rows(
        run("releases_by_period_and_genre", release_history=history), expected
    )


def test_release_calendar_density(run):
    dates = [date(2024, 12, 31), date(2025, 1, 31), date(2025, 1, 31), date(2025, 2, 6)]
    rows = run(
        "release_calendar_density",
        release_history=films(*((d, None, None) for d in dates)),
    )
    by_date = {row[0].isoformat(): row[1:] for row in rows}
    assert (len(rows), max(by_date)) == (1096, "2028-01-01")
    assert by_date["2025-01-01"] == (0, 0, 0, None)
    assert by_date["2025-02-06"] == (1, 3, 1, None)
    assert by_date["2025-02-07"] == (0, 1, 1, None)
    assert (by_date["2025-12-31"], by_date["2026-01-30"]) == (
        (0, 0, 0, 0),
        (0, 0, 0, 2),
    )


def test_release_competition_with_skewed_dates_and_long_genre_lists(run):
    rng = random.Random(0)
    days = [jan(2)] * 400 + [jan(2) + timedelta(rng.randint(-6, 6)) for _ in range(100)]
    genre_sets = [
        {f"g{n}" for n in rng.sample(range(40), rng.choice([0, 1, 2, 12]))}
        for _ in days
    ]
    genre_sets = [
        genres | {"Drama"} if index % 5 else genres
        for index, genres in enumerate(genre_sets)
    ]
    expected = []
    for index, (day, genres) in enumerate(zip(days, genre_sets)):
        in_window = [
            other_genres
            for d, other_genres in zip(days, genre_sets)
            if abs((d - day).days) <= 3
        ]
        overlap_count = sum(
            bool(genres & other_genres) for other_genres in in_window
        ) - bool(genres)
        expected += [
            (f"f{index}", day, days.count(day) - 1, len(in_window) - 1, overlap_count)
        ] * (day >= jan(1))
    history = films(
        *((day, ", ".join(genres), None) for day, genres in zip(days, genre_sets))
    )
    assert_same_rows(run("release_competition", release_history=history), expected)


def test_genre_affinity(run):
    history = films(
        *((MAY, genres, None) for genres in ("A, B, A", "A", "a", "C", " ", None))
    )
    expected = [("A", "B", 1, 0.25, 0.5, 2.0), ("B", "A", 1, 0.25, 1.0, 2.0)]
    assert_same_rows(run("genre_affinity", release_history=history), expected)


def test_top_actors_per_genre(run):
    history = films(
        (jan(1), "G", ", ".join("zaJIHGFEDCBA")),
        (sep(1), "G, H", "z, z"),
        (MAY, "I", None),
    )
    tied_rows = [
        ("G", rank, name, 1, 1) for rank, name in enumerate("ABCDEFGHI", start=2)
    ]
    expected = [("G", 1, "z", 2, 1), *tied_rows, ("H", 1, "z", 1, 0)]
    assert_same_rows(run("top_actors_per_genre", release_history=history), expected)


def test_actor_release_summary(run):
    history = films(
        (sep(1), None, "A, Old"), (jan(1), "b, Z", "A"), (jan(1), "b, Z, C", "A")
    )
    expected = [
        ("A", 3, sep(1), jan(1), "Z", "f1", jan(1)),
        ("Old", 1, sep(1), sep(1), *[None] * 3),
    ]
    assert_same_rows(run("actor_release_summary", release_history=history), expected)


def test_row_count_drift(run):
    row_counts = [900, 80, 100, 125, 100, 100, 100, 74, 100]
    log = [
        make_log_row(day, 5, size=count, status="FAIL")
        for day, count in enumerate(row_counts, start=1)
    ]
    log += [
        make_log_row(4, 4, size=999),
        make_log_row(4, 5, size=1),
        make_log_row(4, 6),
    ]
    baselines = {4: 100.0, 5: 112.5, 6: 100.0, 7: 100.0, 8: 100.0, 9: 100.0}
    expected = [
        ("t", jan(day), row_counts[day - 1], baseline, day == 8)
        for day, baseline in baselines.items()
    ]
    assert_same_rows(run("row_count_drift", quality_log=log), expected)


def test_missed_scheduled_runs(run):
    log = [make_log_row(1, status=None), make_log_row(3, job="other")]
    steps = [step(1, "job"), step(2, "job", "weekly", 5), step(3, None, "MONTHLY", 3)]
    steps += [
        step(4, "job", active=None),
        step(5, "job", layer="Silver"),
        step(6, "job", "DAILY "),
    ]
    expected = [
        (1, jan(2), "job", jan(1)),
        (1, jan(3), "job", jan(1)),
        (2, jan(2), "job", jan(1)),
    ]
    actual = run("missed_scheduled_runs", quality_log=log, job_schedule=steps)
    assert_same_rows(actual, [*expected, (3, jan(3), None, None)])


def test_table_lineage(run):
    log = [
        make_log_row(1, source="s", status="FAIL"),
        make_log_row(2, source="s", status="fail"),
        make_log_row(3),
    ]
    log += [make_log_row(3, source=None), make_log_row(3, job="orphan", source="t")]
    steps = [step(1, "job", active=False), step(2, "job"), step(3, "job")]
    first, second, third = (datetime(2026, 1, day) for day in (1, 2, 3))
    expected = [
        ("s", "t", "job", first, second, 1, 2),
        ("t", "t", "orphan", third, third, 0, None),
    ]
    assert_same_rows(
        run("table_lineage", quality_log=log, job_schedule=steps), expected
    )


def test_ingest_daily_funnel(run):
    entries = [
        entry("a", "2026-01-02"),
        entry("b", "2026-01-01"),
        entry(None, "2025-01-01"),
    ]
    responses = [
        (2, make_page(entries, entries[:1])),
        (2, None),
        (3, "Service unavailable"),
    ]
    pages = [
        (n, "u", datetime(2026, 1, day, 23), html)
        for n, (day, html) in enumerate(responses)
    ]
    expected = [(jan(2), 1, 4, 1, 1, 2), (jan(3), 1, 0, 0, 0, 0)]
    assert_same_rows(run("ingest_daily_funnel", calendar_pages=pages), expected)


def test_snapshot_completeness(run):
    rows = [
        row
        for p in (None, "", "\u3000", "x", "x", "X")
        for row in seen(listing("f", MAY, poster=p), 1)
    ]
    profile = {
        row[1]: row[2:] for row in run("snapshot_completeness", release_snapshots=rows)
    }
    assert (len(profile), profile["poster_url"]) == (7, (6, 1, 2, 4))
    assert (profile["genres"], profile["release_date"]) == ((6, 6, 0, 0), (6, 0, 0, 1))


def test_page_credit_links(run):
    def make_entry(film, *names):
        return entry(
            film, None, None, principalCredits=[{"text": name} for name in names]
        )

    entries = [
        make_entry("f", None, " Doe, Jr.", "Doe, Jr.", "B"),
        make_entry("f", "B"),
        make_entry("", "C"),
    ]
    pages = [(1, "u", datetime(2026, 1, 2), make_page(entries))]
    expected = [("f", "Doe, Jr.", 2, 1), ("f", "B", 1, 2)]
    assert_same_rows(run("page_credit_links", calendar_pages=pages), expected)


def test_star_integrity_audit(run):
    history = films((date(2028, 1, 1), "G", "A"), (date(2028, 1, 2), "g", "A"))
    keys = {
        "film_keys": [("f0", 1)],
        "actor_keys": [("Left", 1)],
        "genre_keys": [("G", 1)],
    }
    assert set(run("star_integrity_audit", release_history=history, **keys)) == {
        ("film", "NO_KEY", "f1", 1),
        ("actor", "NO_KEY", "A", 2),
        ("actor", "UNUSED_KEY", "Left", 0),
        ("genre", "NO_KEY", "g", 1),
        ("date", "OUTSIDE_CALENDAR", "2028-01-02", 1),
    }


def test_composite_key_assignment(run):
    history = [
        current(listing(film, day))
        for film, day in [("a", MAY), (None, MARCH), (None, MAY)]
    ]
    natural_keys = [(None, MARCH), (None, APRIL), ("b", MAY), ("B", MAY)]
    snapshots = [row for key in natural_keys for row in seen(listing(*key), 1, 2)]
    expected = [
        (2, None, MARCH, False),
        (4, "B", MAY, True),
        (5, "b", MAY, True),
        (6, None, APRIL, True),
    ]
    actual = run(
        "composite_key_assignment", release_history=history, release_snapshots=snapshots
    )
    assert_same_rows(actual, expected)


def test_warehouse_cold_start(run):
    snapshots = seen(listing("a", MAY, genres="G", cast="A, B, C"), 1) + seen(
        listing("b", MAY), 2
    )
    checks = sorted(run("warehouse_cold_start", release_snapshots=snapshots))
    assert [row[-1] for row in checks] == [1097, 1097, 2, 2, 2, 3, 1, 2, 2, 2]
    assert checks[1][2:7] == (
        "Date Range Count",
        "PASS",
        1097,
        1097,
        "Row count matches calculation",
    )
    assert checks[4][4:7] == (0, None, "Unique keys confirmed on ['imdb_id_ref']")
    assert checks[7][1:7] == (
        "film_release_fact",
        "Row Count Match",
        "PASS",
        2,
        2,
        "Counts match (2)",
    )


def test_film_dimension_load_previews_five_rows(run, capsys):
    loaded_rows = run(
        "film_dimension_load",
        release_history=films(*[(MAY, None, None)] * 7),
        film_keys=[],
    )
    assert (len(loaded_rows), capsys.readouterr().out.count("Title|")) == (7, 5)
