"""Small synthetic input tables that cover the edge cases the schemas allow.

Values are sampled from small pools, so ties, duplicates, nulls and key collisions are common.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starforge.schemas import INPUT_TABLES, LANDING_COLUMNS
from tests.support import make_html, jan, make_page

SCHEMAS = {
    **INPUT_TABLES,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "orders": "o_orderkey bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int",
    "pages": "page_id bigint, url string, html string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

FILMS = [None, "", "F1", "é", "🎬", "Ａ", *(f"f{number}" for number in range(50))]
TITLES = [
    "",
    "...",
    "NULL",
    "Up",
    "UP!",
    " up ",
    'A "b", c\\',
    "two\nlines\r\n",
    "Мир ½ 🎬" * 9,
]
POSTERS = [None, "", "http://a", "HTTP://a", " http://a", "Drama", "NULL"]
GENRES = [
    "Drama",
    "drama",
    " Drama",
    "",
    "\u3000",
    "War",
    "Noir",
    *(f"G{n}" for n in range(9)),
]
ACTORS = [
    "Ann",
    "ann",
    "Anne",
    "Anna\u00a0",
    "An",
    "Bo, Jr.",
    "",
    "Zoë",
    "Zoe\u0308",
    "🎬",
    "x",
]
ACTORS += [f"Actor {number * 37}" for number in range(25)]
TABLES = ["a", "A", "N/A", "", *(f"t{number}" for number in range(12))]
CHECKS = ["Row Count Match"] * 3 + ["Duplicate Key Check"]
STATUSES = ["PASS"] * 6 + ["FAIL"] * 3 + ["fail", "WARN", "", None]


def write_table(data_dir, name, rows):
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(data_dir, f"{name}.parquet")
    )


def write_edge_case_tables(data_dir, seed):
    rng = random.Random(seed)
    listings = [_random_listing(rng) for _ in range(110)]
    tables = {
        "release_history": _random_history(rng, listings),
        "release_snapshots": _random_snapshots(
            rng, listings[20:] + [_random_listing(rng) for _ in range(15)]
        ),
        "calendar_pages": [_page(rng, page_id) for page_id in range(30)],
        "film_keys": [
            ("gone", 2**40),
            *zip(rng.sample(FILMS[1:], 25), range(-3, 900, 7)),
        ],
        "actor_keys": [("Ann", 5), ("Gone", 9), ("Jr.", 2)],
        "genre_keys": [],
        "quality_log": _random_quality_log(rng),
        "job_schedule": [_step(rng, step_id) for step_id in range(-5, 60)],
        "merge_rules": _random_merge_rules(rng),
        "events": _random_events(rng),
        "orders": [(1,), (2,)],
        "lineitem": [(1, None), (1, None), (1, 1)],
        "pages": [(1, None, None), (2, "u", make_page([None]))],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
    return str(data_dir)


def _random_names(rng, pool):
    count = rng.choice([0, 1, 1, 2, 3, 4, 4, 5, 25])
    candidates = pool[:6] if rng.random() < 0.3 else pool
    return ", ".join(rng.choices(candidates, k=count)) if rng.random() < 0.9 else None


def _random_release_date(rng):
    boundary_dates = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2028, 1, 1),
        date(2028, 1, 2),
    ]
    return rng.choice(
        [jan(1) + timedelta(rng.randint(-5, 16))] * 8
        + [date(2025, 11, 7), *boundary_dates]
    )


def _random_listing(rng):
    film_id = rng.choice(FILMS)
    release_date = _random_release_date(rng)
    key = f"{film_id}_{release_date}{rng.choice(['', '', 'T00:00'])}"
    genres_and_actors = _random_names(rng, GENRES), _random_names(rng, ACTORS)
    return (
        key,
        rng.choice(TITLES),
        release_date,
        film_id,
        rng.choice(POSTERS),
        *genres_and_actors,
    )


def _maybe_mutate_listing(rng, listing):
    """Return the listing, occasionally with one non-key column replaced by a random value."""
    column_index = rng.randrange(1, 30)
    replacement = _random_listing(rng)
    return tuple(
        replacement[i] if i == column_index else value
        for i, value in enumerate(listing)
    )


def _random_history(rng, listings):
    rows = []
    for listing in rng.choices(listings, k=300):
        start = rng.choice([date(2025, 1, 1), date(2025, 9, 27), date(2025, 12, 26)])
        start += timedelta(rng.randrange(6))
        end = rng.choice(
            [None] * 4 + [start + timedelta(n) for n in (-3, -1, 0, 1, 3, 120)]
        )
        is_current = (end is None) != (rng.random() < 0.1)
        rows += [
            (*_maybe_mutate_listing(rng, listing), start, end, is_current)
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _random_snapshots(rng, listings):
    rows = []
    for snapshot_date in map(jan, (1, 2, 3, 5, 7, 8, 11)):
        copy_counts = [1, 1, 1, 2] if snapshot_date.day in (1, 5, 7) else [1]
        for listing in dict.fromkeys(rng.sample(listings, 70)):
            for _ in range(rng.choice(copy_counts)):
                delay_hours = rng.choice([1] * 20 + [-200, 0, 23.99, 24, 71.99, 72])
                arrived_at = datetime.combine(snapshot_date, time()) + timedelta(
                    hours=delay_hours
                )
                rows.append(
                    (*_maybe_mutate_listing(rng, listing), snapshot_date, arrived_at)
                )
    return rows


def _random_entry(rng):
    release_date = _random_release_date(rng)
    date_variants = [
        str(release_date),
        f"{release_date}T23:30:00-05:00",
        release_date.strftime("%a, %d %b %Y 00:00:00 GMT"),
        {
            "year": release_date.year,
            "month": release_date.month,
            "day": release_date.day,
        },
    ]
    invalid_dates = [
        None,
        "",
        "TBA",
        "2026-02-30",
        f" {release_date}",
        {"year": 2026, "month": 13, "day": 100},
        {},
    ]
    title = rng.choice(TITLES)
    fields = {
        "id": rng.choice([*FILMS, "new1", "new2", "new3"]),
        "titleText": rng.choice([title, {"text": title}] * 5 + [None, {"lang": "en"}]),
        "releaseDate": rng.choice(date_variants * 8 + invalid_dates),
        "imageModel": rng.choice([None, {}, {"url": rng.choice(POSTERS)}]),
        "genres": rng.choice(
            [None, rng.choices([*GENRES, None, "New"], k=rng.randrange(4))]
        ),
        "principalCredits": [
            rng.choice([{"text": name}] * 8 + [None, {}])
            for name in rng.choices(
                [*ACTORS, None, "New 1", "New 2"], k=rng.randrange(5)
            )
        ],
        "titleType": rng.choice([None, {"text": None}, {"text": "Movie"}]),
    }
    return {
        name: value for name, value in fields.items() if rng.random() < 0.95
    } or None


def _page(rng, page_id):
    day = 12 + page_id % 4
    html = make_page(
        *(
            [_random_entry(rng) for _ in range(rng.randrange(9))] or None
            for _ in range(3)
        )
    )
    malformed_pages = [
        None,
        "",
        html[:-30],
        make_html(""),
        make_html('{"props":'),
        make_html("{}"),
    ]
    html = rng.choice(malformed_pages if day == 13 else malformed_pages + [html] * 20)
    return page_id, "u", datetime(2026, 1, day, rng.choice([0, 23])), html


def _random_quality_log(rng):
    rows = []
    for _ in range(900):
        table = rng.choice(TABLES + TABLES[:2] * 8)
        time_offset = timedelta(minutes=rng.choice([0, 0, 30, 60, 61, 1410, 1439]))
        timestamp = datetime(2026, 1, 12) - timedelta(rng.randrange(28)) + time_offset
        timestamp += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        source = rng.choice([None, "N/A", table, TABLES[TABLES.index(table) - 1]])
        row_count = rng.choice([None, 0, -8, 75, 100, 100, 125, 126, 2**62])
        check_fields = (rng.choice(TABLES[:5]), rng.choice(CHECKS), None, table, source)
        result_fields = (
            rng.choice(STATUSES),
            1,
            row_count,
            None,
            rng.choice([None, *TITLES]),
        )
        rows += [(timestamp, *check_fields, *result_fields)] * rng.choice([1, 1, 1, 3])
    return rows


def _step(rng, step_id):
    frequency = rng.choice(
        [None, "", "daily", " DAILY", "Weekly", "WEEKLY", "MONTHLY", "YEARLY"]
    )
    run_day = rng.choice([None, -1, 0, 1, 7, 8, 29, 31])
    is_active = rng.choice([True] * 6 + [False, None])
    layer = rng.choice(["silver"] * 5 + [None])
    return (
        step_id,
        rng.choice([None, *TABLES[:7]]),
        None,
        frequency,
        run_day,
        is_active,
        layer,
    )


def _random_merge_rules(rng):
    valid_rule = (
        "landing",
        "release_snapshots",
        "bronze",
        "release_history",
        "uk_release_id",
        "SCD2",
    )
    rules_with_nulls = [
        (*valid_rule[:i], None, *valid_rule[i + 1 :]) for i in range(len(valid_rule))
    ]
    return [
        valid_rule,
        *rules_with_nulls,
        (*valid_rule[:4], "poster_url", "SCD2"),
        (*valid_rule[:2], "../odd layer", "a.b", rng.choice(LANDING_COLUMNS), "SCD2"),
        (*valid_rule[:4], "snapshot_date", "SCD2"),
    ]


def _random_events(rng):
    timestamps = [
        None,
        *(datetime(2024, 1, day, hour) for day in range(1, 9) for hour in (0, 23)),
    ]
    user_ids = [None, 1, 2, 3]
    event_types = [None, "", "view", "View"]
    return [
        (
            rng.randrange(3),
            rng.choice(timestamps),
            rng.choice(user_ids),
            rng.choice(event_types),
        )
        for _ in range(120)
    ]
