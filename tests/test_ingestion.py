"""Ingestion tests. All pages, including the malformed ones, are synthetic."""

import os
from datetime import datetime, timezone

import pytest

from starforge import schemas
from starforge.plans import layout
from starforge.plans.ingestion import extract, landing
from starforge.sources.tables import create_small_df
from tests.support import collect_multiset, entry, make_html, jan, make_page


@pytest.fixture
def pages(spark):
    def make_pages_df(*documents, day=2):
        rows = [
            (n, "u", datetime(2026, 1, day, 12), html)
            for n, html in enumerate(documents)
        ]
        return create_small_df(spark, rows, schemas.PAGES)

    return make_pages_df


def test_payload_must_be_exactly_one_valid_json_value(pages):
    invalid_payloads = [
        "",
        " ",
        "{",
        "{} x",
        "{}}",
        "{}]}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid_payloads += [
        '{"a": 01}',
        '{"a": "line\nbreak"}',
        '{"props": {"pageProps": {"groups": [{},]}}}',
    ]
    valid_payload = '{"props": {"pageProps": {"groups": [{}]}}}'
    invalid_payloads += [
        valid_payload + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', '],"values":[{}')
    ]
    payloads_without_groups = [
        "{}",
        "null",
        "[]",
        "7",
        '"text"',
        '{"props": 1}',
        '{"a": 1, "a": 2}',
    ]
    expected = {
        None: "NO_PAYLOAD",
        "<script>{}</script>": "NO_PAYLOAD",
        extract.PAYLOAD_TAG + "{}": "NO_PAYLOAD",
        **{make_html(payload): "BAD_JSON" for payload in invalid_payloads},
        **{make_html(payload): "NO_GROUPS" for payload in payloads_without_groups},
        make_html("{") + make_page([]): "BAD_JSON",
        make_page([]).replace(": ", ":\n") + make_html("{"): "OK",
    }
    audit_rows = extract.audit_payloads(pages(*expected)).collect()
    assert dict(zip(expected, (row.status for row in audit_rows))) == expected


def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(
    pages, settings
):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    base_page = make_page(
        [entry("f", "2026-03-01", {"text": "B"}), entry("g", "2026-03-01", "C")]
    )
    duplicate_in_title = base_page.replace('{"text"', '{"text": "A", "text"')
    duplicate_with_type_mismatch = base_page.replace(
        '"id": "g"', '"genres": "Drama", "x": 1, "x": 2, "id": "g"'
    )
    releases_df = extract.releases(
        extract.page_items(pages(duplicate_in_title, duplicate_with_type_mismatch))
    )
    assert collect_multiset(releases_df.select("imdb_id_ref", "movie_title")) == {
        ("f", "B"): 2,
        ("g", "C"): 2,
    }


def test_large_payload_is_not_truncated(pages):
    title = "<b>" * 700_000
    items_df = extract.page_items(pages(make_page([entry("f", "2026-03-01", title)])))
    assert extract.releases(items_df).first().movie_title == title


def test_invalid_entries_are_rejected_without_dropping_page(pages):
    entries = [
        entry(None, "2026-03-01"),
        "not an object",
        entry("no title", "2026-03-01", {"lang": "en"}),
        entry("no day", {"year": 2026, "month": 3}),
        entry("no such day", "2026-02-30"),
        entry(
            "sound", "2026-03-01", imageModel=None, genres="Drama", principalCredits=[7]
        ),
    ]
    items_df = extract.page_items(pages(make_page(None, entries)))

    assert extract.rejects(items_df).select(
        "group_no", "entry_no", "reason"
    ).collect() == [
        (2, 1, "NO_ID"),
        (2, 2, "NO_ID"),
        (2, 3, "NO_TITLE"),
        (2, 4, "BAD_DATE"),
        (2, 5, "BAD_DATE"),
    ]
    valid_df = extract.releases(items_df).select(
        "imdb_id_ref", "poster_url", "genres", "cast_members"
    )
    assert valid_df.collect() == [("sound", None, None, None)]


def test_release_keys_preserve_source_date_format_and_duplicates(pages):
    date_string = "Fri, 09 Jan 2026 00:00:00 GMT"
    raw_dates = [{"year": 2026, "month": 1, "day": 9}, date_string, date_string]
    items_df = extract.page_items(
        pages(make_page([entry("f", raw_date) for raw_date in raw_dates]))
    )
    assert collect_multiset(
        extract.releases(items_df).select("uk_release_id", "release_date")
    ) == {
        ("f_2026-01-09", jan(9)): 1,
        (f"f_{date_string}", jan(9)): 2,
    }


def test_json_like_title_is_kept_as_string(pages):
    title = '{"text": "inner"}'
    items_df = extract.page_items(pages(make_page([entry("f", "2026-03-01", title)])))
    assert extract.releases(items_df).first().movie_title == title


def test_releases_before_fetch_date_are_filtered_out_but_not_rejected(pages):
    page = make_page([entry("past", "2026-01-01"), entry("today", "2026-01-02")])
    items_df = extract.page_items(pages(page))
    assert [row.imdb_id_ref for row in extract.releases(items_df).collect()] == [
        "today"
    ]
    assert extract.rejects(items_df).isEmpty()


def test_empty_extract_leaves_landing_table_unchanged(pages, warehouse):
    for day, html in [
        (2, make_page([entry("f", "2026-03-01")])),
        (3, "Service unavailable"),
    ]:
        landing.replace_landing(
            warehouse, extract.page_items(pages(html, day=day)), jan(day)
        )
    assert [
        row.imdb_id_ref for row in warehouse.table(layout.LANDING).read().collect()
    ] == ["f"]


def test_html_ingestion_overwrites_only_matching_snapshot_date(warehouse, tmp_path):
    def ingest_html(dir_name, day, html):
        html_path = tmp_path / dir_name / "calendar.html"
        html_path.parent.mkdir()
        html_path.write_text(html)
        mtime = datetime(2026, 1, day, 23, 59, tzinfo=timezone.utc).timestamp()
        os.utime(html_path, (mtime, mtime))
        landing.ingest(str(html_path.parent), warehouse, "html")

    for film_id, day in [("first", 2), ("replaced", 3), ("second", 3)]:
        ingest_html(film_id, day, make_page([entry(film_id, "2026-03-01")]))
    snapshots_table = warehouse.table(layout.LANDING_SNAPSHOTS)
    version_before = snapshots_table.version()
    ingest_html("failed", 3, "Service unavailable")

    assert snapshots_table.version() == version_before
    stored_df = snapshots_table.read().select("snapshot_date", "imdb_id_ref")
    assert sorted(stored_df.collect()) == [(jan(2), "first"), (jan(3), "second")]
    rejects_df = warehouse.table(layout.INGEST_REJECTS).read()
    assert rejects_df.select("snapshot_date", "reason").collect() == [
        (jan(3), "NO_PAYLOAD")
    ]
