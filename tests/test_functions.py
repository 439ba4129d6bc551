import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.functions import dates, text
from starforge.functions.content import fingerprint
from starforge.sources.tables import create_small_df


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values):
        df = create_small_df(spark, [(value,) for value in values], "value string")
        return dict(df.select("value", column_fn("value")).collect())

    return apply_to_values


def test_split_names_trims_and_deduplicates(evaluate):
    cases = {
        "Sam Doe, Jr., Ann,  Ann, , ann": ["Sam Doe", "Jr.", "Ann", "ann"],
        "\u00a0A  B\u3000, \t\n, a,b": ["A  B", "a,b"],
        "\u200bA": ["\u200bA"],
        "": [],
        None: [],
    }
    assert evaluate(text.split_names, cases) == cases


def test_split_names_treats_separator_as_literal(evaluate):
    cases = {"a|b.c": ["a", "b.c"]}
    assert evaluate(lambda column: text.split_names(column, "|"), cases) == cases


def test_parses_dates_strictly_without_time_zone_conversion(evaluate, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    valid_dates = [
        "2026-01-09",
        "2026-01-09T23:30:00-05:00",
        "Fri, 09 Jan 2026 00:00:00 GMT",
    ]
    invalid_dates = [
        "2026-02-30",
        "Mon, 30 Feb 2026 00:00:00 GMT",
        "2026-1-9",
        "2026-01",
        "2026",
        "",
    ]
    invalid_dates += [" 2026-01-09", "2026-01-09\n", "09/01/2026", "Spring 2026", None]
    expected = dict.fromkeys(valid_dates, date(2026, 1, 9)) | dict.fromkeys(
        invalid_dates
    )
    assert evaluate(dates.written_date, expected) == expected


def test_ranked_label_truncates_to_25_ascii_characters(evaluate):
    cases = {"Amélie: Part 2/3 " + "x" * 30: "7_Amlie Part 23 xxxxxxxxxxx", "Мир": "7_"}
    assert evaluate(lambda column: text.ranked_label(F.lit(7), column), cases) == cases


def test_unicode_label_truncates_to_31_code_points(evaluate):
    cases = {" Мир ½: 🎬_-": " Мир ½ _-", "𝐀" * 40: "𝐀" * 31, "?!": ""}
    assert evaluate(text.unicode_label, cases) == cases


def test_is_link_requires_lowercase_http_prefix(evaluate):
    cases = {
        "https://a": True,
        "http": True,
        "HTTP://a": False,
        " http": False,
        None: False,
    }
    assert evaluate(text.is_link, cases) == cases


def test_fingerprint_is_md5_of_concatenated_columns(spark):
    df = create_small_df(
        spark, [("é", None, date(2026, 1, 9))], "a string, b string, c date"
    )
    expected = hashlib.md5("é2026-01-09".encode()).hexdigest()
    assert df.select(fingerprint(df.columns)).first()[0] == expected
