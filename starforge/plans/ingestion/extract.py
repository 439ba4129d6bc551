"""Extract release listings from the JSON embedded in calendar pages.

Extraction runs in the same stage as the page scan, without a shuffle. A malformed page or entry
never fails the job or affects other entries.
"""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_text, written_date
from starforge.functions.text import is_filled, item_count, join_names, strip
from starforge.schemas import LANDING_COLUMNS

# The HTML element that contains the payload, and the schema used to parse it. Title and date
# are variants because each can be either a string or an object.
PAYLOAD_TAG = '<script id="__NEXT_DATA__" type="application/json">'
ENTRY_SCHEMA = """struct<
    id: string,
    titleText: variant,
    releaseDate: variant,
    imageModel: struct<url: string>,
    genres: array<string>,
    principalCredits: array<struct<text: string>>,
    titleType: struct<text: string>>"""
PAYLOAD_FIELDS = f"""props: struct<pageProps: struct<
    groups: array<struct<entries: array<{ENTRY_SCHEMA}>>>>>"""

# Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the
# payload in an array followed by a sentinel. The key is random so that a page cannot spoof it.
SENTINEL_KEY = f"seal_{uuid4().hex}"
ENVELOPE = (f'{{"{SENTINEL_KEY}":[', f',{{"{SENTINEL_KEY}":true}}]}}')
ENVELOPE_SCHEMA = f"struct<{SENTINEL_KEY}: array<struct<{PAYLOAD_FIELDS}, {SENTINEL_KEY}: boolean>>, fault: string>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

ENTRY_KEY = ("page_id", "group_no", "entry_no")
INVALID_PAGE_STATUSES = ("NO_PAYLOAD", "BAD_JSON")


def _payload(html_col: str) -> Column:
    """Return the text of the first payload element, or null if it is missing or unclosed.

    Two splits on a literal take a third of the time of one non-greedy regex between the tags.
    """
    after_tag = F.get(F.split(html_col, re.escape(PAYLOAD_TAG), 2), 1)
    return F.try_element_at(F.split(after_tag, "</script>", 2), F.lit(-2))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``html`` and replace it with ``status``, ``payload_chars`` and ``groups``.

    The status is NO_PAYLOAD, BAD_JSON, NO_GROUPS or OK. Duplicate JSON keys resolve to the last
    value. Spark only supports this through a session config, which this function enables.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col("_payload")
    wrapped = F.concat(F.lit(ENVELOPE[0]), payload, F.lit(ENVELOPE[1]))
    # from_json is fast, but a single type mismatch marks the whole page as corrupt. For those
    # pages, fall back to variant parsing, where the cast nulls only the mismatched value.
    fallback = F.try_variant_get(F.try_parse_json(wrapped), "$", ENVELOPE_SCHEMA)
    parsed = F.when(F.col("_typed.fault").isNull(), F.col("_typed")).otherwise(fallback)
    items = F.col("_parsed")[SENTINEL_KEY]
    is_valid_json = F.get(items, 1)[SENTINEL_KEY].isNotNull()
    groups = F.when(is_valid_json, F.get(items, 0)["props"]["pageProps"]["groups"])
    status = (
        F.when(payload.isNull(), "NO_PAYLOAD")
        .when(~is_valid_json, "BAD_JSON")
        .when(item_count(groups) == 0, "NO_GROUPS")
        .otherwise("OK")
    )
    return (
        pages.withColumn("_payload", _payload("html"))
        .withColumn(
            "_typed", F.from_json(wrapped, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumn("_parsed", parsed)
        .withColumns(
            {"status": status, "payload_chars": F.length(payload), "groups": groups}
        )
        .drop("html", "_payload", "_typed", "_parsed")
    )


def audit_payloads(pages: DataFrame) -> DataFrame:
    """Return each page's parse status, payload size, group count and entry count."""
    entry_count = F.aggregate(
        "groups", F.lit(0), lambda acc, x: acc + item_count(x["entries"])
    )
    return (
        parse_pages(pages)
        .withColumns(
            {
                "group_count": item_count("groups"),
                "entry_count": F.zeroifnull(entry_count),
            }
        )
        .drop("groups")
    )


def _extract_variant_text(variant: Column, object_text: Column) -> Column:
    """Return ``object_text``, falling back to the variant itself if it is a string."""
    is_string = F.schema_of_variant(variant) == "STRING"
    return F.coalesce(object_text, F.when(is_string, variant.cast("string")))


def page_items(pages: DataFrame) -> DataFrame:
    """Return one typed row per entry and one per invalid page, with a rejection ``reason``.

    ``group_no`` and ``entry_no`` are 1-based, and are 0 for an invalid page. ``reason`` is null
    for a valid entry.
    """
    dated_pages = pages.select(
        "page_id", F.to_date("fetched_at").alias("snapshot_date"), "html"
    )
    # Outer explodes prevent Spark from inferring filters that would parse every page twice.
    entries = (
        parse_pages(dated_pages)
        .select("*", F.posexplode_outer("groups").alias("group_index", "group"))
        .select("*", F.posexplode_outer("group.entries").alias("entry_index", "entry"))
        .filter(
            F.col("entry_index").isNotNull()
            | F.col("status").isin(*INVALID_PAGE_STATUSES)
        )
    )
    title = F.col("entry.titleText")
    raw_date = F.col("entry.releaseDate")
    date_parts = (
        F.try_variant_get(raw_date, f"$.{part}", "int")
        for part in ("year", "month", "day")
    )
    flattened = entries.select(
        "page_id",
        F.zeroifnull(F.col("group_index") + 1).alias("group_no"),
        F.zeroifnull(F.col("entry_index") + 1).alias("entry_no"),
        "snapshot_date",
        "status",
        F.col("entry.id").alias("imdb_id_ref"),
        _extract_variant_text(
            title, F.try_variant_get(title, "$.text", "string")
        ).alias("movie_title"),
        _extract_variant_text(raw_date, date_text(*date_parts)).alias("date_text"),
        F.col("entry.titleType.text").alias("title_type"),
        F.col("entry.imageModel.url").alias("poster_url"),
        F.array_compact("entry.genres").alias("genre_items"),
        F.col("entry.principalCredits.text").alias("credits"),
    )
    reason = (
        F.when(F.col("entry_no") == 0, F.col("status"))
        .when(~is_filled("imdb_id_ref"), "NO_ID")
        .when(~is_filled("movie_title"), "NO_TITLE")
        .when(F.col("release_date").isNull(), "BAD_DATE")
    )
    return (
        flattened.withColumn("release_date", written_date("date_text"))
        .withColumn("reason", reason)
        .drop("status")
    )


def releases(items: DataFrame) -> DataFrame:
    """Return valid, upcoming items as landing rows, with their entry key and ``snapshot_date``.

    The release key uses the date as formatted on the page. Entries are not deduplicated.
    """
    is_upcoming = F.col("reason").isNull() & (
        F.col("release_date") >= F.col("snapshot_date")
    )
    return (
        items.filter(is_upcoming)
        .withColumns(
            {
                "uk_release_id": F.concat_ws("_", "imdb_id_ref", "date_text"),
                "genres": join_names("genre_items"),
                "cast_members": join_names(F.filter("credits", is_filled)),
            }
        )
        .select(*ENTRY_KEY, "snapshot_date", *LANDING_COLUMNS)
    )


def rejects(items: DataFrame) -> DataFrame:
    """Return invalid items with their rejection reason. Past release dates are not rejected."""
    # Spark would push a plain filter down below the field parsing, and parse the fields repeatedly.
    rejected = items.withColumn("reason", F.explode(F.array_compact(F.array("reason"))))
    return rejected.select(*ENTRY_KEY, "reason", "imdb_id_ref", "snapshot_date")


def flat_entries(items: DataFrame) -> DataFrame:
    """Return all entries, including invalid ones, with genre and credit arrays reduced to counts."""
    return items.filter(F.col("entry_no") > 0).select(
        *ENTRY_KEY,
        "imdb_id_ref",
        "movie_title",
        "date_text",
        F.coalesce(F.lower("title_type"), F.lit("")).alias("title_type"),
        "poster_url",
        item_count("genre_items").alias("genre_count"),
        item_count(F.filter("credits", is_filled)).alias("credit_count"),
    )


def compute_daily_funnel(items: DataFrame) -> DataFrame:
    """Count invalid pages and total, rejected, past and landed entries per snapshot date."""
    is_entry = F.col("entry_no") > 0
    is_valid = F.col("reason").isNull()
    is_past = F.col("release_date") < F.col("snapshot_date")
    return items.groupBy("snapshot_date").agg(
        F.count_if(~is_entry).alias("unusable_pages"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_entry & ~is_valid).alias("rejected"),
        F.count_if(is_valid & is_past).alias("past"),
        F.count_if(is_valid & ~is_past).alias("landed"),
    )


def extract_credits(items: DataFrame) -> DataFrame:
    """Return the best billing position and the entry count for each film and actor.

    Names are read directly from the credit arrays, so names containing commas are not split.
    """
    billing = F.array_position("names", F.col("actor_name")).cast("int")
    return (
        items.filter(is_filled("imdb_id_ref"))
        .select("imdb_id_ref", F.transform("credits", strip).alias("names"))
        .withColumn("actor_name", F.explode(F.array_distinct("names")))
        .filter(F.col("actor_name") != "")
        .groupBy("imdb_id_ref", "actor_name")
        .agg(F.min(billing).alias("best_billing"), F.count("*").alias("entries"))
    )
