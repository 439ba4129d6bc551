"""Date keys and lenient date parsing, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats used in pages: 2026-01-09, optionally followed by T and a time, and
# "Fri, 09 Jan 2026" followed by a time. The capture group holds the date.
ISO_DATE = r"(?s)\A(\d{4}-\d{2}-\d{2})(?:T\d.*)?\z"
HTTP_DATE = r"(?s)\A[A-Z][a-z]{2}, (\d{2} [A-Z][a-z]{2} \d{4}) \d.*\z"

# Date format used in reports: 09-Jan-2026.
DISPLAY_DATE = "dd-MMM-yyyy"


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def start_of_day(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz`` literal."""
    return F.lit(day).cast("timestamp_ntz")


def date_text(year: Column, month: Column, day: Column) -> Column:
    """Format date parts as yyyy-MM-dd without validating the date; null if any part is null."""
    has_all_parts = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(has_all_parts, F.format_string("%04d-%02d-%02d", year, month, day))


def written_date(text: Column | str) -> Column:
    """Parse an ISO or HTTP date, ignoring the time and time zone; null if the date is invalid."""
    iso_date = F.regexp_extract(text, ISO_DATE, 1)
    http_date = F.nullif(F.regexp_extract(text, HTTP_DATE, 1), F.lit(""))
    return F.coalesce(
        iso_date.try_cast("date"), F.try_to_date(http_date, "dd MMM yyyy")
    )


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return the dates from ``start_date`` to ``end_date`` inclusive; null for an empty range."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))
