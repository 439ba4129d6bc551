"""Column expressions for cleaning, splitting and labelling text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

# All Unicode whitespace, ending at the ideographic space U+3000. Spark's trim only strips U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Invalid characters and maximum lengths for labels. Worksheet names are limited to 31 characters.
INVALID_ASCII_LABEL_CHARS = "[^A-Za-z0-9 _-]"
ASCII_LABEL_LENGTH = 25
INVALID_UNICODE_LABEL_CHARS = r"[^\p{L}\p{N} _-]"
UNICODE_LABEL_LENGTH = 31


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. The result is never null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def clean_names(items: Column | str) -> Column:
    """Trim and deduplicate array items in first-seen order, dropping nulls and empty strings."""
    return F.array_except(F.transform(items, strip), F.array(F.lit(""), F.lit(None)))


def split_names(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Split on a literal separator and clean the names. Null input returns an empty array."""
    return clean_names(F.split(F.coalesce(text, F.lit("")), re.escape(separator)))


def join_names(items: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Join an array into a delimited string; null if it has no items."""
    return F.when(F.array_size(items) > 0, F.array_join(items, separator))


def item_count(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and keep only letters and numbers, for punctuation-insensitive matching."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")


def ranked_label(rank: Column, text: Column | str) -> Column:
    """Build a short ASCII label, prefixed with the rank to make it unique."""
    label = F.substring(
        F.regexp_replace(text, INVALID_ASCII_LABEL_CHARS, ""), 1, ASCII_LABEL_LENGTH
    )
    return F.concat(rank.cast("string"), F.lit("_"), label)


def unicode_label(text: Column | str) -> Column:
    """Build a Unicode label that is safe as a worksheet or file name. It may be empty."""
    return F.substring(
        F.regexp_replace(text, INVALID_UNICODE_LABEL_CHARS, ""), 1, UNICODE_LABEL_LENGTH
    )


def is_link(url: Column | str) -> Column:
    """Check whether the value starts with ``http`` (case-sensitive); false for null."""
    return F.coalesce(F.startswith(url, F.lit("http")), F.lit(False))
