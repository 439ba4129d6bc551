"""Row comparison strategies for change detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Comparison = Callable[[Sequence[str]], Column]
"""Maps column names to a single orderable, non-null value that is equal for equal content."""


def exact_values(columns: Sequence[str]) -> Column:
    """Build a struct for null-safe, column-by-column comparison, so no change is missed."""
    return F.struct(*columns)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the MD5 hash of the columns concatenated as strings without a separator.

    Nulls are treated as empty strings. The hash is easy to reproduce in other systems, but cannot
    distinguish null from the empty string, or ("ab", "c") from ("a", "bc").
    """
    return F.md5(F.concat_ws("", *(F.col(column).cast("string") for column in columns)))


def packed_fingerprint(columns: Sequence[str]) -> Column:
    """Return the :func:`fingerprint` as 16 bytes, half the shuffle size of the hex string."""
    return F.unhex(fingerprint(columns))
