"""Expand recurrence rules into due dates.

A rule has ``is_active``, ``job_frequency`` and ``schedule_number``. An active rule is due every
day if its frequency is DAILY or null. The schedule number is the ISO weekday for WEEKLY rules and
the day of the month for MONTHLY rules. Frequencies are case-insensitive but are not trimmed. Any
other frequency is never due, and MONTHLY rules skip months that do not have the scheduled day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_range


def frequency() -> Column:
    """Return the rule's frequency in upper case, defaulting to DAILY."""
    return F.coalesce(F.upper("job_frequency"), F.lit("DAILY"))


def expand_due_dates(rules: DataFrame, dates: Column) -> DataFrame:
    """Return one row per rule and ``due_date`` in the ``dates`` array, with its ``frequency``.

    Rules are exploded within their partitions, so no join or shuffle is needed.
    """
    freq = F.col("frequency")
    schedule_number = F.col("schedule_number")
    return (
        rules.filter("is_active")
        .withColumn("frequency", frequency())
        .withColumn("due_date", F.explode(dates))
        .filter(
            (freq == "DAILY")
            | ((freq == "WEEKLY") & (schedule_number == F.weekday("due_date") + 1))
            | ((freq == "MONTHLY") & (schedule_number == F.dayofmonth("due_date")))
        )
    )


def expand_due_dates_between(
    rules: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per rule and ``due_date`` from ``start_date`` to ``end_date``, inclusive."""
    return expand_due_dates(rules, date_range(F.lit(start_date), F.lit(end_date)))
