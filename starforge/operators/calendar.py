"""Calendar tables with one row per day. Their size depends on the date range, not data volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_key, month_index


def days(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    output_col: str = "date_actual",
) -> DataFrame:
    """Return one row per date in the inclusive range, or no rows if the range is reversed."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(output_col)
    )


def collect_distinct_dates(df: DataFrame, column: Column | str) -> list[date]:
    """Collect the sorted distinct dates of a date or timestamp column, to run a job per date."""
    return sorted(
        day for (day,) in df.select(F.to_date(column)).dropna().distinct().collect()
    )


def get_date_bounds(df: DataFrame, column: str) -> tuple[date, date] | None:
    """Return the min and max date of a date or timestamp column, or None if it has no values."""
    min_date, max_date = df.agg(
        F.to_date(F.min(column)), F.to_date(F.max(column))
    ).first()
    return (min_date, max_date) if min_date else None


def build_calendar_dimension(
    spark: SparkSession, start_date: date, end_date: date, run_date: date
) -> DataFrame:
    """Build the date dimension, with day, month and year offsets relative to the run date.

    Weeks are ISO weeks starting on Monday, while the year is the calendar year, so 2025-12-29
    has year 2025 and week 1.
    """
    day = F.col("date_actual")
    run_day = F.lit(run_date)
    day_of_week = F.weekday(day) + 1
    day_offset = F.datediff(day, run_day)
    month_offset = month_index(day) - month_index(run_day)
    year_offset = F.year(day) - F.year(run_day)
    return days(spark, start_date, end_date).withColumns(
        {
            "sk_date": date_key(day),
            "year_actual": F.year(day),
            "month_actual": F.month(day),
            "day_actual": F.dayofmonth(day),
            "quarter_actual": F.quarter(day),
            "day_of_week": day_of_week,
            "day_name": F.date_format(day, "EEEE"),
            "month_name": F.date_format(day, "MMMM"),
            "month_name_short": F.date_format(day, "MMM"),
            "week_of_year": F.weekofyear(day),
            "is_weekend": day_of_week >= 6,
            "day_offset": day_offset,
            "year_offset": year_offset,
            "month_offset": month_offset,
            "is_current_day": day_offset == 0,
            "is_current_month": month_offset == 0,
            "is_current_year": year_offset == 0,
        }
    )
