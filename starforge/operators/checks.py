"""Data quality checks.

Each check returns one row, or one per group if ``by`` is given. The output has the ``by`` columns,
then ``source_table_name``, ``check_name``, ``check_status`` (PASS or FAIL), ``actual_1``,
``actual_2``, ``threshold`` and ``log_message``. Checks only report; a quality gate enforces them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starforge.operators.joins import lookup_join
from starforge.sources.catalog import quoted
from starforge.sources.scratch import materialize

PASS = "PASS"
FAIL = "FAIL"
NO_SOURCE = "N/A"

# Dashboards built on the quality log depend on these check names and messages.
# In a message, %1$d is actual_1, %2$d is actual_2 and %3$s is the list of key columns.
ROW_COUNT_CHECK = "Row Count Match"
DUPLICATE_ROWS_CHECK = "Duplicate Row Check"
DUPLICATE_KEYS_CHECK = "Duplicate Key Check"
DATE_RANGE_CHECK = "Date Range Count"
MESSAGES = {
    ROW_COUNT_CHECK: (
        "Counts match (%2$d)",
        "Mismatch: Source has %1$d, Target has %2$d",
    ),
    DUPLICATE_ROWS_CHECK: ("No duplicate rows found", "Found %1$d duplicate rows"),
    DUPLICATE_KEYS_CHECK: (
        "Unique keys confirmed on %3$s",
        "Found %1$d duplicate keys on %3$s",
    ),
    DATE_RANGE_CHECK: (
        "Row count matches calculation",
        "Mismatch: Generated %1$d days, expected %2$d",
    ),
}


def row_count_match(
    source: DataFrame, target: DataFrame, source_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Check that the source (``actual_1``) and target (``actual_2``) row counts match."""
    combined = source.select(*by, F.lit(True).alias("_is_source")).unionByName(
        target.select(*by, F.lit(False).alias("_is_source"))
    )
    counts = combined.groupBy(*by).agg(
        F.count_if("_is_source").alias("actual_1"),
        F.count_if(~F.col("_is_source")).alias("actual_2"),
    )
    return _build_check_result(counts, ROW_COUNT_CHECK, source_name=source_name)


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Check that keys are unique.

    ``actual_1`` is the number of extra rows, so three rows with the same key count as two.
    Rows with null keys are included, and nulls compare equal.
    """
    return _build_check_result(
        _count_duplicates(df, keys, by), DUPLICATE_KEYS_CHECK, keys=keys
    )


def duplicate_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check for rows that are identical in every column. ``actual_1`` is the number of extra rows.

    Unless all columns are numeric, full rows are too expensive to shuffle for this check. Row
    hashes are counted first and only rows that share a hash are compared in full, so the count
    is exact and a table without duplicates is scanned once.
    """
    columns = [quoted(name) for name in df.columns]
    if all(isinstance(field.dataType, NumericType) for field in df.schema):
        return _build_check_result(
            _count_duplicates(df, columns, by), DUPLICATE_ROWS_CHECK
        )

    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hash = F.when(F.col("count") > 1, F.col("_hash")).alias("_hash")
    # Unique hashes collapse to one null per group, so groups without duplicates stay in the result.
    group_hashes = materialize(
        hashed.groupBy(*by, "_hash").count().select(*by, duplicate_hash).distinct()
    )
    candidates = lookup_join(
        hashed, group_hashes.select("_hash").dropna(), ["_hash"], "left_semi"
    )
    return _build_check_result(
        _count_duplicates(candidates, columns, by, groups=group_hashes),
        DUPLICATE_ROWS_CHECK,
    )


def check_date_range_count(
    calendar: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Check that the row count (``actual_1``) equals the days in the range (``actual_2``)."""
    expected = F.lit(max((end_date - start_date).days + 1, 0))
    counts = calendar.agg(F.count("*").alias("actual_1"), expected.alias("actual_2"))
    return _build_check_result(counts, DATE_RANGE_CHECK)


def check_daily_coverage(df: DataFrame, time_col: str, by: Sequence[str]) -> DataFrame:
    """Check that each series has a row for every day from its ``first_date`` to its ``last_date``.

    ``actual_1`` is the number of days found and ``actual_2`` is the number expected.
    """
    dates = df.select(*by, F.to_date(time_col).alias("_day")).distinct()
    counts = dates.groupBy(*by).agg(
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
        F.count("_day").alias("actual_1"),
        (F.datediff(F.max("_day"), F.min("_day")) + 1).alias("actual_2"),
    )
    return _build_check_result(counts, DATE_RANGE_CHECK)


def _count_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    value_cols = [
        F.col(name).alias(f"_value_{index}") for index, name in enumerate(columns)
    ]
    duplicate_counts = (
        df.groupBy(*by, *value_cols)
        .count()
        .select(*by, (F.col("count") - 1).alias("_extra"))
    )
    if groups is not None:
        duplicate_counts = duplicate_counts.unionByName(
            groups.select(*by, F.lit(0).alias("_extra"))
        )
    return duplicate_counts.groupBy(*by).agg(
        F.coalesce(F.sum("_extra"), F.lit(0)).alias("actual_1"),
        F.lit(None).alias("actual_2"),
    )


def _build_check_result(
    counts: DataFrame,
    check_name: str,
    source_name: str = NO_SOURCE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build result rows that pass if ``actual_1`` equals ``actual_2`` (taken as 0 when null)."""
    actual_1 = F.col("actual_1").cast("long")
    actual_2 = F.col("actual_2").cast("long")
    passed = actual_1 == F.coalesce(actual_2, F.lit(0))

    def format_message(template: str) -> Column:
        return F.format_string(template, actual_1, actual_2, F.lit(str(list(keys))))

    pass_template, fail_template = MESSAGES[check_name]
    return counts.select(
        *(name for name in counts.columns if name not in ("actual_1", "actual_2")),
        F.lit(source_name).alias("source_table_name"),
        F.lit(check_name).alias("check_name"),
        F.when(passed, PASS).otherwise(FAIL).alias("check_status"),
        actual_1.alias("actual_1"),
        actual_2.alias("actual_2"),
        F.lit(0).cast("long").alias("threshold"),
        F.when(passed, format_message(pass_template))
        .otherwise(format_message(fail_template))
        .alias("log_message"),
    )
