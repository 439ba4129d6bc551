"""Weekly data quality report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import start_of_day
from starforge.operators.joins import union_all
from starforge.operators.numbering import add_row_number
from starforge.operators.profile import profile_column_widths, profile_completeness
from starforge.plans.quality.gate import quality_log
from starforge.sources.csv_files import CSV_OPTIONS
from starforge.sources.scratch import checkpoint
from starforge.sources.warehouse import Warehouse
from starforge.sources.workbook import read_sheets, write_sheets

LOOKBACK = timedelta(days=7)
DETAIL_COLUMNS = ("check_name", "target_table_name", "check_status", "log_message")
WIDTHS_SHEET = "Column Widths"


def filter_past_week(log: DataFrame, run_date: date) -> DataFrame:
    """Return results logged since midnight seven days before the run date, with no upper bound."""
    return log.filter(F.col("run_time") >= start_of_day(run_date - LOOKBACK))


def build_detail(log: DataFrame, run_date: date) -> DataFrame:
    """Return the past week's results, sorted and numbered newest first."""
    order_by = [F.desc("run_time"), *map(F.asc_nulls_last, DETAIL_COLUMNS)]
    results = filter_past_week(log, run_date).select("run_time", *DETAIL_COLUMNS)
    return add_row_number(results, order_by, "position").select(
        "position", *results.columns
    )


def build_summary(log: DataFrame, run_date: date) -> DataFrame:
    """Count the past week's results by status, excluding null statuses."""
    with_status = filter_past_week(log, run_date).filter(
        F.col("check_status").isNotNull()
    )
    return checkpoint(with_status.groupBy("check_status").count())


def write_detail(warehouse: Warehouse, log: DataFrame, run_date: date) -> DataFrame:
    detail_df = build_detail(log, run_date)
    warehouse.report("quality_weekly_detail").replace(detail_df)
    return detail_df


def write_summary(warehouse: Warehouse, log: DataFrame, run_date: date) -> DataFrame:
    summary_df = build_summary(log, run_date)
    warehouse.report("quality_weekly_summary").replace(summary_df)
    return summary_df


def publish_report(warehouse: Warehouse, run_date: date, location: str) -> str:
    """Overwrite the report's two sheets and their column widths, and return its directory.

    The log is read once, so the dashboard totals match the detail. The warehouse is not modified.
    """
    results = build_detail(
        quality_log(warehouse).read(since=run_date - LOOKBACK), run_date
    )
    sheets = {
        "Dashboard": build_summary(results, run_date),
        "Detailed Logs": results.drop("position"),
    }
    widths = union_all(_compute_sheet_widths(name, df) for name, df in sheets.items())
    return write_sheets(warehouse.spark, location, {**sheets, WIDTHS_SHEET: widths})


def describe_report(spark: SparkSession, location: str) -> DataFrame:
    """Read a report and return row, non-null and distinct counts and width per sheet and column."""
    sheets = read_sheets(spark, location)
    widths = sheets.pop(WIDTHS_SHEET)
    profiles = union_all(
        profile_completeness(df).withColumn("sheet_name", F.lit(name))
        for name, df in sheets.items()
    )
    return (
        widths.join(profiles, ["sheet_name", "column_name"], "left")
        .fillna(0)
        .withColumn("filled_count", F.col("row_count") - F.col("null_count"))
        .select(
            *widths.columns[:-1], "row_count", "filled_count", "distinct_count", "width"
        )
    )


def _compute_sheet_widths(sheet_name: str, df: DataFrame) -> DataFrame:
    timestamp_cols = (column for column, dtype in df.dtypes if dtype == "timestamp_ntz")
    formatted_cols = {
        column: F.date_format(column, CSV_OPTIONS["timestampNTZFormat"])
        for column in timestamp_cols
    }
    position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    return profile_column_widths(df.withColumns(formatted_cols)).select(
        F.lit(sheet_name).alias("sheet_name"),
        position.alias("position"),
        "column_name",
        "width",
    )
