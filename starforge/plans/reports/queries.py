"""Report queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import union_all
from starforge.operators.profile import profile_column_widths
from starforge.plans.films import get_current_films
from starforge.plans.quality.gate import quality_log
from starforge.plans.reports import releases, weekly_quality
from starforge.plans.star.loads import StarLoader
from starforge.schemas import LANDING_COLUMNS
from starforge.sources.tables import or_empty, read_table
from starforge.sources.warehouse import Warehouse


def upcoming_releases_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Load the date and film dimensions and the fact table, then report the next 20 releases."""
    history = read_table(spark, data_dir, "release_history")
    loader = StarLoader(Warehouse.fresh(spark))
    loader.load_calendar(run_date)
    loader.load_fact(history, loader.load_films(history))
    report = releases.write_upcoming_report(loader.warehouse, run_date)
    return or_empty(spark, report, releases.UPCOMING_SCHEMA)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all films in release order and add sanitized labels."""
    films = get_current_films(
        read_table(spark, data_dir, "release_history"), up_to="poster_url"
    )
    return releases.add_report_labels(films)


def release_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full release list to CSV and return the rows read back from the files."""
    films = get_current_films(read_table(spark, data_dir, "release_history"))
    return releases.export_release_list(Warehouse.fresh(spark), films)


def quality_weekly_detail(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 12)
) -> DataFrame:
    """List the past week's quality check results, newest first."""
    log = read_table(spark, data_dir, "quality_log")
    return weekly_quality.write_detail(Warehouse.fresh(spark), log, run_date)


def quality_weekly_summary(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 12)
) -> DataFrame:
    """Count the past week's quality check results by status, for the dashboard."""
    log = read_table(spark, data_dir, "quality_log")
    return weekly_quality.write_summary(Warehouse.fresh(spark), log, run_date)


def quality_report_publish(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 12)
) -> DataFrame:
    """Publish a stored warehouse's weekly quality report, then read it back and profile it."""
    warehouse = Warehouse.fresh(spark)
    quality_log(warehouse).append(read_table(spark, data_dir, "quality_log"))
    location = warehouse.path("reports.weekly_quality")
    weekly_quality.publish_report(warehouse, run_date, location)
    return weekly_quality.describe_report(spark, location)


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each report column's longest value and recommended display width."""
    listings = read_table(spark, data_dir, "release_snapshots").select(LANDING_COLUMNS)
    check_results = read_table(spark, data_dir, "quality_log").drop("run_time")
    return union_all(
        profile_column_widths(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in {
            "release_snapshots": listings,
            "quality_log": check_results,
        }.items()
    )
