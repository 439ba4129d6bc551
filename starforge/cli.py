"""Command-line interface: ``python -m starforge <command> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas
from starforge.functions.content import exact_values, fingerprint
from starforge.plans.history.feed import HistoryFeed
from starforge.plans.history.rules import run_merge_rules
from starforge.plans.ingestion.landing import ingest
from starforge.plans.reports.weekly_quality import publish_report
from starforge.plans.runs import maintenance
from starforge.plans.runs.daily import run_warehouse
from starforge.plans.runs.scheduled import run_schedule
from starforge.plans.runs.start import cold_start, import_tables
from starforge.plans.star import views
from starforge.registry import all_queries
from starforge.session import build_session
from starforge.sources.pages import PAGE_FORMATS, read_pages
from starforge.sources.warehouse import Warehouse

Options = argparse.Namespace


class CommandFailedError(Exception):
    """Raised when a command runs to completion but one or more of its steps failed."""


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.catalog_prefix)


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _report_outcomes(outcomes_df: DataFrame) -> None:
    _print_rows(outcomes_df)
    if not outcomes_df.filter("status = 'FAILED'").isEmpty():
        raise CommandFailedError


def _import_warehouse(spark: SparkSession, options: Options) -> None:
    """Initialize a warehouse from the history and key tables of an existing one."""
    import_tables(_open_warehouse(spark, options), options.data)


def _cold_start(spark: SparkSession, options: Options) -> None:
    """Initialize a warehouse from archived snapshots."""
    snapshots_df = spark.read.schema(schemas.SNAPSHOTS).parquet(options.snapshots)
    cold_start(_open_warehouse(spark, options), snapshots_df)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest fetched pages into dated landing snapshots."""
    ingest(options.pages, _open_warehouse(spark, options), options.page_format)


def _merge(spark: SparkSession, options: Options) -> None:
    """Incrementally merge a warehouse table into an SCD Type 2 history table."""
    warehouse = _open_warehouse(spark, options)
    tables = map(warehouse.table, (options.source, options.target))
    comparison = exact_values if options.strict else fingerprint
    HistoryFeed(*tables, options.key, comparison).merge(options.run_date)


def _merge_rules(spark: SparkSession, options: Options) -> None:
    """Run the merges configured in a rules table."""
    rules_df = spark.read.schema(schemas.MERGE_RULES).parquet(options.rules)
    _report_outcomes(
        run_merge_rules(_open_warehouse(spark, options), rules_df, options.run_date)
    )


def _daily(spark: SparkSession, options: Options) -> None:
    """Run or resume the full warehouse pipeline for one date or for every fetch date."""
    pages_df = read_pages(spark, options.pages, options.page_format)
    run_warehouse(
        pages_df,
        _open_warehouse(spark, options),
        options.run_date,
        rules=options.rules
        and spark.read.schema(schemas.MERGE_RULES).parquet(options.rules),
        view_specs=options.specs and views.read_view_specs(spark, options.specs),
    )


def _schedule(spark: SparkSession, options: Options) -> None:
    """Run the steps scheduled in a control table for the run date."""
    control_df = spark.read.schema(schemas.SCHEDULE).parquet(options.control)
    pages_df = read_pages(spark, options.pages, options.page_format)
    outcome = run_schedule(
        control_df, pages_df, _open_warehouse(spark, options), options.run_date
    )
    _report_outcomes(outcome.steps.orderBy("step_id"))


def _views(spark: SparkSession, options: Options) -> None:
    """Publish the gold views, or the views defined in a CSV spec file."""
    warehouse = _open_warehouse(spark, options)
    if options.specs:
        specs = views.read_view_specs(spark, options.specs)
        _report_outcomes(views.publish_configured_views(warehouse, specs))
    else:
        print(*views.publish_gold_views(warehouse), sep="\n")


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement against an existing warehouse's tables and views."""
    maintenance.open_warehouse(spark, options.warehouse, options.catalog_prefix)
    _print_rows(spark.sql(options.statement))


def _quality_report(spark: SparkSession, options: Options) -> None:
    """Publish the weekly quality report."""
    print(
        publish_report(
            _open_warehouse(spark, options), options.run_date, options.output
        )
    )


def _repair(spark: SparkSession, options: Options) -> None:
    """Repair the history to account for late-arriving rows and snapshots."""
    late_rows_df = options.late_rows and spark.read.parquet(options.late_rows)
    maintenance.repair_history(_open_warehouse(spark, options), late_rows_df)


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge consecutive history versions with identical content."""
    maintenance.compact_history(_open_warehouse(spark, options))


def _rollback(spark: SparkSession, options: Options) -> None:
    """Roll back all loads after a date and reload the star schema."""
    maintenance.roll_back(_open_warehouse(spark, options), options.last_good_date)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming query on the data that has arrived since its last run."""
    all_queries()[options.name](spark, options.data, _open_warehouse(spark, options))


def _query(spark: SparkSession, options: Options) -> None:
    """Run a registered query on a directory of input tables."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's location"
    )
    warehouse_args.add_argument(
        "--catalog-prefix", default="", help="put before its databases' names"
    )
    page_args = argparse.ArgumentParser(add_help=False)
    page_args.add_argument(
        "--pages", required=True, help="a Parquet table or a folder of HTML files"
    )
    page_args.add_argument("--page-format", choices=PAGE_FORMATS, default="parquet")
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("--data", required=True, help="a folder of <table>.parquet")
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument("--run-date", type=date.fromisoformat, metavar="YYYY-MM-DD")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("import", _import_warehouse, warehouse_args, data_args)
    add_command("cold-start", _cold_start, warehouse_args).add_argument(
        "--snapshots", required=True
    )
    add_command("ingest", _ingest, warehouse_args, page_args)

    merge_parser = add_command("merge", _merge, warehouse_args, date_args)
    merge_parser.add_argument("--source", required=True, metavar="LAYER.TABLE")
    merge_parser.add_argument("--target", required=True, metavar="LAYER.TABLE")
    merge_parser.add_argument("--key", required=True, nargs="+", metavar="COLUMN")
    merge_parser.add_argument(
        "--strict", action="store_true", help="compare column by column"
    )

    add_command("merge-rules", _merge_rules, warehouse_args, date_args).add_argument(
        "--rules", required=True
    )
    daily_parser = add_command("daily", _daily, warehouse_args, page_args, date_args)
    daily_parser.add_argument(
        "--rules", help="a Parquet table of merges, in place of the usual one"
    )
    daily_parser.add_argument(
        "--specs", help="a CSV file of views, in place of the usual seven"
    )

    schedule_parser = add_command("schedule", _schedule, warehouse_args, page_args)
    schedule_parser.add_argument(
        "--control", required=True, help="a Parquet table of steps"
    )
    schedule_parser.add_argument("--run-date", required=True, type=date.fromisoformat)

    add_command("views", _views, warehouse_args).add_argument(
        "--specs", help="a CSV file with a header"
    )
    add_command("sql", _sql, warehouse_args).add_argument("statement")
    add_command("repair", _repair, warehouse_args).add_argument(
        "--late-rows", help="Parquet rows to land first"
    )
    add_command("compact", _compact, warehouse_args)
    rollback_parser = add_command("roll-back", _rollback, warehouse_args)
    rollback_parser.add_argument(
        "--last-good-date", required=True, type=date.fromisoformat
    )

    report_parser = add_command("quality-report", _quality_report, warehouse_args)
    report_parser.add_argument("--run-date", required=True, type=date.fromisoformat)
    report_parser.add_argument("--output", required=True, help="the report's location")

    query_names = sorted(all_queries())
    stream_names = [name for name in query_names if name.startswith("stream_")]
    add_command("stream", _stream, warehouse_args, data_args).add_argument(
        "name", choices=stream_names
    )

    query_parser = add_command("query", _query, data_args)
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result; else a preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except CommandFailedError:
        return 1
    return 0
