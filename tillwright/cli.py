"""CLI for running end-to-end jobs on input folders and individual queries on a data folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwright.catalog import all_queries
from tillwright.operators.ranking import TOP_TEN, top_k
from tillwright.operators.rows import format_for_display
from tillwright.plans.files import bulk_load, ingest
from tillwright.plans.sales.revenue_report import report_folder_revenue
from tillwright.plans.sales.summary import EXPORT_HEADERS, export_sales_summary
from tillwright.plans.stores.sellers import seller_reports
from tillwright.plans.weekly.analysis import analyse_workbook_folder
from tillwright.plans.weekly.report_pack import publish_folder_pack
from tillwright.session import build_session
from tillwright.sources import folders
from tillwright.sources.csv_tables import read_csv
from tillwright.sources.exports import get_current_version_path, export_csv
from tillwright.sources.store import Store
from tillwright.streaming import files as file_streams
from tillwright.streaming import tills as till_streams
from tillwright.streaming import weekly as weekly_streams

INGESTS = {
    "workbooks": (folders.WORKBOOKS, ingest.ingest_workbooks),
    "sales-files": (folders.CSV_FILES, ingest.ingest_sales_files),
}
STREAMS = {
    "sales-summary": file_streams.SALES_SUMMARY_JOB,
    "workbook-upsert": file_streams.WORKBOOK_UPSERT_JOB,
    "category-wow": weekly_streams.CATEGORY_WOW_JOB,
    "top-items": weekly_streams.TOP_ITEMS_JOB,
    "daily-revenue": till_streams.DAILY_REVENUE_JOB,
    "tier-alerts": till_streams.TIER_ALERTS_JOB,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.run is _list:
        _list()
    else:
        options.run(spark or build_session(), options)


def _list() -> None:
    """List the queries available to the run command."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0].replace('``', '')}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query by name on the standard tables in a data folder."""
    query = all_queries().get(options.name)
    if query is None:
        raise SystemExit(f"There is no query {options.name!r}; see the list command.")
    if options.store and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores nothing; use --output to export its result."
        )
    result_df = (
        query(spark, options.input, options.store)
        if options.store
        else query(spark, options.input)
    )
    _output_reports({options.name: result_df}, options)


def _weekly_analysis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build category and top-item reports from a folder of weekly workbooks."""
    _output_reports(
        analyse_workbook_folder(spark, options.input).reports(),
        options,
        whole_amounts=True,
    )


def _report_pack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the weekly analysis of a folder of workbooks as a versioned set of CSV reports."""
    publish_folder_pack(spark, options.input, options.output)
    print(f"Saved to {get_current_version_path(spark, options.output)}")


def _revenue_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report line, product and total revenue from a folder of sales files."""
    _output_reports(report_folder_revenue(spark, options.input).reports(), options)


def _seller_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report tiers, totals and averages from a Parquet table of product tallies."""
    _output_reports(seller_reports(spark.read.parquet(options.input)), options)


def _sales_summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export revenue and units per product as CSV, from CSV files of any size that share a header."""
    lines_df = read_csv(spark, options.input, options.schema, options.multiline)
    top_k(
        export_sales_summary(lines_df, options.output),
        EXPORT_HEADERS["revenue"],
        ["product"],
    ).show(truncate=False)
    print(f"Saved to {get_current_version_path(spark, options.output)}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new files from a landing folder into a typed table, quarantining invalid files."""
    file_type, ingest_func = INGESTS[options.feed]
    store = Store(spark, options.store)
    ingest_func(folders.read_folder(spark, options.input, file_type), store)
    _print_row_counts(store)


def _bulk_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load sales CSV files of any size that share a header into a typed table."""
    store = Store(spark, options.store)
    bulk_load.load_large_files(spark, options.input, store, options.header.split(","))
    _print_row_counts(store)


def _print_row_counts(store: Store) -> None:
    for table in store.tables:
        print(f"{table}: {store.read(table).count()} rows")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a stored report as input arrives in a data folder."""
    STREAMS[options.report].run(spark, options.input, options.store, options.every)


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the tables in a store."""
    store = Store(spark, options.input)
    tables = {table: store.read(table) for table in store.tables}
    if file_streams.PRODUCT_SUMS in tables:
        tables[file_streams.PRODUCT_SUMS] = file_streams.read_sales_summary(store)
    _output_reports(tables, options)


def _output_reports(
    reports: Mapping[str, DataFrame],
    options: argparse.Namespace,
    whole_amounts: bool = False,
) -> None:
    for name, report_df in reports.items():
        print(name)
        (format_for_display(report_df) if whole_amounts else report_df).show(
            options.rows, truncate=False
        )
        if options.output:
            print(f"Saved to {export_csv(report_df, f'{options.output}/{name}')}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwright", description="Retail sales reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_report_cmd(name: str, handler, *arguments: str) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        for argument in (*arguments, "input"):
            subparser.add_argument(argument)
        subparser.add_argument(
            "--output", help="export every result in full, as CSV, under this folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=TOP_TEN, help="rows to print of each result"
        )
        return subparser

    add_report_cmd("weekly-analysis", _weekly_analysis)
    add_report_cmd("revenue-report", _revenue_report)
    add_report_cmd("seller-report", _seller_report)
    add_report_cmd("show", _show)
    add_command("list", _list)
    add_report_cmd("run", _run_query, "name").add_argument(
        "--store", help="where a query that writes keeps its output"
    )

    summary_cmd = add_command("sales-summary", _sales_summary)
    summary_cmd.add_argument("input")
    summary_cmd.add_argument("output")
    summary_cmd.add_argument(
        "--schema",
        help='column types, as in "product string, price decimal(12,2), quantity bigint"',
    )
    summary_cmd.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted fields"
    )

    pack_cmd = add_command("report-pack", _report_pack)
    pack_cmd.add_argument("input")
    pack_cmd.add_argument("output")

    bulk_cmd = add_command("bulk-load", _bulk_load)
    bulk_cmd.add_argument("input")
    bulk_cmd.add_argument("store")
    bulk_cmd.add_argument(
        "--header",
        default=",".join(bulk_load.HEADER),
        help="the header that the files share",
    )

    ingest_cmd = add_command("ingest", _ingest)
    ingest_cmd.add_argument("feed", choices=INGESTS)
    ingest_cmd.add_argument("input")
    ingest_cmd.add_argument("store")

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("report", choices=STREAMS)
    stream_cmd.add_argument("input")
    stream_cmd.add_argument("store")
    stream_cmd.add_argument(
        "--every", help='keep running and look for input this often, as in "5 minutes"'
    )
    return parser
