"""Command-line interface: ``python -m martwright <command>`` or ``spark-submit martwright/__main__.py <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from martwright.discovery import find_queries
from martwright.operators.profiling import profile_columns
from martwright.plans.refresh import refresh_from_files
from martwright.session import build_session
from martwright.sources.warehouse import Warehouse

DEFAULT_SHOW_ROWS = 20


def list_queries(_: argparse.Namespace) -> None:
    """List the queries and what each returns."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")


def run_query(options: argparse.Namespace) -> None:
    """Run one query over a folder of Parquet tables."""
    result_df = find_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def run_refresh(options: argparse.Namespace) -> None:
    """Run a full warehouse refresh from CSV files, resuming an interrupted run with the same id."""
    warehouse = Warehouse(build_session(), options.warehouse, options.name)
    refresh_from_files(
        warehouse, options.run_id, options.reports, options.census, options.rules
    ).show()


def show_table(options: argparse.Namespace) -> None:
    """List a warehouse's tables, or profile one and show its first rows."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if not options.table:
        print("\n".join(sorted(warehouse.tables())))
        return
    df = warehouse.read(options.table)
    profile_columns({options.table: df}).show(len(df.columns), truncate=False)
    df.show(options.rows, truncate=False)


def show_history(options: argparse.Namespace) -> None:
    """List the changes that were published to a warehouse, with their counts."""
    for job, counts in Warehouse(build_session(), options.warehouse).history():
        print(f"{job}: {counts}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", list_queries)

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to"
    )
    query_parser.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_SHOW_ROWS,
        help="rows to show without --output",
    )

    refresh_parser = add_command("refresh", run_refresh)
    refresh_parser.add_argument(
        "--reports", required=True, help="folder of MM-DD-YYYY.csv files"
    )
    refresh_parser.add_argument(
        "--census",
        required=True,
        help="folder of CSV files or folders named by profile",
    )
    refresh_parser.add_argument(
        "--rules", required=True, help="CSV file of classification rules"
    )
    refresh_parser.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    refresh_parser.add_argument(
        "--run-id", required=True, help="for example the date of the delivery"
    )
    refresh_parser.add_argument(
        "--name", default="warehouse", help="prefix of the catalog databases"
    )

    show_parser = add_command("show", show_table)
    show_parser.add_argument("table", nargs="?", help="namespace.table")
    show_parser.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    show_parser.add_argument("--rows", type=int, default=DEFAULT_SHOW_ROWS)

    add_command("history", show_history).add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    options.action(options)
