"""Command-line entry point: `python -m shoptrail list | run | warehouse | report | leftovers`."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from shoptrail.catalog import QUERIES
from shoptrail.plans.report import report_on_warehouse
from shoptrail.plans.warehouse import build_warehouse, load_and_report
from shoptrail.session import build_session
from shoptrail.sources.tables import Store


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics for online shops."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every query")

    run = commands.add_parser(
        "run",
        parents=[common_parser],
        help="run one query on a folder of Parquet tables",
    )
    run.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from 'list'"
    )
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to keep the tables that the query stores, or its result",
    )

    warehouse = commands.add_parser(
        "warehouse", parents=[common_parser], help="load CSV files into a database"
    )
    warehouse.add_argument(
        "input_dir", help="the folder that holds one subfolder of CSV files per feed"
    )
    warehouse.add_argument("database")
    warehouse.add_argument(
        "--location",
        metavar="FOLDER",
        help="where to create the database if it is absent",
    )
    warehouse.add_argument(
        "--report", action="store_true", help="also store the answer to every question"
    )

    report = commands.add_parser(
        "report",
        parents=[common_parser],
        help="answer every question from a loaded warehouse",
    )
    report.add_argument("folder", help="the database's location")

    leftovers = commands.add_parser(
        "leftovers", parents=[common_parser], help="list old copies that can be purged"
    )
    leftovers.add_argument("folder", help="a job's output folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return

    spark = build_session(args.master)
    if args.command == "leftovers":
        for folder in Store(spark, args.folder).leftovers():
            print(folder)
        return

    if args.command == "warehouse":
        job = load_and_report if args.report else build_warehouse
        result = job(spark, args.input_dir, args.database, args.location)
    elif args.command == "report":
        result = report_on_warehouse(Store(spark, args.folder))
    elif "output_dir" in inspect.signature(QUERIES[args.query]).parameters:
        if not args.output:
            print(
                "Without --output, the tables go to a scratch folder that may end with this run.",
                file=sys.stderr,
            )
        result = QUERIES[args.query](spark, args.data_dir, args.output)
    else:
        result = QUERIES[args.query](spark, args.data_dir)
        if args.output:
            result = Store(spark, args.output).table(args.query).replace(result)
    result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
