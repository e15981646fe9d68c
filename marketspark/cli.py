"""The command line: list the queries, run one, or load a folder of CSV exports."""

import argparse
import inspect
from collections.abc import Sequence

from marketspark.jobs import ingest
from marketspark.jobs.feature_build import FeatureBuild
from marketspark.registry import QUERIES
from marketspark.session import build_session
from marketspark.sources.csv_exports import NAME_TOKENS, CsvExports
from marketspark.sources.schemas import MARKET_TABLES
from marketspark.sources.tables import Table

# Exit code returned when a strict load rejects a table.
EXIT_VALIDATION_FAILED = 3
_MAX_REPORT_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="name and describe every query").set_defaults(
        command=_handle_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query on a folder of Parquet tables"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="the folder in which to store tables, models and progress"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    run_parser.set_defaults(command=_handle_run)

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--input", required=True, help="a folder of CSV files, or a glob of such"
    )
    csv_parser.add_argument(
        "--output", required=True, help="the folder in which to store the tables"
    )
    csv_parser.add_argument(
        "--strip",
        nargs="+",
        default=NAME_TOKENS,
        metavar="TOKEN",
        help="what to remove from a file's name to get its table (default: %(default)s)",
    )
    csv_parser.add_argument(
        "--infer-times",
        action="store_true",
        help="let each time column's values decide on its format (default: yyyy-MM-dd HH:mm:ss)",
    )

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[csv_parser], help="store CSV as typed tables"
    )
    ingest_parser.add_argument(
        "--strict", action="store_true", help="refuse tables with unreadable values"
    )
    ingest_parser.set_defaults(command=_handle_ingest)

    build_parser = subparsers.add_parser(
        "build", parents=[csv_parser], help="build feature tables from CSV"
    )
    build_parser.add_argument(
        "--buckets", action="store_true", help="keep the inputs bucketed by order"
    )
    build_parser.set_defaults(command=_handle_build)
    return parser


def _handle_list(arguments: argparse.Namespace) -> int:
    width = max(map(len, QUERIES)) + 2
    for name, query in sorted(QUERIES.items()):
        print(f"{name:{width}}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _handle_run(arguments: argparse.Namespace) -> int:
    spark = build_session()
    query = QUERIES[arguments.query]
    if "output_dir" in inspect.signature(query).parameters:
        result = query(spark, arguments.data, output_dir=arguments.output)
    else:
        result = query(spark, arguments.data)
        if arguments.output:
            result = Table(spark, f"{arguments.output}/{arguments.query}").replace(
                result
            )
    result.show(arguments.show)
    return 0


def _handle_ingest(arguments: argparse.Namespace) -> int:
    if not arguments.strict:
        report = ingest.load_lenient(_get_csv_exports(arguments), arguments.output)
        report.show(_MAX_REPORT_ROWS, truncate=False)
        return 0
    validation = ingest.load_strict(_get_csv_exports(arguments), arguments.output)
    validation.bad_values.show(_MAX_REPORT_ROWS, truncate=60)
    return EXIT_VALIDATION_FAILED if validation.refused_tables else 0


def _handle_build(arguments: argparse.Namespace) -> int:
    totals = FeatureBuild(
        _get_csv_exports(arguments), arguments.output, arguments.buckets
    ).run()
    totals.show(_MAX_REPORT_ROWS, truncate=False)
    return 0


def _get_csv_exports(arguments: argparse.Namespace) -> CsvExports:
    spark = build_session()
    exports = CsvExports(
        spark, arguments.input, arguments.strip, infer_times=arguments.infer_times
    )
    # Fail fast so that a mistyped path cannot overwrite existing tables with empty ones.
    if not exports.keys() & MARKET_TABLES.keys():
        raise SystemExit(
            f"marketspark: no export of a known table in {arguments.input}"
        )
    return exports
