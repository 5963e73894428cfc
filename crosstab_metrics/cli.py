"""Turn cross-tab billing exports into a master table and its reports."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.functions.dates import parse_date
from crosstab_metrics.functions.free_dates import parse_free_form_date
from crosstab_metrics.plans.analysis import queries as analysis
from crosstab_metrics.plans.audit import queries as audit
from crosstab_metrics.plans.exports import queries as exports
from crosstab_metrics.plans.exports.job import normalize_files
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.master import queries as master
from crosstab_metrics.plans.models import queries as models
from crosstab_metrics.plans.report import queries as report
from crosstab_metrics.plans.report.job import (
    RejectedExportsError,
    run_export_reports,
    run_report,
)
from crosstab_metrics.plans.report.publish import FILE_FORMATS
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.session import build_session
from crosstab_metrics.sources.publication import Published, publishing
from crosstab_metrics.sources.store import Store
from crosstab_metrics.streaming.exports import stream_exports

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` that accept ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


QUERIES = discover_queries(report, exports, audit, analysis, master, models)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0
    try:
        output = args.run(SparkSession.getActiveSession() or build_session(), args)
    except RejectedExportsError as error:
        print(f"Nothing was published: {error}", file=sys.stderr)
        return 1
    for name, paths in _table_paths(output).items():
        print(f"{name}: {paths}")
    return 0


def _table_paths(output: Published | Store) -> dict[str, str]:
    if isinstance(output, Published):
        return {name: output.path(name) for name in output.names}
    return {table: " ".join(output.parts(table).values()) for table in output.tables}


def _report(spark: SparkSession, args: argparse.Namespace) -> Published:
    return run_report(
        spark,
        args.source,
        args.destination,
        strict=args.strict,
        file_format=args.format,
        layout=_build_layout(args),
        rules=_build_rules(args),
    )


def _report_each(spark: SparkSession, args: argparse.Namespace) -> Published:
    return run_export_reports(
        spark,
        args.source,
        args.destination,
        layout=_build_layout(args),
        rules=_build_rules(args),
    )


def _normalize(spark: SparkSession, args: argparse.Namespace) -> Published:
    return normalize_files(spark, args.source, args.destination, _build_layout(args))


def _watch(spark: SparkSession, args: argparse.Namespace) -> Store:
    stream = stream_exports(
        spark,
        args.source,
        args.destination,
        every=args.every,
        layout=_build_layout(args),
    )
    stream.awaitTermination()
    return Store(spark, args.destination)


def _query(spark: SparkSession, args: argparse.Namespace) -> Published:
    with publishing(spark, args.destination) as draft:
        draft.write(args.name, QUERIES[args.name](spark, args.data_dir), args.format)
    return Published(spark, args.destination)


def _build_layout(args: argparse.Namespace) -> Layout:
    return Layout(
        preamble_records=args.preamble_records,
        parse_date=parse_free_form_date if args.free_form_dates else parse_date,
        wrap_types=args.wrap_types,
    )


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(since=args.since.isoformat())


def _build_parser() -> argparse.ArgumentParser:
    ingest_options = argparse.ArgumentParser(add_help=False)
    ingest_options.add_argument("source", help="a CSV export, or a folder of them")
    ingest_options.add_argument("destination", help="the folder to publish to")
    ingest_options.add_argument(
        "--preamble-records",
        type=int,
        default=STANDARD_LAYOUT.preamble_records,
        help="records to skip before the header (default %(default)s)",
    )
    ingest_options.add_argument(
        "--free-form-dates",
        action="store_true",
        help="take dates in any common spelling",
    )
    ingest_options.add_argument(
        "--no-wrap-types",
        dest="wrap_types",
        action="store_false",
        help="leave leading blank Types empty instead of giving them the rightmost Type",
    )
    rule_options = argparse.ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--since",
        type=date.fromisoformat,
        default=STANDARD_RULES.since,
        help="first day of the period totals (default %(default)s)",
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--format", choices=FILE_FORMATS, default=FILE_FORMATS[0]
    )

    parser = argparse.ArgumentParser(prog="crosstab-metrics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        summary: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command(
        "report",
        _report,
        "publish one report of all files",
        ingest_options,
        rule_options,
        output_options,
    )
    report_parser.add_argument(
        "--strict", action="store_true", help="publish nothing if a file is faulty"
    )
    add_command(
        "report-each",
        _report_each,
        "publish a report per file",
        ingest_options,
        rule_options,
    )
    add_command(
        "normalize",
        _normalize,
        "write the files' facts as a master table",
        ingest_options,
    )
    watch_parser = add_command(
        "watch", _watch, "append newly arrived files to a master table", ingest_options
    )
    watch_parser.add_argument(
        "--every",
        help="keep watching at an interval such as '5 minutes' (default: stop when done)",
    )
    query_parser = add_command(
        "query", _query, "run a query on a folder of Parquet tables", output_options
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument("destination", help="the folder to publish to")
    add_command("list", None, "list the queries")
    return parser
