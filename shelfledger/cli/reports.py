"""Commands to list and run reports."""

import argparse
import inspect
from collections.abc import Collection
from datetime import date

from shelfledger.cli.common import assignment, session, show
from shelfledger.functions.periods import Period
from shelfledger.registry import REPORTS, Report

# Option parsers keyed by parameter type annotation. Options of any other type stay strings.
_OPTION_PARSERS = {
    date: date.fromisoformat,
    Period: Period.parse,
    Collection[int]
    | None: lambda text: [int(value) for value in text.split(",")] if text else None,
    Collection[str] | None: lambda text: text.split(",") if text else None,
}


def add_commands(subparsers) -> None:
    list_parser = subparsers.add_parser(
        "list", help="list the reports and their options"
    )
    list_parser.set_defaults(run=_list_reports)

    report_parser = subparsers.add_parser("report", help="run one report")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="a name shown by the list command"
    )
    report_parser.add_argument(
        "data_dir",
        metavar="DIR",
        help="a folder of stored silver tables or of raw Parquet tables",
    )
    report_parser.add_argument(
        "--set", metavar="OPTION=VALUE", type=assignment, action="append", default=[]
    )
    report_parser.add_argument(
        "--output", metavar="DIR", help="write the result to this new Parquet folder"
    )
    report_parser.set_defaults(run=_run_report)


def _get_report_options(report: Report) -> dict[str, type]:
    """Return the names and types of a report's parameters after ``spark`` and ``data_dir``."""
    _, _, *option_params = inspect.signature(report).parameters.values()
    return {parameter.name: parameter.annotation for parameter in option_params}


def _list_reports(_: argparse.Namespace) -> None:
    for name, report in REPORTS.items():
        summary = inspect.getdoc(report).splitlines()[0]
        print(
            f"{name:<33}{summary}",
            *(f"[{option}]" for option in _get_report_options(report)),
        )


def _run_report(options: argparse.Namespace) -> None:
    report = REPORTS[options.name]
    option_types = _get_report_options(report)
    if unknown := [name for name, _ in options.set if name not in option_types]:
        raise SystemExit(f"Report {options.name} has no option {', '.join(unknown)}")
    kwargs = {
        name: _OPTION_PARSERS.get(option_types[name], str)(text)
        for name, text in options.set
    }

    spark = session()
    result = report(spark, options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.parquet(options.output)
    show(result)
