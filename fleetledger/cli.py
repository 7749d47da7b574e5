"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

from fleetledger.catalog import JOBS, Job
from fleetledger.session import open_session
from fleetledger.sources.folders import short_lived_tables

# Maps each parameter type to its argparse metavar and converter.
ARGUMENT_TYPES: dict[Any, tuple[str, Callable[[str], Any]]] = {
    str: ("TEXT", str),
    int: ("INTEGER", int),
    float: ("NUMBER", float),
    bool: ("true|false", json.loads),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("YYYY-MM-DDTHH:MM:SS", datetime.fromisoformat),
    timedelta: ("SECONDS", lambda text: timedelta(seconds=float(text))),
    Sequence: ("JSON_LIST", json.loads),
    Mapping: ("JSON_OBJECT", json.loads),
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with subcommands, options and help generated from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="fleetledger", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, *params = inspect.signature(job).parameters.values()
        for param in params:
            _add_argument(subparser, param)
        subparser.add_argument(
            "--report",
            metavar="PATH",
            help="write the report here instead of showing its first rows",
        )
    return parser


def _add_argument(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    metavar, converter = _resolve_argument_type(param.annotation)
    if param.name == "source":
        parser.add_argument(
            "source",
            nargs="+",
            help="folders of input tables; the first to have a table supplies it",
        )
    elif param.default is param.empty:
        parser.add_argument(param.name, type=converter)
    else:
        option = f"--{param.name.replace('_', '-')}"
        help_text = f"default: {param.default}".replace("%", "%%")
        parser.add_argument(
            option,
            type=converter,
            metavar=metavar,
            default=argparse.SUPPRESS,
            help=help_text,
        )


def _resolve_argument_type(annotation: Any) -> tuple[str, Callable[[str], Any]]:
    hints = get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    return next(
        ARGUMENT_TYPES[arg_type]
        for hint in hints
        if (arg_type := get_origin(hint) or hint) in ARGUMENT_TYPES
    )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, then write its report or show the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    report_path = args.pop("report")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetledger").setLevel(logging.INFO)
    spark = open_session()
    with short_lived_tables(spark):
        report_df = job(spark, **args)
        if report_path:
            report_df.write.parquet(report_path)
        else:
            report_df.show(truncate=40)
