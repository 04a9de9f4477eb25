"""Command-line interface with one subcommand per job, plus ``query`` for queries on a data directory.

Each command's options are generated from its function signature to keep the two in sync. Options can also
be read from a file, one per line, by passing ``@settings.txt``. The exit code is 0 on success, 1 if a job
is refused or fails validation, 2 if a setting is missing or malformed, and 75 if the job should be
retried later.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from twinsite import commands
from twinsite.catalog import all_queries
from twinsite.errors import InvalidSetting, NotReady, TwinsiteError
from twinsite.functions.times import Period
from twinsite.session import build_session
from twinsite.storage import run_scope

_MAX_DISPLAY_ROWS = 50
_EXIT_CODES = {InvalidSetting: 2, NotReady: 75}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    return run_command(build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> int:
    """Call the function selected by the parsed arguments, output its result, and return the exit code."""
    options = dict(vars(args))
    function = options.pop("function")
    output_path = options.pop("output", None)
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twinsite").setLevel(logging.INFO)
    session = spark or build_session(f"twinsite {function.__name__}", spark_conf)
    try:
        with run_scope():
            _output_result(function(session, **options), output_path)
        return 0
    except TwinsiteError as error:
        print(f"error: {error}", file=sys.stderr)
        return _EXIT_CODES.get(type(error), 1)
    finally:
        if spark is None:
            session.stop()


def build_parser() -> argparse.ArgumentParser:
    parser, subparsers = build_command_parser("twinsite", commands.COMMANDS)
    query_parser = subparsers.add_parser(
        "query", help="Run a report or a rehearsal on the tables of a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in all_queries().items():
        command_parser = _add_command(query_subparsers, name, function)
        command_parser.add_argument(
            "--output",
            help="a new Parquet folder for the result; else its first rows are shown",
        )
    return parser


def build_command_parser(
    package: str, functions: Mapping[str, Callable[..., Any]]
) -> tuple[argparse.ArgumentParser, Any]:
    """Return a package's parser, with one subcommand per function, and its subparsers action for adding more."""
    parser = argparse.ArgumentParser(
        package, description=sys.modules[package].__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in functions.items():
        _add_command(subparsers, name, function)
    return parser, subparsers


def _add_command(
    subparsers: Any, name: str, function: Callable[..., Any]
) -> argparse.ArgumentParser:
    """Add a subcommand with one option for each function parameter after the Spark session."""
    description = inspect.getdoc(function)
    command_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command_parser.set_defaults(function=function)
    hints = typing.get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        hint = hints[parameter.name]
        required = parameter.default is parameter.empty
        if hint is bool:
            command_parser.add_argument(flag, action="store_true")
            continue
        value_type = next(iter(typing.get_args(hint)), hint)
        command_parser.add_argument(
            flag,
            type=_PARSERS.get(value_type, value_type),
            nargs="+" if typing.get_origin(hint) is list else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    return command_parser


def _output_result(result: Any, output_path: str | None) -> None:
    if isinstance(result, DataFrame):
        if output_path:
            result.write.parquet(output_path, mode="errorifexists")
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(
            json.dumps(
                (
                    dataclasses.asdict(result)
                    if dataclasses.is_dataclass(result)
                    else result
                ),
                default=str,
            )
        )
