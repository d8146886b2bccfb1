"""Command-line interface with one subcommand per job and options derived from the job's function signature."""

import argparse
import inspect
import json
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args

from pyspark.sql import SparkSession

from trunkwatch.operators.models import Model
from trunkwatch.operators.spikes import SpikeRule
from trunkwatch.plans import all_jobs, all_queries
from trunkwatch.session import create_session
from trunkwatch.sources.addresses import parse_model, parse_sink, parse_source
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.streaming.job import Mode, Report, StreamJob

# Argument converter and metavar for each parameter type. Models are resolved later, once a SparkSession exists.
_READERS: dict[type, tuple[Callable[[str], Any], str]] = {
    Source: (parse_source, "SOURCE"),
    Sink: (parse_sink, "SINK"),
    Model: (str, "MODEL"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "TEXT"),
}
_ADDRESS_HELP = f"SOURCE: {parse_source.__doc__} SINK: {parse_sink.__doc__} MODEL: {parse_model.__doc__}"


def query(spark: SparkSession, name: str, data_dir: str, output: Sink) -> Report:
    """Run a named query (see ``list``) against a directory of tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"there is no query called {name!r}; see 'trunkwatch list'")
    output.write(queries[name](spark, data_dir))
    return {}


def _get_doc_summary(function: Callable[..., Any]) -> str:
    return (
        inspect.getdoc(function).splitlines()[0].replace(":func:", "").replace("`", "")
    )


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    return next(
        (kind for kind in get_args(parameter.annotation) if kind is not NoneType),
        parameter.annotation,
    )


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    kind: type,
    default: Any = inspect.Parameter.empty,
) -> None:
    converter, metavar = _READERS[kind]
    required = default is inspect.Parameter.empty
    help_text = "required" if required else f"default: {default}"
    parser.add_argument(
        _to_flag(name),
        type=converter,
        metavar=metavar,
        required=required,
        default=default,
        help=help_text,
    )


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kind = _get_parameter_type(parameter)
    if kind is StreamJob:
        for job_parameter in inspect.signature(StreamJob).parameters.values():
            _add_options(parser, job_parameter)
    elif kind is SpikeRule:
        for field in fields(SpikeRule):
            _add_option(parser, field.name, field.type, field.default)
    elif kind is Mode:
        parser.add_argument(
            "--mode",
            type=Mode,
            choices=list(Mode),
            default=parameter.default,
            help="default: live",
        )
    elif kind is not SparkSession:
        _add_option(parser, parameter.name, kind, parameter.default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("trunkwatch", description="Run a job or a query.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="Show all queries.")
    for name, job in {"query": query, **all_jobs()}.items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job).replace("`", ""),
            epilog=_ADDRESS_HELP.replace("`", ""),
        )
        subparser.add_argument(
            "--config",
            metavar="FILE",
            help="a TOML file with a table of options for each command",
        )
        subparser.set_defaults(function=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    return parser


def _prepend_config_options(argv: Sequence[str]) -> list[str]:
    """Insert options from the ``--config`` file before the command-line options so the latter take precedence."""
    config_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    config_parser.add_argument("--config")
    config_path = config_parser.parse_known_args(argv)[0].config
    if config_path is None:
        return list(argv)
    command, *cli_args = argv
    with open(config_path, "rb") as file:
        config_options = tomllib.load(file).get(command, {})
    return [
        command,
        *(f"{_to_flag(name)}={value}" for name, value in config_options.items()),
        *cli_args,
    ]


def parse(argv: Sequence[str]) -> argparse.Namespace:
    """Parse the command and its options from the command line and optional config file."""
    return _build_parser().parse_args(_prepend_config_options(argv))


def _call(
    function: Callable[..., Any], spark: SparkSession, options: argparse.Namespace
) -> Any:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        kind = _get_parameter_type(parameter)
        if kind is SparkSession:
            return spark
        if kind in (StreamJob, SpikeRule):
            return _call(kind, spark, options)
        value = getattr(options, parameter.name)
        return parse_model(spark, value) if kind is Model else value

    return function(
        *map(resolve_argument, inspect.signature(function).parameters.values())
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the job's report as one line of JSON."""
    options = parse(sys.argv[1:] if argv is None else argv)
    if options.command == "list":
        for name, function in all_queries().items():
            print(f"{name:34}{_get_doc_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trunkwatch").setLevel(logging.INFO)
    print(json.dumps(_call(options.function, create_session(options.command), options)))
