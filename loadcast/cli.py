"""CLI to ``run`` a job, ``watch`` a directory with a streaming service, or ``locate`` an output."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import SparkSession

from loadcast.plans import (
    features,
    history,
    lookups,
    models,
    regions,
    releases,
    services,
    serving,
    streams,
    traffic,
    training,
)
from loadcast.plans.inputs import output_path
from loadcast.session import build_session
from loadcast.sources.outputs import OutputFolder, store
from loadcast.sources.versions import Versions
from loadcast.streaming.replay import running

# Flag and help text for each path parameter. Other flags are derived from the parameter name.
_PATH_OPTIONS = {
    "data_dir": ("--input", "folder of the input tables"),
    "inbox": ("--inbox", "folder in which Parquet files arrive"),
    "out_dir": ("--output", "folder to write under"),
    "folder": ("--output", "folder for the service's tables and checkpoint"),
}


def _collect_functions(*modules: ModuleType) -> dict[str, Callable[..., Any]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _collect_functions(
    serving,
    lookups,
    training,
    models,
    history,
    traffic,
    regions,
    features,
    releases,
    streams,
)
SERVICES = _collect_functions(services)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadcast", description="Energy-load prediction on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser("run", help="run a job to its end")
    run_parser.set_defaults(command=_run)
    _add_subcommands(run_parser, "JOB", JOBS, always=["out_dir"])

    watch_parser = subparsers.add_parser(
        "watch", help="run a streaming service until it is stopped"
    )
    watch_parser.set_defaults(command=_watch)
    for service_parser in _add_subcommands(watch_parser, "SERVICE", SERVICES):
        service_parser.add_argument(
            "--drain", action="store_true", help="stop when nothing is left to do"
        )
        service_parser.add_argument(
            "--batch-bytes",
            type=int,
            default=services.BATCH_BYTES,
            help="default: %(default)s",
        )

    locate_parser = subparsers.add_parser(
        "locate", help="print the folders that hold an output's files"
    )
    locate_parser.set_defaults(command=_locate)
    locate_parser.add_argument("path", help="an output, such as OUTPUT/answers")
    locate_parser.add_argument(
        "--superseded", action="store_true", help="print those no longer in use"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    master = options.pop("master")
    command = options.pop("command")
    command(build_session(master), **options)


def _add_subcommands(
    parent: argparse.ArgumentParser,
    metavar: str,
    functions: dict[str, Callable[..., Any]],
    always: Sequence[str] = (),
) -> list[argparse.ArgumentParser]:
    """Add one subcommand per function, with a flag for each parameter after ``spark``."""
    subparsers = parent.add_subparsers(required=True, metavar=metavar)
    parsers = []
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parser.set_defaults(function=function)
        parameters = inspect.signature(function).parameters
        for param_name in dict.fromkeys([*list(parameters)[1:], *always]):
            if param_name in _PATH_OPTIONS:
                flag, help_text = _PATH_OPTIONS[param_name]
                required = (
                    param_name != "data_dir"
                    or parameters[param_name].default is not None
                )
                parser.add_argument(
                    flag,
                    dest=param_name,
                    metavar="PATH",
                    required=required,
                    help=help_text,
                )
            else:
                _add_option(parser, parameters[param_name])
        parsers.append(parser)
    return parsers


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is None or default is parameter.empty:
        parser.add_argument(flag, required=default is parameter.empty)
    else:
        converter = (
            type(default).fromisoformat if isinstance(default, date) else type(default)
        )
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _run(
    spark: SparkSession, function: Callable[..., Any], out_dir: str, **options: Any
) -> None:
    """Run a job. Jobs that take no ``out_dir`` are reports and are saved under the job name."""
    if "out_dir" in inspect.signature(function).parameters:
        result = function(spark, out_dir=out_dir, **options)
    else:
        result = store(
            function(spark, **options), output_path(spark, out_dir, function.__name__)
        )
    result.show(truncate=60)


def _watch(
    spark: SparkSession, function: Callable[..., Any], drain: bool, **options: Any
) -> None:
    options["inbox"] = services.Inbox(options["inbox"], options.pop("batch_bytes"))
    with running(function(spark, **options)) as query:
        if drain:
            query.processAllAvailable()
        else:
            query.awaitTermination()


def _locate(spark: SparkSession, path: str, superseded: bool) -> None:
    output = OutputFolder(spark, path)
    versions = Versions(spark, path)
    if output.exists:
        folders = output.superseded_paths() if superseded else [output.path]
    else:
        folders = (
            versions.superseded_paths() if superseded else versions.current_paths()
        )
    for folder in folders:
        print(folder)
