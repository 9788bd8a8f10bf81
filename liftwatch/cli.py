"""Command-line interface with one subcommand per job and one option per keyword-only job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from liftwatch.plans import (
    analysis,
    charts,
    conditions,
    estimates,
    exports,
    grids,
    ingest,
    model_runs,
    patterns,
    preparation,
    production,
    profiles,
    refresh,
    reports,
    stages,
    training,
    trends,
)
from liftwatch.session import create_job_session
from liftwatch.sources.files import file_format, save_table
from liftwatch.streaming import jobs as live_jobs

JOB_MODULES = (
    analysis,
    stages,
    refresh,
    model_runs,
    estimates,
    conditions,
    reports,
    charts,
    ingest,
    production,
    exports,
    preparation,
    profiles,
    grids,
    trends,
    patterns,
    training,
    live_jobs,
)
DESCRIPTION = "Monitoring jobs for a fleet of pumped wells."


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, purpose: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftwatch", description=purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result",
            help="a .parquet or .csv path for the result, in place of a preview",
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, **_argument_kwargs(parameter, type_hints[parameter.name])
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    purpose: str = DESCRIPTION,
) -> None:
    options = vars(build_parser(modules, purpose).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("liftwatch").setLevel(options.pop("log_level"))
    if result_path:
        # Fail fast on an unsupported file extension, before running the job.
        file_format(result_path)
    result = discover_jobs(modules)[job_name](
        create_job_session(f"liftwatch {job_name}"), **options
    )
    if result_path:
        save_table(result, result_path)
    else:
        result.show()


def _argument_kwargs(parameter: inspect.Parameter, type_hint: type) -> dict:
    if type_hint is bool:
        return {"action": "store_true"}
    value_type, *_ = typing.get_args(type_hint) or [type_hint]
    required = parameter.default is parameter.empty
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if typing.get_origin(type_hint) is Sequence else None,
        "required": required,
        "default": argparse.SUPPRESS,
        "help": (
            f"default: {parameter.default}"
            if parameter.default and not required
            else None
        ),
    }
