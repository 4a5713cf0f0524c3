"""Command-line interface: ``python -m pricewatch <job> <data_dir> [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from pricewatch import plans, streaming
from pricewatch.session import build_session

Job = Callable[..., DataFrame]

_ARGUMENT_PARSERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricewatch", description="Exchange-rate and retail-price jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add an option for a boolean, scalar or sequence parameter. Other types are only available from Python."""
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif value_type in _ARGUMENT_PARSERS:
        subparser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[value_type],
            nargs="*" if get_origin(parameter.annotation) is Sequence else None,
            default=datetime.now(UTC) if parameter.name == "now" else parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricewatch").setLevel(logging.INFO)

    result = jobs[name](build_session(f"pricewatch {name}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
