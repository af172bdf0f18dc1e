"""Run any job from the command line: `python -m gridloom JOB DATA_DIR [--option VALUE ...]`."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

import yaml

from gridloom import plans, streaming
from gridloom.errors import InputError
from gridloom.session import build_session
from gridloom.sources.sinks import get_table_format, write_table


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module` whose first parameter is `spark`, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters), None) == "spark"
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature. Lists and mappings are parsed as YAML."""
    parser = argparse.ArgumentParser(prog="gridloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, type=_get_argument_converter(parameter)
                )
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                flag_kwargs = (
                    {"nargs": "?", "const": True}
                    if parameter.annotation is bool
                    else {}
                )
                subparser.add_argument(
                    option,
                    type=_get_argument_converter(parameter),
                    default=argparse.SUPPRESS,
                    **flag_kwargs,
                )
        subparser.add_argument(
            "--save",
            help="write the result to this .parquet or .csv path instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. Exit with the error message on `InputError`."""
    options = vars(build_parser(offered).parse_args(argv))
    job, output_path, master = (options.pop(name) for name in ("job", "save", "master"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridloom").setLevel(logging.INFO)
    try:
        if output_path:
            get_table_format(output_path)
        result = job(build_session(master), **options)
        if output_path:
            write_table(result, output_path)
        else:
            result.show(truncate=40)
    except InputError as error:
        raise SystemExit(f"gridloom: {error}") from error


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    if parameter.annotation in (str, str | None):
        return str
    if parameter.annotation in (int, int | None):
        return int
    if parameter.annotation is float:
        return float
    if dataclasses.is_dataclass(parameter.default):
        return lambda text: dataclasses.replace(
            parameter.default, **yaml.safe_load(text)
        )
    return yaml.safe_load
