"""Command-line interface: one subcommand per job, with an option for each of the job's parameters."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from ridgebeam.plans import (
    baselines,
    contractors,
    deliveries,
    diagnostics,
    loads,
    pages,
    permits,
    ranking,
    training,
    validation,
    worklists,
)
from ridgebeam.session import get_session
from ridgebeam.sources.folders import CSV_DIALECT
from ridgebeam.sources.schemas import InputError
from ridgebeam.streaming import jobs as streams

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ranking,
    training,
    baselines,
    contractors,
    permits,
    pages,
    worklists,
    loads,
    validation,
    diagnostics,
    deliveries,
    streams,
)

_SETTINGS_SECTIONS = ("rules", "forest", "holdout", "crawl", "stream")
_OPTION_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, then save its result or show the first rows."""
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    try:
        settings = _read_settings(options.settings)
        job_kwargs = {
            parameter.name: (
                _apply_overrides(parameter.default, settings.get(parameter.name, {}))
                if is_dataclass(parameter.default)
                else getattr(options, parameter.name)
            )
            for parameter in _get_job_parameters(job)
        }
    except (OSError, ValueError) as error:
        parser.error(f"cannot use {options.settings}: {error}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridgebeam").setLevel(logging.INFO)
    try:
        result = job(get_session(f"ridgebeam {options.job}"), **job_kwargs)
    except InputError as error:
        raise SystemExit(f"ridgebeam: {error}") from error
    if options.save is None:
        result.show(options.show)
    elif options.save.endswith(".csv"):
        result.write.csv(options.save, **CSV_DIALECT)
    else:
        result.write.parquet(options.save)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="ridgebeam", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            if not is_dataclass(parameter.default):
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--settings",
            metavar="TOML",
            help="a file that overrides rules and settings",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the result: Parquet, or CSV if *.csv",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print when not saving",
        )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_kwargs = _OPTION_BY_TYPE.get(parameter.annotation, {})
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, **option_kwargs)
    else:
        subparser.add_argument(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs,
        )


def _read_settings(path: str | None) -> dict[str, dict]:
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    _validate_names(settings, _SETTINGS_SECTIONS)
    return settings


def _apply_overrides(defaults: object, overrides: dict) -> object:
    _validate_names(overrides, [field.name for field in fields(defaults)])
    return replace(
        defaults,
        **{
            name: tuple(val) if isinstance(val, list) else val
            for name, val in overrides.items()
        },
    )


def _validate_names(settings: dict, valid_names: Sequence[str]) -> None:
    if unknown := sorted(set(settings) - set(valid_names)):
        raise ValueError(
            f"unknown name(s) {', '.join(unknown)}; choose from {', '.join(valid_names)}"
        )
