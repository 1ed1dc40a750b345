"""Command-line interface: ``python -m windrow JOB DATA_DIR [--settings FILE] [--set NAME=VALUE]``."""

import argparse
import dataclasses
import inspect
import logging
import tomllib
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from windrow.plans.registry import discover_jobs
from windrow.session import build_session


def _coerce_to_type(value, target_type):
    """Convert TOML tables to the dataclass or sequence of dataclasses that a parameter expects."""
    if isinstance(value, list):
        return tuple(
            _coerce_to_type(element, typing.get_args(target_type)[0])
            for element in value
        )
    if isinstance(value, dict):
        dataclass_type = next(
            filter(
                dataclasses.is_dataclass, (target_type, *typing.get_args(target_type))
            )
        )
        field_types = typing.get_type_hints(dataclass_type)
        return dataclass_type(
            **{
                name: _coerce_to_type(field, field_types.get(name))
                for name, field in value.items()
            }
        )
    return value


def _parse_assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value or None


def read_settings(path: Path | None) -> dict:
    """Read job parameters from a TOML file, or return an empty dict if no path is given."""
    return tomllib.loads(path.read_text(encoding="utf-8")) if path else {}


def build_job_arguments(job: Callable, settings: dict, overrides: dict) -> dict:
    """Build keyword arguments for ``job`` from the applicable settings and all overrides."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    if unknown := overrides.keys() - parameters.keys():
        raise ValueError(
            f"{job.__name__} has no parameter {', '.join(sorted(unknown))}"
        )
    merged_settings = settings | overrides
    arguments = {}
    for name, parameter in parameters.items():
        if name in merged_settings:
            has_dataclass_default = dataclasses.is_dataclass(parameter.default)
            target_type = (
                type(parameter.default)
                if has_dataclass_default
                else parameter.annotation
            )
            arguments[name] = _coerce_to_type(merged_settings[name], target_type)
        elif parameter.default is parameter.empty:
            raise ValueError(f"{job.__name__} needs --set {name}=...")
    return arguments


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="windrow",
        description="Run one job and print the start of its result.",
        epilog="\n".join(["jobs:", *summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--settings", type=Path, help="a TOML file of parameters for any job"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="a parameter of this job, as TOML or plain text; nothing after = means none",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also write the result as a new Parquet table"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    try:
        settings = read_settings(options.settings)
        arguments = build_job_arguments(jobs[options.job], settings, dict(options.set))
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    spark = build_session()
    result_df = jobs[options.job](spark, options.data_dir, **arguments)
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.parquet(options.save)
    result_df.show(options.show, truncate=40)
