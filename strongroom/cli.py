"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from strongroom import streaming
from strongroom.plans import (
    analytics,
    ingest,
    mart,
    models,
    quality,
    upkeep,
    vault,
    workflows,
)
from strongroom.session import build_session
from strongroom.sources.parquet import write_parquet
from strongroom.streaming.runner import TriggerConfig

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (
        workflows,
        upkeep,
        ingest,
        vault,
        mart,
        quality,
        analytics,
        models,
        streaming,
    )
    for name in package.__all__
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="strongroom", description="Run a job of the payment warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result as Parquet to a new folder",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif type_hint is TriggerConfig:
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, and look for files this often",
        )
        parser.add_argument(
            "--max-files",
            type=int,
            metavar="N",
            help="the most files in one micro-batch",
        )
    elif type_hint is bool:
        parser.add_argument(option, action="store_true")
    else:
        value_type = next(iter(get_args(type_hint)), type_hint)
        is_sequence = get_origin(type_hint) is Sequence
        display_default = (
            " ".join(map(str, parameter.default)) if is_sequence else parameter.default
        )
        parser.add_argument(
            option,
            type=(
                value_type.fromisoformat
                if value_type in (date, datetime)
                else value_type
            ),
            nargs="+" if is_sequence else None,
            default=parameter.default,
            help=None if display_default is None else f"default: {display_default}",
        )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job. On error the process exits with a non-zero status so that schedulers detect the failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    rows_to_show = options.pop("show")
    output_path = options.pop("output")
    if "every" in options:
        options["pace"] = TriggerConfig(options.pop("every"), options.pop("max_files"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **options)
    if output_path:
        result = write_parquet(spark, result, output_path).read()
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
