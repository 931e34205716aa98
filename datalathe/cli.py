"""Command-line interface: one subcommand per job, with the job's keyword-only arguments as its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from datalathe.jobs import JOBS
from datalathe.jobs.output import Output
from datalathe.runtime import build_session, session_settings
from datalathe.sources.delimited import MULTILINE_SETTING


def build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="datalathe", description="Run a data preparation or analysis job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=description.splitlines()[0]
        )
        subparser.description = description
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        subparser.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether delimited input has line breaks inside quotes; if so, each file is read by one task",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job and print its report as JSON. Progress is logged to standard error."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    multiline = options.pop("multiline")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("datalathe").setLevel(logging.INFO)
    spark = build_session(f"datalathe {job.__name__}")
    with session_settings(
        spark, {} if multiline is None else {MULTILINE_SETTING: str(multiline)}
    ):
        print(
            json.dumps(
                job(spark, Output(spark, output_dir), **options), indent=2, default=str
            )
        )


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if get_origin(parameter.annotation) is Sequence:
        kwargs = {"nargs": "*", "type": get_args(parameter.annotation)[0]}
    else:
        kwargs = {
            "type": (
                date.fromisoformat
                if parameter.annotation is date
                else parameter.annotation
            )
        }
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {
        "default": parameter.default,
        "help": "default: %(default)s" if parameter.default else None,
    }
