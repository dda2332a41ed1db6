"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from enum import Enum
from typing import get_args

from funnelworks.catalog import JOBS
from funnelworks.functions.times import parse_run_date
from funnelworks.session import build_session
from funnelworks.sources.folders import scratch_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on the CRM tables."""
    parser = argparse.ArgumentParser(
        prog="funnelworks", description="Sales-funnel analytics on CRM change logs."
    )
    run_job(
        parser,
        JOBS,
        "folder that holds the CRM tables, or catalog:<prefix of their names>",
        argv,
    )


def run_job(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    source_help: str,
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by `argv`, and write its result as Parquet or show its first rows."""
    _add_commands(parser, jobs, source_help)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    source = options.pop("source")
    output = options.pop("output")
    spark = build_session(f"funnelworks {name}")
    with scratch_folder(spark):
        result = jobs[name](spark, source, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=40)


def _add_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable], source_help: str
) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_options(parameter),
                )


def _argument_options(parameter: inspect.Parameter) -> dict:
    # Required so that a scheduled run never falls back to a default date or writes to a path with no consumers.
    if parameter.name == "run_date":
        return {
            "type": _parse_run_date_arg,
            "required": True,
            "help": "year-month-day; the week before it is reported",
        }
    if parameter.name == "target":
        return {"required": True, "help": "where the job keeps what it stores"}
    if parameter.name == "phones":
        return {"required": True, "help": "the phones to erase, separated by commas"}
    default = parameter.default
    default_label = default.name.lower() if isinstance(default, Enum) else default
    return {
        "type": _argument_type(parameter.annotation),
        "default": default,
        "help": f"default: {default_label}",
    }


def _argument_type(annotation: type) -> Callable[[str], object]:
    arg_type = next(iter(get_args(annotation)), annotation)
    if arg_type is date:
        return date.fromisoformat
    if not issubclass(arg_type, Enum):
        return arg_type

    def parse_enum(text: str) -> Enum:
        if text.upper() not in arg_type.__members__:
            raise argparse.ArgumentTypeError(
                f"choose from {', '.join(arg_type.__members__).lower()}"
            )
        return arg_type[text.upper()]

    return parse_enum


def _parse_run_date_arg(text: str) -> str:
    try:
        return parse_run_date(text).isoformat()
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
