"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from tallyhall.jobs import JOBS
from tallyhall.session import build_session

_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallyhall", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source", required=True, help="where the input tables are"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, skipping types that cannot be parsed from a string."""
    option = f"--{parameter.name.replace('_', '-')}"
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        subparser.add_argument(option, action="store_true")
        return
    if not isinstance(value_type, type) or value_type not in _OPTION_PARSERS:
        return
    # Jobs that write tables always require an explicit --target on the command line.
    required = parameter.default is parameter.empty or parameter.name == "target"
    subparser.add_argument(
        option,
        type=_OPTION_PARSERS[value_type],
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhall").setLevel(logging.INFO)

    result = jobs[job_name](build_session(job_name), source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
