"""Command-line interface for running jobs. Keyword-only job parameters become CLI options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from curbline.catalog import JOBS
from curbline.session import build_session
from curbline.sources.csv_exports import CSV_OPTIONS

_FORMATS = {"parquet": {}, "csv": CSV_OPTIONS, "json": {}}

# Option value parsers, keyed by parameter type. Lists are passed as JSON.
_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    str: str,
    str | None: str,
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="curbline", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument("--format", choices=_FORMATS, default="parquet")
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the requested job and save or print its result."""
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(job)
    }
    result_df = job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.save(args.save, args.format, **_FORMATS[args.format])
    else:
        result_df.show(args.show, truncate=False)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": _OPTION_PARSERS.get(parameter.annotation, json.loads)}
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
