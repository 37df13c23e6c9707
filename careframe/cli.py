"""Run one job from the command line: read the extracts at --input and write below --output."""

import argparse
import datetime as dt
import inspect
import sys
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from careframe.catalog import FOLLOW_ON_JOBS, JOBS, Job
from careframe.session import build_session
from careframe.sources.extracts import Relocated, Source
from careframe.sources.schemas import SCHEMAS, SchemaError
from careframe.sources.storage import publish, temporary_steps

COMMANDS = JOBS | FOLLOW_ON_JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    if locations := options.pop("locate", None):
        source = Relocated(source, dict(locations))
    try:
        run_job(
            build_session(f"careframe {job_name}"),
            COMMANDS[job_name],
            source,
            output,
            **options,
        )
    except SchemaError as error:
        print(f"careframe: {error}", file=sys.stderr)
        return 1
    return 0


def run_job(
    spark: SparkSession, job: Job, source: Source, output: str, **options
) -> None:
    """Run a job, publishing its result under the job name unless it writes its own tables."""
    with temporary_steps(spark):
        if "output" in inspect.signature(job).parameters:
            job(spark, source, output, **options)
        else:
            publish(job(spark, source, **options), output, job.__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="careframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        subparser.add_argument(
            "--input", required=True, help="a folder, or catalog:<schema>"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        if job_name in JOBS:
            subparser.add_argument(
                "--locate",
                action="append",
                type=_located_extract,
                metavar="EXTRACT=LOCATION",
                help="read one extract from another path, or from catalog:<table>",
            )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_kwargs(parameter),
                )
    return parser


def _located_extract(argument: str) -> tuple[str, str]:
    extract, _, location = argument.partition("=")
    if extract not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(SCHEMAS)}, then =LOCATION"
        )
    return extract, location


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs for a job parameter from its type annotation."""
    if parameter.name == "run_date":
        return {"type": dt.date.fromisoformat, "help": "yyyy-mm-dd; default: today"}
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    origin = typing.get_origin(parameter.annotation)
    type_args = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if origin is typing.Literal:
        return kwargs | {"choices": type_args}
    kwargs["type"] = dt.date.fromisoformat if type_args[0] is dt.date else type_args[0]
    return kwargs | {"nargs": "*"} if origin is Sequence else kwargs
