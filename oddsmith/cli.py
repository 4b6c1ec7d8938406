"""Command-line interface: `oddsmith JOB --tables FOLDER [--output FOLDER] [settings]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args

from oddsmith.jobs import Job, get_all_jobs, stores_result
from oddsmith.models.dataset import Learner
from oddsmith.runtime import build_session
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import CSV_MULTILINE, CSV_NULL_TOKENS

PREVIEW_ROWS = 20
CSV_CLI_OPTIONS = {
    CSV_NULL_TOKENS: (
        "--csv-null-tokens",
        'texts that mean null in CSV tables, such as ["NA"]',
    ),
    CSV_MULTILINE: (
        "--csv-multiline",
        "false splits CSV tables with no line breaks in fields",
    ),
}


def _get_arg_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return the argparse converter: str, int or float, or JSON for lists and learner overrides."""
    if isinstance(parameter.default, Learner):
        return lambda text: parameter.default.with_settings(**json.loads(text))
    annotation = parameter.annotation
    allowed_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    return next(
        (scalar for scalar in (str, int, float) if scalar in allowed_types), json.loads
    )


def _add_options(subparser: argparse.ArgumentParser, job_fn: Job) -> None:
    _, *parameters = inspect.signature(job_fn).parameters.values()
    subparser.add_argument(
        "--output", help="folder for the result and the job's other outputs"
    )
    for config_key, (flag, help_text) in CSV_CLI_OPTIONS.items():
        subparser.add_argument(flag, dest=config_key, metavar="JSON", help=help_text)
    for parameter in parameters:
        if parameter.name != "output":
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_arg_converter(parameter),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="oddsmith", description="Run one of the jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_fn in jobs.items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job_fn
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job and write its result to the output directory, or preview it if none is given."""
    jobs = get_all_jobs()
    job_args = vars(_build_parser(jobs).parse_args(arguments))
    job_name = job_args.pop("job")
    output_dir = job_args["output"]
    if "output" not in inspect.signature(jobs[job_name]).parameters:
        del job_args["output"]

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("oddsmith").setLevel(logging.INFO)
    csv_config = {key: value for key in CSV_CLI_OPTIONS if (value := job_args.pop(key))}
    spark = build_session(f"oddsmith {job_name}", settings=csv_config)
    try:
        result_df = jobs[job_name](spark, **job_args)
    except FileNotFoundError as exc:
        raise SystemExit(f"oddsmith: {exc}") from None
    if not output_dir:
        result_df.show(PREVIEW_ROWS)
    elif not stores_result(job_name):
        Outputs(spark, output_dir).table("result", result_df)
