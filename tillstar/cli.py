"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta

from tillstar.jobs import JOB_PACKAGES, Job, discover_jobs
from tillstar.session import build_session
from tillstar.streaming.runner import Pace

# argparse settings for each job parameter type annotation.
_OPTION_TYPES = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "timedelta": {
        "type": lambda value: timedelta(minutes=float(value)),
        "metavar": "MINUTES",
    },
    "Pace": {"type": lambda value: Pace(interval=value), "metavar": "INTERVAL"},
}
_OPTION_HELP = {
    "warehouse_dir": "where to store tables; without it, this is a trial run that keeps nothing",
    "model_dir": "a new folder in which to save the model",
    "dimensions": "a warehouse or folder of extracts to take the dimensions from",
    "pace": "keep running, and look for new files this often, as '1 minute'",
    "sources_file": "a JSON file that says where the sources are",
    "database_file": "a JSON file with the JDBC url and options of the target database",
    "strict": "fail if a constraint is broken",
}


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    options = vars(_build_parser(packages).parse_args(argv))
    job, input_dir, output_dir, num_rows = (
        options.pop(name) for name in ("job", "folder", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    result = job(build_session(f"tillstar {job.__name__}"), input_dir, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)


def _build_parser(packages: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, input_param, *parameters = inspect.signature(job).parameters.values()
    input_help = (
        "input tables"
        if input_param.name == "data_dir"
        else "raw extracts, or a warehouse"
    )
    parser.set_defaults(job=job)
    parser.add_argument("folder", help=f"the folder of the {input_help}")
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            required=required,
            help=_OPTION_HELP.get(
                parameter.name, None if required else "default: %(default)s"
            ),
            **_OPTION_TYPES.get(parameter.annotation, {}),
        )
    parser.add_argument(
        "--output", help="write the result as Parquet into this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise, show this many rows"
    )
