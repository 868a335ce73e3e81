"""Command-line interface: `python -m starledger list | run | batch`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starledger.catalog import JOB_MODULES, JOBS, get_module_jobs
from starledger.plans.reports.batch import REPORT_INPUTS, run_batch
from starledger.plans.reports.listings import DEFAULT_CITY, DEFAULT_STATE
from starledger.session import build_session

_OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return name, value


def _print_jobs() -> None:
    for module in JOB_MODULES:
        print(module.__doc__)
        for name, job in get_module_jobs(module).items():
            print(f"  {name:30} {job.__doc__}")


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the job's data directory as a positional argument and its remaining parameters as options."""
    parser.add_argument("data_dir", help="folder that holds the <table>.parquet inputs")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_OPTION_PARSERS.get(parameter.annotation, str),
            default=parameter.default,
            required=parameter.name == "output_dir",
            help=None if parameter.default is None else "default: %(default)s",
        )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starledger", description="Analytics for a business-review site."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(job=None)

    job_subparsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=job.__doc__)
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser, job)

    batch_parser = subparsers.add_parser(
        "batch", help="publish the eight standard reports"
    )
    batch_parser.set_defaults(job=run_batch)
    batch_parser.add_argument(
        "input_dir", help="folder that holds the business, user, review and tip inputs"
    )
    batch_parser.add_argument(
        "output_dir", help="folder whose <report>.csv folders are replaced"
    )
    batch_parser.add_argument(
        "--state", default=DEFAULT_STATE, help="default: %(default)s"
    )
    batch_parser.add_argument(
        "--city", default=DEFAULT_CITY, help="default: %(default)s"
    )
    batch_parser.add_argument(
        "--input-format",
        choices=["json", "parquet"],
        default="json",
        help="default: %(default)s",
    )
    batch_parser.add_argument(
        "--field-names",
        type=json.loads,
        help='what the JSON calls declared columns, as in {"member_since": "joined"}',
    )
    batch_parser.add_argument(
        "--run-id",
        help="name of this delivery; a restart under the same name skips finished reports",
    )
    batch_parser.add_argument(
        "--only",
        nargs="+",
        choices=REPORT_INPUTS,
        metavar="REPORT",
        help="publish just these reports",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save", None)
    if job is None:
        _print_jobs()
        return
    spark = build_session(settings=dict(options.pop("conf")))
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
