"""Run any job from the command line: `python -m rostrum JOB --input FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rostrum.jobs import AREAS
from rostrum.sources.scratch import scratch_scope
from rostrum.sources.tables import Tables, publish_report

JobsByArea = Mapping[str, Sequence[Callable]]


def _format_job_list(areas: JobsByArea) -> str:
    lines = []
    for area, jobs in areas.items():
        lines.append(f"\n{area} jobs:")
        lines += [
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        ]
    return "\n".join(lines)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser(job_names: Collection[str], epilog: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rostrum",
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"type": _assignment, "action": "append", "default": []}
    parser.add_argument(
        "job", choices=job_names, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--input", help="the folder of input tables")
    parser.add_argument(
        "--table", metavar="NAME=PATH", help="a table kept elsewhere", **repeatable
    )
    parser.add_argument(
        "--rename", metavar="OLD=NEW", help="rename an input column", **repeatable
    )
    parser.add_argument(
        "--output", help="the folder for results and, for streams, checkpoints"
    )
    parser.add_argument(
        "--set", metavar="NAME=JSON", help="an option of the job", **repeatable
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--csv-multi-line",
        action=argparse.BooleanOptionalAction,
        help="whether CSV fields hold line breaks; by default a scan finds out",
    )
    return parser


def _parse_job_options(
    job: Callable, raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Parse each option value as JSON, falling back to the raw string.

    For a dataclass option, a JSON object overrides fields of the default value.
    """
    parameters = inspect.signature(job).parameters
    valid_names = [
        name for name in parameters if name not in ("spark", "source", "output")
    ]
    options = {}
    for name, text in raw_options.items():
        if name not in valid_names:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has {valid_names or 'none'}"
            )
        try:
            value = json.loads(text)
        except json.JSONDecodeError:
            value = text
        default = parameters[name].default
        is_dataclass = dataclasses.is_dataclass(default)
        options[name] = dataclasses.replace(default, **value) if is_dataclass else value
    return options


def _run_job(
    spark: SparkSession,
    job: Callable,
    source: Tables,
    output: str | None,
    options: Mapping,
) -> DataFrame:
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, output, **options)
    return publish_report(job(spark, source, **options), output, job.__name__)


def main(argv: Sequence[str] | None = None, areas: JobsByArea = AREAS) -> None:
    jobs = {job.__name__: job for area_jobs in areas.values() for job in area_jobs}
    parser = _build_parser(jobs, _format_job_list(areas))
    args = parser.parse_args(argv)
    if args.input is None and not args.table:
        parser.error("say where the tables are, with --input or --table")
    job = jobs[args.job]
    try:
        options = _parse_job_options(job, dict(args.set))
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("rostrum").setLevel(logging.INFO)
    source = Tables(
        args.input, dict(args.table), dict(args.rename), args.csv_multi_line
    )
    spark = (
        SparkSession.builder.appName(f"rostrum {args.job}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    with scratch_scope(spark):
        result_df = _run_job(spark, job, source, args.output, options)
        if args.show:
            result_df.show(args.show, truncate=48)
