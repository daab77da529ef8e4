"""Command-line interface: ``python -m amberline JOB --data-dir DIR [options]``.

Each job's options are generated from its function signature.
"""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from amberline.jobs import Job, discover_all_jobs
from amberline.session import build_session
from amberline.sinks.csv_files import write_csv


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    prog: str = "amberline",
    description: str = "API latency and reliability reporting.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_all_jobs()).items()):
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job_doc)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder, not the screen",
        )
        subparser.add_argument(
            "--save-format", choices=["parquet", "csv"], default="parquet"
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job, output_path, file_format = (
        options.pop(name) for name in ("job", "save", "save_format")
    )
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = job(spark, **options)
    except ValueError as error:
        parser.exit(2, f"amberline: error: {error}\n")
    if output_path is None:
        result_df.show(truncate=60)
    elif file_format == "csv":
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        name, default = parameter.name, parameter.default
        flag = name.replace("_", "-")
        arg_types = typing.get_args(parameter.annotation) or (parameter.annotation,)
        if name == "output_dir":
            subparser.add_argument(
                f"--{flag}",
                required=True,
                help="folder in which the job keeps what it writes",
            )
            continue
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        subparser.add_argument(
            f"--{flag}",
            type=arg_types[0],
            nargs=nargs,
            default=default,
            help=f"default: {default}",
        )
        if type(None) in arg_types and default is not None:
            subparser.add_argument(
                f"--no-{flag}",
                dest=name,
                action="store_const",
                const=None,
                default=default,
            )
