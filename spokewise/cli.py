"""CLI with one subcommand per job, options derived from each job's signature, and two file import subcommands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokewise import catalog
from spokewise.runtime import build_session
from spokewise.sources.hourly_counts import import_series
from spokewise.sources.imports import import_table
from spokewise.sources.schemas import SCHEMAS
from spokewise.sources.workspace import Workspace

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Import files, or run one job and show its first rows. ``jobs`` replaces all default subcommands."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spokewise").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(settings=dict(options.pop("conf")))
    if command in (import_table, import_series):
        command(spark, **options)
    else:
        n_rows = options.pop("show")
        run_job(spark, command, **options).show(n_rows, truncate=False)


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    out_dir: str | None,
    **job_kwargs: object,
) -> DataFrame:
    """Run a job. If ``out_dir`` is set and the job does not accept it, write the result to ``reports/<name>``."""
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir, **job_kwargs)
    result = job(spark, data_dir, **job_kwargs)
    return (
        Workspace(spark, out_dir).write(result, f"reports/{job.__name__}")
        if out_dir
        else result
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="spokewise", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(command=handler, conf=[])
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        if "data_dir" in inspect.signature(handler).parameters:
            subparser.add_argument(
                "--data",
                dest="data_dir",
                required=True,
                help="folder of the raw Parquet tables",
            )
        return subparser

    if jobs is None:
        table_parser = add_command("import", import_table)
        series_parser = add_command("import-series", import_series)
        table_parser.add_argument("table", choices=SCHEMAS)
        series_parser.add_argument(
            "--out", dest="out_dir", required=True, help="folder for the stored tables"
        )
        for import_parser in (table_parser, series_parser):
            import_parser.add_argument("source", help="file or folder to read")
    for name, job in (jobs or catalog.get_jobs()).items():
        _add_job_options(add_command(name, job), job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--out", dest="out_dir", help="folder for the stored tables")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "out_dir"):
            continue
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if parameter.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is None:
            parser.add_argument(flag, nargs="+")
        else:
            parser.add_argument(
                flag,
                type=parameter.annotation,
                default=default,
                help="default: %(default)s",
            )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value
