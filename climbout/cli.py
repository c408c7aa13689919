"""Command-line interface: ``python -m climbout JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from climbout.catalog import get_all_jobs
from climbout.session import build_session
from climbout.sources.warehouse import Warehouse


def stored_table(
    spark: SparkSession, data_dir: str, name: str = "dq_report"
) -> DataFrame:
    """Print or export a warehouse table."""
    return Warehouse(spark, data_dir).read(name)


def get_all_commands() -> dict[str, Callable[..., DataFrame]]:
    return {**get_all_jobs(), "table": stored_table}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each parameter that has a default."""
    parser = argparse.ArgumentParser(
        prog="climbout", description="Air-traffic recovery analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_commands().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="folder of Parquet tables, or a warehouse"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, rows_to_show, master = (
        options.pop(key) for key in ("job", "save", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(master)
    result_df = get_all_commands()[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.schema(result_df.schema).parquet(output_path)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is inspect.Parameter.empty:
            continue
        hint = hints[name]
        flag = "--" + name.replace("_", "-")
        if hint is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        subparser.add_argument(
            flag,
            type=(*typing.get_args(hint), hint)[0],
            nargs="*" if typing.get_origin(hint) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
