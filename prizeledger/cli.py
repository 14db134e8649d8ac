"""Command-line interface: ``python -m prizeledger JOB DATA_DIR [options]``.

A job's keyword parameters and the filter fields of its ``selection`` are exposed as options.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal, InvalidOperation
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException

from prizeledger.catalog import Job, get_all_jobs
from prizeledger.operators.quality import ConstraintError
from prizeledger.operators.star import Selection
from prizeledger.plans.model import UnfinishedError
from prizeledger.session import cluster_session, create_local_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the requested job and show or save its result. ``jobs`` defaults to the catalog."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, cores, output_path, num_rows = (
        options.pop(name) for name in ("job", "local", "save_as", "show")
    )
    query = options.pop("sql")
    if "selection" in inspect.signature(job).parameters:
        options["selection"] = Selection(
            *[options.pop(field.name) for field in fields(Selection)]
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("prizeledger").setLevel(logging.INFO)

    spark = create_local_session(cores) if cores else cluster_session()
    try:
        result_df = job(spark, **options)
        if query:
            result_df = spark.sql(query)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=40)
    except (
        AnalysisException,
        ConstraintError,
        UnfinishedError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "prizeledger", description="Tournament prize money on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    def add_option(name: str, annotation: Any, default: Any) -> None:
        flag = f"--{name.replace('_', '-')}"
        kwargs = _get_argparse_options(annotation)
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )

    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir", help="folder of the input tables, or a built warehouse"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is Selection:
            for field in fields(Selection):
                add_option(
                    field.name, field.type, getattr(parameter.default, field.name)
                )
        else:
            add_option(parameter.name, parameter.annotation, parameter.default)
    parser.add_argument(
        "--sql", help="return this query on the views that the job publishes"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument("--save-as", metavar="PATH", help="store the result as Parquet")


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments that parse an option as the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if annotation is Decimal:
        return {"type": _decimal}
    if origin is Literal:
        return {"choices": type_args}
    if origin is UnionType:
        return _get_argparse_options(type_args[0])
    if origin is tuple:

        def comma_separated(text: str) -> tuple:
            return tuple(
                type_args[0](item.strip()) for item in text.split(",") if item.strip()
            )

        return {"type": comma_separated, "metavar": "A,B,..."}
    return {"type": annotation}


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None
