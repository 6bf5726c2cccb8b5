"""Command-line interface: ``python -m halfstar JOB --option value``, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    evaluation,
    exploration,
    features,
    holdouts,
    ingest,
    latent_factors,
    maintenance,
    models,
    quality,
    recommendations,
    selection,
    serving,
    similarity,
    study,
)
from halfstar.session import build_session
from halfstar.sources.tables import check_columns
from halfstar.streaming import ingest as streaming_ingest
from halfstar.streaming import learning, popularity, scoring

JOB_MODULES = (
    study,
    ingest,
    features,
    quality,
    maintenance,
    holdouts,
    exploration,
    models,
    selection,
    evaluation,
    serving,
    recommendations,
    similarity,
    latent_factors,
    streaming_ingest,
    popularity,
    scoring,
    learning,
)
OPTION_TYPES = {
    "int": int,
    "float": float,
    "Sequence[int]": int,
    "Sequence[float]": float,
}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=OPTION_TYPES.get(parameter.annotation, str),
                nargs="+" if parameter.annotation.startswith("Sequence") else None,
                required=is_required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if is_required or parameter.default is None
                    else f"default: {parameter.default}"
                ),
            )
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        job_parser.add_argument(
            "--master", help="the Spark master, if not run by spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    if "data_dir" in options:
        check_columns(spark, options["data_dir"])
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
