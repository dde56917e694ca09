"""List the sample jobs, or run one and show the first rows of its result."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tableferry import queries
from tableferry.session import get_session


def get_sample_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the package's public functions that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_job_signature and not name.startswith("_"):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tableferry.queries", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in get_sample_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per sample table"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.data_dir).show(truncate=40)


if __name__ == "__main__":
    main()
